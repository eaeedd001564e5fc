"""Interval overlap joins that avoid a per-key cross join.

Two intervals overlap if and only if the later start lies inside the other interval. Time is binned on several levels,
each with bins eight times as wide as the level below. Each interval is exploded into the few bins that cover it on
the level matching its length, and each start probes its own bin on every level in use. The result is an equi-join
that matches each overlap once, at a cost independent of interval length, even for open-ended intervals.

Intervals have inclusive integer `start` and `end` columns. A null `end` means open-ended. Rows with a null start, an
end before the start, or a null key never match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    struct,
)

from cardlens.operators.skew import skew_many_to_many_join

LEVEL_BITS = 3


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join two tables on `keys` and overlapping intervals, returning `keys` and the structs `left` and `right`.

    Both inputs are read several times, so materialize them first if they are expensive to compute.
    """
    left_first = _join_on_contained_start(left, right, keys).toDF(
        *keys, "left", "right"
    )
    right_first = _join_on_contained_start(right, left, keys).toDF(
        *keys, "right", "left"
    )
    return left_first.unionByName(
        right_first.filter(col("right.start") < col("left.start"))
    )


def overlapping_pairs(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return each pair of overlapping rows once, as `keys` and the structs `earlier` and `later`.

    `id_col` is the tiebreaker and must be unique among rows with the same key and start.
    """
    earlier, later = (
        struct(f"{side}.start", f"{side}.{id_col}") for side in ("earlier", "later")
    )
    return _join_on_contained_start(df, df, keys).filter(earlier < later)


def _join_on_contained_start(
    intervals: DataFrame, probes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row of `intervals` (as `earlier`) to each row of `probes` that starts inside it (as `later`)."""
    intervals = _filter_valid_intervals(intervals, keys)
    probes = _filter_valid_intervals(probes, keys)
    min_start, max_start = probes.agg(F.min("start"), F.max("start")).first()
    # Only the range of probe starts needs bins. Clipping to it also bounds open-ended intervals.
    start = greatest("start", lit(min_start or 0).cast("bigint"))
    end = least("end", lit(max_start or 0).cast("bigint"))
    intervals = intervals.filter(start <= end)
    level = floor(log2(end.cast("decimal(20)") - start + 1) / LEVEL_BITS)
    shift = (level * LEVEL_BITS).cast("int")
    shifts = intervals.agg(collect_set(shift)).first()[0] or [0]

    bins = sequence(
        call_function("shiftright", start, shift),
        call_function("shiftright", end, shift),
    )
    binned = intervals.select(
        *keys,
        struct("*").alias("earlier"),
        shift.alias("_shift"),
        explode(bins).alias("_bin"),
    )
    starts = probes.select(
        *keys, struct("*").alias("later"), explode(lit(shifts)).alias("_shift")
    )
    starts = starts.withColumn(
        "_bin", call_function("shiftright", col("later.start").cast("bigint"), "_shift")
    )
    is_inside = col("later.start").between(
        col("earlier.start"), coalesce("earlier.end", "later.start")
    )
    candidates = skew_many_to_many_join(
        starts, binned, [*keys, "_shift", "_bin"], ["later", "_shift"]
    )
    return candidates.filter(is_inside).select(*keys, "earlier", "later")


def _filter_valid_intervals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.dropna(subset=[*keys, "start"]).filter(
        col("end").isNull() | (col("end") >= col("start"))
    )
