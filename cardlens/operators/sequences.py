"""Skew-tolerant window calculations that do not require all rows of a key in one task.

A window function sends all rows of a key to one task. Here, heavy keys are range-partitioned into consecutive slices
at sampled boundaries. Each slice is its own window partition, and state from the other slices is carried in through
one summary row per slice. If there are no heavy keys, the plan is a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    collect_list,
    cume_dist,
    explode,
    expr,
    get,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)

from cardlens.functions.columns import ColumnOrName, column
from cardlens.operators.skew import HeavyKeys, SkewSample, heavy_keys
from cardlens.session import choose_num_partitions

SLICE_COLUMN = "_slice"
SPANS_PER_PERIOD = 8
FIRST = Window.unboundedPreceding
LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class WindowMeasure:
    """A per-row calculation for `with_window_measures`, defined so that per-slice results can be merged."""

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Sum the non-null values up to and including the current row, or 0 if there are none."""
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(rows.rowsBetween(FIRST, 0)),
        summary=lambda sort_key: F.sum(value),
        carried=lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(FIRST, -1)
        ),
        combine=lambda local, carried: coalesce(local, lit(0))
        + coalesce(carried, lit(0)),
    )


def total_sum(value: ColumnOrName) -> WindowMeasure:
    """Sum the values over all rows of the key."""
    return WindowMeasure(
        within=lambda rows: F.sum(value).over(rows.rowsBetween(FIRST, LAST)),
        summary=lambda sort_key: F.sum(value),
        carried=lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(FIRST, LAST)
        ),
        combine=lambda local, carried: coalesce(carried, local),
    )


def latest(value: ColumnOrName) -> WindowMeasure:
    """Take the last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        within=lambda rows: last(value, ignorenulls=True).over(
            rows.rowsBetween(FIRST, 0)
        ),
        summary=lambda sort_key: max_by(
            value, when(column(value).isNotNull(), sort_key)
        ),
        carried=lambda summary, slice_window: last(summary, ignorenulls=True).over(
            slice_window.rowsBetween(FIRST, -1)
        ),
        combine=coalesce,
    )


def previous(value: ColumnOrName) -> WindowMeasure:
    """Take the value from the previous row (lag), or null for the first row."""
    return _adjacent_value(value, lag, max_by)


def lead_value(value: ColumnOrName) -> WindowMeasure:
    """Take the value from the next row (lead), or null for the last row."""
    return _adjacent_value(value, lead, min_by)


def _adjacent_value(
    value: ColumnOrName, offset_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null value from having no adjacent row in the slice.
    wrapped = struct(column(value).alias("value"))
    return WindowMeasure(
        within=lambda rows: offset_fn(wrapped).over(rows),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        carried=lambda summary, slice_window: offset_fn(summary).over(slice_window),
        combine=lambda local, carried: coalesce(local, carried)["value"],
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each key's rows in ascending `order` with nulls first.

    The columns given by name in `order` must uniquely identify a row within its key. Without keys, the window is global.
    """
    if not keys:
        # Always 0. Spark would constant-fold a literal, and the joins on the key would lose their condition.
        constant_key = F.hash(order[0]) % 1
        return with_window_measures(
            rows.withColumn("_all", constant_key), ["_all"], order, **measures
        ).drop("_all")
    return _compute_window_measures(
        rows, keys, order, measures, _sample_for_slicing(rows, keys, order)
    )


def with_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    row_cost: int = 1,
) -> DataFrame:
    """Add `SLICE_COLUMN`, which increases with `order` and splits each key into ranges that fit in one task."""
    sample = _sample_for_slicing(rows, keys, order, row_cost)
    heavy = sample.heavy_keys(keys)
    if not heavy:
        return rows.withColumn(SLICE_COLUMN, lit(0))
    return _cut(rows, keys, order, heavy, sample).repartition(
        choose_num_partitions(rows), *keys, SLICE_COLUMN
    )


def with_trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    **sums: tuple[Column, int],
) -> DataFrame:
    """Add, for each `(value, span)`, the rolling sum of `value` over the key's rows in `(time - span, time]`.

    `time_col` must be a non-null integer column, and `id_col` must be unique. The work per row is constant,
    regardless of how many rows fall within a span.
    """
    # Bucket time into periods. Rows near the end of a period are replicated into the next one as lookback history.
    max_span = max(span for _, span in sums.values())
    period = SPANS_PER_PERIOD * max_span
    own_period, last_period = (
        expr(f"(`{time_col}` + {offset}) div {period}") for offset in (0, max_span)
    )
    bucketed = rows.withColumn("_period", explode(sequence(own_period, last_period)))
    group_cols = [*keys, "_period"]
    heavy = heavy_keys(bucketed, group_cols, [id_col])
    if heavy:
        regular_sums = _trailing_sums_by_window(
            heavy.attach(bucketed, group_cols, "left_anti"), group_cols, time_col, sums
        )
        skewed_sums = _trailing_sums_by_events(
            heavy.attach(bucketed, group_cols, "left_semi"),
            group_cols,
            time_col,
            id_col,
            sums,
        )
        summed = regular_sums.unionByName(skewed_sums)
    else:
        summed = _trailing_sums_by_window(bucketed, group_cols, time_col, sums)
    return summed.filter(F.col("_period") == own_period).drop("_period")


def _compute_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Mapping[str, WindowMeasure],
    sample: SkewSample,
) -> DataFrame:
    heavy = sample.heavy_keys(keys)
    if not heavy:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {
                name: m.combine(m.within(window), lit(None))
                for name, m in measures.items()
            }
        )

    sliced = _cut(rows, keys, order, heavy, sample)
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    carried = (
        heavy.attach(sliced, keys, "left_semi")
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*[m.summary(_position(order)).alias(name) for name, m in measures.items()])
        .select(
            struct(*keys, SLICE_COLUMN).alias("_slice_key"),
            struct(
                *[
                    m.carried(F.col(name), slice_window).alias(name)
                    for name, m in measures.items()
                ]
            ).alias("_carried"),
        )
    )
    window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    return (
        sliced.withColumn(
            "_own",
            struct(*[m.within(window).alias(name) for name, m in measures.items()]),
        )
        .join(
            broadcast(carried),
            struct(*keys, SLICE_COLUMN) == F.col("_slice_key"),
            "left",
        )
        .withColumns(
            {
                name: m.combine(F.col("_own")[name], F.col("_carried")[name])
                for name, m in measures.items()
            }
        )
        .drop(SLICE_COLUMN, "_slice_key", "_own", "_carried")
    )


def _order_column_names(order: Sequence[ColumnOrName]) -> list[str]:
    return [col for col in order if isinstance(col, str)]


def _position(order: Sequence[ColumnOrName]) -> Column:
    return struct(*[column(col).alias(f"part{i}") for i, col in enumerate(order)])


def _sample_for_slicing(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    row_cost: int = 1,
) -> SkewSample:
    """Build a single sample for both detecting heavy keys and choosing their slice boundaries."""
    return SkewSample(
        rows,
        _order_column_names(order),
        row_cost,
        kept=[*keys, _position(order).alias("_position")],
    )


def _cut(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    heavy: HeavyKeys,
    sample: SkewSample,
) -> DataFrame:
    """Add each row's slice index: the number of its key's boundaries (at most `_parts`) at or before the row."""
    sort_key = _position(order)
    key_window = Window.partitionBy("_key").orderBy("_position")
    boundaries = (
        heavy.attach(sample.thinned(heavy.part_rows), keys, "inner")
        .select(struct(*keys).alias("_key"), "_position", "_parts")
        .withColumn("_part", ceil(cume_dist().over(key_window) * F.col("_parts")))
        .filter(F.col("_part") > 1)
        .groupBy("_key", "_part")
        .agg(F.min("_position").alias("_position"))
        .groupBy("_key")
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
    )
    collected = boundaries.toArrow()
    max_boundaries = pc.max(pc.list_value_length(collected["_cuts"])).as_py() or 0
    lookup_df = rows.sparkSession.createDataFrame(collected, boundaries.schema)
    sliced = rows.join(
        broadcast(lookup_df), struct(*keys) == F.col("_key"), "left"
    ).withColumn(SLICE_COLUMN, lit(0))
    # Unroll the binary search so that it stays in whole-stage codegen.
    for power in reversed(range(max_boundaries.bit_length())):
        candidate_slice = F.col(SLICE_COLUMN) + 2**power
        is_reached = get("_cuts", candidate_slice - 1) <= sort_key
        sliced = sliced.withColumn(
            SLICE_COLUMN,
            when(is_reached, candidate_slice).otherwise(F.col(SLICE_COLUMN)),
        )
    return sliced.drop("_key", "_cuts")


def _trailing_sums_by_window(
    rows: DataFrame, keys: Sequence[str], time_col: str, sums: Mapping
) -> DataFrame:
    """Subtract two cumulative sums, because Spark recomputes a sliding frame from scratch for every row."""
    window = Window.partitionBy(*keys).orderBy(time_col)

    def cumulative_sum(value: Column, offset: int) -> Column:
        return coalesce(F.sum(value).over(window.rangeBetween(FIRST, offset)), lit(0))

    return rows.withColumns(
        {
            name: cumulative_sum(value, 0) - cumulative_sum(value, -span)
            for name, (value, span) in sums.items()
        }
    )


def _trailing_sums_by_events(
    rows: DataFrame, keys: Sequence[str], time_col: str, id_col: str, sums: Mapping
) -> DataFrame:
    """Compute trailing sums as running sums over events.

    Each row emits an event that adds its values, a query event that reads the totals, and an expiry event per span
    that subtracts the values again.
    """

    def build_event(
        delay: int, deltas: Mapping[str, Column], is_query: bool = False
    ) -> Column:
        return struct(
            (F.col(time_col) + delay).alias("_at"),
            when(lit(is_query), struct(*rows.columns)).alias("_row"),
            *[deltas.get(name, lit(None)).alias(name) for name in sums],
        )

    events = [
        build_event(0, {name: value for name, (value, _) in sums.items()}),
        build_event(0, {}, is_query=True),
    ]
    for expiry in sorted({span for _, span in sums.values()}):
        events.append(
            build_event(
                expiry,
                {
                    name: -value
                    for name, (value, span) in sums.items()
                    if span == expiry
                },
            )
        )
    events_df = rows.select(*keys, id_col, inline(array(*events)))
    is_query = F.col("_row").isNotNull()
    running_totals = with_window_measures(
        events_df,
        keys,
        ["_at", is_query, id_col],
        **{name: running_sum(name) for name in sums},
    )
    return running_totals.filter(is_query).select("_row.*", *sums)
