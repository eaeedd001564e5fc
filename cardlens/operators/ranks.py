"""Exact ranks and quantiles. Equal values are counted first, so only distinct values are ever sorted."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, row_number, struct, when

from cardlens.functions.columns import ColumnOrName
from cardlens.operators.sequences import (
    with_window_measures,
    latest,
    total_sum,
    running_sum,
)
from cardlens.storage.scratch import materialize


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows per key with their `rank`. Spark applies the limit per partition before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`, using an aggregation that also works on streaming DataFrames."""
    other_cols = [
        name for name in rows.columns if name not in keys and name not in order
    ]
    last_rows = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_last")
    )
    return last_rows.select(*keys, "_last.*").select(*rows.columns)


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, **shares: Fraction
) -> DataFrame:
    """Return, per key and share, the smallest non-null value whose cumulative proportion is at least that share."""
    counts = (
        rows.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_n"))
    )
    ranked = with_window_measures(
        materialize(counts),
        keys,
        [value],
        _at_most=running_sum("_n"),
        _of=total_sum("_n"),
    )
    meets_share = {
        name: col("_at_most") * share.denominator >= col("_of") * share.numerator
        for name, share in shares.items()
    }
    return ranked.groupBy(*keys).agg(
        *[F.min(when(meets_share[name], col(value))).alias(name) for name in shares]
    )


def rank_counts(
    rows: DataFrame, id_col: str, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Rank each row within its key on several numeric columns at once.

    Returns `id_col`, `keys` and one struct of counts per measure: `below` (values less than the row's), `at_most`
    (values less than or equal to it) and `of` (all non-null values). The struct is null if the row's value is null.
    """
    group_cols = [*keys, "_measure"]
    unpivoted = rows.unpivot([id_col, *keys], list(measures), "_measure", "_value")
    counts = (
        unpivoted.filter(col("_value").isNotNull())
        .groupBy(*group_cols, "_value")
        .agg(F.count("*").alias("_n"))
    )
    # A count row has a null id, so it sorts just before the rows with that value. This avoids a join
    # on the value, which may be heavily skewed.
    ranked = with_window_measures(
        unpivoted.unionByName(counts, allowMissingColumns=True),
        group_cols,
        ["_value", id_col],
        _at_most=running_sum("_n"),
        _equal=latest("_n"),
        _of=total_sum("_n"),
    )
    count_exprs = {
        "below": col("_at_most") - col("_equal"),
        "at_most": col("_at_most"),
        "of": col("_of"),
    }

    def build_rank_struct(measure: str):
        has_value = (col("_measure") == measure) & col("_value").isNotNull()
        fields = [
            F.max(when(has_value, count)).alias(name)
            for name, count in count_exprs.items()
        ]
        return when(bool_or(has_value), struct(*fields)).alias(measure)

    return (
        ranked.filter(col(id_col).isNotNull())
        .groupBy(id_col, *keys)
        .agg(*map(build_rank_struct, measures))
    )
