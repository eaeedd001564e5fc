"""All-pairs comparison of two DataFrames, split into tiles that each fit in one task."""

from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence


def cross_cogroup(
    left: DataFrame,
    left_key: str,
    left_buckets: int,
    right: DataFrame,
    right_key: str,
    right_buckets: int,
) -> PandasCogroupedOps:
    """Hash both DataFrames into buckets by key and cogroup every left bucket with every right bucket."""

    def group_by_tile(
        df: DataFrame,
        key: str,
        bucket_col: str,
        num_buckets: int,
        other_col: str,
        other_buckets: int,
    ) -> GroupedData:
        bucketed = df.withColumn(bucket_col, pmod(F.hash(key), lit(num_buckets)))
        replicated = bucketed.withColumn(
            other_col, explode(sequence(lit(0), lit(other_buckets - 1)))
        )
        return replicated.repartition(
            left_buckets * right_buckets, "_left", "_right"
        ).groupBy("_left", "_right")

    left_groups = group_by_tile(
        left, left_key, "_left", left_buckets, "_right", right_buckets
    )
    return left_groups.cogroup(
        group_by_tile(right, right_key, "_right", right_buckets, "_left", left_buckets)
    )
