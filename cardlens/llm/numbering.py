"""Assign global row numbers in sorted order without a window function."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from cardlens.functions.columns import ColumnOrName
from cardlens.llm.batching import lengths_to_offsets
from cardlens.storage.scratch import discard, materialize


@contextmanager
def numbered(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str
) -> Iterator[DataFrame]:
    """Yield `rows` with a zero-based row number in column `name`. The result is valid until the context exits.

    `order` must have no ties. Each task numbers one range partition, and range partitioning splits even the most
    skewed value of the first sort column. The offsets that turn local numbers into global ones are broadcast, as
    there is only one per shuffle partition.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized_df = materialize(
        sorted_df.withColumns(
            {name: monotonically_increasing_id(), "_range": spark_partition_id()}
        )
    )
    partition_stats_df = materialized_df.groupBy("_range").agg(
        F.min(name).alias("first"), count("*").alias("size")
    )
    partition_stats = partition_stats_df.toArrow().sort_by("_range")
    offsets = (
        lengths_to_offsets(partition_stats["size"].to_numpy())[:-1]
        - partition_stats["first"].to_numpy()
    )
    offsets_df = broadcast(
        rows.sparkSession.createDataFrame(
            pa.table({"_range": partition_stats["_range"], "_shift": offsets})
        )
    )
    try:
        yield materialized_df.join(offsets_df, "_range").withColumn(
            name, col(name) + col("_shift")
        ).drop("_range", "_shift")
    finally:
        discard(materialized_df)
