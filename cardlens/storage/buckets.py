"""Read and write bucketed Parquet tables, so that joins on the bucket column avoid a shuffle.

Spark keeps bucketing metadata only in its catalog. These functions register a directory as a uniquely named external
table just long enough to write or open it. Later sessions therefore need only the directory, not a metastore.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from cardlens.session import overriding


def write_bucketed(
    df: DataFrame,
    path: str,
    key: str,
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a new directory bucketed and sorted by `key`. Oversized buckets are split across multiple tasks."""
    bucket_id = pmod(F.hash(key), lit(num_buckets))
    rebalanced_df = (
        df.withColumn("_bucket", bucket_id)
        .hint("rebalance", *partition_by, "_bucket")
        .drop("_bucket")
    )
    with _temporary_table_name(df.sparkSession) as table_name:
        writer = (
            rebalanced_df.write.format("parquet")
            .partitionBy(*partition_by)
            .bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(table_name, path=path)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read a directory written by `write_bucketed` as a bucketed table."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets:d} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"cardlens_{uuid4().hex}"
    # Discover partitions from the file system so the DataFrame stays usable after DROP TABLE, which deletes no files.
    with overriding(spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}):
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")
