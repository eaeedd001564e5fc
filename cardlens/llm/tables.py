"""Helpers for reading, sampling and repartitioning text corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from cardlens.session import estimate_input_bytes

# Inputs in this size range benefit from multiple tasks, but may have too few row groups to be split into them.
FEW_ROW_GROUPS_BYTES = range(2**22, 2**28)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(name: str = "text") -> Column:
    """Sanitize a text column for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_by_doc_id(df: DataFrame, sample_size: int, total_rows: int) -> DataFrame:
    """Deterministically sample up to `sample_size` rows by `doc_id` hash. `total_rows` is an upper bound on input rows.

    Rows are pre-filtered because a limit alone would send `sample_size` rows from every partition to a single task.
    """
    candidates = df.filter(
        pmod(xxhash64("doc_id"), lit(max(1, total_rows))) < 4 * sample_size
    )
    return candidates.orderBy(F.hash("doc_id"), *df.columns).limit(sample_size)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input with few files so that expensive work runs in parallel. Otherwise return it as is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = (
        estimate_input_bytes(df) in FEW_ROW_GROUPS_BYTES
        and len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if is_underpartitioned else df
