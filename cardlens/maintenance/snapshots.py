"""Diff two stored snapshots of a table when no change log is available."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators.differences import diff_rows
from cardlens.storage.store import BATCH, PART


def compare_snapshots(
    spark: SparkSession,
    old: str,
    *,
    new: str,
    key: str | None = None,
    by_digests: bool = True
) -> DataFrame:
    """Return the rows that occur more often in one of two Parquet snapshots than in the other.

    The snapshots may have any columns, as long as they match. Ordering, file layout and the partition columns added
    by a store are ignored. Each differing row appears once, with the `side` that has more copies (`old` or `new`) and
    the number of extra copies as `surplus`. An updated row therefore appears on both sides. Set `key` to an id column
    by which the files are roughly sorted, if there is one.
    """
    old_df, new_df = (spark.read.parquet(path).drop(PART, BATCH) for path in (old, new))
    return diff_rows(old_df, new_df, key, by_digests)
