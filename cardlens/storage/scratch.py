"""Materialize intermediate tables in the cluster's shared scratch directory, so that they survive executor loss."""

import atexit
import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from cardlens.session import is_local
from cardlens.storage.files import Location

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_run_scratch_dirs: list[str] = []
_step_scratch_dirs: ContextVar[list[str]] = ContextVar("made_in_this_step")
_scratch_dir_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one if it is unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="cardlens-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path under the scratch root and register it for cleanup."""
    path = f"{get_scratch_root(spark).rstrip('/')}/cardlens/{prefix}-{uuid4().hex}"
    _run_scratch_dirs.append(path)
    _step_scratch_dirs.get([]).append(path)
    return path


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, which truncates lineage and gives Spark accurate size statistics."""
    spark = read_session or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _scratch_dir_by_df[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and return the result with a dict of aggregate `metrics` computed over all rows."""
    df = materialize(rows)
    return (
        df,
        df.agg(*[expr.alias(name) for name, expr in metrics.items()])
        .collect()[0]
        .asDict(),
    )


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step` and delete the scratch directories it created, even if it fails.

    A pipeline thus keeps only one step's intermediate tables at a time. Other threads' directories are unaffected.
    """
    scratch_dirs: list[str] = []
    token = _step_scratch_dirs.set(scratch_dirs)
    try:
        try:
            result_df = step()
        finally:
            _step_scratch_dirs.reset(token)
        return materialize(result_df)
    finally:
        for path in scratch_dirs:
            _delete_scratch_dir(spark, path)


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        _delete_scratch_dir(df.sparkSession, _scratch_dir_by_df.pop(df, None))


def clear_scratch(spark: SparkSession) -> None:
    """Delete all paths allocated by `new_scratch_path` in this process. DataFrames backed by them become unusable."""
    while _run_scratch_dirs:
        Location(spark, _run_scratch_dirs.pop()).delete()


def _delete_scratch_dir(spark: SparkSession, path: str | None) -> None:
    if path in _run_scratch_dirs:
        _run_scratch_dirs.remove(path)
        Location(spark, path).delete()
