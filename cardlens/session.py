"""Build a Spark session and temporarily adjust its configuration."""

import pickle
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import Broadcast, SparkConf, cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Settings that must be configured before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that apply unless the cluster or the caller sets a value. They do not affect results.
PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

MIN_PARTITION_BYTES = 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    conf = (
        SparkConf()
        .setAppName("cardlens")
        .setAll(list({**STARTUP_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    defaults = dict(PREFERRED_SETTINGS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    _apply_default_settings(spark, defaults)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size from plan statistics, without a scan. An unknown size counts as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def choose_num_partitions(df: DataFrame) -> int:
    """Choose a fixed partition count that keeps all cores busy, for shuffles that AQE should not coalesce."""
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(df) // MIN_PARTITION_BYTES,
    )
    return min(shuffle_partitions(spark), target_partitions)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size with its class definition, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_WithCode(value))


class _WithCode:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set, and unset them on exit."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override settings that a step requires, and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key in settings:
        spark.conf.unset(key)
    try:
        with preferring(spark, settings):
            yield
    finally:
        _apply_default_settings(
            spark,
            {
                key: value
                for key, value in original_settings.items()
                if value is not None
            },
        )


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
