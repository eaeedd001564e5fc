"""Sessionize each client's transactions by inactivity gap.

Spark's session windows either drop late rows or emit every session in every batch. Here each batch is merged
with only the stored sessions it can affect, so a late row can extend or merge sessions of any age.
The table is partitioned by day and client bucket, and a batch reads only the partitions near its rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from cardlens.functions.activity import merge_volume_aggs, volume
from cardlens.functions.dates import epoch_days, epoch_micros, timedelta_to_micros
from cardlens.sources.datasets import Datasets
from cardlens.storage.layout import (
    HashPartitioner,
    estimate_partition_count,
    collect_partition_ids,
)
from cardlens.storage.scratch import discard, materialize
from cardlens.storage.store import TOMBSTONE_COLUMN, Commit, Store
from cardlens.streaming.sinks import merge_batches

TABLE = "client_sessions"

# Longer sessions are stored in a dedicated partition, which is read by every batch that includes their clients.
MAX_DATED_SESSION_DURATION = timedelta(days=1)
UNDATED_PARTITION = -(2**30)


def build_partial_sessions(transactions: DataFrame, gap: timedelta) -> DataFrame:
    """Build one partial session per client and time bucket of length `gap`, which cannot contain a session break."""
    time_bucket = floor(epoch_micros("ts") / timedelta_to_micros(gap))
    return (
        transactions.filter(col("ts").isNotNull())
        .groupBy("client_id", time_bucket.alias("slot"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            *volume(),
        )
        .drop("slot")
    )


def compute_session_changes(
    partial_sessions: DataFrame, stored: DataFrame | None, gap: timedelta
) -> DataFrame:
    """Merge partial and stored sessions, returning upserts plus tombstones for the stored sessions they supersede."""
    sessions = partial_sessions.withColumn(
        "stored_start", lit(None).cast("timestamp_ntz")
    )
    if stored is not None:
        bounds = partial_sessions.groupBy("client_id").agg(
            (F.min("session_start") - gap).alias("earliest"),
            (F.max("session_end") + gap).alias("latest"),
        )
        overlaps_bounds = (col("session_end") >= col("earliest")) & (
            col("session_start") <= col("latest")
        )
        sessions = sessions.union(
            stored.join(bounds, "client_id")
            .filter(overlaps_bounds)
            .select(*partial_sessions.columns, "session_start")
        )

    # A client has at most one partial and one stored session per time bucket, so the time range bounds the window size.
    client_window = Window.partitionBy("client_id").orderBy(
        "session_start", "stored_start"
    )
    previous_end = F.max("session_end").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(col("session_start") > previous_end + gap, lit(True))
    return (
        sessions.withColumn("opened", when(is_new_session, col("session_start")))
        .withColumn("opened", F.max("opened").over(client_window))
        .groupBy("client_id", "opened")
        .agg(
            F.max("session_end").alias("session_end"),
            *merge_volume_aggs(),
            collect_list("stored_start").alias("old"),
        )
        .withColumn("session_start", explode(array_union(array("opened"), "old")))
        .select(
            *partial_sessions.columns,
            (col("session_start") != col("opened")).alias(TOMBSTONE_COLUMN),
        )
    )


def run_stream_client_sessions(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    pause_minutes: int = 30,
    buckets: int | None = None,
) -> DataFrame:
    """Group each client's incoming transactions into sessions separated by inactivity gaps.

    The number of client `buckets` is fixed on the first run. The default is estimated from a year of similar input.
    """
    datasets = Datasets(spark, data, files_per_batch)
    store = Store(spark, output)
    gap, buckets = timedelta(
        minutes=pause_minutes
    ), buckets or estimate_partition_count(datasets.raw("transactions_data"), 365)
    start = col("session_start")
    end = col("session_end")
    session_period = when(
        end > start + MAX_DATED_SESSION_DURATION, UNDATED_PARTITION
    ).otherwise(epoch_days(start))
    affected_periods = array_append(
        sequence(
            epoch_days(start - gap - MAX_DATED_SESSION_DURATION), epoch_days(end + gap)
        ),
        UNDATED_PARTITION,
    )

    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        partitioner = HashPartitioner(
            "client_id", commit.progress.setdefault(f"{TABLE}.buckets", buckets)
        )
        partial_sessions = materialize(build_partial_sessions(batch, gap), spark)
        partition_ids = collect_partition_ids(
            partial_sessions.withColumn("period", explode(affected_periods)),
            partitioner.part(col("period")),
        )
        changes = materialize(
            compute_session_changes(
                partial_sessions,
                store.read(TABLE, partition_ids) if TABLE in store else None,
                gap,
            )
        )
        commit.merge(
            TABLE,
            changes,
            ["client_id", "session_start"],
            partitioner.part(session_period),
            partition_ids,
        )
        discard(partial_sessions, changes)

    return merge_batches(
        datasets.arriving("client_id", "ts", "amount"), store, TABLE, merge_batch
    )
