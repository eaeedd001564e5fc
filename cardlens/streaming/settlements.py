"""Compute final, immutable daily settlements per merchant.

Each day stays open for a grace period to include transactions posted later. When stream time reaches the cutoff,
the day's totals are appended to `settlements` and evicted from state, so the stream can run indefinitely. Transactions
excluded from settlement are appended to `unsettled` with a `reason`: `late`, `no_merchant` or `no_time`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from cardlens.functions.activity import volume
from cardlens.functions.dates import to_day
from cardlens.functions.money import total
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import discard, materialize
from cardlens.storage.store import Commit, Store
from cardlens.streaming.clock import (
    EVENT_TIME,
    deadline_event_time,
    with_event_time_watermark,
)
from cardlens.streaming.feeds import ReplaySource, run_replay_stream, pin_stream_setting

SETTLEMENTS = "settlements"
UNSETTLED = "unsettled"
DAY_KEY = ["merchant_id", "day"]
SOURCE_COLUMNS = ["transaction_id", "merchant_id", "ts", "amount"]


def compute_settlements(transactions: DataFrame, open_duration: timedelta) -> DataFrame:
    """Emit each day's totals when it closes, and each unsettled transaction, from a stream ordered by `posted_at`.

    Aggregate rows have a null `reason`. A day closes `open_duration` after it starts; anything posted from then on is
    late. Duplicates share their `posted_at`, so an id stays in deduplication state only until the watermark passes it.
    """
    cutoff = to_day("ts").cast("timestamp_ntz") + (
        open_duration - timedelta(microseconds=1)
    )
    reason = (
        when(col("merchant_id").isNull(), "no_merchant")
        .when(col("ts").isNull(), "no_time")
        .when(col("posted_at") > cutoff, "late")
    )
    watermarked = with_event_time_watermark(transactions, "posted_at")

    def filter_and_deduplicate(condition: Column) -> DataFrame:
        rows = watermarked.filter(col("transaction_id").isNotNull() & condition)
        return rows.dropDuplicatesWithinWatermark(["transaction_id"])

    daily_totals = (
        filter_and_deduplicate(reason.isNull())
        .select(
            "merchant_id",
            to_day("ts").alias("day"),
            "amount",
            deadline_event_time(watermarked, cutoff),
        )
        .groupBy(*DAY_KEY, EVENT_TIME)
        .agg(*volume())
        .drop(EVENT_TIME)
    )
    unsettled = filter_and_deduplicate(reason.isNotNull()).select(
        *SOURCE_COLUMNS, "posted_at", reason.alias("reason")
    )
    return daily_totals.unionByName(unsettled, allowMissingColumns=True)


def build_settlement_report(store: Store) -> DataFrame:
    """Return settled totals and late transaction totals for each merchant and closed day."""
    late_transactions = (
        store.read(UNSETTLED)
        .filter(col("reason") == "late")
        .withColumn("day", to_day("ts"))
    )
    return (
        store.read(SETTLEMENTS)
        .unionByName(late_transactions, allowMissingColumns=True)
        .groupBy(*DAY_KEY)
        .agg(
            coalesce(F.sum("n_tx"), lit(0)).alias("n_tx"),
            total("net_amount").alias("net_amount"),
            count("transaction_id").alias("n_late"),
            total("amount").alias("late_amount"),
        )
    )


def run_stream_merchant_settlements(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    batches: int = 3,
    open_hours: int = 72
) -> DataFrame:
    """Finalize daily merchant settlements as transactions arrive, and report those posted after the cutoff."""
    store = Store(spark, output)
    pin_stream_setting(store, "open_hours", open_hours)
    source = ReplaySource(
        store, Datasets(spark, data), "transactions_data", SOURCE_COLUMNS, "posted_at"
    )

    def append_batch(batch: DataFrame, commit: Commit) -> None:
        rows = materialize(batch, spark)
        is_settled = col("reason").isNull()
        commit.append(
            SETTLEMENTS, rows.filter(is_settled).select(*DAY_KEY, "n_tx", "net_amount")
        )
        commit.append(
            UNSETTLED,
            rows.filter(~is_settled).select(*SOURCE_COLUMNS, "posted_at", "reason"),
        )
        discard(rows)

    run_replay_stream(
        [source],
        compute_settlements(source.stream(), timedelta(hours=open_hours)),
        store,
        SETTLEMENTS,
        append_batch,
        batches,
    )
    return build_settlement_report(store)
