"""Detect transactions that have no fraud verdict by their review deadline.

This is a stream-stream left outer join on a time interval. A transaction stays in the join state until both
watermarks pass its deadline. It is then evicted, and emitted if no review matched it. Reviews are evicted too, so
the state holds about one review period of rows however long the stream runs.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from cardlens.sources.datasets import Datasets
from cardlens.storage.store import Commit, Store
from cardlens.streaming.clock import (
    EVENT_TIME,
    TIME_SCALE_FACTOR,
    deadline_event_time,
    with_event_time_watermark,
)
from cardlens.streaming.feeds import ReplaySource, run_replay_stream, pin_stream_setting

TABLE = "overdue_reviews"
SOURCE_COLUMNS = ["transaction_id", "client_id", "amount"]
WATERMARK_POLICY = "spark.sql.streaming.multipleWatermarkPolicy"


def overdue_reviews(
    transactions: DataFrame, reviews: DataFrame, review_period: timedelta
) -> DataFrame:
    """Return the transactions with no review between `posted_at` and `deadline`, inclusive.

    The streams must be ordered by `posted_at` and `reviewed_at`, and either may be ahead. A transaction is emitted
    once the slower stream is strictly past its deadline. Its duplicates are all emitted in the same batch.
    """
    if transactions.sparkSession.conf.get(WATERMARK_POLICY).lower() != "min":
        raise ValueError(
            f"{WATERMARK_POLICY} must be min, or the faster stream would declare reviews overdue."
        )
    watermarked = with_event_time_watermark(transactions, "posted_at")
    deadline = col("posted_at") + review_period
    pending = watermarked.dropna(subset="transaction_id").select(
        *SOURCE_COLUMNS,
        "posted_at",
        deadline.alias("deadline"),
        deadline_event_time(watermarked, deadline),
    )
    verdicts = with_event_time_watermark(reviews, "reviewed_at").withColumnsRenamed(
        {"transaction_id": "reviewed_id", EVENT_TIME: "review_time"}
    )
    # Spark uses these two bounds to determine when a row on either side can no longer match and can be evicted.
    max_delay = lit(review_period * TIME_SCALE_FACTOR + timedelta(days=1))
    in_time_range = col(EVENT_TIME).between(
        col("review_time"), col("review_time") + max_delay
    )
    is_on_time = in_time_range & (least("posted_at", "reviewed_at") == col("posted_at"))
    return (
        pending.join(
            verdicts, (col("transaction_id") == col("reviewed_id")) & is_on_time, "left"
        )
        .filter(col("reviewed_id").isNull())
        .select(*SOURCE_COLUMNS, "deadline")
    )


def run_stream_overdue_reviews(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    batches: int = 3,
    review_days: int = 30,
) -> DataFrame:
    """Report each transaction that has no fraud verdict by its review deadline."""
    datasets = Datasets(spark, data)
    store = Store(spark, output)
    pin_stream_setting(store, "review_days", review_days)
    transactions = ReplaySource(
        store, datasets, "transactions_data", SOURCE_COLUMNS, "posted_at"
    )
    reviews = ReplaySource(
        store, datasets, "fraud_reviews", ["transaction_id"], "reviewed_at"
    )
    overdue = overdue_reviews(
        transactions.stream(), reviews.stream(), timedelta(days=review_days)
    )

    def append_batch(batch: DataFrame, commit: Commit) -> None:
        commit.append(TABLE, batch.distinct())

    run_replay_stream(
        [transactions, reviews], overdue, store, TABLE, append_batch, batches
    )
    return store.read(TABLE)
