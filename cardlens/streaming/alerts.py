"""Events emitted once per transaction: card alerts and matches with fraud reviews."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from cardlens.functions.columns import matching_labels
from cardlens.functions.dates import to_day, timedelta_to_micros, micros_between
from cardlens.operators.skew import look_up
from cardlens.sources.datasets import Datasets, deduplicate_records, cast_money_columns
from cardlens.storage.store import Commit, Store
from cardlens.streaming.sinks import insert_if_absent, merge_batches


def card_alerts(transactions_df: DataFrame, cards_df: DataFrame) -> DataFrame:
    """Return one row per transaction and `alert`: `unknown_card`, `wrong_owner` or `expired_card`."""
    lookup_df = cards_df.select(
        "card_id",
        col("client_id").alias("owner"),
        "expires_on",
        lit(True).alias("known"),
    )
    alerts = matching_labels(
        unknown_card=col("known").isNull(),
        wrong_owner=col("owner") != col("client_id"),
        expired_card=to_day("ts") > col("expires_on"),
    )
    enriched_df = look_up(transactions_df, lookup_df, ["card_id"], ["transaction_id"])
    return enriched_df.select(
        "transaction_id", explode(alerts).alias("alert"), "client_id", "card_id"
    )


def run_stream_card_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None
) -> DataFrame:
    """Check incoming transactions against the card table and alert on unknown cards, wrong owners and expired cards."""
    datasets = Datasets(spark, data_dir, files_per_batch)
    store = Store(spark, output)
    cards_df = datasets.cards("client_id", "expires_on")

    # Join per micro-batch, because a streaming join cannot spread a hot card key across tasks. Deduplicating
    # against the small alerts table avoids keeping streaming state for the many transactions without alerts.
    def write_alerts(batch_df: DataFrame, commit: Commit) -> None:
        alerts_df = card_alerts(
            deduplicate_records(
                batch_df, "transaction_id", "client_id", "card_id", "ts"
            ),
            cards_df,
        )
        insert_if_absent(commit, "card_alerts", alerts_df, ["transaction_id", "alert"])

    return merge_batches(
        datasets.stream("transactions_data"), store, "card_alerts", write_alerts
    )


def review_matches(
    transactions_df: DataFrame, reviews_df: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Return the transactions reviewed within `max_delay` after posting, with the fraud verdict and review delay.

    The two streams are unioned and aggregated by transaction. Unlike a stream-stream join, this combines duplicates
    before the shuffle and keeps a single state row per transaction.
    """
    payments_df = transactions_df.select(
        "transaction_id", "client_id", "amount", "posted_at"
    )
    events_df = payments_df.unionByName(reviews_df, allowMissingColumns=True)
    delay = micros_between("posted_at", "reviewed_at")
    return (
        events_df.groupBy("transaction_id")
        .agg(*[F.max(name).alias(name) for name in events_df.columns[1:]])
        .filter(delay.between(0, timedelta_to_micros(max_delay)))
        .select(
            "transaction_id", "client_id", "amount", "is_fraud", delay.alias("delay_us")
        )
    )


def run_stream_review_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    days: int = 30
) -> DataFrame:
    """Match incoming fraud reviews with incoming transactions, regardless of arrival order."""
    datasets = Datasets(spark, data_dir, files_per_batch)
    transactions_df = cast_money_columns(datasets.stream("transactions_data"))
    matches_df = review_matches(
        transactions_df, datasets.stream("fraud_reviews"), timedelta(days=days)
    )

    def write_matches(batch_df: DataFrame, commit: Commit) -> None:
        insert_if_absent(commit, "review_matches", batch_df, ["transaction_id"])

    return merge_batches(
        matches_df, Store(spark, output), "review_matches", write_matches
    )
