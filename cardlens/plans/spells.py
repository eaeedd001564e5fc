"""Sessionize card transactions into activity periods and find concurrent use of two cards by one owner."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lag, least, lit, pmod, when

from cardlens.functions.dates import (
    epoch_micros,
    from_epoch_micros,
    timedelta_to_micros,
)
from cardlens.operators.intervals import overlapping_pairs
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import discard, materialize, materialize_with_metrics


def card_activity_periods(
    transactions: DataFrame, cards: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Return the activity periods of each card with an owner: `client_id`, `card_id`, `start` and `end`.

    Times are in epoch microseconds. A period continues while consecutive transactions are at most `max_gap` apart.
    Its `end` is null if its last transaction is within `max_gap` of the latest transaction in the input.
    Duplicate rows do not affect the result.
    """
    if max_gap <= timedelta(0):
        raise ValueError("The pause must be positive.")
    ts_micros = epoch_micros("ts")
    gap_micros = timedelta_to_micros(max_gap)
    time_buckets = transactions.dropna(subset="ts").groupBy(
        "card_id", (ts_micros - pmod(ts_micros, lit(gap_micros))).alias("slot")
    )
    intervals, metrics = materialize_with_metrics(
        time_buckets.agg(
            F.min(ts_micros).alias("start"), F.max(ts_micros).alias("end")
        ).drop("slot"),
        latest=F.max("end"),
    )
    # Gaps within a time bucket cannot exceed `max_gap`, so a card needs only one row per bucket. The size of
    # each window partition is therefore bounded by the date range, not by the number of transactions.
    card_window = Window.partitionBy("card_id").orderBy("start")
    is_continuation = col("start") <= lag("end").over(card_window) + gap_micros
    periods = materialize(
        intervals.join(cards.select("card_id", "client_id").dropna(), "card_id")
        .withColumn("opened", when(is_continuation, None).otherwise(col("start")))
        .withColumn("opened", F.max("opened").over(card_window))
        .groupBy("client_id", "card_id", col("opened").alias("start"))
        .agg(
            when(
                F.max("end") + gap_micros < lit(metrics["latest"]), F.max("end")
            ).alias("end")
        )
    )
    discard(intervals)
    return periods


def find_concurrent_use(periods: DataFrame) -> DataFrame:
    """Return the pairwise overlaps of each owner's activity periods; `overlap_end` is null if both are open-ended."""
    card_columns = ("earlier.card_id", "later.card_id")
    return overlapping_pairs(periods, ["client_id"], "card_id").select(
        "client_id",
        least(*card_columns).alias("card_a"),
        greatest(*card_columns).alias("card_b"),
        from_epoch_micros("later.start").alias("overlap_start"),
        from_epoch_micros(least("earlier.end", "later.end")).alias("overlap_end"),
    )


def run_concurrent_card_use(
    spark: SparkSession, data: str, *, pause_days: int = 30
) -> DataFrame:
    """Find the periods in which two cards of the same owner were both in active use."""
    datasets = Datasets(spark, data)
    transactions = datasets.raw("transactions_data")
    cards = datasets.cards("client_id")
    return find_concurrent_use(
        card_activity_periods(transactions, cards, timedelta(days=pause_days))
    )
