"""Find the first transaction that takes a card over its credit limit in each posting month.

A late row changes every subsequent running total, so one total per card is not enough state. Each batch writes its
amounts to an append-only `ledger`, partitioned by month and card bucket. It then reads the affected partitions and
recomputes only the batch's card-months that could exceed the limit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, unix_date, when

from cardlens.functions.dates import trunc_to_month
from cardlens.functions.money import cast_to_total
from cardlens.operators.sequences import with_window_measures, running_sum
from cardlens.operators.skew import look_up
from cardlens.sources.datasets import Datasets
from cardlens.storage.layout import (
    HashPartitioner,
    estimate_partition_count,
    collect_partition_ids,
)
from cardlens.storage.scratch import discard, materialize
from cardlens.storage.store import TOMBSTONE_COLUMN, Commit, Store
from cardlens.streaming.sinks import merge_batches

TABLE = "limit_crossings"
KEY = ["card_id", "month"]


def compute_crossing_changes(
    affected_keys: DataFrame, entries: DataFrame, cards: DataFrame
) -> DataFrame:
    """Compute limit crossings for the affected card-months, with tombstones where a late refund now prevents one."""
    limit = col("credit_limit")
    candidate_keys = materialize(
        look_up(entries, affected_keys, KEY, ["transaction_id"], "left_semi")
        .groupBy(*KEY)
        .agg(F.sum(greatest("amount", lit(0))).alias("purchases"))
        .join(cards, "card_id")
        .filter((limit > 0) & (col("purchases") > limit))
        .select(*KEY, limit)
    )
    candidate_entries = look_up(
        entries, candidate_keys, KEY, ["transaction_id"], "inner"
    )
    running_totals = with_window_measures(
        candidate_entries,
        KEY,
        ["posted_at", "transaction_id"],
        running=running_sum("amount"),
    )
    crossing = struct(
        "posted_at", "transaction_id", cast_to_total("running").alias("running_amount")
    )
    return (
        running_totals.groupBy(*KEY, limit)
        .agg(F.min(when(col("running") > limit, crossing)).alias("first"))
        .select(
            *KEY,
            "first.transaction_id",
            "first.posted_at",
            "first.running_amount",
            limit,
        )
        .withColumn(TOMBSTONE_COLUMN, col("transaction_id").isNull())
    )


def run_stream_limit_crossings(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Track each card's running total per posting month and report the transaction that first exceeds its limit.

    The number of card `buckets` is fixed on the first run. The default is estimated from a year of similar input.
    """
    datasets = Datasets(spark, data, files_per_batch)
    store = Store(spark, output)
    cards, buckets = datasets.cards(
        "credit_limit"
    ), buckets or estimate_partition_count(datasets.raw("transactions_data"), 12)

    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        partition_expr = HashPartitioner(
            "card_id", commit.progress.setdefault("ledger.buckets", buckets)
        ).part(unix_date("month"))
        new_entries = materialize(batch, spark)
        partition_ids = collect_partition_ids(new_entries, partition_expr)
        commit.append("ledger", new_entries, partition_expr)
        affected_keys = new_entries.select(*KEY).distinct()
        changes = materialize(
            compute_crossing_changes(
                affected_keys, commit.read("ledger", partition_ids), cards
            )
        )
        commit.merge(
            TABLE,
            changes,
            KEY,
            partition_expr,
            collect_partition_ids(changes, partition_expr),
        )
        discard(new_entries, changes)

    entries = (
        datasets.arriving("card_id", "amount", "posted_at")
        .dropna()
        .withColumn("month", trunc_to_month("posted_at"))
    )
    return merge_batches(entries, store, TABLE, merge_batch)
