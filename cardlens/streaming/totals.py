"""Incrementally maintain daily and per-edge aggregates as transactions arrive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, unix_date

from cardlens.functions.activity import activity_aggs, volume
from cardlens.functions.dates import to_day, trunc_to_month
from cardlens.graph.model import EDGE_KEY, build_spending_edges
from cardlens.plans.enrichment import with_category
from cardlens.sources.datasets import Datasets
from cardlens.storage.layout import (
    HashPartitioner,
    estimate_partition_count,
    collect_partition_ids,
)
from cardlens.storage.scratch import discard, materialize
from cardlens.storage.store import Commit, Store
from cardlens.streaming.sinks import merge_batches


def daily_category_spend(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate spending by day and MCC. `n_late` counts the transactions posted more than 24 hours after `ts`."""
    is_late = col("posted_at") > col("ts") + expr("INTERVAL 24 HOURS")
    totals = (
        transactions.filter(col("ts").isNotNull())
        .groupBy(to_day("ts").alias("day"), "mcc")
        .agg(*volume(), count_if(is_late).alias("n_late"))
    )
    return with_category(totals, categories).select(
        "day", "mcc", "description", "n_tx", "net_amount", "n_late"
    )


def run_stream_daily_category_spend(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None
) -> DataFrame:
    """Incrementally update daily spending per category, handling late and duplicate transactions."""
    datasets = Datasets(spark, data, files_per_batch)
    totals = daily_category_spend(
        datasets.arriving("ts", "amount", "mcc", "posted_at"), datasets.categories()
    )

    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        _upsert_changed_rows(
            spark,
            commit,
            "daily_category_spend",
            batch,
            ["day", "mcc"],
            unix_date(trunc_to_month("day")),
        )

    return merge_batches(
        totals, Store(spark, output), "daily_category_spend", merge_batch
    )


def aggregate_category_edges(
    transactions: DataFrame, cards: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build card-to-category edges with their transaction count, amount, and first and last timestamps."""
    totals = transactions.groupBy("card_id", "mcc").agg(*activity_aggs())
    return build_spending_edges(
        totals.withColumnsRenamed({"n_tx": "n", "net_amount": "amount"}),
        cards,
        categories,
    )


def run_stream_graph_edges(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None
) -> DataFrame:
    """Incrementally update the graph's card-to-category edges as transactions arrive."""
    datasets = Datasets(spark, data, files_per_batch)
    transactions = datasets.arriving("card_id", "ts", "amount", "mcc")
    edges = aggregate_category_edges(
        transactions, datasets.card_ids(), datasets.categories()
    )
    buckets = estimate_partition_count(datasets.raw("transactions_data"))

    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        partition_expr = HashPartitioner(
            "src", commit.progress.setdefault("edges.buckets", buckets)
        ).part()
        _upsert_changed_rows(spark, commit, "edges", batch, EDGE_KEY, partition_expr)

    return merge_batches(edges, Store(spark, output), "edges", merge_batch)


def _upsert_changed_rows(
    spark: SparkSession,
    commit: Commit,
    table: str,
    batch: DataFrame,
    key_cols: Sequence[str],
    partition_expr: Column,
) -> None:
    changes = materialize(batch, spark)
    commit.merge(
        table,
        changes,
        key_cols,
        partition_expr,
        (
            collect_partition_ids(changes, partition_expr)
            if table in commit.tables
            else []
        ),
    )
    discard(changes)
