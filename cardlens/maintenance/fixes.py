"""Apply corrections to the stored transactions and to the graph edges derived from them.

Alongside `transactions`, the store keeps a `fixes` table with the latest applied fix for each corrected transaction.
This prevents a late or duplicate fix from overwriting a newer one, even after the transaction has been voided.
Both tables are range-partitioned by transaction id. A merge rewrites the affected partitions, so reads are plain scans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cardlens.functions.money import cast_to_total, total
from cardlens.graph.model import EDGE_KEY, build_spending_edges, aggregate_spending
from cardlens.operators.ranks import last_per_key
from cardlens.sources.datasets import Datasets
from cardlens.sources.schemas import PAYMENT_COLUMNS
from cardlens.storage.layout import (
    HashPartitioner,
    estimate_partition_count,
    collect_partition_ids,
    compute_range_bounds,
    range_partition_id,
)
from cardlens.storage.scratch import materialize
from cardlens.storage.store import TOMBSTONE_COLUMN, Commit, Store

TRANSACTION_KEY = ["transaction_id"]
FIX_ORDER = ["fixed_at", "fix_id"]
PARTITION_BOUNDS_KEY = "transactions.bounds"


def init_transactions(
    store: Store, datasets: Datasets, parts: int | None = None
) -> None:
    """Create `transactions` if it does not exist, with `parts` partitions (estimated from its size by default)."""
    if "transactions" in store:
        return
    raw = datasets.raw("transactions_data")
    bounds = compute_range_bounds(
        raw, "transaction_id", parts or estimate_partition_count(raw)
    )
    transactions = datasets.transactions(*PAYMENT_COLUMNS).withColumn(
        "origin", lit("kept")
    )
    with store.commit(progress={PARTITION_BOUNDS_KEY: bounds}) as commit:
        commit.merge(
            "transactions",
            transactions,
            TRANSACTION_KEY,
            range_partition_id("transaction_id", bounds),
            [],
        )


def apply_fixes(store: Store, fixes: DataFrame) -> None:
    """Upsert and delete stored transactions. The result does not depend on how fixes are ordered or batched."""
    with store.commit() as commit:
        _record_applied_fixes(commit, *_effective_fixes(store, fixes))


def run_merge_transaction_fixes(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    parts: int | None = None
) -> DataFrame:
    """Merge corrections, cancellations and missed transactions into the stored transaction table."""
    datasets = Datasets(spark, data)
    store = Store(spark, output)
    init_transactions(store, datasets, parts)
    apply_fixes(store, datasets.typed("transaction_fixes"))
    return store.read("transactions")


def refresh_edges(
    store: Store, fixes: DataFrame, cards: DataFrame, categories: DataFrame
) -> DataFrame:
    """Apply fixes to `transactions` and `edges` atomically, and return the edges that changed.

    Edges are updated incrementally: each fix retracts its old values from one edge and adds its new values to another.
    """
    effective_fixes, partition_ids = _effective_fixes(store, fixes)
    retractions = effective_fixes.filter(col("before").isNotNull()).select(
        "before.card_id",
        "before.mcc",
        lit(-1).alias("n"),
        (-col("before.amount")).alias("amount"),
    )
    additions = effective_fixes.filter(~col("voided")).select(
        "card_id", "mcc", lit(1), "amount"
    )
    deltas = (
        retractions.union(additions)
        .groupBy("card_id", "mcc")
        .agg(F.sum("n").alias("more_n"), total("amount").alias("more_amount"))
        .filter((col("more_n") != 0) | (col("more_amount") != 0))
    )
    deltas = materialize(build_spending_edges(deltas, cards, categories))
    edge_partition_ids = collect_partition_ids(deltas, _edge_partition(store))
    old_n = coalesce("n", lit(0))
    old_amount = cast_to_total("amount")
    changes = materialize(
        deltas.join(
            store.read("edges", edge_partition_ids).join(deltas, EDGE_KEY, "left_semi"),
            EDGE_KEY,
            "left",
        ).select(
            *EDGE_KEY,
            old_n.alias("old_n"),
            old_amount.alias("old_amount"),
            (old_n + col("more_n")).alias("new_n"),
            cast_to_total(old_amount + col("more_amount")).alias("new_amount"),
        )
    )
    edges = changes.select(
        *EDGE_KEY, col("new_n").alias("n"), col("new_amount").alias("amount")
    )
    with store.commit() as commit:
        _record_applied_fixes(commit, effective_fixes, partition_ids)
        commit.merge(
            "edges",
            edges.withColumn(TOMBSTONE_COLUMN, col("n") == 0),
            EDGE_KEY,
            _edge_partition(store),
            edge_partition_ids,
        )
    return changes


def run_refresh_graph_edges(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    parts: int | None = None
) -> DataFrame:
    """Refresh the stored card-to-category edges after corrections, and return the edges that changed."""
    datasets = Datasets(spark, data)
    store = Store(spark, output)
    cards = datasets.card_ids()
    categories = datasets.categories()
    init_transactions(store, datasets, parts)
    if "edges" not in store:
        edges = build_spending_edges(
            aggregate_spending(store.read("transactions")), cards, categories
        )
        with store.commit() as commit:
            commit.merge("edges", edges, EDGE_KEY, _edge_partition(store), [])
    return refresh_edges(store, datasets.typed("transaction_fixes"), cards, categories)


def _edge_partition(store: Store) -> Column:
    return HashPartitioner("src", len(store.progress[PARTITION_BOUNDS_KEY]) + 1).part()


def _effective_fixes(store: Store, fixes: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return each transaction's latest fix, if newer than the one already applied, and the affected partition ids.

    The `before` column holds the currently stored row, or null if there is none.
    """
    partition_expr = range_partition_id(
        "transaction_id", store.progress[PARTITION_BOUNDS_KEY]
    )
    partition_ids = collect_partition_ids(fixes, partition_expr)
    latest_fixes = last_per_key(fixes, TRANSACTION_KEY, FIX_ORDER)
    if "fixes" in store:
        applied = store.read("fixes", partition_ids).select(
            *TRANSACTION_KEY, struct(*FIX_ORDER).alias("applied"), "origin"
        )
        is_newer = col("applied").isNull() | (struct(*FIX_ORDER) > col("applied"))
        latest_fixes = (
            latest_fixes.join(applied, TRANSACTION_KEY, "left")
            .filter(is_newer)
            .drop("applied")
        )
    else:
        latest_fixes = latest_fixes.withColumn("origin", lit(None).cast("string"))
    # The semi join lets Spark filter the stored rows by the small set of fixes instead of shuffling them.
    matched_df = store.read("transactions", partition_ids).join(
        latest_fixes, TRANSACTION_KEY, "left_semi"
    )
    default_origin = when(col("before").isNull(), "inserted").otherwise("updated")
    effective_fixes = latest_fixes.join(
        matched_df.select(*TRANSACTION_KEY, struct(*PAYMENT_COLUMNS).alias("before")),
        TRANSACTION_KEY,
        "left",
    )
    effective_fixes = materialize(
        effective_fixes.withColumn("origin", coalesce("origin", default_origin))
    )
    return effective_fixes, (
        collect_partition_ids(effective_fixes, partition_expr)
        if "fixes" in store
        else partition_ids
    )


def _record_applied_fixes(
    commit: Commit, effective_fixes: DataFrame, parts: list[int]
) -> None:
    partition_expr = range_partition_id(
        "transaction_id", commit.progress[PARTITION_BOUNDS_KEY]
    )
    corrected = effective_fixes.select(
        *TRANSACTION_KEY,
        *PAYMENT_COLUMNS,
        "origin",
        col("voided").alias(TOMBSTONE_COLUMN),
    )
    commit.merge("transactions", corrected, TRANSACTION_KEY, partition_expr, parts)
    commit.merge(
        "fixes",
        effective_fixes.select(*TRANSACTION_KEY, *FIX_ORDER, "origin"),
        TRANSACTION_KEY,
        partition_expr,
        parts,
    )
