"""Publish point-in-time releases of the tables and the graph for downstream consumers.

    <output>/<release>/users, cards, transactions, vertices, edges

A release is written to a staging directory and then renamed into place, so publishing is atomic. Dated releases are
immutable once published. The `current` release is replaced on every run, and its previous version is moved to
`<output>/_replaced`. Each release is also a store, so other jobs can use it as a source.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    lit,
    posexplode_outer,
    size,
)

from cardlens.functions.activity import volume
from cardlens.functions.dates import start_of_day
from cardlens.graph.model import PaymentGraph, vertex_id
from cardlens.maintenance.fixes import FIX_ORDER
from cardlens.maintenance.users import UPDATE_ORDER
from cardlens.operators.ranks import last_per_key
from cardlens.sources.datasets import Datasets
from cardlens.sources.schemas import PAYMENT_COLUMNS
from cardlens.storage.files import Location
from cardlens.storage.scratch import discard, materialize, new_scratch_path
from cardlens.storage.store import Store

CURRENT_RELEASE = "current"
RELEASE_DATES = (date(2019, 7, 1), date(2020, 1, 1))


def apply_changes(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    order_by: Sequence[str],
    delete_col: str,
) -> DataFrame:
    """Upsert the latest change per key, replacing all rows with that key, or delete them if `delete_col` is true."""
    latest = last_per_key(
        changes.select(*df.columns, *order_by, delete_col), [key], order_by
    )
    return df.join(latest, key, "left_anti").unionByName(
        latest.filter(~col(delete_col)).select(*df.columns)
    )


def filter_before_date(
    df: DataFrame, timestamp_col: str, cutoff: date | None
) -> DataFrame:
    """Return the rows with `timestamp_col` before the start of `cutoff`, or all rows if `cutoff` is None."""
    return (
        df if cutoff is None else df.filter(col(timestamp_col) < start_of_day(cutoff))
    )


def publish_releases(
    datasets: Datasets, output: str, days: Sequence[date]
) -> list[str]:
    """Publish any missing releases for `days` and a new `current` release. Return all names, including skipped ones."""
    spark = datasets.spark
    cutoffs = {day.isoformat(): day for day in sorted(days)} | {CURRENT_RELEASE: None}
    users = materialize(datasets.users())
    cards = materialize(datasets.cards())
    transactions = materialize(datasets.transactions(*PAYMENT_COLUMNS, "posted_at"))
    for name, cutoff in cutoffs.items():
        release_dir = Location(spark, f"{output}/{name}")
        if (
            release_dir.exists()
            and Store(spark, release_dir.path).progress.get("release") != name
        ):
            raise FileExistsError(f"{release_dir.path} exists, but is no release.")
        if cutoff and release_dir.exists():
            continue
        updates = filter_before_date(
            datasets.typed("user_updates"), "changed_at", cutoff
        )
        fixes = filter_before_date(
            datasets.typed("transaction_fixes"), "fixed_at", cutoff
        )
        posted = filter_before_date(transactions, "posted_at", cutoff).drop("posted_at")
        staging_store = Store(spark, f"{output}/_drafts/{name}-{uuid4().hex}")
        with staging_store.commit(progress={"release": name}) as commit:
            commit.replace(
                "users",
                apply_changes(users, updates, "id", UPDATE_ORDER, "deleted"),
                key=["id"],
            )
            commit.replace("cards", cards, key=["card_id"])
            corrected = apply_changes(
                posted, fixes, "transaction_id", FIX_ORDER, "voided"
            )
            commit.replace("transactions", corrected, key=["transaction_id"])
            release_users = commit.read("users")
            graph = PaymentGraph(
                release_users.select("id"),
                release_users,
                cards,
                datasets.categories(),
                commit.read("transactions"),
            )
            commit.replace("vertices", graph.vertices())
            commit.replace("edges", graph.edges())
        if release_dir.exists():
            release_dir.move_to(
                Location(spark, f"{output}/_replaced/{name}-{uuid4().hex}")
            )
        staging_store.at().move_to(release_dir)
    discard(users, cards, transactions)
    return list(cutoffs)


def describe_releases(
    spark: SparkSession, output: str, names: Sequence[str]
) -> DataFrame:
    """Summarize credit score, income, transaction volume, and card and category counts per `release` and user."""
    stores = {name: Store(spark, f"{output}/{name}") for name in names}

    def read_across_releases(table: str) -> DataFrame:
        dfs = [
            store.read(table).withColumn("release", lit(name))
            for name, store in stores.items()
        ]
        return reduce(DataFrame.unionByName, dfs)

    def read_edges(edge_type: str, src_alias: str, dst_alias: str) -> DataFrame:
        edges = read_across_releases("edges").filter(col("etype") == edge_type)
        return edges.select(
            "release", col("src").alias(src_alias), col("dst").alias(dst_alias)
        )

    user_spend = (
        read_across_releases("transactions")
        .groupBy("release", vertex_id("user", "client_id").alias("user"))
        .agg(*volume())
    )
    # Each category set is bounded by the size of the lookup table, however many cards contribute to it.
    card_categories = (
        read_edges("spent_in", "card", "code")
        .groupBy("release", "card")
        .agg(collect_list("code").alias("codes"))
    )
    user_card_stats = (
        read_edges("owns", "user", "card")
        .join(card_categories, ["release", "card"], "left")
        .select("release", "user", posexplode_outer("codes").alias("place", "code"))
        .groupBy("release", "user")
        .agg(
            count_if(coalesce("place", lit(0)) == 0).alias("n_cards"),
            size(collect_set("code")).cast("bigint").alias("n_categories"),
        )
    )
    measure_cols = ["n_tx", "net_amount", "n_cards", "n_categories"]
    return (
        read_across_releases("users")
        .withColumn("user", vertex_id("user", "id"))
        .join(user_spend, ["release", "user"], "left")
        .join(user_card_stats, ["release", "user"], "left")
        .select("release", "id", "credit_score", "yearly_income", *measure_cols)
        .fillna(0, measure_cols)
    )


def run_publish_dated_releases(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    days: Sequence[date] = RELEASE_DATES,
) -> DataFrame:
    """Publish point-in-time and current releases of the tables and the graph, and summarize each release's users."""
    output = (output or new_scratch_path(spark, "releases")).rstrip("/")
    return describe_releases(
        spark, output, publish_releases(Datasets(spark, data), output, days)
    )
