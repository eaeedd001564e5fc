"""The payment graph, with ownership edges from users to cards and spending edges from cards to categories."""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    substring_index,
    when,
)

from cardlens.functions.activity import activity_aggs
from cardlens.functions.columns import or_zero
from cardlens.functions.money import TOTAL_TYPE, total
from cardlens.operators.skew import look_up
from cardlens.plans.enrichment import filter_known_categories
from cardlens.sources.datasets import Datasets
from cardlens.sources.schemas import PAYMENT_COLUMNS
from cardlens.storage.scratch import materialize
from cardlens.storage.store import Store

EDGE_KEY = ["src", "dst"]
USER_ATTRIBUTES = ("latitude", "longitude", "credit_score", "yearly_income")


def vertex_id(vertex_type: str, key_column: str) -> Column:
    """Build a `<type>:<key>` ID, so user, card and category keys cannot collide. Return null for a null key."""
    return concat(lit(f"{vertex_type}:"), col(key_column).cast("string"))


def aggregate_spending(transactions: DataFrame) -> DataFrame:
    """Compute the transaction count `n` and net `amount` per `card_id` and `mcc`."""
    return transactions.groupBy("card_id", "mcc").agg(
        count("*").alias("n"), total("amount").alias("amount")
    )


def build_spending_edges(
    totals: DataFrame, cards: DataFrame, categories: DataFrame
) -> DataFrame:
    """Convert totals per `card_id` and `mcc` to edges from `src` to `dst`, dropping unknown cards and categories."""
    matched = filter_known_categories(totals, categories).join(
        cards.select("card_id"), "card_id"
    )
    endpoints = [
        vertex_id("card", "card_id").alias("src"),
        vertex_id("category", "mcc").alias("dst"),
    ]
    return matched.select(*endpoints, *totals.drop("card_id", "mcc").columns)


@dataclass(frozen=True)
class PaymentGraph:
    """A property graph built from typed, deduplicated input tables."""

    user_ids: DataFrame
    users: DataFrame
    cards: DataFrame
    categories: DataFrame
    transactions: DataFrame

    @classmethod
    def load(
        cls, spark: SparkSession, data: str, attributes: bool = False
    ) -> "PaymentGraph":
        """Load the graph from a folder of datasets. Without `attributes`, read only the columns the edges need."""
        datasets = Datasets(spark, data)
        transactions = datasets.transactions(
            *(PAYMENT_COLUMNS if attributes else ("card_id", "amount", "mcc"))
        )
        cards = datasets.cards("client_id")
        return cls(
            datasets.user_ids(),
            datasets.users(),
            cards,
            datasets.categories(),
            transactions,
        )

    def read_once(self) -> "PaymentGraph":
        """Return a copy with the transactions materialized, for jobs that scan them more than once."""
        return replace(self, transactions=materialize(self.transactions))

    def vertices(self) -> DataFrame:
        """Return the `vid` and `vtype` of every user, card and category."""
        vids = (
            self.user_ids.select(vertex_id("user", "id").alias("vid"))
            .union(self.cards.select(vertex_id("card", "card_id")))
            .union(self.categories.select(vertex_id("category", "mcc")))
        )
        return vids.withColumn("vtype", substring_index("vid", ":", 1))

    def owned_cards(self) -> DataFrame:
        """Return the cards whose owner is a known user."""
        return look_up(
            self.cards,
            self.user_ids.toDF("client_id"),
            ["client_id"],
            ["card_id"],
            "inner",
        )

    def edges(self) -> DataFrame:
        """Return `src`, `dst`, `etype`, `n` and `amount`, with one row per connected pair of existing vertices."""
        ownership_edges = self.owned_cards().select(
            vertex_id("user", "client_id").alias("src"),
            vertex_id("card", "card_id").alias("dst"),
            lit("owns").alias("etype"),
            lit(1).cast("bigint").alias("n"),
            lit(None).cast(TOTAL_TYPE).alias("amount"),
        )
        spending_edges = build_spending_edges(
            aggregate_spending(self.transactions), self.cards, self.categories
        )
        return ownership_edges.unionByName(
            spending_edges.withColumn("etype", lit("spent_in"))
        )

    def features(self) -> DataFrame:
        """Return `vertices` with their text, location, numeric and time attributes, null where not applicable."""
        vids = array(
            vertex_id("user", "client_id"),
            vertex_id("card", "card_id"),
            vertex_id("category", "mcc"),
        )
        activity = (
            self.transactions.withColumn("vid", explode(vids))
            .groupBy("vid")
            .agg(*activity_aggs())
        )
        user_features = self.users.select(
            vertex_id("user", "id").alias("vid"),
            col("address").alias("text"),
            *USER_ATTRIBUTES,
        )
        category_features = self.categories.select(
            vertex_id("category", "mcc").alias("vid"), col("description").alias("text")
        )
        return (
            self.vertices()
            .join(
                user_features.unionByName(category_features, allowMissingColumns=True),
                "vid",
                "left",
            )
            .join(activity, "vid", "left")
            .withColumns({name: or_zero(name) for name in ("n_tx", "net_amount")})
        )

    def unlinked_transactions(self) -> DataFrame:
        """Return the transactions that map to no edge, with a `reason` of `unknown_card`, else `unlisted_code`."""
        known_cards = self.cards.select("card_id", lit(True).alias("known"))
        reason = when(col("known").isNull(), "unknown_card").when(
            col("listed").isNull(), "unlisted_code"
        )
        return (
            look_up(self.transactions, known_cards, ["card_id"], ["transaction_id"])
            .join(
                self.categories.select("mcc", lit(True).alias("listed")), "mcc", "left"
            )
            .select(*self.transactions.columns, reason.alias("reason"))
            .dropna(subset="reason")
        )


def run_build_vertices(spark: SparkSession, data: str) -> DataFrame:
    """Build the graph's vertices: users, cards and categories."""
    return PaymentGraph.load(spark, data).vertices()


def run_build_edges(spark: SparkSession, data: str) -> DataFrame:
    """Build the graph's edges: card ownership and spending per card and category."""
    return PaymentGraph.load(spark, data).edges()


def run_vertex_features(spark: SparkSession, data: str) -> DataFrame:
    """Build a feature table with the text, location, numeric and time attributes of every vertex."""
    return PaymentGraph.load(spark, data, attributes=True).features().drop("vtype")


def write_graph(graph: PaymentGraph, store: Store) -> None:
    """Replace `vertices`, `edges`, `unlinked_cards` and `unlinked_transactions` in one commit."""
    with store.commit() as commit:
        commit.replace("vertices", graph.features(), partition_by=["vtype"])
        commit.replace("edges", graph.edges(), partition_by=["etype"])
        commit.replace(
            "unlinked_cards",
            graph.cards.join(graph.owned_cards(), "card_id", "left_anti"),
        )
        commit.replace("unlinked_transactions", graph.unlinked_transactions())


def describe_graph_store(store: Store) -> DataFrame:
    """Summarize the stored rows, dropped input rows and amount spent for each `kind` of vertex and edge."""
    one = lit(1)
    kinds = explode(lit(["user", "card", "category", "owns", "spent_in"])).alias("kind")
    dfs = [
        store.spark.range(1, numPartitions=1).select(kinds),
        store.read("vertices").select(col("vtype").alias("kind"), one.alias("stored")),
        store.read("edges").select(
            col("etype").alias("kind"), one.alias("stored"), "amount"
        ),
        store.read("unlinked_cards").select(
            lit("owns").alias("kind"), one.alias("dropped")
        ),
        store.read("unlinked_transactions").select(
            lit("spent_in").alias("kind"), one.alias("dropped")
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined.groupBy("kind").agg(
        count("stored").alias("n_rows"),
        count("dropped").alias("n_dropped"),
        when(col("kind") == "spent_in", total("amount")).alias("amount"),
    )


def run_build_graph_store(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Write the graph of users, cards and categories with their attributes, and return a reconciliation summary."""
    store = Store(spark, output)
    write_graph(PaymentGraph.load(spark, data, attributes=True).read_once(), store)
    return describe_graph_store(store)
