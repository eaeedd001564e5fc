"""One-mode graph projections: categories linked by clients, and clients linked by shared merchants, homes or cards."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    size,
    struct,
    when,
)

from cardlens.functions.dates import MICROS_PER_SECOND, micros_between
from cardlens.functions.people import home
from cardlens.operators.components import connected_components
from cardlens.operators.overlap import find_similar_sets
from cardlens.operators.sequences import with_window_measures, previous
from cardlens.operators.skew import look_up
from cardlens.operators.vectors import Vocabulary, product_sums
from cardlens.plans.enrichment import filter_known_categories
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import materialize


def compute_category_affinity(
    transactions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the shared client count, Jaccard index and lift for each pair of known MCCs with a client in common."""
    mcc_vocab = Vocabulary(categories, "mcc")
    client_slots = (
        mcc_vocab.encode(transactions)
        .groupBy("client_id")
        .agg(collect_set("slot").alias("slots"))
    )
    cooccurrences = product_sums(
        client_slots.withColumn("values", array_repeat(lit(1.0), size("slots"))),
        len(mcc_vocab),
    )

    # The extra slot is set for every client, so its row and column hold the client count per MCC and overall.
    def get_marginal(value_col: str, partition_col: str, slot_col: str):
        return F.max(when(col(slot_col) == len(mcc_vocab), col(value_col))).over(
            Window.partitionBy(partition_col)
        )

    n_both = col("total")
    n_a = col("a")
    n_b = col("b")
    return (
        cooccurrences.withColumn("a", get_marginal("total", "i", "j"))
        .withColumns(
            {"b": get_marginal("total", "j", "i"), "all": get_marginal("a", "j", "i")}
        )
        .filter((col("i") < col("j")) & (col("j") < len(mcc_vocab)))
        .select(
            mcc_vocab.decode("i").alias("mcc_a"),
            mcc_vocab.decode("j").alias("mcc_b"),
            n_both.cast("bigint").alias("n_both"),
            (n_both / (n_a + n_b - n_both)).alias("jaccard"),
            (n_both * col("all") / (n_a * n_b)).alias("lift"),
        )
    )


def run_category_affinity(spark: SparkSession, data: str) -> DataFrame:
    """Show which pairs of categories are used by the same clients more often than expected by chance."""
    datasets = Datasets(spark, data)
    return compute_category_affinity(
        datasets.raw("transactions_data"), datasets.categories()
    )


def compute_category_transitions(
    transactions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the count, probability and mean time gap of transitions between a client's consecutive known MCCs."""
    valid_transactions = filter_known_categories(
        transactions.filter(col("ts").isNotNull()), categories
    )
    mean_gap = avg(micros_between("before.ts", "ts")) / MICROS_PER_SECOND
    probability = col("n") / F.sum("n").over(Window.partitionBy("from_mcc"))
    return (
        with_window_measures(
            valid_transactions,
            ["client_id"],
            ["ts", "transaction_id"],
            before=previous(struct("mcc", "ts")),
        )
        .filter(col("before").isNotNull())
        .groupBy(col("before.mcc").alias("from_mcc"), col("mcc").alias("to_mcc"))
        .agg(count("*").alias("n"), mean_gap.alias("mean_gap_s"))
        .select(
            "from_mcc", "to_mcc", "n", probability.alias("probability"), "mean_gap_s"
        )
    )


def run_category_transitions(spark: SparkSession, data: str) -> DataFrame:
    """Build the directed graph of category transitions, with the mean time between consecutive payments."""
    datasets = Datasets(spark, data)
    return compute_category_transitions(
        datasets.transactions("client_id", "ts", "mcc"), datasets.categories()
    )


def run_shared_merchant_pairs(
    spark: SparkSession,
    data: str,
    *,
    min_shared: int = 5,
    min_jaccard: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Find pairs of clients whose merchant sets have a high Jaccard similarity."""
    pairs = find_similar_sets(Datasets(spark, data).visits(), min_shared, min_jaccard)
    return pairs.withColumnsRenamed({"a": "client_a", "b": "client_b"})


def find_linked_user_groups(
    users: DataFrame, cards: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each user's `group_id` and `group_size`: connected components over shared homes and borrowed cards."""
    members = materialize(users.select("id", home().alias("home")))
    members_with_home = members.dropna(subset="home")
    # Linking each member to the household's smallest id needs only one edge per member.
    representatives = members_with_home.groupBy("home").agg(F.min("id").alias("other"))
    household_edges = look_up(
        members_with_home, representatives, ["home"], ["id"], "inner"
    ).select("id", "other")

    card_usage = materialize(
        transactions.select(col("client_id").alias("id"), "card_id").dropna().distinct()
    )
    owners = cards.select("card_id", col("client_id").alias("other"))
    borrower_edges = look_up(card_usage, owners, ["card_id"], ["id"], "inner").filter(
        col("id") != col("other")
    )
    borrower_edges = materialize(borrower_edges.select("id", "other").distinct())
    for join_key, other_key in (("id", "other"), ("other", "id")):
        borrower_edges = look_up(
            borrower_edges,
            members.select(col("id").alias(join_key)),
            [join_key],
            [other_key],
            "left_semi",
        )

    components = connected_components(household_edges.unionByName(borrower_edges))
    group_sizes = components.groupBy(col("component").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    user_groups = members.join(components, "id", "left").select(
        "id", coalesce("component", "id").alias("group_id")
    )
    with_sizes = look_up(user_groups, group_sizes, ["group_id"], ["id"]).fillna(
        {"group_size": 1}
    )
    return with_sizes.select("id", "group_id", "group_size")


def run_linked_user_groups(spark: SparkSession, data: str) -> DataFrame:
    """Find groups of users connected through shared homes or the use of one another's cards."""
    datasets = Datasets(spark, data)
    return find_linked_user_groups(
        datasets.users(), datasets.cards("client_id"), datasets.raw("transactions_data")
    )
