"""Enrich transactions with category, card and profile attributes without dropping or duplicating rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from cardlens.operators.sequences import with_window_measures, latest
from cardlens.operators.skew import skew_lookup_join
from cardlens.sources.datasets import Datasets
from cardlens.sources.schemas import PAYMENT_COLUMNS

FINANCE_COLUMNS = ("yearly_income", "total_debt", "credit_score")


def with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the `description` of each row's `mcc`, or null if the MCC is missing or unknown."""
    return df.join(categories, "mcc", "left").select(*df.columns, "description")


def filter_known_categories(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Keep rows whose `mcc` has an exact string match in the lookup table."""
    return df.join(categories, "mcc", "left_semi")


def run_with_category(spark: SparkSession, data: str) -> DataFrame:
    """Label every raw transaction row with its category description."""
    datasets = Datasets(spark, data)
    raw_transactions = datasets.raw("transactions_data").select(
        "transaction_id", "client_id", "amount", "mcc"
    )
    return with_category(raw_transactions, datasets.categories())


def enrich_transactions(
    transactions: DataFrame, cards: DataFrame, users: DataFrame
) -> DataFrame:
    """Join card columns and the paying client's profile, renaming the card's `client_id` to `card_owner_id`."""
    cards = cards.withColumnRenamed("client_id", "card_owner_id")
    users = users.withColumnRenamed("id", "client_id")
    enriched = skew_lookup_join(
        transactions, {"card_id": cards, "client_id": users}, ["transaction_id"]
    )
    return enriched.select(
        *dict.fromkeys(transactions.columns + cards.columns + users.columns)
    )


def run_enrich_transactions(spark: SparkSession, data: str) -> DataFrame:
    """Enrich every transaction with card and profile attributes."""
    datasets = Datasets(spark, data)
    return enrich_transactions(
        datasets.transactions(*PAYMENT_COLUMNS),
        datasets.cards("client_id", "card_type", "credit_limit"),
        datasets.users().select(
            "id", "current_age", "gender", "latitude", "longitude", *FINANCE_COLUMNS
        ),
    )


def profile_at_transaction(
    transactions: DataFrame, users: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the income, debt and credit score as of each transaction's timestamp, along with their `source`.

    This as-of join unions base profiles, updates and transactions into one timeline per client and forward-fills
    the latest profile, which avoids joining each transaction to all of its client's updates.
    """

    def build_profile_struct(
        source: Column, update_id: Column, is_present: Column
    ) -> Column:
        finance_cols = [
            when(is_present, col(name)).alias(name) for name in FINANCE_COLUMNS
        ]
        return struct(
            source.alias("source"), update_id.alias("update_id"), *finance_cols
        ).alias("profile")

    client_id = col("id").alias("client_id")
    is_deleted = col("deleted")
    base_profiles = users.select(
        client_id,
        build_profile_struct(lit("base"), lit(None).cast("bigint"), lit(True)),
    )
    profile_changes = updates.select(
        client_id,
        col("changed_at").alias("ts"),
        "update_id",
        build_profile_struct(
            when(is_deleted, "deleted").otherwise("update"),
            col("update_id"),
            ~is_deleted,
        ),
    )
    timeline = (
        transactions.filter(col("ts").isNotNull())
        .select("client_id", "ts", "transaction_id")
        .unionByName(profile_changes, allowMissingColumns=True)
        .unionByName(base_profiles, allowMissingColumns=True)
    )
    # Nulls sort first, so the base profile comes first and updates precede transactions with the same timestamp.
    return (
        with_window_measures(
            timeline,
            ["client_id"],
            ["ts", "transaction_id", "update_id"],
            in_force=latest("profile"),
        )
        .filter(col("transaction_id").isNotNull())
        .select("transaction_id", "client_id", "in_force.*")
        .fillna({"source": "none"})
    )


def run_profile_at_transaction(spark: SparkSession, data: str) -> DataFrame:
    """Look up the client's point-in-time income, debt and credit score for each transaction."""
    datasets = Datasets(spark, data)
    transactions = datasets.transactions("client_id", "ts")
    return profile_at_transaction(
        transactions, datasets.users(), datasets.user_updates(*FINANCE_COLUMNS)
    )
