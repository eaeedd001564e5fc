"""Card portfolio report: card counts, credit limits and usage by the owner's credit band and card type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower, trim

from cardlens.functions.activity import merge_volume_aggs, volume
from cardlens.functions.columns import floor_to_multiple, or_zero
from cardlens.functions.money import total
from cardlens.functions.people import valid_credit_score
from cardlens.functions.text import null_if_empty
from cardlens.session import preferring
from cardlens.sources.client_tables import apply_by_client_size, store_client_tables
from cardlens.sources.datasets import Datasets
from cardlens.storage.store import Store

REPORT_TABLE = "card_portfolio_report"

# Allow tables bucketed by client to be joined on client and card without a shuffle.
JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def owner_portfolios(
    users: DataFrame, cards: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate card counts, credit limits and the owner's own spending per owner and card type."""
    card_usage = transactions.groupBy("client_id", "card_id").agg(*volume())
    credit_bands = users.select(
        col("id").alias("client_id"),
        floor_to_multiple(valid_credit_score(), 50).alias("credit_band"),
    )
    return (
        cards.join(card_usage, ["client_id", "card_id"], "left")
        .withColumn("n_tx", or_zero("n_tx"))
        .groupBy(
            "client_id", null_if_empty(lower(trim("card_type"))).alias("card_type")
        )
        .agg(
            count("*").alias("n_cards"),
            count_if(col("n_tx") == 0).alias("n_unused"),
            total("credit_limit").alias("total_limit"),
            *merge_volume_aggs(),
        )
        .join(credit_bands, "client_id", "left")
    )


def portfolio_report(store: Store) -> DataFrame:
    """Build the report from a store's client tables. For non-skewed clients, only the final aggregation shuffles."""
    return (
        apply_by_client_size(store, owner_portfolios)
        .groupBy("credit_band", "card_type")
        .agg(
            F.sum("n_cards").alias("n_cards"),
            count("client_id").alias("n_owners"),
            F.sum("n_unused").alias("n_unused"),
            total("total_limit").alias("total_limit"),
            *merge_volume_aggs(),
        )
    )


def run_card_portfolio_report(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    buckets: int | None = None
) -> DataFrame:
    """Write users, cards and transactions bucketed by client, and publish the report by credit band and card type."""
    store = Store(spark, output)
    store_client_tables(Datasets(spark, data), store, buckets)
    with preferring(spark, JOIN_SETTINGS):
        return store.publish(REPORT_TABLE, portfolio_report(store))
