"""Month-over-month turnover of card-to-category edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_min,
    array_union,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    transform,
)

from cardlens.functions.dates import trunc_to_month
from cardlens.plans.enrichment import filter_known_categories
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import materialize_with_metrics


def compute_edge_turnover(
    transactions: DataFrame, cards: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count the new, retained, reactivated and churned edges per known MCC and month.

    An edge is active in any month in which it has a transaction. No churn is reported after the data's last month.
    """
    month = col("month")
    is_active = array_contains("months", month)
    was_active = array_contains("months", add_months(month, -1))
    is_first_month = month == array_min("months")
    counts, metrics = materialize_with_metrics(
        filter_known_categories(transactions.filter(col("ts").isNotNull()), categories)
        .groupBy("card_id", "mcc")
        .agg(collect_set(trunc_to_month("ts")).alias("months"))
        .join(cards.select("card_id"), "card_id")
        .withColumn(
            "month",
            explode(
                array_union("months", transform("months", lambda m: add_months(m, 1)))
            ),
        )
        .groupBy("mcc", month)
        .agg(
            count_if(is_first_month).alias("n_new"),
            count_if(is_active & was_active).alias("n_kept"),
            count_if(is_active & ~was_active & ~is_first_month).alias("n_returned"),
            count_if(~is_active).alias("n_lost"),
        ),
        after_last=F.max(month),
    )
    return counts.filter(month < lit(metrics["after_last"]))


def run_edge_turnover(spark: SparkSession, data: str) -> DataFrame:
    """Measure graph turnover by counting each category's new, retained, reactivated and churned cards per month."""
    datasets = Datasets(spark, data)
    return compute_edge_turnover(
        datasets.raw("transactions_data"), datasets.card_ids(), datasets.categories()
    )
