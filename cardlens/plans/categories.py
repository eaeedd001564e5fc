"""Spending reports by merchant category. MCCs are compared as exact strings and never grouped by description."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc,
    explode,
    lag,
    lit,
    lower,
    size,
    transform,
    trim,
)

from cardlens.functions.activity import merge_volume_aggs, volume
from cardlens.functions.columns import floor_to_multiple, safe_divide
from cardlens.functions.dates import trunc_to_month, month_range
from cardlens.functions.money import cast_to_total, total
from cardlens.functions.text import null_if_empty
from cardlens.operators.itemsets import frequent_itemsets
from cardlens.operators.ranks import top_k_per_key
from cardlens.operators.vectors import Vocabulary
from cardlens.plans.enrichment import filter_known_categories, with_category
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import materialize_with_metrics
from cardlens.storage.store import Store


def spend_by_category(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate transaction count, client count and net amount per MCC, including null and unknown MCCs."""
    per_client = transactions.groupBy("mcc", "client_id").agg(*volume())
    per_mcc = per_client.groupBy("mcc").agg(
        count("client_id").alias("n_clients"), *merge_volume_aggs()
    )
    return with_category(per_mcc, categories).select(
        "mcc", "description", "n_tx", "n_clients", "net_amount"
    )


def run_spend_by_category(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Publish a report of spending and client counts per merchant category."""
    datasets = Datasets(spark, data)
    report = spend_by_category(
        datasets.transactions("client_id", "amount", "mcc"), datasets.categories()
    )
    return Store(spark, output).publish("spend_by_category", report)


def search_categories(
    categories: DataFrame,
    text: str | None = None,
    code_range: tuple[str, str] | None = None,
) -> DataFrame:
    """Filter categories by a literal, case-insensitive description substring and an inclusive MCC range."""
    if text is not None:
        categories = categories.filter(lower("description").contains(lower(lit(text))))
    if code_range is not None:
        categories = categories.filter(col("mcc").between(*code_range))
    return categories


def run_search_categories(
    spark: SparkSession,
    data: str,
    *,
    text: str = "economy",
    first_code: str = "0500",
    last_code: str = "7999"
) -> DataFrame:
    """Search merchant categories by description substring and MCC range, and count their transactions."""
    datasets = Datasets(spark, data)
    matches = search_categories(datasets.categories(), text, (first_code, last_code))
    tx_counts = (
        filter_known_categories(datasets.transactions("mcc"), matches)
        .groupBy("mcc")
        .agg(count("*").alias("n_tx"))
    )
    return matches.join(tx_counts, "mcc", "left").fillna({"n_tx": 0})


def top_categories(transactions: DataFrame, k: int) -> DataFrame:
    """Return each client's top `k` MCCs by net amount, breaking ties by ascending MCC with nulls last."""
    totals = transactions.groupBy("client_id", "mcc").agg(
        total("amount").alias("net_amount")
    )
    top_k = top_k_per_key(
        totals, ["client_id"], [desc("net_amount"), asc_nulls_last("mcc")], k
    )
    return top_k.select("client_id", "rank", "mcc", "net_amount")


def run_top_categories(spark: SparkSession, data: str, *, k: int = 3) -> DataFrame:
    """Find each client's largest spending categories."""
    return top_categories(
        Datasets(spark, data).transactions("client_id", "amount", "mcc"), k
    )


def category_trends(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute monthly net amount, share and month-over-month growth per known MCC, zero-filling inactive months."""
    totals, month_bounds = materialize_with_metrics(
        filter_known_categories(transactions.filter(col("ts").isNotNull()), categories)
        .groupBy("mcc", trunc_to_month("ts").alias("month"))
        .agg(F.sum("amount").alias("amount")),
        first=F.min("month"),
        last=F.max("month"),
    )
    months = month_range(
        lit(month_bounds["first"]).cast("date"), lit(month_bounds["last"]).cast("date")
    )
    amount = col("net_amount")
    previous_amount = lag(amount).over(Window.partitionBy("mcc").orderBy("month"))
    return (
        categories.withColumn("month", explode(months))
        .join(totals, ["mcc", "month"], "left")
        .select(
            "mcc", "month", "description", cast_to_total("amount").alias("net_amount")
        )
        .withColumn(
            "share",
            safe_divide(amount, F.sum(amount).over(Window.partitionBy("month"))),
        )
        .withColumn(
            "growth", safe_divide(amount - previous_amount, F.abs(previous_amount))
        )
    )


def run_category_trends(spark: SparkSession, data: str) -> DataFrame:
    """Track each category's monthly spending, share of the monthly total and growth."""
    datasets = Datasets(spark, data)
    return category_trends(
        datasets.transactions("ts", "amount", "mcc"), datasets.categories()
    )


def segment_category_spend(
    transactions: DataFrame, users: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate purchases by age band, gender and MCC. `lift` is the MCC's segment share divided by its overall share."""
    segments = users.select(
        col("id").alias("client_id"),
        floor_to_multiple("current_age", 10).alias("age_band"),
        null_if_empty(lower(trim("gender"))).alias("gender"),
    )
    segment_totals, metrics = materialize_with_metrics(
        filter_known_categories(transactions.filter(col("amount") > 0), categories)
        .groupBy("client_id", "mcc")
        .agg(F.sum("amount").alias("amount"))
        .join(segments, "client_id")
        .groupBy("age_band", "gender", "mcc")
        .agg(count("*").alias("n_clients"), total("amount").alias("purchases")),
        purchases=F.sum("purchases"),
    )
    baseline = segment_totals.groupBy("mcc").agg(
        safe_divide(F.sum("purchases"), lit(metrics["purchases"])).alias("usual_share")
    )
    share = safe_divide(
        "purchases", F.sum("purchases").over(Window.partitionBy("age_band", "gender"))
    )
    return segment_totals.join(baseline, "mcc").select(
        *segment_totals.columns, (share / col("usual_share")).alias("lift")
    )


def run_segment_category_spend(spark: SparkSession, data: str) -> DataFrame:
    """Compare each age and gender segment's category spending with that of all users."""
    datasets = Datasets(spark, data)
    transactions = datasets.transactions("client_id", "amount", "mcc")
    return segment_category_spend(transactions, datasets.users(), datasets.categories())


def frequent_category_sets(
    transactions: DataFrame,
    categories: DataFrame,
    min_baskets: int,
    min_support: Fraction,
) -> DataFrame:
    """Mine frequent itemsets of known MCCs, where a basket is one client's distinct MCCs in one month."""
    vocabulary = Vocabulary(categories, "mcc")
    baskets = (
        vocabulary.encode(transactions.filter(col("ts").isNotNull()))
        .groupBy("client_id", trunc_to_month("ts"))
        .agg(collect_set("slot").alias("slots"))
        .select("slots")
    )
    return frequent_itemsets(baskets, len(vocabulary), min_baskets, min_support).select(
        array_join(
            transform("slots", lambda index: vocabulary.decode(index)), ","
        ).alias("codes"),
        size("slots").alias("set_size"),
        "n_baskets",
        "support",
    )


def run_frequent_category_sets(
    spark: SparkSession,
    data: str,
    *,
    min_baskets: int = 25,
    min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find sets of categories that clients often use together within one month."""
    datasets = Datasets(spark, data)
    return frequent_category_sets(
        datasets.raw("transactions_data"),
        datasets.categories(),
        min_baskets,
        min_support,
    )
