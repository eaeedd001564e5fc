"""Card usage reports: credit utilization, velocity, duplicate charges, refunds, subscriptions and outliers."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, lit, struct, when

from cardlens.functions.columns import safe_divide
from cardlens.functions.dates import (
    to_day,
    epoch_micros,
    timedelta_to_micros,
    micros_between,
    trunc_to_month,
)
from cardlens.functions.money import cast_to_total, total
from cardlens.operators.ranks import exact_quantiles
from cardlens.operators.sequences import (
    with_window_measures,
    latest,
    previous,
    with_trailing_sums,
)
from cardlens.plans.enrichment import filter_known_categories
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import materialize

# Payments that match on these columns count as the same charge.
CHARGE_KEY = ["card_id", "merchant_id", "amount"]

HOUR = timedelta_to_micros(timedelta(hours=1))
DAY = timedelta_to_micros(timedelta(days=1))


def _valid_purchases(transactions: DataFrame) -> DataFrame:
    """Filter to purchases with a non-null card, merchant and timestamp."""
    return transactions.filter(col("amount") > 0).dropna(
        subset=["card_id", "merchant_id", "ts"]
    )


def card_limit_usage(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each known card's monthly net amount and, if its credit limit is positive, its utilization."""
    limit = when(col("credit_limit") > 0, col("credit_limit"))
    return (
        transactions.filter(col("ts").isNotNull())
        .groupBy("card_id", trunc_to_month("ts").alias("month"))
        .agg(total("amount").alias("net_amount"))
        .join(cards.select("card_id", "credit_limit"), "card_id")
        .withColumns(
            {
                "usage": safe_divide("net_amount", limit),
                "over_limit": col("net_amount") > limit,
            }
        )
    )


def run_card_limit_usage(spark: SparkSession, data: str) -> DataFrame:
    """Compute monthly credit limit utilization for each card."""
    datasets = Datasets(spark, data)
    return card_limit_usage(
        datasets.transactions("card_id", "ts", "amount"), datasets.cards("credit_limit")
    )


def card_velocity(transactions: DataFrame) -> DataFrame:
    """Add rolling `n_1h`, `n_24h` and `amount_24h` per card, up to and including each transaction's timestamp."""
    valid_df = transactions.dropna(subset=["card_id", "ts"]).withColumn(
        "micros", epoch_micros("ts")
    )
    one, amount = lit(1), col("amount")
    velocity_df = with_trailing_sums(
        valid_df,
        ["card_id"],
        "micros",
        "transaction_id",
        n_1h=(one, HOUR),
        n_24h=(one, DAY),
        amount_24h=(amount, DAY),
    )
    return velocity_df.withColumn("amount_24h", cast_to_total("amount_24h")).drop(
        "micros"
    )


def run_card_velocity(spark: SparkSession, data: str) -> DataFrame:
    """For each transaction, compute its card's velocity over the trailing hour and 24 hours."""
    return card_velocity(
        Datasets(spark, data).transactions("card_id", "ts", "amount")
    ).drop("amount")


def find_double_charges(transactions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return purchases that repeat the same charge within `max_gap`, with `previous_id` and `gap_us`."""
    with_previous = with_window_measures(
        _valid_purchases(transactions),
        CHARGE_KEY,
        ["ts", "transaction_id"],
        before=previous(struct("transaction_id", "ts")),
    )
    return with_previous.select(
        "transaction_id",
        col("before.transaction_id").alias("previous_id"),
        "card_id",
        "amount",
        micros_between("before.ts", "ts").alias("gap_us"),
    ).filter(col("gap_us") <= timedelta_to_micros(max_gap))


def run_double_charges(
    spark: SparkSession, data: str, *, seconds: int = 120
) -> DataFrame:
    """Find purchases that repeat an earlier charge on the same card within a short time."""
    return find_double_charges(
        Datasets(spark, data).transactions(*CHARGE_KEY, "ts"),
        timedelta(seconds=seconds),
    )


def match_refunds(transactions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Match each refund to the latest offsetting purchase at most `max_gap` earlier. Unmatched refunds get nulls."""
    is_refund = col("amount") < 0
    is_purchase = (
        (col("amount") > 0)
        & col("card_id").isNotNull()
        & col("merchant_id").isNotNull()
    )
    with_last_purchase = with_window_measures(
        transactions.filter(is_refund | is_purchase).withColumn(
            "price", F.abs("amount")
        ),
        ["card_id", "merchant_id", "price"],
        ["ts", is_refund, "transaction_id"],
        purchase=latest(when(is_purchase, struct("transaction_id", "ts"))),
    )
    gap = micros_between("purchase.ts", "ts")
    is_within_window = gap <= timedelta_to_micros(max_gap)
    return with_last_purchase.filter(is_refund).select(
        col("transaction_id").alias("refund_id"),
        "card_id",
        "amount",
        when(is_within_window, col("purchase.transaction_id")).alias("purchase_id"),
        when(is_within_window, gap).alias("gap_us"),
    )


def run_match_refunds(spark: SparkSession, data: str, *, days: int = 60) -> DataFrame:
    """Match each refund to the purchase it most likely reverses, keeping unmatched refunds."""
    return match_refunds(
        Datasets(spark, data).transactions(*CHARGE_KEY, "ts"), timedelta(days=days)
    )


def find_recurring_payments(
    transactions: DataFrame, min_dates: int = 4, gap_days: tuple[int, int] = (26, 35)
) -> DataFrame:
    """Return charges made on at least `min_dates` distinct dates, with at least 75% of their gaps in `gap_days`."""
    # Charges are deduplicated by date first, so each window partition has at most one row per calendar day.
    gap = datediff(
        "day", lag("day").over(Window.partitionBy(*CHARGE_KEY).orderBy("day"))
    )
    return (
        _valid_purchases(transactions)
        .select(*CHARGE_KEY, to_day("ts").alias("day"))
        .distinct()
        .withColumn("gap", gap)
        .groupBy(*CHARGE_KEY)
        .agg(
            count("*").alias("n_dates"),
            count_if(col("gap").between(*gap_days)).alias("n_monthly"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        .filter(
            (col("n_dates") >= min_dates)
            & (4 * col("n_monthly") >= 3 * (col("n_dates") - 1))
        )
    )


def run_recurring_payments(
    spark: SparkSession, data: str, *, min_dates: int = 4
) -> DataFrame:
    """Detect monthly subscriptions: the same amount paid to the same merchant with the same card."""
    return find_recurring_payments(
        Datasets(spark, data).typed("transactions_data"), min_dates
    )


def find_amount_outliers(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Return purchases above their MCC's upper Tukey `fence` (Q3 + 3 * IQR), using exact quartiles."""
    purchases = filter_known_categories(
        transactions.filter(col("amount") > 0), categories
    )
    quartiles = exact_quantiles(
        purchases, ["mcc"], "amount", q1=Fraction(1, 4), q3=Fraction(3, 4)
    )
    fence = cast_to_total(col("q3") + 3 * (col("q3") - col("q1")))
    fences = materialize(quartiles.select("mcc", fence.alias("fence")))
    outliers = purchases.join(fences, "mcc").filter(col("amount") > col("fence"))
    return outliers.select("transaction_id", "mcc", "amount", "fence")


def run_amount_outliers(spark: SparkSession, data: str) -> DataFrame:
    """Find purchases that are unusually large for their merchant category."""
    datasets = Datasets(spark, data)
    return find_amount_outliers(
        datasets.transactions("amount", "mcc"), datasets.categories()
    )
