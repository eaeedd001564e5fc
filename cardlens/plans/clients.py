"""Reports on each client's activity over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from cardlens.functions.activity import activity_aggs, merge_activity_aggs
from cardlens.functions.columns import or_zero, safe_divide
from cardlens.functions.dates import (
    to_day,
    micros_between,
    start_of_day,
    trunc_to_month,
    month_range,
    month_diff,
)
from cardlens.functions.money import cast_to_total, total
from cardlens.functions.people import SNAPSHOT_DATE
from cardlens.operators.ranks import rank_counts
from cardlens.operators.sequences import with_window_measures, previous, running_sum
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import materialize, materialize_with_metrics


def client_summary(user_ids: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate transaction and MCC counts, net amount and first and last timestamps per user.

    Counts and net amount are zero for users with no transactions.
    """
    per_client = (
        transactions.groupBy(col("client_id").alias("id"), "mcc")
        .agg(*activity_aggs())
        .groupBy("id")
        .agg(count("mcc").alias("n_categories"), *merge_activity_aggs())
    )
    zero_filled_cols = map(or_zero, ["n_tx", "n_categories", "net_amount"])
    return user_ids.join(per_client, "id", "left").select(
        "id", *zero_filled_cols, "first_ts", "last_ts"
    )


def run_client_summary(spark: SparkSession, data: str) -> DataFrame:
    """Summarize every user's activity, including users with no transactions."""
    datasets = Datasets(spark, data)
    return client_summary(
        datasets.user_ids(), datasets.transactions("client_id", "ts", "amount", "mcc")
    )


def client_history(transactions: DataFrame) -> DataFrame:
    """Add `seq`, `gap_us` and `running_amount` per client, ordered by timestamp with nulls last."""
    history = with_window_measures(
        transactions,
        ["client_id"],
        [col("ts").isNull(), "ts", "transaction_id"],
        seq=running_sum(lit(1)),
        previous_ts=previous("ts"),
        running_amount=running_sum("amount"),
    )
    return history.select(
        *transactions.columns,
        "seq",
        micros_between("previous_ts", "ts").alias("gap_us"),
        cast_to_total("running_amount").alias("running_amount"),
    )


def run_client_history(spark: SparkSession, data: str) -> DataFrame:
    """Add a sequence number, the time since the previous transaction and a running total to each client's history."""
    return client_history(
        Datasets(spark, data).transactions("client_id", "ts", "amount")
    )


def monthly_statements(transactions: DataFrame) -> DataFrame:
    """Compute monthly purchases, refunds and closing total from each client's first active month to their last."""
    amount = col("amount")
    # There is one row per client and month here, so the number of months bounds the window partition size.
    client_window = Window.partitionBy("client_id").orderBy("active_month")
    covered_until = coalesce(
        add_months(lead("active_month").over(client_window), -1), "active_month"
    )
    is_active = col("month") == col("active_month")
    return (
        transactions.filter(col("ts").isNotNull())
        .groupBy("client_id", trunc_to_month("ts").alias("active_month"))
        .agg(
            count("*").alias("n_tx"),
            total(when(amount > 0, amount)).alias("purchases"),
            total(when(amount < 0, amount)).alias("refunds"),
        )
        .withColumn(
            "closing_total",
            cast_to_total(F.sum(col("purchases") + col("refunds")).over(client_window)),
        )
        .withColumn("covered_until", covered_until)
        .withColumn("month", explode(month_range("active_month", "covered_until")))
        .select(
            "client_id",
            "month",
            *[
                when(is_active, col(name)).otherwise(0).alias(name)
                for name in ("n_tx", "purchases", "refunds")
            ],
            "closing_total",
        )
    )


def run_monthly_statements(spark: SparkSession, data: str) -> DataFrame:
    """Produce each client's monthly statement of purchases, refunds and running total, including inactive months."""
    return monthly_statements(
        Datasets(spark, data).transactions("client_id", "ts", "amount")
    )


def spend_to_income(users: DataFrame, transactions: DataFrame, year: int) -> DataFrame:
    """Compute each user's net spending in `year`, spend-to-income ratio and peak month (the earliest on ties)."""
    spending = (
        transactions.filter((F.year(to_day("ts")) == year) & col("amount").isNotNull())
        .groupBy(col("client_id").alias("id"), trunc_to_month("ts").alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .groupBy("id")
        .agg(
            total("amount").alias("net_amount"),
            min_by("month", struct(-col("amount"), "month")).alias("peak_month"),
            F.max("amount").alias("peak_amount"),
        )
    )
    spend_ratio = when(
        col("yearly_income") > 0,
        safe_divide(cast_to_total("net_amount"), "yearly_income"),
    )
    return users.join(spending, "id", "left").select(
        "id",
        "yearly_income",
        or_zero("net_amount"),
        spend_ratio.alias("spend_ratio"),
        "peak_month",
        "peak_amount",
    )


def run_spend_to_income(
    spark: SparkSession, data: str, *, year: int = 2019
) -> DataFrame:
    """Compare each user's card spending in a year with their income, and find their peak spending month."""
    datasets = Datasets(spark, data)
    return spend_to_income(
        datasets.users(), datasets.transactions("client_id", "ts", "amount"), year
    )


def rfm_scores(transactions: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency and monetary value of each client's purchases before `as_of`, scored by quintile."""
    client_rfm = materialize(
        transactions.filter((col("amount") > 0) & (col("ts") < start_of_day(as_of)))
        .groupBy("client_id")
        .agg(
            datediff(lit(as_of), to_day(F.max("ts"))).alias("recency_days"),
            count("*").alias("frequency"),
            total("amount").alias("monetary"),
        )
    )
    rank_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    ranked = rank_counts(
        client_rfm.withColumns(rank_exprs), "client_id", [], list(rank_exprs)
    )
    scores = {
        name: expr(f"int(1 + 5 * {name}.below div {name}.of)") for name in rank_exprs
    }
    return client_rfm.join(ranked.withColumns(scores), "client_id")


def run_rfm_scores(
    spark: SparkSession, data: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Score every client from 1 to 5 on purchase recency, frequency and monetary value (RFM)."""
    return rfm_scores(
        Datasets(spark, data).transactions("client_id", "ts", "amount"), as_of
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly active clients and retention for cohorts defined by the month of first purchase."""
    active_counts, month_bounds = materialize_with_metrics(
        transactions.filter((col("amount") > 0) & col("ts").isNotNull())
        .groupBy("client_id")
        .agg(collect_set(trunc_to_month("ts")).alias("months"))
        .select(array_min("months").alias("cohort"), explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("n_active")),
        last=F.max("month"),
    )
    months = explode(month_range("cohort", lit(month_bounds["last"]).cast("date")))
    return (
        active_counts.filter(col("month") == col("cohort"))
        .select("cohort", col("n_active").alias("cohort_size"), months.alias("month"))
        .join(active_counts, ["cohort", "month"], "left")
        .select(
            "cohort",
            month_diff("cohort", "month").alias("months_since"),
            "cohort_size",
            or_zero("n_active"),
        )
        .withColumn("retention", safe_divide("n_active", "cohort_size"))
    )


def run_cohort_retention(spark: SparkSession, data: str) -> DataFrame:
    """Report how many clients in each monthly cohort make purchases in later months."""
    return cohort_retention(Datasets(spark, data).typed("transactions_data"))
