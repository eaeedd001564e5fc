"""Derive attributes from user profiles and compute comparisons between users."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_extract, when, year

from cardlens.functions.columns import floor_to_multiple, safe_divide
from cardlens.functions.money import AMOUNT_TYPE, total
from cardlens.functions.people import (
    SNAPSHOT_DATE,
    age_on,
    birth_date,
    first_of_month,
    home,
    valid_credit_score,
)
from cardlens.functions.text import null_if_empty, normalize_spaces
from cardlens.operators.dominance import dominance_counts
from cardlens.operators.ranks import rank_counts
from cardlens.operators.subtotals import cube_with_grand_total
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import materialize
from cardlens.storage.store import Store

# Matches a whitespace-normalized street address: a house number, one or more words, and a suffix.
ADDRESS_PATTERN = r"(?s)^([0-9]+) (.+) ([^ ]+)\z"
ADDRESS_PARTS = ("house_number", "street_name", "street_suffix")


def split_address(users: DataFrame) -> DataFrame:
    """Add `house_number`, `street_name` and `street_suffix`, all null if `address` does not match the pattern."""
    address = normalize_spaces("address")
    return users.withColumns(
        {
            name: null_if_empty(regexp_extract(address, ADDRESS_PATTERN, i))
            for i, name in enumerate(ADDRESS_PARTS, 1)
        }
    )


def run_split_address(spark: SparkSession, data: str) -> DataFrame:
    """Split street addresses into house number, street name and suffix."""
    return split_address(Datasets(spark, data).raw("user_data").select("id", "address"))


def with_lifecycle_columns(users: DataFrame, as_of: date) -> DataFrame:
    """Add `birth_date`, `age_as_of`, `retirement_date` and `years_to_retirement`; invalid dates are null."""
    retirement_age = col("retirement_age").cast("bigint")
    return users.withColumns(
        {
            "birth_date": birth_date(),
            "age_as_of": age_on(as_of),
            "retirement_date": first_of_month(
                year(birth_date()) + retirement_age, col("birth_month")
            ),
            "years_to_retirement": (retirement_age - age_on(as_of)).try_cast("int"),
        }
    )


def run_user_lifecycle(
    spark: SparkSession, data: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Derive each user's birth date, age and retirement date as of a given date."""
    users = with_lifecycle_columns(Datasets(spark, data).raw("user_data"), as_of)
    return users.select(
        "id", "birth_date", "age_as_of", "retirement_date", "years_to_retirement"
    )


def with_finance_columns(users: DataFrame) -> DataFrame:
    """Add `debt_to_income`, `income_to_per_capita` and `credit_band` to typed profiles."""
    return users.withColumns(
        {
            "debt_to_income": safe_divide("total_debt", "yearly_income"),
            "income_to_per_capita": safe_divide("yearly_income", "per_capita_income"),
            "credit_band": floor_to_multiple("credit_score", 50),
        }
    )


def run_user_finance(spark: SparkSession, data: str) -> DataFrame:
    """Derive each user's debt ratio, relative income and credit band."""
    users = with_finance_columns(Datasets(spark, data).typed("user_data"))
    return users.select("id", "debt_to_income", "income_to_per_capita", "credit_band")


def user_segments(users: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Cube user count, income and debt over the dimensions. `gid` distinguishes subtotals from null values."""
    return cube_with_grand_total(
        users,
        dimensions,
        n_users=count("*"),
        income_sum=total("yearly_income"),
        debt_sum=total("total_debt"),
    )


def run_user_segments(
    spark: SparkSession,
    data: str,
    *,
    dimensions: Sequence[str] = ("gender", "credit_band"),
    output: str | None = None,
) -> DataFrame:
    """Write a report of user count, income and debt by the given dimensions, with all subtotals."""
    report = user_segments(
        with_finance_columns(Datasets(spark, data).users()), dimensions
    )
    return Store(spark, output).publish("user_segments", report)


def peer_percentiles(users: DataFrame) -> DataFrame:
    """Compute the cumulative distribution of income, debt and credit score within each ten-year age band."""
    measures = {
        "income_pct": col("yearly_income"),
        "debt_pct": col("total_debt"),
        "score_pct": valid_credit_score().cast(AMOUNT_TYPE),
    }
    values = users.withColumns(
        {"age_band": floor_to_multiple("current_age", 10), **measures}
    ).select("id", "age_band", *measures)
    ranked = rank_counts(materialize(values), "id", ["age_band"], list(measures))
    return ranked.withColumns(
        {name: safe_divide(f"{name}.at_most", f"{name}.of") for name in measures}
    )


def run_peer_percentiles(spark: SparkSession, data: str) -> DataFrame:
    """Compute each user's income, debt and credit score percentiles within their age group."""
    return peer_percentiles(Datasets(spark, data).users())


def household_summary(
    users: DataFrame, cards: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate totals per household, keyed by its smallest user id.

    A user with a null `home` is treated as a single-person household.
    """
    user_id = col("client_id").alias("id")
    return (
        users.withColumn("home", home())
        .join(cards.groupBy(user_id).agg(count("*").alias("n_cards")), "id", "left")
        .join(
            transactions.groupBy(user_id).agg(F.sum("amount").alias("amount")),
            "id",
            "left",
        )
        .groupBy("home", when(col("home").isNull(), col("id")).alias("alone"))
        .agg(
            F.min("id").alias("household_id"),
            count("*").alias("n_users"),
            total("yearly_income").alias("income_sum"),
            total("total_debt").alias("debt_sum"),
            F.sum(coalesce("n_cards", lit(0))).alias("n_cards"),
            total("amount").alias("net_amount"),
        )
        .drop("home", "alone")
    )


def run_household_summary(spark: SparkSession, data: str) -> DataFrame:
    """Group users by household and total their income, debt, cards and spending."""
    datasets = Datasets(spark, data)
    transactions = datasets.transactions("client_id", "amount")
    return household_summary(
        datasets.users(), datasets.cards("client_id"), transactions
    )


def run_income_debt_dominance(spark: SparkSession, data: str) -> DataFrame:
    """For each user, count the users with higher income and lower debt, and those with lower income and higher debt."""
    counts = dominance_counts(
        Datasets(spark, data).users(), "id", "yearly_income", "total_debt"
    )
    return counts.withColumnsRenamed(
        {"n_dominating": "n_better_off", "n_dominated": "n_worse_off"}
    )
