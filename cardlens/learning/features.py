"""Feature engineering helpers for columns with missing values and outliers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    hour,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    signum,
    sqrt,
    upper,
    when,
)

from cardlens.functions.columns import ColumnOrName, column, safe_divide


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to the range [low, high], preserving nulls."""
    value = column(value)
    return (
        when(value < low, low).when(value > high, high).otherwise(value).cast("double")
    )


def magnitude(value: ColumnOrName) -> Column:
    """Apply a signed log1p transform, which handles zero and negative values. Intended for amounts and counts."""
    value = column(value).cast("double")
    return signum(value) * log1p(F.abs(value))


def impute_with_indicators(values: Iterable[Column]) -> list[Column]:
    """Return each value imputed with 0, plus a missing-value indicator so that a model can learn from missingness."""
    return [
        feature
        for value in values
        for feature in (
            coalesce(value.cast("double"), lit(0.0)),
            indicator(value.isNull()),
        )
    ]


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return when(condition, 1.0).otherwise(0.0)


def is_night(timestamp_col: str = "ts") -> Column:
    """Return whether the timestamp falls between midnight and 06:00."""
    return hour(timestamp_col) < 6


def words(text_col: str) -> Column:
    """Tokenize text into case-folded runs of letters. Null yields an empty array."""
    case_folded = lower(upper(coalesce(text_col, lit(""))))
    return regexp_extract_all(case_folded, lit(r"[\p{L}\p{M}]+"), 0)


def profile_features() -> list[Column]:
    """Return age, income, debt and card count features for a typed user profile. The credit score is excluded."""
    income = when(col("yearly_income") > 0, col("yearly_income"))
    debt = when(col("total_debt") >= 0, col("total_debt"))
    debt_to_income = clamp(safe_divide(debt, income), 0, 6)
    return impute_with_indicators(
        [
            clamp("current_age", 0, 110),
            log(income),
            log("per_capita_income"),
            sqrt(clamp(debt, 0, 1e6)),
            debt_to_income,
            log1p(debt_to_income),
            clamp("num_credit_cards", 0, 20),
        ]
    )
