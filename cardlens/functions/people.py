"""Business rules for user profile columns, shared by several jobs."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, make_date, struct, when

from cardlens.functions.text import normalize_spaces

# Inclusive bounds of a valid credit score.
CREDIT_SCORE_RANGE = (300, 850)

# The as-of date of the stored ages, and the default for reports that need a reference date.
SNAPSHOT_DATE = date(2020, 2, 1)


def valid_credit_score(score_range: tuple[int, int] = CREDIT_SCORE_RANGE) -> Column:
    """Return `credit_score` if it is within `score_range`, otherwise null."""
    score = col("credit_score")
    return when(score.between(*score_range), score)


def first_of_month(year: Column, month: Column) -> Column:
    """Return the first day of a month, or null unless the month is 1 to 12 and the year 1 to 9999."""
    return when(
        year.between(1, 9999) & month.between(1, 12),
        make_date(year.cast("int"), month, lit(1)),
    )


def birth_date() -> Column:
    """Return the first day of the birth month, since profiles do not include the day."""
    return first_of_month(col("birth_year"), col("birth_month"))


def age_on(as_of_date: date) -> Column:
    """Return the age in whole years on `as_of_date`, based on `birth_date()`. A birthday on that date counts."""
    before_birthday = (col("birth_month") > as_of_date.month).cast("int")
    return when(
        birth_date().isNotNull(), as_of_date.year - col("birth_year") - before_birthday
    )


def home() -> Column:
    """Build a household key from the coordinates and the address, normalized for case and spacing.

    The key is null if the coordinates or the address are missing, since such users cannot be matched to a household.
    """
    address = lower(normalize_spaces("address"))
    is_complete = (
        col("latitude").isNotNull() & col("longitude").isNotNull() & (address != "")
    )
    return when(is_complete, struct("latitude", "longitude", address.alias("address")))
