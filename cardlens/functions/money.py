"""Parsing and aggregation of monetary amounts. Amounts stay exact decimals from ingestion to reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, replace, substr, trim, when

from cardlens.functions.columns import ColumnOrName, column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Accepted format: optional minus and dollar signs, digits with or without thousands separators, optional cents.
MONEY_PATTERN = r"(?:-?[$]?|[$]-)(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:[.][0-9]{1,2})?"

# Fast path: nearly all amounts look like `$12.34`, which takes half the time to match and parse.
_SIMPLE_MONEY_PATTERN = r"^\$[0-9]++\.[0-9][0-9]\z"


def parse_money(text: ColumnOrName) -> Column:
    """Parse a string such as `$41,050` or `-$7.50` as a decimal. Return null if missing, malformed or too large."""
    trimmed = trim(text)
    digits = replace(replace(trimmed, lit("$")), lit(","))
    fast_path = when(column(text).rlike(_SIMPLE_MONEY_PATTERN), substr(text, lit(2)))
    return fast_path.when(trimmed.rlike(rf"^{MONEY_PATTERN}\z"), digits).try_cast(
        AMOUNT_TYPE
    )


def is_unreadable_money(text: ColumnOrName) -> Column:
    """Check whether a string is non-blank but cannot be parsed as an amount. Never returns null."""
    return (coalesce(trim(text), lit("")) != "") & parse_money(text).isNull()


def cast_to_total(amount: ColumnOrName) -> Column:
    """Cast an amount to `TOTAL_TYPE`, replacing null with 0."""
    return coalesce(column(amount).cast(TOTAL_TYPE), lit(0))


def total(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return cast_to_total(F.sum(amount))
