"""General-purpose column expressions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    floor,
    lit,
    try_divide,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a `Column`."""
    return col(value) if isinstance(value, str) else value


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles, returning null where the divisor is 0."""
    return try_divide(column(dividend).cast("double"), column(divisor).cast("double"))


def floor_to_multiple(value: ColumnOrName, width: int) -> Column:
    """Round `value` down to a multiple of `width`."""
    return (floor(column(value) / width) * width).try_cast("int")


def or_zero(name: str) -> Column:
    """Replace nulls in a numeric column with 0, keeping the column name."""
    return coalesce(name, lit(0)).alias(name)


def matching_labels(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row. Spark would otherwise inline it into every filter that uses it."""
    return explode(array(value))


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Column:
    """Build an equi-join condition on `keys` that treats nulls as equal."""
    return reduce(Column.__and__, [left[key].eqNullSafe(right[key]) for key in keys])
