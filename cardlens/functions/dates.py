"""Date and time arithmetic on wall-clock timestamps (`timestamp_ntz`), independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    month,
    sequence,
    trunc,
    unix_date,
    year,
)

from cardlens.functions.columns import ColumnOrName, column

MICROS_PER_SECOND = 1_000_000


def to_day(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return column(timestamp).cast("date")


def trunc_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_day(timestamp), "month")


def epoch_days(timestamp: ColumnOrName) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return unix_date(to_day(timestamp))


def epoch_weeks(timestamp: ColumnOrName) -> Column:
    """Return the number of whole weeks since the Unix epoch."""
    return floor(epoch_days(timestamp) / 7)


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def month_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of the months from `start` to `end`, inclusive."""
    return sequence(start, end, expr("INTERVAL 1 MONTH"))


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a `timestamp_ntz`."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds between two wall-clock timestamps, unaffected by daylight saving time."""
    return (
        (column(end) - column(start)).cast("decimal(20,6)") * MICROS_PER_SECOND
    ).cast("bigint")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a wall-clock timestamp to microseconds since the Unix epoch."""
    return micros_between(start_of_day(date(1970, 1, 1)), timestamp)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a wall-clock timestamp. Inverse of `epoch_micros`."""
    return start_of_day(date(1970, 1, 1)) + column(micros) * timedelta(microseconds=1)


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)
