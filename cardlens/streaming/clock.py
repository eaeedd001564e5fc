"""Watermarks for time-ordered streams with deadlines.

A stream's clock is the maximum timestamp it has seen. A row with a `deadline_event_time` is emitted, and its state
evicted, as soon as the clock is strictly past the deadline. Rows equal to the clock are never treated as late.

The data has microsecond precision, but Spark tracks watermarks in epoch milliseconds, and loses one to ties and
another in a join. Event time is therefore scaled so that each microsecond within `EXACT_YEARS` maps to three
milliseconds. Scaling other years would overflow 64 bits, so their deadlines are detected up to 3 ms later.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, timestamp_micros

from cardlens.functions.columns import ColumnOrName
from cardlens.functions.dates import timedelta_to_micros, micros_between, start_of_day

EVENT_TIME = "event_time"
EXACT_YEARS = range(1990, 2080)
TIME_SCALE_FACTOR = 3000


def event_time(timestamp: ColumnOrName) -> Column:
    """Convert a wall-clock timestamp to scaled event time, preserving ordering and equality."""
    start = date(EXACT_YEARS.start, 1, 1)
    end = date(EXACT_YEARS.stop, 1, 1)
    elapsed_micros = micros_between(start_of_day(start), timestamp)
    clamped_micros = least(
        greatest(elapsed_micros, lit(0)), lit(timedelta_to_micros(end - start))
    )
    offset_micros = timedelta_to_micros(start - date.min + timedelta(days=1))
    return timestamp_micros(
        offset_micros + elapsed_micros + clamped_micros * (TIME_SCALE_FACTOR - 1)
    )


def with_event_time_watermark(stream: DataFrame, time_col: str) -> DataFrame:
    """Add an `EVENT_TIME` column and a watermark that tracks `time_col` across all rows of the stream.

    Progress reports expose the clock as the observed metric `<time_col>_clock`. Observing it also prevents downstream
    filters from being pushed below the watermark, where the rows they drop would no longer advance it.
    """
    watermarked = stream.withColumn(EVENT_TIME, event_time(time_col)).withWatermark(
        EVENT_TIME, "1 millisecond"
    )
    return watermarked.observe(
        f"{time_col}_clock", F.max(time_col).cast("string").alias("latest")
    )


def deadline_event_time(watermarked: DataFrame, deadline: Column) -> Column:
    """Build a new `EVENT_TIME` for a watermarked stream, so Spark retains state until the clock passes `deadline`."""
    return event_time(deadline).alias(
        EVENT_TIME, metadata=watermarked.schema[EVENT_TIME].metadata
    )
