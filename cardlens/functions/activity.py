"""Standard aggregations over a group of transactions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cardlens.functions.money import total


def volume() -> list[Column]:
    """Return aggregate expressions for `n_tx` and `net_amount`."""
    return [count("*").alias("n_tx"), total("amount").alias("net_amount")]


def activity_aggs() -> list[Column]:
    """Return aggregate expressions for `n_tx`, `net_amount`, `first_ts` and `last_ts`."""
    return [*volume(), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]


def merge_volume_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial results of `volume`."""
    return [F.sum("n_tx").alias("n_tx"), total("net_amount").alias("net_amount")]


def merge_activity_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial results of `activity_aggs`."""
    return [
        *merge_volume_aggs(),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
