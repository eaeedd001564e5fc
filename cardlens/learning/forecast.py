"""One-month spend forecasts for each client."""

from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    posexplode,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from cardlens.functions.dates import to_day, month_diff
from cardlens.functions.money import cast_to_total, total
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import materialize

# Monthly decay factor of the exponentially weighted mean.
DECAY = 0.75
BACKTEST_MONTHS = 4

# Candidate (median, smoothed mean) weights. The first pair is the default when there is no data to backtest on.
BLEND_WEIGHTS = [
    (scale * share, scale * (1 - share))
    for share, scale in product((0.5, 0.0, 0.25, 0.75, 1.0), (1.0, 0.9, 0.8, 0.7))
]


def forecast_client_spend(transactions: DataFrame, month: date) -> DataFrame:
    """Return the `previous` month's spend and the `actual` and `forecast` spend in `month`, per client with earlier purchases.

    The forecast blends the client's monthly median, which is robust to seasonal spikes, with an exponentially
    weighted mean, which tracks changes in behaviour. The blend weights minimize the absolute error in a backtest
    on the preceding months. The forecast uses no data from `month` onwards.
    """
    months_ago = col("ago")
    # `history` has one element per month, from the previous month back to the client's first, so it stays small.
    history = transform(
        sequence(lit(1), "months"),
        lambda i: cast_to_total(try_element_at("sums", i)).cast("double"),
    )
    clients = materialize(
        transactions.withColumn("ago", month_diff(to_day("ts"), lit(month)))
        .filter((col("amount") > 0) & (months_ago >= 0))
        .groupBy("client_id", months_ago)
        .agg(F.sum("amount").alias("amount"))
        .groupBy("client_id")
        .agg(
            total(when(months_ago == 1, col("amount"))).alias("previous"),
            total(when(months_ago == 0, col("amount"))).alias("actual"),
            F.max(months_ago).alias("months"),
            map_from_entries(collect_list(struct(months_ago, "amount"))).alias("sums"),
        )
        .filter(col("months") > 0)
        .select("client_id", "previous", "actual", history.alias("history"))
    )
    forecast = _blended_forecast(*_select_blend_weights(clients)).alias("forecast")
    return _add_level_estimates(clients).select(
        "client_id", "previous", "actual", forecast
    )


def _add_level_estimates(df: DataFrame) -> DataFrame:
    n_months = size("history")
    sorted_history = sort_array("history")
    median = (
        get(sorted_history, shiftright(n_months - 1, 1))
        + get(sorted_history, shiftright(n_months, 1))
    ) / 2
    decayed_sum = aggregate(
        reverse("history"), lit(0.0), lambda acc, amount: acc * DECAY + amount
    )
    return df.withColumns(
        {
            "median": median,
            "smoothed": decayed_sum * (1 - DECAY) / (1 - F.pow(DECAY, n_months)),
        }
    )


def _blended_forecast(median_weight: float, smoothed_weight: float) -> Column:
    return median_weight * col("median") + smoothed_weight * col("smoothed")


def _select_blend_weights(clients: DataFrame) -> tuple[float, float]:
    backtest = (
        clients.select(
            "history",
            posexplode(F.slice("history", 1, BACKTEST_MONTHS)).alias(
                "index", "outcome"
            ),
        )
        .withColumn("history", F.slice("history", col("index") + 2, size("history")))
        .filter(size("history") > 0)
    )
    errors = (
        _add_level_estimates(backtest)
        .agg(
            *[
                F.sum(F.abs(_blended_forecast(*weights) - col("outcome")))
                for weights in BLEND_WEIGHTS
            ]
        )
        .first()
    )
    return min(zip(BLEND_WEIGHTS, errors), key=lambda candidate: candidate[1] or 0.0)[0]


def run_forecast_client_spend(
    spark: SparkSession, data: str, *, month: date = date(2020, 1, 1)
) -> DataFrame:
    """Forecast every client's spend for a month from their earlier purchase history."""
    return forecast_client_spend(
        Datasets(spark, data).transactions("client_id", "ts", "amount"), month
    )
