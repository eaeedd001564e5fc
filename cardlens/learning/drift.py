"""Monthly data drift of transactions relative to the models' training period."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, log, struct, when

from cardlens.functions.columns import or_zero
from cardlens.functions.dates import start_of_day, trunc_to_month
from cardlens.operators.ranks import exact_quantiles
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import discard, materialize

# Added to every bin count so that empty bins have a non-zero share.
PSEUDO_COUNT = 0.5


def compute_transaction_drift(
    transactions: DataFrame, baseline_before: date
) -> DataFrame:
    """Compute the population stability index (`psi`) against the baseline, per posting `month` and `feature`.

    The baseline is the transactions posted before `baseline_before`; if there are none, the result is empty.
    The features are the MCC, the hour and the amount binned by the baseline's deciles. Nulls get their own bin,
    and every bin that occurs anywhere in the data is included.
    """
    is_baseline = (col("posted_at") < start_of_day(baseline_before)).alias(
        "is_baseline"
    )
    month = trunc_to_month("posted_at").alias("month")
    hour = F.hour("ts").alias("hour")
    df = materialize(transactions.select(month, is_baseline, "mcc", hour, "amount"))
    bins = {
        "hour": col("hour").cast("string"),
        "amount": _amount_decile(df.filter("is_baseline")).cast("string"),
    }
    binned = df.withColumns(bins).unpivot(
        ["month", "is_baseline"], ["mcc", "hour", "amount"], "feature", "bin"
    )
    count_aggs = [F.count("*").alias("n"), count_if("is_baseline").alias("usual")]
    # Wrap the bin in a struct to make the join key null-safe.
    counts = materialize(
        binned.groupBy("feature", struct("bin").alias("bin"), "month").agg(*count_aggs)
    )
    discard(df)

    # The totals are small enough to broadcast: one row per calendar month for each of three features.
    monthly_totals = counts.groupBy("feature", "month").agg(F.sum("n").alias("n_tx"))
    baseline = counts.groupBy("feature", "bin").agg(F.sum("usual").alias("usual"))
    baseline_totals = baseline.groupBy("feature").agg(
        F.count("*").alias("n_bins"), F.sum("usual").alias("n_usual")
    )

    def smoothed_share(count: Column, total_col: str) -> Column:
        return (count + PSEUDO_COUNT) / (col(total_col) + PSEUDO_COUNT * col("n_bins"))

    actual = smoothed_share(or_zero("n"), "n_tx")
    expected = smoothed_share(col("usual"), "n_usual")
    return (
        baseline.join(
            broadcast(
                monthly_totals.join(
                    baseline_totals.filter(col("n_usual") > 0), "feature"
                )
            ),
            "feature",
        )
        .join(counts.drop("usual"), ["feature", "bin", "month"], "left")
        .groupBy("month", "feature", "n_tx")
        .agg(F.sum((actual - expected) * log(actual / expected)).alias("psi"))
    )


def run_transaction_drift(
    spark: SparkSession, data: str, *, baseline_before: date = date(2019, 11, 1)
) -> DataFrame:
    """Measure each posting month's drift in categories, amounts and hours relative to the training period."""
    return compute_transaction_drift(
        Datasets(spark, data).transactions("ts", "amount", "mcc", "posted_at"),
        baseline_before,
    )


def _amount_decile(baseline: DataFrame) -> Column:
    """Return the amount's decile bin: how many of the baseline's nine exact decile cut points lie below it."""
    probabilities = {f"cut{k}": Fraction(k, 10) for k in range(1, 10)}
    cuts = [
        cut
        for cut in exact_quantiles(baseline, [], "amount", **probabilities).first()
        if cut is not None
    ]
    return sum(
        [(col("amount") > cut).cast("int") for cut in cuts],
        when(col("amount").isNotNull(), 0),
    )
