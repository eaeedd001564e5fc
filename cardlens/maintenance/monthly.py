"""Incremental load of monthly category totals, with one batch per posting month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if

from cardlens.functions.activity import merge_volume_aggs, volume
from cardlens.functions.dates import trunc_to_month
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import materialize_with_metrics
from cardlens.storage.store import Store

TOTALS_TABLE = "monthly_totals"
COMPLETED_MONTHS_KEY = "monthly_totals.completed"

# The latest posting month may still receive rows. Its subtotals are stored separately so they can be retracted.
OPEN_MONTH_KEY = "monthly_totals.open"
OPEN_MONTH_TOTALS_TABLE = "open_month_share"


def completed_batches(store: Store) -> list[date]:
    """Return the posting months that are finalized in the stored totals."""
    return [
        date.fromisoformat(batch)
        for batch in store.progress.get(COMPLETED_MONTHS_KEY, [])
    ]


def load_posting_months(
    store: Store, transactions: DataFrame, max_batches: int | None = None
) -> list[date]:
    """Merge the posting months that are not yet complete into the totals, oldest first, and return them.

    Any month in the input must include all of its rows to date. A month is complete once it is loaded together with,
    or after, a later month. Until then its subtotals are provisional and each run replaces them. Each batch is
    committed atomically with its checkpoint, so it is applied exactly once. The transactions are scanned once.
    """
    batch_month = trunc_to_month("posted_at")
    event_month = trunc_to_month("ts")
    subtotals, metrics = materialize_with_metrics(
        transactions.filter(~batch_month.isin(completed_batches(store)))
        .groupBy(event_month.alias("month"), "mcc", batch_month.alias("last_batch"))
        .agg(*volume(), count_if(batch_month > event_month).alias("n_restated")),
        batches=collect_set("last_batch"),
    )
    pending_months = sorted(metrics["batches"])[:max_batches]
    for posting_month in pending_months:
        batch_id, open_months = posting_month.isoformat(), store.progress.get(
            OPEN_MONTH_KEY, []
        )
        stays_open = batch_id >= max(
            [max(metrics["batches"]).isoformat(), *open_months]
        )
        deltas = batch_totals = subtotals.filter(col("last_batch") == posting_month)
        open_totals = (
            store.read(OPEN_MONTH_TOTALS_TABLE)
            if OPEN_MONTH_TOTALS_TABLE in store
            else batch_totals.limit(0)
        )
        if batch_id in open_months:
            negated_measures = {
                measure: -col(measure)
                for measure in ("n_tx", "net_amount", "n_restated")
            }
            deltas = deltas.union(
                open_totals.filter(col("last_batch") == posting_month).withColumns(
                    negated_measures
                )
            )
        with store.commit(
            progress={
                OPEN_MONTH_KEY: [month for month in open_months if month != batch_id]
            }
        ) as commit:
            commit.replace(
                TOTALS_TABLE,
                _sum_totals(
                    deltas.unionByName(store.read(TOTALS_TABLE))
                    if TOTALS_TABLE in store
                    else deltas
                ),
            )
            if stays_open:
                other_open_totals = open_totals.filter(
                    col("last_batch")
                    .cast("string")
                    .isin(commit.progress[OPEN_MONTH_KEY])
                )
                commit.replace(
                    OPEN_MONTH_TOTALS_TABLE, other_open_totals.union(batch_totals)
                )
            progress_key = OPEN_MONTH_KEY if stays_open else COMPLETED_MONTHS_KEY
            commit.progress[progress_key] = [
                *commit.progress.get(progress_key, []),
                batch_id,
            ]
    if TOTALS_TABLE not in store:
        store.publish(TOTALS_TABLE, _sum_totals(subtotals.limit(0)))
    return pending_months


def _sum_totals(totals: DataFrame) -> DataFrame:
    aggs = [
        *merge_volume_aggs(),
        F.sum("n_restated").alias("n_restated"),
        F.max("last_batch").alias("last_batch"),
    ]
    return totals.groupBy("month", "mcc").agg(*aggs).filter(col("n_tx") > 0)


def run_load_monthly(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    max_batches: int | None = None
) -> DataFrame:
    """Update the monthly category totals, restating earlier months for late-arriving rows."""
    store = Store(spark, output)
    transactions = Datasets(spark, data).transactions(
        "ts", "amount", "mcc", "posted_at"
    )
    load_posting_months(store, transactions, max_batches)
    return store.read(TOTALS_TABLE)


def run_load_monthly_with_restart(
    spark: SparkSession, data: str, *, output: str | None = None, stop_after: int = 7
) -> DataFrame:
    """Load the monthly totals in two runs: stop after `stop_after` batches, then resume from the checkpoint."""
    output = Store(spark, output).path
    run_load_monthly(spark, data, output=output, max_batches=stop_after)
    return run_load_monthly(spark, data, output=output)
