"""Detect cards with bursts of transactions in a one-hour sliding window.

Each batch appends its 15-minute aggregates per card, partitioned by week and card bucket. It reads only nearby
partitions, recomputes the windows that contain one of its intervals, and rewrites the days on which a burst changed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    explode,
    lit,
    window,
)

from cardlens.functions.activity import merge_volume_aggs, volume
from cardlens.functions.dates import epoch_days, epoch_weeks
from cardlens.operators.skew import task_rows
from cardlens.session import choose_num_partitions
from cardlens.sources.datasets import Datasets
from cardlens.storage.layout import (
    HashPartitioner,
    estimate_partition_count,
    collect_partition_ids,
)
from cardlens.storage.scratch import discard, materialize
from cardlens.storage.store import Commit, Store
from cardlens.streaming.sinks import merge_batches

TABLE, QUARTERS = "card_bursts", "card_quarters"
QUARTER_HOUR_KEY = ["card_id", "quarter"]
QUARTER_HOUR = timedelta(minutes=15)


def aggregate_by_quarter_hour(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction volume by `card_id` and 15-minute tumbling window (`quarter`)."""
    quarter = window("ts", "15 minutes")["start"].alias("quarter")
    valid_rows = transactions.dropna(subset=["card_id", "ts"])
    return (
        valid_rows.select("card_id", quarter, "amount")
        .groupBy(*QUARTER_HOUR_KEY)
        .agg(*volume())
    )


def compute_burst_changes(quarter_totals: DataFrame, min_uses: int) -> DataFrame:
    """Return the one-hour windows that contain an `is_new` aggregate and at least `min_uses` transactions.

    Windows slide every 15 minutes. The aggregates are repartitioned by card and window start day, into enough
    partitions to keep tasks small. Only days with enough transactions for a burst are then exploded into windows.
    """
    window_starts = [col("quarter") - offset * QUARTER_HOUR for offset in range(4)]
    days = array_distinct(
        array(epoch_days(window_starts[0]), epoch_days(window_starts[-1]))
    )
    num_partitions = max(
        choose_num_partitions(quarter_totals),
        quarter_totals.count() // task_rows(quarter_totals.sparkSession) + 1,
    )
    return (
        quarter_totals.withColumn("day", explode(days))
        .repartition(num_partitions, "card_id", "day")
        .withColumn(
            "day_uses", F.sum("n_tx").over(Window.partitionBy("card_id", "day"))
        )
        .filter(col("day_uses") >= min_uses)
        .withColumn("period_start", explode(array(*window_starts)))
        .filter(epoch_days("period_start") == col("day"))
        .groupBy("card_id", "day", "period_start")
        .agg(*merge_volume_aggs(), bool_or("is_new").alias("is_new"))
        .filter(col("is_new") & (col("n_tx") >= min_uses))
        .drop("day", "is_new")
    )


def run_stream_card_bursts(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    min_uses: int = 5,
    buckets: int | None = None,
) -> DataFrame:
    """Flag cards that are used many times within a one-hour sliding window.

    The number of card `buckets` is fixed on the first run. The default is estimated from a year of similar input.
    """
    datasets = Datasets(spark, data, files_per_batch)
    store = Store(spark, output)
    buckets = buckets or estimate_partition_count(datasets.raw("transactions_data"), 52)
    affected_weeks = array(
        *[epoch_weeks(col("quarter") + offset * QUARTER_HOUR) for offset in (-3, 3)]
    )

    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        partitioner = HashPartitioner(
            "card_id", commit.progress.setdefault(f"{QUARTERS}.buckets", buckets)
        )
        new_totals = materialize(aggregate_by_quarter_hour(batch), spark)
        partition_ids = collect_partition_ids(
            new_totals.withColumn("week", explode(affected_weeks)),
            partitioner.part(col("week")),
        )
        quarter_totals = new_totals.withColumn("is_new", lit(True))
        if QUARTERS in store:
            stored_totals = store.read(QUARTERS, partition_ids).join(
                new_totals.select("card_id").distinct(), "card_id", "left_semi"
            )
            quarter_totals = quarter_totals.unionByName(
                stored_totals.withColumn("is_new", lit(False))
            )
        bursts = materialize(compute_burst_changes(quarter_totals, min_uses))
        day_partition = partitioner.part(epoch_days("period_start"))
        commit.merge(
            TABLE,
            bursts,
            ["card_id", "period_start"],
            day_partition,
            collect_partition_ids(bursts, day_partition),
        )
        commit.append(QUARTERS, new_totals, partitioner.part(epoch_weeks("quarter")))
        discard(new_totals, bursts)

    return merge_batches(
        datasets.arriving("card_id", "ts", "amount"), store, TABLE, merge_batch
    )
