"""Replay a dataset as a time-ordered stream.

A watermark needs rows in time order, but a dataset's files are roughly ordered at best. A replay source ingests the
files added since the last run, stages their rows as consecutive time slices, and publishes one slice per batch.
Staging costs one shuffle of the selected columns; publishing only renames a directory.

    <store>/_feeds/<dataset>/<intake>/start=<microseconds>/    pending slices
    <store>/_feeds/<dataset>/fed/                              slices published to the stream
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, get, lit, percentile_approx, when

from cardlens.functions.dates import epoch_micros, from_epoch_micros
from cardlens.session import shuffle_partitions
from cardlens.sources.datasets import Datasets, deduplicate_records, cast_money_columns
from cardlens.storage.layout import range_partition_id
from cardlens.storage.store import Commit, Store
from cardlens.streaming.sinks import (
    Sink,
    process_available_batches,
    running,
    store_once,
)

# Target rows per shuffle partition in a slice, unless that would produce more than `MAX_SLICES` slices.
SLICE_ROWS_PER_PARTITION = 1_000_000
MAX_SLICES = 4096


@dataclass(frozen=True, order=True)
class TimeSlice:
    """The rows of one ingestion run (`intake`) from `start`, in epoch microseconds, up to the next slice's start."""

    start: int
    intake: str


class ReplaySource:
    """Replays selected columns of a dataset as a stream ordered by `time_col`. The first column is the record key."""

    def __init__(
        self,
        store: Store,
        datasets: Datasets,
        dataset: str,
        columns: Sequence[str],
        time_col: str,
    ):
        self._store = store
        self._dataset = dataset
        self._time = time_col
        self._arriving = datasets.stream(dataset, at_once=True).select(
            *columns, time_col
        )
        self._schema = cast_money_columns(self._arriving).schema

    @property
    def clock(self) -> int | None:
        """The high-water mark: the latest ingested timestamp, in epoch microseconds."""
        return self._store.progress.get(f"{self._dataset}.clock")

    def take_in(self, batches: int) -> None:
        """Ingest new files and stage their rows as `batches` time slices, or more if the input is large.

        Rows with equal timestamps stay in the same slice. Rows older than `clock`, whether new or redelivered, can no
        longer be replayed. They are appended to the `<dataset>_out_of_order` table, as are rows with a null timestamp.
        """
        if batches < 1:
            raise ValueError("A feed needs at least one batch.")
        process_available_batches(
            self._arriving,
            self._store,
            self._dataset,
            lambda rows, commit: self._cut(rows, commit, batches),
        )

    def stream(self) -> DataFrame:
        """Stream the published slices. Timestamp-only heartbeat rows advance the watermark and should be dropped."""
        published_dir = self._store.at("_feeds", self._dataset, "fed")
        published_dir.create_folder()
        return self._store.spark.readStream.schema(self._schema).parquet(
            published_dir.path, recursiveFileLookup=True
        )

    def waiting(self) -> list[TimeSlice]:
        """List the slices that have not been published yet, earliest first."""
        return sorted(
            TimeSlice(int(name.removeprefix("start=")), ingestion_id)
            for ingestion_id in self._store.progress.get(f"{self._dataset}.intakes", [])
            for name in self._store.at("_feeds", self._dataset, ingestion_id).names()
            if name.startswith("start=")
        )

    def hand_over(self, time_slice: TimeSlice) -> None:
        """Publish a slice by moving it into the stream's input directory."""
        staged_dir = self._store.at(
            "_feeds", self._dataset, time_slice.intake, f"start={time_slice.start}"
        )
        staged_dir.move_to(
            self._store.at(
                "_feeds",
                self._dataset,
                "fed",
                f"{time_slice.intake}-{time_slice.start}",
            )
        )

    def tell_time(self) -> None:
        """Publish a heartbeat row with `clock` as its timestamp and nulls in all other columns."""
        values = {field.name: lit(None).cast(field.dataType) for field in self._schema}
        values[self._time] = from_epoch_micros(lit(self.clock).cast("bigint"))
        heartbeat = (
            self._store.spark.range(1, numPartitions=1)
            .withColumns(values)
            .select(*self._schema.names)
        )
        heartbeat.write.parquet(
            self._store.at("_feeds", self._dataset, "fed", f"clock-{uuid4().hex}").path
        )

    def _cut(self, new_rows: DataFrame, commit: Commit, batches: int) -> None:
        micros = epoch_micros(self._time)
        in_order = (
            micros.isNotNull()
            if self.clock is None
            else (micros >= self.clock).eqNullSafe(True)
        )
        in_order_micros = when(in_order, micros)
        percentiles = ", ".join(f"{i / MAX_SLICES}D" for i in range(MAX_SLICES))
        stats = new_rows.agg(
            count_if(in_order).alias("n_rows"),
            count_if(~in_order).alias("n_refused"),
            F.min(in_order_micros).alias("earliest"),
            F.max(in_order_micros).alias("latest"),
            percentile_approx(in_order_micros, expr(f"array({percentiles})")).alias(
                "quantiles"
            ),
        ).first()
        records = deduplicate_records(new_rows, *new_rows.columns)
        if stats.n_refused:
            commit.append(f"{self._dataset}_out_of_order", records.filter(~in_order))
        if not stats.n_rows:
            return
        rows_per_slice = SLICE_ROWS_PER_PARTITION * shuffle_partitions(
            self._store.spark
        )
        num_slices = min(
            max(batches, math.ceil(stats.n_rows / rows_per_slice)), MAX_SLICES
        )
        boundaries = {
            stats.quantiles[i * MAX_SLICES // num_slices] for i in range(1, num_slices)
        }
        starts = [
            stats.earliest,
            *sorted(boundary for boundary in boundaries if boundary > stats.earliest),
        ]
        slice_start = get(
            lit(np.array(starts, np.int64)), range_partition_id(micros, starts[1:])
        )
        ingestion_id = f"{commit.number:08d}-{uuid4().hex[:8]}"
        slices = records.filter(in_order).withColumn("start", slice_start)
        slices.write.partitionBy("start").parquet(
            self._store.at("_feeds", self._dataset, ingestion_id).path
        )
        commit.progress[f"{self._dataset}.intakes"] = sorted(
            {time_slice.intake for time_slice in self.waiting()} | {ingestion_id}
        )
        commit.progress[f"{self._dataset}.clock"] = stats.latest


def run_replay_stream(
    sources: Sequence[ReplaySource],
    stream: DataFrame,
    store: Store,
    name: str,
    sink: Sink,
    batches: int,
) -> None:
    """Ingest new files, then run the stream in append mode until it has processed every source's slices.

    A source that is ahead of the others is paused, so that its rows do not accumulate in the streaming state.
    """
    for source in sources:
        source.take_in(batches)
    pending = {source: source.waiting() for source in sources}

    def publish_next_slices() -> None:
        next_boundary = min(
            (slices[1].start for slices in pending.values() if len(slices) > 1),
            default=math.inf,
        )
        earliest_start = min(
            (slices[0].start for slices in pending.values() if slices), default=None
        )
        for source, slices in pending.items():
            if slices and (
                slices[0].start < next_boundary or slices[0].start == earliest_start
            ):
                source.hand_over(slices.pop(0))

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        store_once(store, name, sink, rows, batch_id)
        publish_next_slices()

    # After a restart Spark has only the global watermark, not each source's, and applies it only when a row arrives.
    for source in sources:
        if not pending[source]:
            source.tell_time()
    publish_next_slices()
    with running(
        stream.writeStream.outputMode("append").foreachBatch(process_batch), store, name
    ) as query:
        query.processAllAvailable()


def pin_stream_setting(store: Store, name: str, value: int) -> None:
    """Persist a setting that the streaming state depends on, and raise if resumed with a different value."""
    if name not in store.progress:
        with store.commit(progress={name: value}):
            return
    if store.progress[name] != value:
        raise ValueError(
            f"The stream in {store.path} was started with {name} = {store.progress[name]}, not {value}."
        )
