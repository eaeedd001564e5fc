"""Detect card dormancy and reactivation.

The streaming state holds each card's last use and an event-time timeout for its dormancy deadline. Spark calls Python
once per grouping key, so cards with adjacent ids share a key, which uses the earliest of their timeouts.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftright, unix_millis
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardlens.functions.dates import (
    epoch_micros,
    from_epoch_micros,
    timedelta_to_micros,
)
from cardlens.operators.batches import iter_chunks
from cardlens.sources.datasets import Datasets
from cardlens.storage.store import Store
from cardlens.streaming.clock import (
    deadline_event_time,
    event_time,
    with_event_time_watermark,
)
from cardlens.streaming.feeds import ReplaySource, run_replay_stream, pin_stream_setting

TABLE = "dormancy_events"

# Cards whose ids differ only in this many low-order bits share a grouping key.
SHARED_BITS = 7

PRE_AGGREGATION_ROWS = 1_000_000

EVENT_COLUMNS = {
    "card_id": "bigint",
    "event_at": "bigint",
    "event": "string",
    "transaction_id": "bigint",
}
STATE_SCHEMA = "last_uses array<array<bigint>>"

# Sentinel `alarm` value for a card that has already been reported dormant.
REPORTED = -1


class CardUse(NamedTuple):
    """A card transaction. `posted` is in epoch microseconds; `alarm` is its dormancy timeout as a watermark value."""

    card_id: int
    posted: int
    transaction_id: int
    alarm: int


def update_dormancy_state(
    last_uses: dict[int, CardUse], uses: Iterable[CardUse], watermark: int, silence: int
) -> Iterator[tuple]:
    """Update `last_uses` in place from the new uses and the watermark, and yield the resulting events."""

    def build_dormant_event(last_use: CardUse) -> tuple:
        return (
            last_use.card_id,
            last_use.posted + silence,
            "dormant",
            last_use.transaction_id,
        )

    for use in sorted(uses):
        last_use = last_uses.setdefault(use.card_id, use)
        if use.posted > last_use.posted + silence:
            if last_use.alarm != REPORTED:
                yield build_dormant_event(last_use)
            yield use.card_id, use.posted, "reactivated", use.transaction_id
        if (use.posted, use.transaction_id) > (
            last_use.posted,
            last_use.transaction_id,
        ):
            last_uses[use.card_id] = use
    for card_id, last_use in last_uses.items():
        if REPORTED < last_use.alarm < watermark:
            last_uses[card_id] = last_use._replace(alarm=REPORTED)
            yield build_dormant_event(last_use)


def keep_first_and_last_uses(uses: DataFrame, silence: int) -> DataFrame:
    """Keep each card's first and last use per time bucket of `silence` microseconds, without a shuffle.

    A bucket is too short to contain a dormancy gap. Even for a hot card, a task emits only a few rows per million.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, PRE_AGGREGATION_ROWS):
            chunk = chunk.sort_by([(name, "ascending") for name in CardUse._fields])
            card_ids = chunk["card_id"].to_numpy()
            time_buckets = chunk["posted"].to_numpy() // silence
            is_boundary = (card_ids[1:] != card_ids[:-1]) | (
                time_buckets[1:] != time_buckets[:-1]
            )
            yield from chunk.filter(
                np.r_[True, is_boundary] | np.r_[is_boundary, True]
            ).to_batches()

    return uses.mapInArrow(pre_aggregate, uses.schema)


def dormancy_events(transactions: DataFrame, silence: timedelta) -> DataFrame:
    """Emit alternating `dormant` and `reactivated` events per card from a stream ordered by `posted_at`.

    A card becomes dormant `silence` after a transaction, once stream time is strictly past that deadline with no
    further activity. Its next transaction reactivates it. For ties on `posted_at`, a dormancy event references the
    highest transaction id, and a reactivation the lowest id in the first batch that contains any of them.
    """
    if silence <= timedelta(0):
        raise ValueError("The silence must be positive.")
    inactivity_micros = timedelta_to_micros(silence)

    def update_group_state(
        _: tuple, frames: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_uses = (
            {fields[0]: CardUse(*fields) for fields in state.get[0]}
            if state.exists
            else {}
        )
        uses = [
            CardUse(*fields)
            for frame in frames
            for fields in zip(*[frame[name].tolist() for name in CardUse._fields])
        ]
        events = list(
            update_dormancy_state(
                last_uses, uses, state.getCurrentWatermarkMs(), inactivity_micros
            )
        )
        state.update(([list(last_use) for last_use in last_uses.values()],))
        if timeouts := [
            last_use.alarm
            for last_use in last_uses.values()
            if last_use.alarm != REPORTED
        ]:
            state.setTimeoutTimestamp(min(timeouts))
        if events:
            yield pd.DataFrame(events, columns=list(EVENT_COLUMNS))

    watermarked = with_event_time_watermark(transactions, "posted_at")
    timeout_ms = unix_millis(event_time(col("posted_at") + silence))
    uses = watermarked.dropna(subset="card_id").withColumns(
        {"posted": epoch_micros("posted_at"), "alarm": timeout_ms}
    )
    # Timeouts require an event time column. It is left null because scaled times overflow pandas timestamps.
    null_event_time = deadline_event_time(watermarked, lit(None).cast("timestamp_ntz"))
    output_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in EVENT_COLUMNS.items()
    )
    return (
        keep_first_and_last_uses(uses.select(*CardUse._fields), inactivity_micros)
        .select(
            *CardUse._fields,
            null_event_time,
            shiftright("card_id", SHARED_BITS).alias("neighbours"),
        )
        .groupBy("neighbours")
        .applyInPandasWithState(
            update_group_state,
            output_schema,
            STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .withColumn("event_at", from_epoch_micros("event_at"))
    )


def run_stream_card_dormancy(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    batches: int = 3,
    silent_days: int = 60,
) -> DataFrame:
    """Report card dormancy and reactivation events as transactions arrive."""
    store = Store(spark, output)
    source = ReplaySource(
        store,
        Datasets(spark, data),
        "transactions_data",
        ["transaction_id", "card_id"],
        "posted_at",
    )
    events = dormancy_events(source.stream(), timedelta(days=silent_days))
    pin_stream_setting(store, "silent_days", silent_days)
    run_replay_stream(
        [source],
        events,
        store,
        TABLE,
        lambda batch, commit: commit.append(TABLE, batch),
        batches,
    )
    return store.read(TABLE)
