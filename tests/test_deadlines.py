"""Deadline-based streams emit exactly once across reruns and crashes, with microsecond precision and bounded state."""

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cardlens.definitions import load_sql_definitions
from cardlens.jobs import discover_jobs
from cardlens.storage.store import BATCH, Store
from cardlens.streaming import feeds
from cardlens.streaming.dormancy import (
    CardUse,
    keep_first_and_last_uses,
    run_stream_card_dormancy,
)
from cardlens.streaming.reviews import run_stream_overdue_reviews
from cardlens.streaming.settlements import run_stream_merchant_settlements
from cardlens.streaming.sinks import get_checkpoint_path
from tests.awkward_data import generate_edge_case_datasets
from tests.support import (
    Stop,
    append_rows,
    assert_matches_sql,
    at,
    make_datasets,
    read_parquet_rows,
    query_duckdb,
    tuples,
)

JOBS = discover_jobs()
DEFINITIONS = load_sql_definitions()
STREAMING_JOBS = (
    "stream_merchant_settlements",
    "stream_card_dormancy",
    "stream_overdue_reviews",
)
EVENT_TIME_COLUMNS = {"transactions_data": "posted_at", "fraud_reviews": "reviewed_at"}
START = at("2019-03-01")
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def make_transaction(transaction_id: int, posted_at: datetime, **overrides) -> dict:
    defaults = {
        "client_id": 1,
        "card_id": 1,
        "merchant_id": 1,
        "ts": posted_at,
        "amount": "$1",
    }
    return (
        {"transaction_id": transaction_id, "posted_at": posted_at}
        | defaults
        | overrides
    )


def make_review(transaction_id: int, reviewed_at: datetime) -> dict:
    return {
        "transaction_id": transaction_id,
        "reviewed_at": reviewed_at,
        "is_fraud": False,
    }


def make_heartbeat(transaction_id: int, posted_at: datetime) -> dict:
    """Build a transaction with no card or merchant that only advances event time."""
    return make_transaction(transaction_id, posted_at, card_id=None, merchant_id=None)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends input rows, runs a job against the test's store and returns its full result."""
    data_dir = make_datasets(tmp_path / "data")

    def append_and_run(
        job, *transactions: dict, reviews: tuple[dict, ...] = (), **options
    ) -> list[tuple]:
        for dataset, rows in zip(EVENT_TIME_COLUMNS, (transactions, reviews)):
            if rows:
                append_rows(tmp_path / "data", dataset, list(rows))
        return tuples(
            job(
                spark,
                data_dir,
                output=str(tmp_path / "out"),
                **{"batches": 1} | options,
            )
        )

    return append_and_run


def deliver_in_time_order(data_dir: Path) -> Iterator[str]:
    """Write the edge-case datasets in two increments. Rows at the cutoff are duplicated, and reviews lead transactions."""
    datasets = generate_edge_case_datasets(seed=3)
    event_times = {
        name: sorted(row[time_col] for row in datasets[name])
        for name, time_col in EVENT_TIME_COLUMNS.items()
    }
    cutoffs = {
        name: event_times[name][len(event_times[name]) * decile // 10]
        for name, decile in zip(EVENT_TIME_COLUMNS, (5, 8))
    }
    initial_rows = {
        name: [row for row in datasets[name] if row[time_col] <= cutoffs[name]]
        for name, time_col in EVENT_TIME_COLUMNS.items()
    }
    yield make_datasets(data_dir, **datasets | initial_rows)
    for name, time_col in EVENT_TIME_COLUMNS.items():
        append_rows(
            data_dir,
            name,
            [row for row in datasets[name] if row[time_col] >= cutoffs[name]],
        )
    yield str(data_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_incremental_run_is_append_only_and_matches_full_replay(spark, tmp_path, name):
    output_dir, written_files = tmp_path / "out", {}
    for data_dir, batches in zip(deliver_in_time_order(tmp_path / "data"), (1, 4)):
        assert_matches_sql(
            JOBS[name](spark, data_dir, output=str(output_dir), batches=batches),
            DEFINITIONS[name],
            data_dir,
        )
        assert all(
            file.read_bytes() == content for file, content in written_files.items()
        )
        written_files = {
            file: file.read_bytes()
            for file in output_dir.glob(f"*/{BATCH}=*/*.parquet")
        }
    assert len({file.parent.name for file in written_files}) > 4


@pytest.mark.parametrize(("batch", "is_stored"), [(1, False), (1, True), (2, False)])
@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_recovers_from_crash_before_or_after_batch_commit(
    spark, awkward_data, tmp_path, monkeypatch, name, batch, is_stored
):
    store_once = feeds.store_once

    def store_or_fail(store, stream, sink, batch_df, batch_id):
        def write_and_fail(*args):
            sink(*args)
            raise Stop

        store_once(
            store,
            stream,
            write_and_fail if batch_id == batch and not is_stored else sink,
            batch_df,
            batch_id,
        )
        if batch_id == batch:
            raise Stop

    with pytest.raises(
        StreamingQueryException, match="Stop"
    ), monkeypatch.context() as patched:
        patched.setattr(feeds, "store_once", store_or_fail)
        JOBS[name](spark, awkward_data, output=str(tmp_path), batches=2)
    assert_matches_sql(
        JOBS[name](spark, awkward_data, output=str(tmp_path)),
        DEFINITIONS[name],
        awkward_data,
    )


def test_daily_settlement_is_emitted_at_close_and_is_immutable(deliver, tmp_path):
    close_time = START + 3 * DAY
    job = run_stream_merchant_settlements
    early_tx = make_transaction(1, START - 400 * DAY, ts=START)
    last_on_time_tx = make_transaction(2, close_time - TICK, ts=START, amount="$2")
    assert deliver(job, early_tx, last_on_time_tx) == []
    assert deliver(job, last_on_time_tx, make_heartbeat(3, close_time)) == [
        (1, START.date(), 2, 3, 0, 0)
    ]
    late_tx = make_transaction(4, close_time, ts=START, amount="$4")
    assert deliver(
        job,
        late_tx,
        make_heartbeat(3, close_time),
        make_transaction(5, close_time, ts=None),
    ) == [(1, START.date(), 2, 3, 1, 4)]
    assert read_parquet_rows(tmp_path / "out" / "settlements") == [
        (1, START.date(), 2, 3)
    ]
    reasons = read_parquet_rows(
        tmp_path / "out" / "unsettled", "transaction_id", "reason"
    )
    assert reasons == [(3, "no_merchant"), (4, "late"), (5, "no_time")]


def test_every_transaction_is_settled_rejected_or_pending(
    spark, awkward_data, tmp_path
):
    run_stream_merchant_settlements(spark, awkward_data, output=str(tmp_path))
    is_pending = "merchant_id IS NOT NULL AND ts::DATE + INTERVAL 3 DAYS > (SELECT max(posted_at) FROM tx)"
    ((finalized_count,),) = query_duckdb(
        awkward_data, f"SELECT count(*) - count(*) FILTER ({is_pending}) FROM tx"
    )
    unsettled = read_parquet_rows(tmp_path / "unsettled", "transaction_id")
    assert len(set(unsettled)) == len(unsettled)
    assert (
        sum(count for (count,) in read_parquet_rows(tmp_path / "settlements", "n_tx"))
        + len(unsettled)
        == finalized_count
    )


def test_out_of_order_row_is_quarantined_and_config_change_is_rejected(
    deliver, tmp_path
):
    job = run_stream_merchant_settlements
    settled = deliver(
        job, make_transaction(1, START), make_transaction(2, START + 9 * DAY)
    )
    assert deliver(job, make_transaction(3, START + DAY, ts=START)) == settled
    assert read_parquet_rows(
        tmp_path / "out" / "transactions_data_out_of_order", "transaction_id"
    ) == [(3,)]
    with pytest.raises(ValueError, match="open_hours = 72"):
        deliver(job, open_hours=24)


def test_settlement_handles_extreme_timestamps(deliver):
    transactions = [
        make_transaction(year, datetime(year, 1, 1))
        for year in (1600, 1969, 2500, 9000)
    ]
    days = [
        day
        for _, day, *_ in deliver(
            run_stream_merchant_settlements, *transactions, batches=2
        )
    ]
    assert days == [date(1600, 1, 1), date(1969, 1, 1), date(2500, 1, 1)]


def test_inactive_card_becomes_dormant_one_microsecond_after_deadline(deliver):
    deadline = START + 60 * DAY
    job = run_stream_card_dormancy
    assert (
        deliver(
            job,
            make_transaction(2, START),
            make_transaction(1, START),
            make_transaction(3, START, card_id=2),
            make_heartbeat(4, deadline),
        )
        == []
    )
    dormant_event = (1, deadline, "dormant", 2)
    assert deliver(
        job,
        make_transaction(5, deadline, card_id=2),
        make_heartbeat(6, deadline + TICK),
    ) == [dormant_event]
    reactivated_at = deadline + TICK
    assert deliver(
        job, make_transaction(8, reactivated_at), make_transaction(7, reactivated_at)
    ) == [dormant_event, (1, reactivated_at, "reactivated", 7)]


def test_high_volume_card_sends_few_rows_to_stateful_operator(spark):
    uses = (
        spark.range(50_000, numPartitions=2)
        .selectExpr("1L", "id", "id + 1", "id + 2")
        .toDF(*CardUse._fields)
    )
    retained_times = [
        posted_at
        for _, posted_at, *_ in tuples(keep_first_and_last_uses(uses, silence=20_000))
    ]
    assert retained_times == [0, 19_999, 20_000, 24_999, 25_000, 39_999, 40_000, 49_999]


def test_review_is_overdue_once_slower_stream_passes_deadline(deliver):
    deadline = START + 30 * DAY
    job = run_stream_overdue_reviews
    transactions = [
        make_transaction(transaction_id, START) for transaction_id in range(5)
    ]
    assert deliver(job, *transactions) == []
    initial_reviews = (
        make_review(0, START - TICK),
        make_review(1, START),
        make_review(2, deadline),
    )
    assert (
        deliver(
            job,
            *transactions,
            make_transaction(9, deadline + 9 * DAY),
            reviews=initial_reviews,
        )
        == []
    )
    overdue = deliver(
        job, reviews=(make_review(3, deadline), make_review(4, deadline + TICK))
    )
    assert overdue == [(0, 1, 1, deadline), (4, 1, 1, deadline)]


def test_early_reviews_are_buffered_until_transactions_arrive(deliver):
    job = run_stream_overdue_reviews
    assert (
        deliver(
            job,
            reviews=(make_review(1, START + DAY), make_review(9, START + 300 * DAY)),
        )
        == []
    )
    overdue = deliver(
        job,
        make_transaction(1, START),
        make_transaction(2, START),
        make_transaction(3, START + 30 * DAY + TICK),
    )
    assert overdue == [(2, 1, 1, START + 30 * DAY)]


@pytest.mark.parametrize(
    ("name", "stream", "states", "size", "most"),
    [
        (
            "stream_merchant_settlements",
            "settlements",
            [{"operatorId": n} for n in range(3)],
            "count(*)",
            230,
        ),
        (
            "stream_card_dormancy",
            "dormancy_events",
            [{}],
            "sum(size(value.groupState.last_uses))",
            5,
        ),
        (
            "stream_overdue_reviews",
            "overdue_reviews",
            [{"joinSide": "left"}, {"joinSide": "right"}],
            "count(*)",
            230,
        ),
    ],
)
def test_state_stays_bounded_as_output_grows(
    spark, deliver, tmp_path, name, stream, states, size, most
):
    transactions = [
        make_transaction(day, START + day * DAY, card_id=day // 70 % 5)
        for day in range(800)
    ]
    reviews = tuple(
        make_review(day, START + (day + 1) * DAY) for day in range(0, 800, 2)
    )
    assert (
        len(deliver(JOBS[name], *transactions, reviews=reviews, batches=8))
        > 3 * most // 2
    )
    checkpoint = get_checkpoint_path(Store(spark, str(tmp_path / "out")), stream)
    for batch_id in (3, 7):
        state_dfs = [
            spark.read.load(checkpoint, "statestore", batchId=batch_id, **state_options)
            for state_options in states
        ]
        assert (
            0
            < sum(state_df.selectExpr(size).first()[0] for state_df in state_dfs)
            <= most
        )
