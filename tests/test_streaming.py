"""Streaming jobs produce the same result regardless of arrival order, batch size and restarts."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardlens.definitions import load_sql_definitions
from cardlens.jobs import discover_jobs
from cardlens.storage.store import PART, Store
from cardlens.streaming.limits import run_stream_limit_crossings
from cardlens.streaming.sessions import run_stream_client_sessions
from tests.awkward_data import generate_edge_case_datasets
from tests.support import (
    append_rows,
    assert_matches_sql,
    at,
    make_datasets,
    read_parquet_rows,
    fail_at_commit,
    tuples,
    unreadable,
)

JOBS = discover_jobs()
DEFINITIONS = load_sql_definitions()
STREAMED_DATASETS = ("transactions_data", "fraud_reviews", "client_files")

# Streaming jobs that accept out-of-order rows, mapped to their output tables.
OUTPUT_TABLES = {
    "stream_card_alerts": "card_alerts",
    "stream_card_bursts": "card_bursts",
    "stream_client_files": "transactions",
    "stream_client_sessions": "client_sessions",
    "stream_daily_category_spend": "daily_category_spend",
    "stream_graph_edges": "edges",
    "stream_limit_crossings": "limit_crossings",
    "stream_review_matches": "review_matches",
}


def deliver_in_batches(data_dir, num_batches: int):
    """Write the randomly ordered edge-case datasets to `data_dir`, yielding after each batch."""
    datasets = generate_edge_case_datasets(seed=2)
    yield make_datasets(
        data_dir,
        **datasets
        | {name: datasets[name][::num_batches] for name in STREAMED_DATASETS},
    )
    for batch_index in range(1, num_batches):
        for name in STREAMED_DATASETS:
            append_rows(data_dir, name, datasets[name][batch_index::num_batches])
        yield str(data_dir)


@pytest.mark.parametrize("name", sorted(OUTPUT_TABLES))
def test_out_of_order_rows_match_sql_across_batches_and_restarts(spark, tmp_path, name):
    batches = deliver_in_batches(tmp_path / "data", 3)
    output = str(tmp_path / "out")
    JOBS[name](spark, next(batches), output=output)
    *_, data = batches
    assert_matches_sql(
        JOBS[name](spark, data, output=output, files_per_batch=1),
        DEFINITIONS[name],
        data,
    )
    result = JOBS[name](spark, data, output=output)
    assert_matches_sql(result, DEFINITIONS[name], data)
    assert read_parquet_rows(
        tmp_path / "out" / OUTPUT_TABLES[name], *result.columns
    ) == tuples(result)


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize(
    "name",
    [
        "stream_card_alerts",
        "stream_client_files",
        "stream_client_sessions",
        "stream_graph_edges",
    ],
)
def test_recovers_from_failure_before_or_after_commit(spark, tmp_path, name, committed):
    (*_, data), output = deliver_in_batches(tmp_path / "data", 3), str(tmp_path / "out")
    with pytest.raises(StreamingQueryException), fail_at_commit(2, committed):
        JOBS[name](spark, data, output=output, files_per_batch=1)
    assert_matches_sql(JOBS[name](spark, data, output=output), DEFINITIONS[name], data)


def make_transaction(
    transaction_id: int,
    time: str,
    amount: str = "$10",
    day: str = "2019-06-01",
    payer: int = 1,
) -> dict:
    ts = at(f"{day} {time}")
    ids = {"transaction_id": transaction_id, "client_id": payer, "card_id": payer}
    return ids | {"ts": ts, "posted_at": ts, "amount": amount}


@pytest.mark.parametrize(
    ("name", "table", "is_touched"),
    [
        ("stream_limit_crossings", "ledger", "card_id = 1 AND month(month) = 6"),
        (
            "stream_client_sessions",
            "client_sessions",
            "client_id = 1 AND month(session_start) = 6",
        ),
        ("stream_card_bursts", "card_quarters", "card_id = 1 AND month(quarter) = 6"),
    ],
)
def test_late_row_reads_only_affected_partition(
    spark, tmp_path, name, table, is_touched
):
    day_payer_pairs = [
        (day, payer) for day in ("2019-06-01", "2019-09-01") for payer in (1, 2, 3)
    ] * 4
    transactions = [
        make_transaction(i, "10:00", "$10", *pair)
        for i, pair in enumerate(day_payer_pairs)
    ]
    cards = [{"card_id": 1, "credit_limit": "$45"}]
    data = make_datasets(
        tmp_path / "data", transactions_data=transactions, card_data=cards
    )
    JOBS[name](spark, data, output=str(tmp_path / "out"), buckets=50)
    append_rows(tmp_path / "data", "transactions_data", [make_transaction(99, "10:20")])
    store = Store(spark, str(tmp_path / "out"))
    partitions = tuples(
        spark.read.parquet(f"{store.path}/{table}").select(PART).distinct()
    )
    unaffected_partitions = [
        part
        for (part,) in partitions
        if store.read(table, [part]).filter(is_touched).isEmpty()
    ]
    with unreadable(store.read(table, unaffected_partitions)):
        result = JOBS[name](spark, data, output=str(tmp_path / "out"))
    assert len(unaffected_partitions) == 5 and not result.isEmpty()
    assert tuples(
        spark.read.parquet(f"{store.path}/{name.removeprefix('stream_')}").drop(PART)
    ) == tuples(result)
    assert_matches_sql(result, DEFINITIONS[name], data)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_limit_crossings", "ledger"),
        ("stream_card_bursts", "card_quarters"),
        ("stream_client_sessions", "client_sessions"),
    ],
)
def test_twenty_daily_batches_write_each_row_at_most_twice(
    spark, tmp_path, name, table
):
    append_rows(tmp_path / "data", "card_data", [{"card_id": 1, "credit_limit": "$45"}])
    for day in range(1, 21):
        transactions = [
            make_transaction(
                10 * day + payer, "10:00", day=f"2019-06-{day:02d}", payer=payer
            )
            for payer in range(3)
        ]
        append_rows(tmp_path / "data", "transactions_data", transactions)
    JOBS[name](
        spark, str(tmp_path / "data"), output=str(tmp_path / "out"), files_per_batch=1
    )
    files = (tmp_path / "out").glob(f"**/{table}/**/*.parquet")
    assert 60 <= sum(pq.read_metadata(file).num_rows for file in files) <= 2 * 60


def test_session_spans_weeks_across_batches(spark, tmp_path):
    for start, end in ((0, 2), (2, 1000), (1000, 1001)):
        timestamps = [
            at("2019-06-01") + i * timedelta(minutes=30) for i in range(start, end)
        ]
        rows = [
            make_transaction(start + i, str(ts.time()), day=str(ts.date()))
            for i, ts in enumerate(timestamps)
        ]
        append_rows(tmp_path / "data", "transactions_data", rows)
        sessions = run_stream_client_sessions(
            spark, str(tmp_path / "data"), output=str(tmp_path / "out")
        )
        assert tuples(sessions) == [
            (1, at("2019-06-01"), timestamps[-1], end, 10 * end)
        ]


def test_late_row_merges_two_sessions(spark, tmp_path):
    data = make_datasets(
        tmp_path / "data",
        transactions_data=[make_transaction(1, "10:00"), make_transaction(2, "11:00")],
    )
    assert (
        run_stream_client_sessions(spark, data, output=str(tmp_path / "out")).count()
        == 2
    )
    append_rows(
        tmp_path / "data",
        "transactions_data",
        [make_transaction(3, "10:30"), make_transaction(1, "10:00")],
    )
    sessions = run_stream_client_sessions(spark, data, output=str(tmp_path / "out"))
    assert tuples(sessions) == [
        (1, at("2019-06-01 10:00"), at("2019-06-01 11:00"), 3, 30)
    ]


def test_only_earlier_posted_refund_retracts_limit_crossing(spark, tmp_path):
    def append_and_get_crossings(*transactions: dict) -> list[tuple]:
        append_rows(tmp_path / "data", "transactions_data", list(transactions))
        crossings = run_stream_limit_crossings(
            spark, str(tmp_path / "data"), output=str(tmp_path / "out")
        )
        return tuples(crossings.select("month", "transaction_id", "running_amount"))

    append_rows(tmp_path / "data", "card_data", [{"card_id": 1, "credit_limit": "$10"}])
    assert append_and_get_crossings(
        make_transaction(1, "10:00"), make_transaction(2, "11:00")
    ) == [(date(2019, 6, 1), 2, 20)]
    assert append_and_get_crossings(make_transaction(3, "12:00", "-$10")) == [
        (date(2019, 6, 1), 2, 20)
    ]
    assert append_and_get_crossings(make_transaction(4, "09:00", "-$10")) == []
