"""Tests for outputs read by later sessions and other tools: bucketed tables, dated releases and the graph export."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from cardlens.definitions import load_sql_definitions
from cardlens.graph import export
from cardlens.maintenance.releases import run_publish_dated_releases
from cardlens.plans.clients import run_client_summary
from cardlens.plans.portfolio import (
    JOIN_SETTINGS,
    owner_portfolios,
    run_card_portfolio_report,
)
from cardlens.session import preferring
from cardlens.sources.client_tables import (
    IS_LARGE_COLUMN,
    TABLE_KEYS,
    read_client_table,
)
from cardlens.storage.files import Location
from cardlens.storage.store import Store
from tests.awkward_data import BUSY_CLIENT, generate_edge_case_datasets
from tests.support import (
    Stop,
    append_rows,
    assert_matches_sql,
    at,
    create_df,
    make_datasets,
    read_parquet_rows,
    query_duckdb,
    tuples,
)

SQL_DEFINITIONS = load_sql_definitions()


def executed_plan(rows: DataFrame) -> str:
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()


def test_new_session_joins_bucketed_tables_by_client_without_shuffle(
    spark, small_data, tmp_path
):
    run_card_portfolio_report(
        spark, small_data, output=str(tmp_path / "it's here"), buckets=5
    )
    new_session = spark.newSession()
    assert not new_session.catalog.listTables()
    users_df, cards_df, tx_df = (
        read_client_table(Store(new_session, str(tmp_path / "it's here")), name)
        for name in TABLE_KEYS
    )
    with preferring(
        new_session, JOIN_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = tx_df.join(users_df, tx_df.client_id == users_df.id).select(
            "transaction_id", "credit_score"
        )
        for plan in map(
            executed_plan, (joined_df, owner_portfolios(users_df, cards_df, tx_df))
        ):
            assert "SortMergeJoin" in plan and "Exchange" not in plan
    expected = query_duckdb(
        small_data,
        "SELECT transaction_id, credit_score FROM tx JOIN users ON id = client_id",
    )
    assert tuples(joined_df) == expected
    single_client_df = cards_df.filter("client_id = 7").groupBy("client_id").count()
    assert "SelectedBucketsCount: 1 out of 5" in executed_plan(single_client_df)


def test_large_clients_are_stored_separately_and_rerun_is_idempotent(
    spark, awkward_data, as_if_large, tmp_path
):
    def run_report() -> list:
        run_card_portfolio_report(spark, awkward_data, output=str(tmp_path))
        return [
            repr(read_parquet_rows(tmp_path / table))
            for table in (*TABLE_KEYS, "card_portfolio_report")
        ]

    assert run_report() == run_report()
    assert read_parquet_rows(tmp_path / "transactions") == query_duckdb(
        awkward_data, "FROM tx"
    )
    store = Store(spark, str(tmp_path))
    flags = {
        row
        for name in TABLE_KEYS
        for row in tuples(
            read_client_table(store, name).select(TABLE_KEYS[name][0], IS_LARGE_COLUMN)
        )
    }
    assert (
        len(flags) == len(dict(flags))
        and dict(flags)[BUSY_CLIENT]
        and not dict(flags)[100]
    )


def read_file_contents(folder: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in folder.rglob("*") if file.is_file()}


def test_new_release_preserves_earlier_releases_and_is_valid_job_input(spark, tmp_path):
    data_dir = make_datasets(tmp_path / "data", **generate_edge_case_datasets())
    output_dir = tmp_path / "out"
    run_publish_dated_releases(
        spark, data_dir, output=str(output_dir), days=[date(2019, 7, 1)]
    )
    first_release = read_file_contents(output_dir / "2019-07-01")
    late_record = {
        "transaction_id": 9999,
        "client_id": 1,
        "posted_at": at("2019-08-01"),
    }
    append_rows(tmp_path / "data", "transactions_data", [late_record])
    result_df = run_publish_dated_releases(spark, data_dir, output=str(output_dir))
    assert_matches_sql(result_df, SQL_DEFINITIONS["publish_dated_releases"], data_dir)
    assert read_file_contents(output_dir / "2019-07-01") == first_release
    assert read_parquet_rows(output_dir / "current" / "transactions") == query_duckdb(
        data_dir, "SELECT * EXCLUDE (origin) FROM corrected_tx"
    )
    summary_df = run_client_summary(spark, str(output_dir / "2020-01-01"))
    release_df = result_df.filter("release = '2020-01-01'")
    assert tuples(summary_df.select("id", "n_tx")) == tuples(
        release_df.select("id", "n_tx")
    )


def test_interrupted_release_is_atomic_and_completes_on_rerun(
    spark, awkward_data, tmp_path, monkeypatch
):
    original_move = Location.move_to

    def move_or_fail(source: Location, target: Location) -> None:
        if re.search("2020-01-01.*/edges$", target.path):
            raise Stop
        original_move(source, target)

    with pytest.raises(Stop), monkeypatch.context() as patched:
        patched.setattr(Location, "move_to", move_or_fail)
        run_publish_dated_releases(spark, awkward_data, output=str(tmp_path))
    assert [folder.name for folder in tmp_path.glob("[!_]*")] == ["2019-07-01"]
    result_df = run_publish_dated_releases(spark, awkward_data, output=str(tmp_path))
    assert_matches_sql(
        result_df, SQL_DEFINITIONS["publish_dated_releases"], awkward_data
    )


def test_publish_rejects_existing_non_release_folder(spark, empty_data, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError, match="no release"):
        run_publish_dated_releases(spark, empty_data, output=str(tmp_path), days=[])


def test_graph_export_is_ordered_by_index_and_deterministic(
    spark, small_data, tmp_path
):
    tables = [
        export.INDEX,
        export.EDGES,
        *[f"{vtype}_attributes" for vtype in export.VERTEX_ATTRIBUTES],
    ]

    def run_export() -> list[dict]:
        export.run_export_numbered_graph(spark, small_data, output=str(tmp_path))
        return [pq.read_table(tmp_path / table).to_pydict() for table in tables]

    index, edges, *attributes = first_export = run_export()
    assert run_export() == first_export
    vertex_indexes = [
        vertex_index for table in attributes for vertex_index in table["vertex_index"]
    ]
    assert vertex_indexes == index["vertex_index"] == list(range(len(vertex_indexes)))
    for source, (start, end) in enumerate(
        zip(index["edge_offset"], [*index["edge_offset"][1:], None])
    ):
        assert set(edges["source"][start:end]) <= {source}
    assert attributes[-1]["text"] == [
        text for _, text in query_duckdb(small_data, "FROM mcc_codes")
    ]


@pytest.mark.parametrize(
    ("indexes", "edge", "fault"),
    [
        ([0, 2], (0, 0), "indexes"),
        ([0, 0, 2], (0, 0), "indexes"),
        ([0, 1], (0, 2), "edges"),
        ([0], (None, 0), "edges"),
    ],
)
def test_export_validation_rejects_index_gaps_and_dangling_edges(
    spark, indexes, edge, fault
):
    tables = {
        export.INDEX: create_df(
            spark, "vertex_index bigint", [(index,) for index in indexes]
        ),
        export.EDGES: create_df(spark, "source bigint, target bigint", [edge]),
    }
    with pytest.raises(ValueError, match=fault):
        export.validate_export(tables.get)
