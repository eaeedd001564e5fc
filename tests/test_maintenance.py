"""Check that stored tables reach the same state regardless of input batching, replays or interrupted runs."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, month

from cardlens.definitions import load_sql_definitions
from cardlens.graph.model import (
    run_build_graph_store,
    build_spending_edges,
    aggregate_spending,
)
from cardlens.maintenance import fixes, monthly, reconciliation, users
from cardlens.plans.categories import run_spend_by_category
from cardlens.plans.quality import run_curate_transactions
from cardlens.session import preferring
from cardlens.sources.datasets import Datasets
from cardlens.storage.store import Store
from tests.support import (
    Stop,
    append_rows,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_datasets,
    read_parquet_rows,
    shuffled_rows,
    fail_at_commit,
    tuples,
    unreadable,
)

SQL_DEFINITIONS = load_sql_definitions()


def test_fixes_are_independent_of_order_and_batching(spark, awkward_data):
    datasets = Datasets(spark, awkward_data)
    store = Store(spark)
    fixes.init_transactions(store, datasets, parts=5)
    for batch in (2, 0, 1, 0):
        fixes.apply_fixes(
            store,
            datasets.typed("transaction_fixes").filter(col("fix_id") % 3 == batch),
        )
    assert_matches_sql(
        store.read("transactions"),
        SQL_DEFINITIONS["merge_transaction_fixes"],
        awkward_data,
    )


def test_fix_reads_only_its_partition_and_result_needs_no_shuffle(
    spark, small_data, capsys
):
    datasets = Datasets(spark, small_data)
    store = Store(spark)
    fixes.init_transactions(store, datasets, parts=4)
    target_id = store.read("transactions", [1]).first().transaction_id
    changes = {
        "transaction_id": lit(target_id).cast("bigint"),
        "voided": lit(False),
        "mcc": lit("0001"),
    }
    with unreadable(store.read("transactions", [0, 2, 3])):
        fixes.apply_fixes(
            store, datasets.typed("transaction_fixes").withColumns(changes)
        )
    merged_df = store.read("transactions")
    merged_df.explain()
    assert (
        "Exchange" not in capsys.readouterr().out
        and merged_df.count() == datasets.transactions().count()
    )
    assert tuples(
        merged_df.filter("origin <> 'kept'").select("transaction_id", "mcc")
    ) == [(target_id, "0001")]


def test_interrupted_merge_preserves_previous_table(spark, awkward_data, tmp_path):
    with pytest.raises(Stop), fail_at_commit(2):
        fixes.run_merge_transaction_fixes(spark, awkward_data, output=str(tmp_path))
    origin_counts_df = (
        Store(spark, str(tmp_path)).read("transactions").groupBy("origin").count()
    )
    assert tuples(origin_counts_df) == [
        ("kept", Datasets(spark, awkward_data).transactions().count())
    ]
    merged_df = fixes.run_merge_transaction_fixes(
        spark, awkward_data, output=str(tmp_path)
    )
    assert_matches_sql(
        merged_df, SQL_DEFINITIONS["merge_transaction_fixes"], awkward_data
    )


def test_edge_refresh_is_idempotent_and_matches_full_rebuild(
    spark, awkward_data, tmp_path
):
    assert (
        fixes.run_refresh_graph_edges(
            spark, awkward_data, output=str(tmp_path), parts=3
        ).count()
        > 0
    )
    assert (
        fixes.run_refresh_graph_edges(spark, awkward_data, output=str(tmp_path)).count()
        == 0
    )
    datasets = Datasets(spark, awkward_data)
    store = Store(spark, str(tmp_path))
    rebuilt_df = build_spending_edges(
        aggregate_spending(store.read("transactions")),
        datasets.card_ids(),
        datasets.categories(),
    )
    assert tuples(store.read("edges")) == tuples(rebuilt_df)


def test_user_merge_resumes_and_ignores_replayed_batch(spark, awkward_data, tmp_path):
    with pytest.raises(Stop), fail_at_commit(3):
        users.run_merge_user_updates(spark, awkward_data, output=str(tmp_path))
    assert 0 < Store(spark, str(tmp_path)).progress[users.LAST_UPDATE] < 149
    users.run_merge_user_updates(spark, awkward_data, output=str(tmp_path))
    store = Store(spark, str(tmp_path))
    users.apply_user_updates(
        store,
        Datasets(spark, awkward_data).typed("user_updates").filter("update_id < 50"),
    )
    assert_matches_sql(
        users.current_profiles(store),
        SQL_DEFINITIONS["merge_user_updates"],
        awkward_data,
    )
    assert read_parquet_rows(tmp_path / "profiles", "id") == tuples(
        users.current_profiles(store).select("id")
    )


def test_monthly_load_resumes_and_skips_completed_batches(
    spark, awkward_data, tmp_path
):
    with pytest.raises(Stop), fail_at_commit(3):
        monthly.run_load_monthly(spark, awkward_data, output=str(tmp_path))
    assert monthly.completed_batches(Store(spark, str(tmp_path))) == [
        date(2018, 12, 1),
        date(2019, 1, 1),
    ]
    monthly.run_load_monthly(spark, awkward_data, output=str(tmp_path))
    store = Store(spark, str(tmp_path))
    (open_month,) = monthly.load_posting_months(
        store, Datasets(spark, awkward_data).transactions()
    )
    assert open_month > max(monthly.completed_batches(store))
    assert_matches_sql(
        store.read(monthly.TOTALS_TABLE),
        SQL_DEFINITIONS["load_monthly_with_restart"],
        awkward_data,
    )


def test_monthly_load_includes_rows_appended_to_latest_posting_month(spark, tmp_path):
    def append_and_load(*days: str) -> list[tuple]:
        rows = [
            dict(transaction_id=day.toordinal(), ts=day, posted_at=day, amount="$5")
            for day in map(at, days)
        ]
        append_rows(tmp_path / "data", "transactions_data", rows)
        totals_df = monthly.run_load_monthly(
            spark, str(tmp_path / "data"), output=str(tmp_path / "out")
        )
        return tuples(totals_df.select(month("month"), "n_tx", "net_amount"))

    assert append_and_load("2019-01-01") == [(1, 1, 5)]
    assert append_and_load("2019-01-02") == [(1, 2, 10)]
    assert append_and_load("2019-01-03", "2019-02-01") == [(1, 3, 15), (2, 1, 5)]
    assert append_and_load("2019-01-03", "2019-02-02") == [(1, 3, 15), (2, 2, 10)]


def test_erasure_writes_no_receipt_while_old_version_contains_user(spark, tmp_path):
    data_dir = make_datasets(tmp_path / "data", user_data=[{"id": 1}, {"id": 2}])
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert users.run_erase_deleted_users(
            spark, data_dir, output=output_dir
        ).isEmpty()
    append_rows(
        tmp_path / "data",
        "user_updates",
        [dict(update_id=1, changed_at=at("2019-01-01"), deleted=True, id=1)],
    )
    with pytest.raises(FileExistsError, match="replaced-by-00000002.*out/user_data"):
        users.run_erase_deleted_users(spark, data_dir, output=output_dir)
    assert Store(spark, output_dir).read("receipts").isEmpty()


def test_erasure_preserves_unrelated_rows(spark, awkward_data, tmp_path):
    erased_ids = {
        row[0]
        for row in tuples(
            users.run_erase_deleted_users(spark, awkward_data, output=str(tmp_path))
        )
    }
    assert erased_ids
    for name, (user_col, _, _) in users.ERASABLE_DATASETS.items():
        raw_df = Datasets(spark, awkward_data).raw(name)
        expected = [
            row
            for row in tuples(raw_df)
            if row[raw_df.columns.index(user_col)] not in erased_ids
        ]
        assert_same_rows(tuples(Store(spark, str(tmp_path)).read(name)), expected)


def test_curation_is_idempotent(spark, awkward_data, tmp_path):
    def curate():
        run_curate_transactions(spark, awkward_data, output=str(tmp_path))
        return [
            pq.read_table(tmp_path / name).sort_by("transaction_id")
            for name in ("clean", "quarantine")
        ]

    assert curate() == curate()
    clean_df, quarantine_df = (
        Store(spark, str(tmp_path)).read(name) for name in ("clean", "quarantine")
    )
    assert dict(clean_df.dtypes)["amount"] == "decimal(18,2)"
    assert ("n/a", "bad_amount") in tuples(quarantine_df.select("raw_amount", "status"))


def test_curation_shuffles_transactions_once_with_large_dimension_tables(
    spark, tmp_path
):
    client_card_pairs = [(1, 1)] * 50_000 + [(-1, None), (1, None), (1, -1), (1, 2)]
    base_row = {"ts": at("2019-06-01"), "amount": "$1.00"}
    data_dir = make_datasets(
        tmp_path,
        transactions_data=[
            base_row | dict(transaction_id=i, client_id=a, card_id=b)
            for i, (a, b) in enumerate(client_card_pairs)
        ],
        user_data=[{"id": i} for i in range(5000)],
        card_data=[{"card_id": i, "client_id": i} for i in range(5000)],
    )
    with preferring(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    ), shuffled_rows(spark) as shuffle_row_counts:
        statuses_df = run_curate_transactions(spark, data_dir)
    expected_errors = ["unknown_user", "unknown_card", "unknown_card", "wrong_owner"]
    assert [status for *_, status in tuples(statuses_df)] == [
        "clean"
    ] * 50_000 + expected_errors
    assert sum(count >= 50_000 for count in shuffle_row_counts) == 1


def test_downstream_jobs_read_corrected_and_clean_tables_without_shuffle(
    spark, awkward_data, tmp_path, capsys
):
    first_run_rows = tuples(
        reconciliation.run_reconcile_monthly_spend(
            spark, awkward_data, output=str(tmp_path)
        )
    )
    report_df = reconciliation.run_reconcile_monthly_spend(
        spark, awkward_data, output=str(tmp_path)
    )
    assert tuples(report_df) == first_run_rows
    n_clean, n_quarantined = report_df.groupBy().sum("n_clean", "n_quarantined").first()
    for source, count in (
        (str(tmp_path), n_clean + n_quarantined),
        (f"transactions_data={tmp_path}/clean", n_clean),
    ):
        data_sources = f"{source},{awkward_data}"
        Datasets(spark, data_sources).transactions("amount").explain()
        assert "Exchange" not in capsys.readouterr().out
        assert (
            run_spend_by_category(spark, data_sources).groupBy().sum("n_tx").first()[0]
            == count
        )
    assert (
        run_build_graph_store(spark, data_sources)
        .filter("kind = 'spent_in'")
        .first()
        .n_rows
        > 0
    )


def test_unbalanced_totals_are_not_committed(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        reconciliation,
        "with_status",
        lambda df, *_: df.limit(5).selectExpr("*", "'clean' status"),
    )
    with pytest.raises(RuntimeError, match="do not balance"):
        reconciliation.run_reconcile_monthly_spend(
            spark, awkward_data, output=str(tmp_path)
        )
    assert not Store(spark, str(tmp_path)).tables


def test_rerun_after_failed_commit_builds_complete_graph(spark, awkward_data, tmp_path):
    with pytest.raises(Stop), fail_at_commit(1):
        run_build_graph_store(spark, awkward_data, output=str(tmp_path))
    assert not Store(spark, str(tmp_path)).tables
    summary_df = run_build_graph_store(spark, awkward_data, output=str(tmp_path))
    assert_matches_sql(summary_df, SQL_DEFINITIONS["build_graph_store"], awkward_data)
