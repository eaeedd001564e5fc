from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from cardlens.storage.files import Location
from cardlens.storage.layout import range_partition_id
from cardlens.storage.scratch import (
    clear_scratch,
    discard,
    materialize,
    materialize_step,
    get_scratch_root,
)
from cardlens.storage.store import PART, TOMBSTONE_COLUMN, Store
from tests.support import (
    Stop,
    create_df,
    read_parquet_rows,
    list_scratch_dirs,
    fail_at_commit,
    tuples,
    unreadable,
)

ROW_SCHEMA = "key bigint, value string"


def test_republish_is_visible_to_external_readers_and_retains_old_files(
    spark, tmp_path
):
    Store(spark, str(tmp_path)).publish(
        "report", create_df(spark, ROW_SCHEMA, [(1, "old")])
    )
    store = Store(spark, str(tmp_path))
    assert tuples(
        store.publish("report", create_df(spark, ROW_SCHEMA, [(2, "new")]))
    ) == [(2, "new")]
    assert tuples(spark.read.parquet(str(tmp_path / "report"))) == [(2, "new")]
    assert pq.read_table(tmp_path / "report").to_pylist() == [
        {"key": 2, "value": "new"}
    ]
    assert tuples(spark.read.parquet(*store.unused_folders())) == [(1, "old")]


def test_next_writer_recovers_commit_interrupted_before_move(spark, tmp_path):
    Store(spark, str(tmp_path)).publish(
        "report", create_df(spark, ROW_SCHEMA, [(1, "old")])
    )
    with pytest.raises(Stop), fail_at_commit(2, committed=True):
        Store(spark, str(tmp_path)).publish(
            "report", create_df(spark, ROW_SCHEMA, [(2, "new")])
        )
    assert tuples(Store(spark, str(tmp_path)).read("report")) == [(2, "new")]
    Store(spark, str(tmp_path)).publish("other", create_df(spark, ROW_SCHEMA, []))
    assert tuples(spark.read.parquet(str(tmp_path / "report"))) == [(2, "new")]


def test_publish_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "report").mkdir()
    with pytest.raises(FileExistsError, match="not as a table"):
        Store(spark, str(tmp_path)).publish("report", create_df(spark, ROW_SCHEMA, []))


def test_merge_rewrites_only_specified_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    partition_expr = range_partition_id("key", [10, 20, 30])

    def merge(rows: list[tuple], partition_ids: list[int]) -> None:
        with store.commit() as commit:
            commit.merge(
                "keyed",
                create_df(spark, f"{ROW_SCHEMA}, {TOMBSTONE_COLUMN} boolean", rows),
                ["key"],
                partition_expr,
                partition_ids,
            )

    merge([(9, "a", False), (10, "a", False), (19, "a", False), (20, "a", False)], [])
    with pytest.raises(ValueError, match="not named"):
        merge([(1, "b", False)], [1])
    with unreadable(store.read("keyed", [0])):
        merge([(10, "b", False), (20, None, True), (99, "b", False)], [1, 2, 3])
    assert tuples(store.read("keyed")) == [(9, "a"), (10, "b"), (19, "a"), (99, "b")]


def upsert_values(store: Store, values: dict[int, str | None]) -> None:
    updates_df = create_df(
        store.spark,
        f"{ROW_SCHEMA}, {TOMBSTONE_COLUMN} boolean",
        [(*row, row[1] is None) for row in values.items()],
    )
    with store.commit() as commit:
        commit.merge(
            "keyed",
            updates_df,
            ["key"],
            range_partition_id("key", [10, 20, 30]),
            {key // 10 for key in values},
        )


def test_merge_is_visible_to_all_readers_and_commit_log_omits_partitions(
    spark, tmp_path
):
    upsert_values(Store(spark, str(tmp_path)), {1: "a", 11: "a", 21: "a"})
    stale_store = Store(spark, str(tmp_path))
    upsert_values(Store(spark, str(tmp_path)), {11: "b", 21: None, 31: "b"})
    assert tuples(spark.read.parquet(str(tmp_path / "keyed"))) == [
        (1, "a", 0),
        (11, "b", 1),
        (31, "b", 3),
    ]
    assert sorted(pq.read_table(tmp_path / "keyed")["key"].to_pylist()) == [1, 11, 31]
    assert tuples(stale_store.read("keyed", [1, 2])) == [(11, "b")]
    assert [
        PART in file.read_text() for file in (tmp_path / "_commits").glob("*.json")
    ] == [False, False]


@pytest.mark.parametrize("moves", range(5))
def test_merge_interrupted_between_moves_reads_consistently_and_recovers(
    spark, tmp_path, monkeypatch, moves
):
    original_move = Location.move_to
    allowed_moves = iter(range(moves))

    def move_or_fail(source: Location, target: Location) -> None:
        if next(allowed_moves, None) is None:
            raise Stop
        original_move(source, target)

    upsert_values(Store(spark, str(tmp_path)), {1: "a", 11: "a", 21: "a"})
    with pytest.raises(Stop), monkeypatch.context() as patched:
        patched.setattr(Location, "move_to", move_or_fail)
        upsert_values(Store(spark, str(tmp_path)), {11: "b", 21: None, 31: "b"})
    store = Store(spark, str(tmp_path))
    expected = [(1, "a"), (11, "b"), (31, "b")]
    assert tuples(store.read("keyed")) == expected
    with store.commit():
        assert (
            tuples(spark.read.parquet(str(tmp_path / "keyed")).drop(PART)) == expected
        )


def test_aborted_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.commit(progress={"batch": 1}) as commit:
        commit.replace("a", create_df(spark, ROW_SCHEMA, [(1, "old")]))
    with pytest.raises(KeyboardInterrupt), store.commit(
        progress={"batch": 2}
    ) as commit:
        commit.replace("a", create_df(spark, ROW_SCHEMA, [(1, "new")]))
        commit.replace("b", create_df(spark, ROW_SCHEMA, [(1, "new")]))
        raise KeyboardInterrupt
    reopened = Store(spark, str(tmp_path))
    assert (
        tuples(reopened.read("a")),
        "b" in reopened,
        reopened.progress["batch"],
    ) == ([(1, "old")], False, 1)


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    stale_writer = Store(spark, str(tmp_path))
    writer.publish("a", create_df(spark, ROW_SCHEMA, [(1, "one")]))
    with pytest.raises(FileExistsError):
        stale_writer.publish("a", create_df(spark, ROW_SCHEMA, [(1, "other")]))
    assert tuples(Store(spark, str(tmp_path)).read("a")) == [(1, "one")]


def test_external_readers_see_exact_rows_after_merge_and_append(spark, tmp_path):
    batches = [
        ([(9, None, True)], []),
        (
            [(1, "a", False), (2, "a", False), (None, "a", False)],
            [(None, "a"), (1, "a"), (2, "a")],
        ),
        ([(1, None, True), (None, "b", False)], [(None, "b"), (2, "a")]),
        ([(2, None, True), (None, None, True)], []),
        ([(4, "e", False)], [(4, "e")]),
    ]
    for batch_id, (batch, expected) in enumerate(batches):
        with Store(spark, str(tmp_path)).commit() as commit:
            commit.merge(
                "keyed",
                create_df(spark, f"{ROW_SCHEMA}, {TOMBSTONE_COLUMN} boolean", batch),
                ["key"],
                lit(0),
                [0],
            )
            commit.append("log", create_df(spark, "number int", [(batch_id,)]))
            assert tuples(commit.read("log")) == [(i,) for i in range(batch_id + 1)]
        assert (
            read_parquet_rows(tmp_path / "keyed")
            == tuples(Store(spark, str(tmp_path)).read("keyed"))
            == expected
        )
    assert read_parquet_rows(tmp_path / "log") == [(batch_id,) for batch_id in range(5)]


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_folders(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_file = Path(
        materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
    )
    unrelated_dir = scratch_file.parents[1] / "someone-elses"
    unrelated_dir.mkdir()
    assert scratch_file.is_relative_to(checkpoint_dir)
    clear_scratch(spark)
    assert unrelated_dir.exists() and not scratch_file.exists()


def test_materialize_step_keeps_only_result_and_cleans_up_on_failure(spark):
    input_df = materialize(spark.range(3, numPartitions=1))
    initial_dirs = list_scratch_dirs(spark)

    def divide_by_shifted_ids(shift: int):
        shifted_df = materialize_step(
            spark, lambda: materialize(input_df).selectExpr(f"id + {shift} AS id")
        )
        return shifted_df.selectExpr("6 div id")

    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        materialize_step(spark, lambda: materialize(divide_by_shifted_ids(0)))
    assert list_scratch_dirs(spark) == initial_dirs
    assert tuples(materialize_step(spark, lambda: divide_by_shifted_ids(1))) == [
        (2,),
        (3,),
        (6,),
    ]
    assert len(list_scratch_dirs(spark) ^ initial_dirs) == 1 and input_df.count() == 3


def test_discard_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = materialize(spark.range(3))
    published_df = Store(spark, str(tmp_path)).publish("a", spark.range(3))
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (scratch_df, published_df)
    ]
    discard(scratch_df, published_df)
    assert [file.exists() for file in files] == [False, True]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
