"""Check that snapshot diffs are exact and shuffle only the ranges that differ."""

import math
import random
from collections import Counter

import pytest

from cardlens.cli import build_parser, execute
from cardlens.maintenance.snapshots import compare_snapshots
from cardlens.operators import differences
from cardlens.operators.differences import diff_rows
from tests.support import create_df, sort_rows, read_parquet_rows, shuffled_rows, tuples

SNAPSHOT_SCHEMA = "id bigint, a string, `b.c` string"


@pytest.mark.parametrize(
    "options", [{"key": "id"}, {"key": "b.c"}, {}, {"by_digests": False}]
)
def test_diff_matches_multiset_difference(spark, monkeypatch, scalable_plans, options):
    monkeypatch.setattr(differences, "FANOUT_BITS", 3)
    monkeypatch.setattr(differences, "LEAF_ROWS", 2)
    rng = random.Random(1)
    strings = [None, "", "x", "x "]
    ids = [None, -(2**63), 2**63 - 1, *[7] * 300, *range(-50, 900)]
    old = [(row_id, rng.choice(strings), rng.choice(strings)) for row_id in ids]
    new = (
        [row for row in old[1:] if rng.random() > 0.01]
        + rng.choices(old, k=5)
        + [(5000, None, None)] * 2
    )
    snapshots = create_df(spark, SNAPSHOT_SCHEMA, old), create_df(
        spark, SNAPSHOT_SCHEMA, new[::-1]
    ).select("`b.c`", "id", "a").repartition(3)
    diff_by_side = {
        "old": Counter(old) - Counter(new),
        "new": Counter(new) - Counter(old),
    }
    expected = sort_rows(
        (*row, side, surplus)
        for side, rows in diff_by_side.items()
        for row, surplus in rows.items()
    )
    assert tuples(diff_rows(*snapshots, **options)) == expected


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("1 AS a, int(NULL) AS b", "int(NULL) AS a, 1 AS b"),
        ("array(array(1), array(2)) AS a", "array(array(1, 2), array()) AS a"),
        ("array(struct(1, int(NULL))) AS a", "array(struct(int(NULL), 1)) AS a"),
        ("map(1, 2, 3, NULL) AS a", "map(1, NULL, 2, 3) AS a"),
    ],
)
def test_diff_distinguishes_rows_with_colliding_spark_hashes(spark, old, new):
    assert tuples(
        diff_rows(spark.sql(f"SELECT {old}"), spark.sql(f"SELECT {new}")).select("side")
    ) == [
        ("new",),
        ("old",),
    ]


def test_diff_handles_equal_values_empty_tables_and_schema_mismatch(spark):
    old_df, new_df = (
        create_df(spark, "x double", [(math.nan,), (zero,), (None,)])
        for zero in (0.0, -0.0)
    )
    assert (
        diff_rows(old_df, new_df).isEmpty()
        and diff_rows(old_df.limit(0), new_df.limit(0)).isEmpty()
    )
    assert (
        tuples(diff_rows(old_df.limit(0), new_df).select("side", "surplus"))
        == [("new", 1)] * 3
    )
    with pytest.raises(ValueError, match="differ in their columns"):
        diff_rows(old_df, new_df.selectExpr("float(x) AS x"))


def test_sparse_changes_shuffle_few_rows(spark, tmp_path):
    old_df = spark.range(1_000_000, numPartitions=4).selectExpr(
        "id", "id % 97 AS amount"
    )
    new_df = old_df.selectExpr(
        "id", "if(id IN (5, 500000, 999999), -1, amount) AS amount"
    )
    old_df.write.parquet(str(tmp_path / "old"))
    new_df.write.parquet(str(tmp_path / "new"))
    with shuffled_rows(spark) as shuffle_counts:
        actual = tuples(
            compare_snapshots(
                spark, str(tmp_path / "old"), new=str(tmp_path / "new"), key="id"
            )
        )
    assert [row[:2] for row in actual if row[2] == "new"] == tuples(
        new_df.exceptAll(old_df)
    )
    assert len(actual) == 6 and 0 < sum(shuffle_counts) < 20_000


def test_cli_writes_snapshot_diff(spark, tmp_path):
    for name, size in (("old", 3), ("new", 4)):
        spark.range(size).write.parquet(str(tmp_path / name))
    argv = [
        "compare_snapshots",
        f"{tmp_path}/old",
        "--new",
        f"{tmp_path}/new",
        "--output",
        f"{tmp_path}/out",
    ]
    execute(spark, build_parser().parse_args(argv))
    assert read_parquet_rows(tmp_path / "out" / "compare_snapshots") == [(3, "new", 1)]
