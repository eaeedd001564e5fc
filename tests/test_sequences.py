"""Check that skew-aware operators match plain windows and joins, and actually split skewed keys."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    when,
)

from cardlens.operators.ranks import exact_quantiles, rank_counts
from cardlens.operators.sequences import (
    SLICE_COLUMN,
    with_window_measures,
    lead_value,
    latest,
    total_sum,
    previous,
    running_sum,
    with_trailing_sums,
    with_slices,
)
from cardlens.operators.skew import (
    TASK_ROWS_SETTING,
    heavy_keys,
    look_up,
    skew_many_to_many_join,
)
from cardlens.session import preferring
from tests.support import assert_same_rows, create_df, tuples

SEQUENCE_SCHEMA = "id bigint, key string, time bigint, value bigint"


@pytest.fixture
def events():
    rng = random.Random(0)
    keys = ["heavy"] * 6 + [None] * 2 + ["a", "b"]
    times = [5] * 9 + list(range(20))
    values = [None] * 3 + [-2, 7]
    return [
        (
            i,
            rng.choice(keys) if i > 3 else "rare",
            rng.choice(times),
            rng.choice(values),
        )
        for i in range(400)
    ]


def test_sliced_window_measures_match_plain_window(spark, as_if_large, events):
    df = create_df(spark, SEQUENCE_SCHEMA, events)
    assert heavy_keys(df, ["key"], ["id"]) is not None
    sparse_col = when(col("id") % 97 == 0, col("id"))
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = df.select(
        "*",
        coalesce(F.sum("value").over(window), lit(0)),
        F.sum("value").over(Window.partitionBy("key")),
        lag("value").over(window),
        lead("value").over(window),
        last(sparse_col, ignorenulls=True).over(window),
    )
    measures = [
        running_sum("value"),
        total_sum("value"),
        previous("value"),
        lead_value("value"),
        latest(sparse_col),
    ]
    assert tuples(
        with_window_measures(
            df, ["key"], ["time", "id"], **dict(zip("abcde", measures))
        )
    ) == tuples(expected_df)


def test_splits_skewed_key_with_identical_timestamps(spark):
    df = spark.range(60_000).select(
        "id", greatest(col("id"), lit(20_000)).alias("key"), lit(0).alias("time")
    )
    with preferring(spark, {TASK_ROWS_SETTING: "2000"}):
        slice_sizes_df = (
            with_slices(df, ["key"], ["time", "id"])
            .groupBy("key", SLICE_COLUMN)
            .count()
        )
        assert slice_sizes_df.agg(F.max("count")).first()[0] < 4000


@pytest.mark.parametrize("shift", [0, 25, -40])
def test_trailing_sums_match_brute_force_across_period_boundaries(
    spark, as_if_large, events, shift
):
    events = [
        (event_id, key, time + shift, value) for event_id, key, time, value in events
    ]
    df = create_df(spark, SEQUENCE_SCHEMA, events)
    sums_df = with_trailing_sums(
        df, ["key"], "time", "id", n=(lit(1), 1), total=(col("value"), 4)
    )

    def get_window_values(row, span):
        return [
            other[3]
            for other in events
            if other[1] == row[1] and row[2] - span < other[2] <= row[2]
        ]

    assert_same_rows(
        tuples(sums_df),
        [
            (
                *row,
                len(get_window_values(row, 1)),
                sum(filter(None, get_window_values(row, 4))),
            )
            for row in events
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, events, how):
    df = create_df(spark, SEQUENCE_SCHEMA, events)
    lookup_df = create_df(
        spark, "key string, n int", [("heavy", 1), ("rare", 2), (None, 3)]
    )
    assert tuples(look_up(df, lookup_df, ["key"], ["id"], how)) == tuples(
        df.join(lookup_df, "key", how)
    )


def test_many_to_many_join_spreads_skewed_key_across_partitions(spark, as_if_large):
    df = create_df(spark, "id bigint, key int", [(i, 0) for i in range(60)])
    pairs_df = skew_many_to_many_join(
        df, df.withColumnRenamed("id", "other"), ["key"], ["id"]
    )
    partition_sizes = [
        n for _, n in tuples(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3600 and max(partition_sizes) < 2400


def test_quantiles_and_rank_counts_match_sorted_values(spark, as_if_large):
    values = [random.Random(i).randrange(150) for i in range(301)]
    df = create_df(
        spark,
        "id bigint, key int, value int",
        [(i, 1, value) for i, value in enumerate([*values, None])],
    )
    quantiles_df = exact_quantiles(
        df, ["key"], "value", low=Fraction(1, 4), middle=Fraction(1, 2)
    )
    assert tuples(quantiles_df) == [(1, sorted(values)[75], sorted(values)[150])]
    expected = [
        (i, sum(v < x for v in values), sum(v <= x for v in values), 301)
        for i, x in enumerate(values)
    ]
    assert tuples(rank_counts(df, "id", [], ["value"]).select("id", "value.*")) == [
        *expected,
        (301, None, None, None),
    ]
