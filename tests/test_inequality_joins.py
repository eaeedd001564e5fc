"""Check inequality joins against nested-loop reference implementations."""

import random
from datetime import timedelta
from itertools import combinations, product

import numpy as np
import pytest
from cardlens.operators.intervals import overlap_join, overlapping_pairs
from cardlens.plans.spells import run_concurrent_card_use
from tests.support import at, create_df, make_datasets, sort_rows, tuples

INTERVAL_SCHEMA = "key int, id int, start bigint, end bigint"


def generate_intervals(seed: int) -> list[tuple]:
    """Generate intervals of widely varying length, including zero-length, open-ended, tied and invalid ones."""
    rng = random.Random(seed)
    starts = [
        rng.choice([-1, 1]) * rng.randrange(10 ** rng.randint(1, 12))
        for _ in range(150)
    ]
    ends = [
        rng.choice([None, start, start + rng.randrange(8 ** rng.randint(1, 15))])
        for start in starts
    ]
    intervals = list(zip(starts, ends))
    intervals += [
        (-(2**63), 2**63 - 1),
        (-(2**63), None),
        (2**63 - 1, None),
        (5, 5),
        (5, 5),
        (5, 4),
        (None, 9),
    ]
    return [
        (rng.choice([1, 1, 1, 2, None]), row_id, *interval)
        for row_id, interval in enumerate(intervals)
    ]


def intervals_overlap(a: tuple, b: tuple) -> bool:
    if None in (a[0], a[2], b[2]) or a[0] != b[0]:
        return False
    return all(end is None or max(a[2], b[2]) <= end for end in (a[3], b[3]))


@pytest.mark.parametrize("size", ["small", "large"])
def test_overlap_joins_match_nested_loop(spark, request, scalable_plans, size):
    if size == "large":
        request.getfixturevalue("as_if_large")
    left = generate_intervals(1)
    right = generate_intervals(2)
    joined_df = overlap_join(
        create_df(spark, INTERVAL_SCHEMA, left),
        create_df(spark, INTERVAL_SCHEMA, right),
        ["key"],
    )
    expected = sort_rows(
        (a[1], b[1]) for a, b in product(left, right) if intervals_overlap(a, b)
    )
    assert (
        tuples(joined_df.select("left.id", "right.id")) == expected
        and len(expected) > 1000
    )
    pairs_df = overlapping_pairs(
        create_df(spark, INTERVAL_SCHEMA, left), ["key"], "id"
    ).select("earlier.id", "later.id")
    assert sort_rows(map(sorted, tuples(pairs_df))) == [
        (a[1], b[1]) for a, b in combinations(left, 2) if intervals_overlap(a, b)
    ]


def test_empty_input_produces_no_overlaps(spark):
    intervals_df = create_df(spark, INTERVAL_SCHEMA, generate_intervals(1))
    empty_df = create_df(spark, INTERVAL_SCHEMA, [])
    assert (
        overlap_join(intervals_df, empty_df, ["key"]).isEmpty()
        and overlapping_pairs(empty_df, [], "id").isEmpty()
    )


def test_overlap_join_on_skewed_key_scales_with_output_size(spark):
    end_expr = "if(id = 0, NULL, 10 * id + 10) AS end"
    intervals_df = spark.range(200_000).selectExpr(
        "1 AS key", "id", "10 * id AS start", end_expr
    )
    assert overlapping_pairs(intervals_df, ["key"], "id").count() == 199_999 + 199_998


def test_concurrent_card_use_handles_microsecond_boundaries_and_open_intervals(
    spark, tmp_path
):
    start = at("2019-01-01")
    month = timedelta(days=30)
    microsecond = timedelta(microseconds=1)
    timestamps_by_card = {
        1: [start, start + month, start + 2 * month + microsecond],
        2: [start + month, start + 2 * month, start + 3 * month],
        3: [start + 2 * month],
        None: [start + 3 * month + microsecond],
    }
    transactions = [
        {"client_id": 9, "card_id": card, "ts": ts}
        for card, timestamps in timestamps_by_card.items()
        for ts in timestamps
    ]
    cards = [{"card_id": card, "client_id": 5} for card in (1, 2, 3)]
    assert tuples(
        run_concurrent_card_use(
            spark,
            make_datasets(tmp_path, transactions_data=transactions, card_data=cards),
        )
    ) == [
        (5, 1, 2, start + month, start + month),
        (5, 1, 2, start + 2 * month + microsecond, None),
        (5, 2, 3, start + 2 * month, start + 2 * month),
    ]
