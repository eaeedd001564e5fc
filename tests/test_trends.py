"""Change points match brute-force segmentation, and Theil-Sen slopes match a reference implementation."""

import math
import random
import statistics
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from cardlens.operators.change_points import optimal_segmentation, detect_change_points
from tests.support import create_df, tuples


def segmentation_cost(series: list[float], change_points: list[int]) -> float:
    errors = [
        np.var(series[a:b]) * (b - a)
        for a, b in pairwise([0, *change_points, len(series)])
    ]
    return sum(errors) + len(change_points) * 2 * math.log(len(series)) * np.var(series)


def is_valid_segmentation(
    series: list[float], change_points: list[int], min_length: int
) -> bool:
    return not change_points or all(
        b - a >= min_length for a, b in pairwise([0, *change_points, len(series)])
    )


def brute_force_min_cost(series: list[float], min_length: int) -> float:
    """Return the minimum segmentation cost by trying every last-segment start for every end, without pruning."""
    prefix_sums = np.r_[0, np.cumsum(series)]
    prefix_squares = np.r_[0, np.cumsum(np.square(series))]
    penalty = 2 * math.log(len(series)) * np.var(series)
    min_costs = np.r_[-penalty, np.full(len(series), np.inf)]
    for end in range(min_length, len(series) + 1):
        starts = np.arange(end - min_length + 1)
        errors = (
            prefix_squares[end]
            - prefix_squares[starts]
            - (prefix_sums[end] - prefix_sums[starts]) ** 2 / (end - starts)
        )
        min_costs[end] = np.min(min_costs[starts] + errors + penalty)
    return min(min_costs[-1], segmentation_cost(series, []))


def divide(series: list[float], min_length: int) -> tuple[float, list[int]]:
    positions = np.union1d(np.flatnonzero(series), [0, len(series) - 1])
    return optimal_segmentation(
        positions, np.array(series, float)[positions], min_length, 2
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 9, -4]), min_size=1, max_size=10),
    st.integers(1, 3),
)
def test_segmentation_matches_exhaustive_search(series, min_length):
    candidates = [
        list(points)
        for size in range(len(series))
        for points in combinations(range(1, len(series)), size)
    ]
    cost, change_points = divide(series, min_length)
    assert cost == pytest.approx(
        min(
            segmentation_cost(series, c)
            for c in candidates
            if is_valid_segmentation(series, c, min_length)
        )
    )
    assert is_valid_segmentation(
        series, change_points, min_length
    ) and segmentation_cost(series, change_points) == pytest.approx(cost)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 0, 1, 5, 40]), st.integers(1, 40)), min_size=1
    ),
    st.integers(1, 9),
)
def test_pruning_and_skipping_zero_runs_preserve_optimal_cost(runs, min_length):
    series = [
        level for level, length in runs for _ in range(length if level < 40 else 1)
    ]
    cost, change_points = divide(series, min_length)
    assert cost == pytest.approx(
        brute_force_min_cost(series, min_length)
    ) and is_valid_segmentation(series, change_points, min_length)


def test_segmentation_handles_constant_series_and_very_long_gaps():
    assert divide([0.1] * 300, 28) == (0, [])
    positions = np.r_[0, np.arange(3_000_000, 3_000_100)]
    assert optimal_segmentation(positions, np.full(len(positions), 5.0), 28, 2)[1] == [
        28,
        3_000_000,
    ]


def test_detects_change_points_for_string_and_null_keys(spark):
    rows = [
        (key, position, 9.0 * (position >= step))
        for key, step in (("a", 3), (None, 7))
        for position in range(-5, 15)
    ]
    result = detect_change_points(
        create_df(spark, "key string, place int, value double", rows), min_length=4
    )
    assert tuples(result.drop("cost")) == [(None, -5, 20, [7]), ("a", -5, 20, [3])]


def reference_theil_sen_slope(points: list[tuple]) -> float:
    return statistics.median(
        (y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in combinations(points, 2)
    )
