"""Check graph, set, vector and spatial operators against brute-force results on adversarial inputs."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from cardlens.operators import overlap
from cardlens.operators.components import connected_components
from cardlens.operators.itemsets import frequent_itemsets
from cardlens.operators.similarity import find_similar_vectors
from cardlens.operators.skew import TASK_ROWS_SETTING
from cardlens.operators.spatial import (
    density_clusters,
    nearest_neighbors,
    pairs_within_radius,
)
from cardlens.operators.vectors import MAX_WIDTH, Moments, Vocabulary
from cardlens.session import preferring
from tests import brute_force
from tests.support import assert_same_rows, executed_plans, create_df, tuples


def create_points_df(spark, points: dict):
    return create_df(
        spark,
        "id bigint, latitude double, longitude double",
        [(i, *point) for i, point in points.items()],
    )


@pytest.fixture
def scattered_points():
    rng = random.Random(0)
    town = [(48 + rng.gauss(0, 0.02), 11 + rng.gauss(0, 0.03)) for _ in range(120)]
    date_line = [
        (rng.gauss(0, 0.02), (rng.gauss(0, 0.02) + 360) % 360 - 180) for _ in range(30)
    ]
    pole = [(90 - rng.random() / 30, rng.uniform(-180, 180)) for _ in range(30)]
    remote = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(15)]
    points = town + date_line + pole + remote + [(-33.0, 151.0)] * 60
    return dict(enumerate(rng.sample(points, len(points))))


def test_connected_components_handle_long_chains_and_hub_with_small_chunks(
    spark, as_if_large
):
    ids = random.Random(0).sample(range(-200, 200), 400)
    edges = [
        *pairwise(ids[:150]),
        *pairwise(range(1000, 1100)),
        *[(ids[150], neighbor) for neighbor in ids[150:300]],
    ]
    edges += [*pairwise([*ids[300:310], ids[300]]), *edges[:5], (5000, 5000)]
    components_df = connected_components(
        create_df(spark, "a bigint, b bigint", edges), chunk_size=4
    )
    assert_same_rows(
        tuples(components_df),
        [(v, root) for v, root in brute_force.components(edges).items() if v != root],
    )


def test_pairs_within_radius_match_brute_force(spark, as_if_large, scattered_points):
    points = scattered_points
    distances = [
        (a, b, brute_force.haversine_km(points[a], points[b]))
        for a, b in combinations(points, 2)
    ]
    assert_same_rows(
        tuples(pairs_within_radius(create_points_df(spark, points), 2.5)),
        [row for row in distances if row[2] <= 2.5],
    )


@pytest.mark.parametrize("count", [1, 3, 255])
def test_nearest_neighbors_at_any_density(spark, as_if_large, scattered_points, count):
    points = dict(list(scattered_points.items())[:count])
    expected = []
    for a in points:
        neighbors = sorted(
            (round(1000 * brute_force.haversine_km(points[a], points[b])), b)
            for b in points
            if b != a
        )
        expected += [
            (a, rank, b, distance_m)
            for rank, (distance_m, b) in enumerate(neighbors[:4], 1)
        ]
    assert_same_rows(
        tuples(nearest_neighbors(create_points_df(spark, points), 4)), expected
    )


def test_density_clusters_match_dbscan_with_border_and_noise_points(
    spark, scattered_points
):
    expected = brute_force.dbscan(scattered_points, 1.0, 4)
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert_same_rows(
        tuples(density_clusters(create_points_df(spark, scattered_points), 1.0, 4)),
        expected,
    )


def test_dense_regions_connected_by_single_pair_form_one_cluster(spark, as_if_large):
    # Three dense regions lie 3.3 km apart. Only the last two points, which have the highest IDs, bridge a gap.
    dense_points = [
        (0.001 + i * 1e-6, longitude)
        for longitude in (0.001, 0.0315, 0.0625)
        for i in range(30)
    ]
    points = dict(enumerate([*dense_points, (0.001, 0.0044), (0.001, 0.0313)]))
    expected = brute_force.dbscan(points, 3.0, 4)
    assert {cluster for _, _, cluster in expected} == {0, 60}
    assert_same_rows(
        tuples(density_clusters(create_points_df(spark, points), 3.0, 4)), expected
    )


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(4, Fraction(1, 5)), (1, Fraction(1, 2))]
)
def test_similar_sets_match_brute_force_with_skewed_groups(
    spark, as_if_large, monkeypatch, min_shared, min_jaccard
):
    monkeypatch.setattr(overlap, "REGROUPING_COST", 0)
    monkeypatch.setattr(overlap, "ARRAY_ITEMS", 12)
    rng = random.Random(0)
    sets = [
        {int(rng.paretovariate(0.4)) % 300 for _ in range(rng.randrange(1, 30))}
        for _ in range(120)
    ]
    sets += [set(range(300)), set(range(100)), *[{1, 2, 3, 4}] * 15]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if len(x & y) >= max(min_shared, min_jaccard * len(x | y))
    ]
    members_df = create_df(
        spark,
        "set bigint, item bigint",
        [(i, item) for i, items in enumerate(sets) for item in items],
    )
    assert_same_rows(
        tuples(
            overlap.find_similar_sets(
                members_df, min_shared, min_jaccard, crowded_group=5
            )
        ),
        expected,
    )


@pytest.mark.parametrize("task_candidates", [100, 10_000])
def test_frequent_itemsets_with_single_and_multiple_groups(spark, task_candidates):
    rng = random.Random(0)
    baskets = [rng.sample(range(9), rng.randrange(1, 8)) for _ in range(200)]
    baskets_df = create_df(spark, "slots array<int>", [(basket,) for basket in baskets])
    expected = [
        (list(items), n, n / 200)
        for items, n in brute_force.frequent_sets(baskets, 10).items()
    ]
    assert_same_rows(
        tuples(frequent_itemsets(baskets_df, 10, 3, Fraction(1, 20), task_candidates)),
        expected,
    )


def test_similarity_search_meets_recall_target_with_small_blocks(spark):
    rng = np.random.default_rng(0)
    matrix = np.vstack([rng.dirichlet(np.full(20, 0.3), 1400), np.ones((600, 20))])
    vectors_df = create_df(
        spark, "id bigint, values array<double>", list(enumerate(matrix.tolist()))
    )
    ids, ranks, neighbor_ids, similarities = map(
        np.array,
        zip(*tuples(find_similar_vectors(vectors_df, 20, 5, 0.9, block_size=32))),
    )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = normalized @ normalized.T - 2 * np.eye(len(normalized))
    assert (
        ranks.tolist() == [1, 2, 3, 4, 5] * 2000
        and len(set(zip(ids, neighbor_ids))) == 10_000
    )
    assert similarities == pytest.approx(cosines[ids, neighbor_ids])
    assert np.mean(similarities >= np.sort(cosines)[ids, -5] - 1e-9) >= 0.85


def test_large_similarity_search_meets_recall_target_in_one_pass(spark):
    matrix = np.random.default_rng(0).normal(size=(2000, 6)).astype(np.float32)
    vectors_df = create_df(
        spark, "id bigint, values array<float>", list(enumerate(matrix.tolist()))
    )
    with preferring(spark, {TASK_ROWS_SETTING: "1999"}), executed_plans(spark) as plans:
        rows = tuples(find_similar_vectors(vectors_df, 6, 5, 0.9, block_size=16))
    assert sum("FlatMapGroupsInArrow" in plan for plan in plans) == 1
    ids, _, neighbor_ids, similarities = map(np.array, zip(*rows))
    normalized = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    cosines = normalized @ normalized.T - 2 * np.eye(len(normalized))
    assert len(rows) == 10_000 and similarities == pytest.approx(
        cosines[ids, neighbor_ids], abs=1e-12
    )
    assert np.mean(similarities >= np.sort(cosines)[ids, -5] - 1e-9) >= 0.9


def test_unreachable_recall_target_falls_back_to_exact_search(spark, monkeypatch):
    monkeypatch.setattr("cardlens.operators.similarity.MAX_BLOCK_SIZE", 16)
    monkeypatch.setattr("cardlens.operators.similarity.PATIENCE", 0)
    matrix = np.random.default_rng(0).normal(size=(50, 30))
    vectors_df = create_df(
        spark, "id bigint, values array<double>", list(enumerate(matrix.tolist()))
    )
    rows = tuples(find_similar_vectors(vectors_df, 30, 5, recall=1.1, block_size=16))
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected_neighbors = np.argsort(
        3 * np.eye(len(normalized)) - normalized @ normalized.T
    )[:, :5]
    assert [
        neighbor for _, _, neighbor, _ in rows
    ] == expected_neighbors.ravel().tolist()


def test_moments_of_sparse_vectors(spark):
    vectors_df = create_df(
        spark,
        "slots array<int>, values array<double>",
        [([0, 2], [1.0, 2.0]), ([], []), ([2], [5.0])],
    )
    assert Moments(vectors_df, 3).covariance == pytest.approx(
        np.cov([[1, 0, 2], [0, 0, 0], [0, 0, 5]], rowvar=False)
    )


def test_vocabulary_exceeding_max_width_is_rejected(spark):
    with pytest.raises(ValueError, match="slots"):
        Vocabulary(spark.range(MAX_WIDTH + 1).selectExpr("string(id) AS mcc"), "mcc")
