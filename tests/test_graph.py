"""Check graph jobs that cannot be expressed in SQL against brute-force reference implementations."""

import random

import pytest

from cardlens.definitions import load_sql_definitions
from cardlens.graph.communities import communities, run_spending_communities
from cardlens.graph.neighbors import aggregate_neighbors, find_k_hop_neighbors
from cardlens.graph.network import compute_core_numbers, run_merchant_graph_cores
from cardlens.graph.ranking import compute_personalized_pagerank, run_vertex_pagerank
from cardlens.operators.skew import TASK_ROWS_SETTING
from cardlens.session import preferring
from cardlens.sources.datasets import Datasets
from tests import brute_force
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    executed_plans,
    create_df,
    tuples,
)

CYCLE_EDGES = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "a"), ("a", "c")]


def query_merchant_edges(data_dir: str) -> list[tuple]:
    query = "SELECT DISTINCT 'user:' || client_id, 'merchant:' || merchant_id FROM transactions_data"
    return (
        connect_duckdb(data_dir)
        .sql(f"{query} WHERE merchant_id IS NOT NULL")
        .fetchall()
    )


def expected_cores(edges: list[tuple]) -> list[tuple]:
    adjacency = brute_force.build_adjacency(edges)
    return [
        (vid, len(adjacency[vid]), core)
        for vid, core in brute_force.core_numbers(edges).items()
    ]


@pytest.mark.parametrize(
    ("direction", "hops"),
    [
        ("out", {"a": 0, "b": 1, "c": 1, "d": 2}),
        ("in", {"a": 0, "d": 1, "c": 2}),
        ("both", dict(a=0, b=1, c=1, d=1)),
    ],
)
def test_k_hop_neighbors_return_min_hops_in_each_direction(spark, direction, hops):
    neighbors_df = find_k_hop_neighbors(
        create_df(spark, "src string, dst string", CYCLE_EDGES),
        create_df(spark, "vid string", ["a", "z"]),
        2,
        direction,
    )
    assert_same_rows(
        tuples(neighbors_df),
        [("z", "z", 0), *[("a", vid, n) for vid, n in hops.items()]],
    )


def test_null_valued_neighbors_are_counted_but_not_aggregated(spark):
    features_df = create_df(
        spark,
        "vid string, x double",
        [("a", 1.0), ("b", None), ("c", 4.0), ("d", None), ("z", 9.0)],
    )
    aggregated_df = aggregate_neighbors(
        features_df, create_df(spark, "src string, dst string", CYCLE_EDGES), "x", "out"
    )
    expected = [
        ("a", 2, 4, 4),
        ("b", 1, 4, 4),
        ("c", 1, None, None),
        ("d", 1, 1, 1),
        ("z", 0, None, None),
    ]
    assert tuples(aggregated_df) == expected


def test_personalized_pagerank_is_zero_without_matching_seeds(spark):
    ranks_df = compute_personalized_pagerank(
        create_df(spark, "src string, dst string", CYCLE_EDGES),
        create_df(spark, "vid string", ["z"]),
        2,
    )
    assert tuples(ranks_df) == [(vid, False, 0.0) for vid in "abcd"]


def test_pagerank_matches_brute_force(spark, any_data, scalable_plans):
    conn = connect_duckdb(any_data)
    definitions = load_sql_definitions()
    vertices = [vid for vid, _ in conn.sql(definitions["build_vertices"]).fetchall()]
    edges = [
        (src, dst, n)
        for src, dst, _, n, _ in conn.sql(definitions["build_edges"]).fetchall()
    ]
    assert_same_rows(
        tuples(run_vertex_pagerank(spark, any_data)),
        brute_force.pagerank(vertices, edges).items(),
    )


def test_core_numbers_match_brute_force(spark, any_data, scalable_plans):
    assert_same_rows(
        tuples(run_merchant_graph_cores(spark, any_data)),
        expected_cores(query_merchant_edges(any_data)),
    )


@pytest.mark.parametrize("large_network", [0, 1000])
def test_core_numbers_converge_on_long_chain(spark, large_network):
    visits = [(c, m) for c in range(6) for m in range(6)] + [
        (i + step, i + 1) for i in range(5, 13) for step in (0, 1)
    ]
    cores_df = compute_core_numbers(
        create_df(spark, "client_id bigint, merchant_id bigint", visits), large_network
    )
    assert_same_rows(
        tuples(cores_df),
        expected_cores([(f"user:{c}", f"merchant:{m}") for c, m in visits]),
    )


def test_incremental_core_numbers_match_brute_force(spark, medium_data):
    cores_df = compute_core_numbers(
        Datasets(spark, medium_data).visits(), large_network=0
    )
    assert_same_rows(
        tuples(cores_df), expected_cores(query_merchant_edges(medium_data))
    )


def test_core_estimates_are_never_broadcast(spark):
    visits = [(c, m) for c in range(6) for m in range(6)] + [
        (i + step, i + 1) for i in range(5, 9) for step in (0, 1)
    ]
    with executed_plans(spark) as plans:
        cores = tuples(
            compute_core_numbers(
                create_df(spark, "client_id bigint, merchant_id bigint", visits),
                large_network=0,
            )
        )
    assert_same_rows(
        cores, expected_cores([(f"user:{c}", f"merchant:{m}") for c, m in visits])
    )
    assert plans and not [plan for plan in plans if "BroadcastExchange" in plan]


def test_communities_have_high_modularity_and_min_vertex_labels(
    spark, medium_data, scalable_plans
):
    edges = query_merchant_edges(medium_data)
    rows = tuples(run_spending_communities(spark, medium_data))
    labels = {vid: label for vid, _, label in rows}
    assert [row[:2] for row in rows] == sorted(
        (v, len(neighbors))
        for v, neighbors in brute_force.build_adjacency(edges).items()
    )
    assert all(label <= vid and labels[label] == label for vid, label in labels.items())
    assert brute_force.modularity(edges, labels) >= 0.4


def test_communities_recover_disconnected_blocks(spark):
    rng = random.Random(0)
    visits = [
        (client, client // 200 * 8000 + m)
        for client in range(800)
        for m in rng.sample(range(8000), 150)
    ]
    rows = tuples(
        communities(create_df(spark, "client_id bigint, merchant_id bigint", visits))
    )
    edges = [(f"user:{client}", f"merchant:{merchant}") for client, merchant in visits]
    assert brute_force.modularity(edges, {vid: label for vid, _, label in rows}) >= 0.7


def test_communities_merge_on_any_positive_modularity_gain(spark):
    blocks = [
        (client, client // 30 * 30 + merchant)
        for client in range(90)
        for merchant in range(30)
    ]
    chain = [(client, client + step) for client in range(100, 104) for step in (0, 1)]
    rows = tuples(
        communities(
            create_df(spark, "client_id bigint, merchant_id bigint", blocks + chain)
        )
    )
    assert (
        len({label for vid, _, label in rows if int(vid.partition(":")[2]) >= 100}) == 1
    )
    assert len({label for _, _, label in rows}) == 4


def test_communities_are_independent_of_partitioning(spark, awkward_data):
    expected = tuples(run_spending_communities(spark, awkward_data))
    with preferring(spark, {TASK_ROWS_SETTING: "8"}):
        assert tuples(run_spending_communities(spark, awkward_data)) == expected
