"""Check shortest-path costs and routes against Dijkstra's algorithm."""

import heapq
import random
from collections import defaultdict
from itertools import pairwise

import pytest

from cardlens.graph.routes import (
    run_cheapest_routes,
    find_shortest_paths,
    reconstruct_routes,
)
from tests.support import create_df, query_duckdb, tuples

EDGE_SCHEMA = "src int, dst int, cost int"


def assert_shortest_paths(actual: list[tuple], edges: list[tuple], seeds: list) -> None:
    """Assert that the rows match Dijkstra's algorithm and each route is a valid path with the stated cost and hops."""
    edge_costs, expected = defaultdict(dict), {}
    for source, target, cost in edges:
        edge_costs[source][target] = min(cost, edge_costs[source].get(target, cost))
    queue = sorted((0, 0, seed, seed) for seed in seeds)
    while queue:
        cost, hops, seed, vertex = heapq.heappop(queue)
        if (seed, vertex) not in expected:
            expected[seed, vertex] = cost, hops
            for neighbor, edge_cost in edge_costs[vertex].items():
                heapq.heappush(queue, (cost + edge_cost, hops + 1, seed, neighbor))
    assert [row[:4] for row in actual] == sorted(
        (*key, *best) for key, best in expected.items()
    )
    for seed, vertex, cost, hops, route in actual:
        assert (route[0], route[-1], len(route)) == (seed, vertex, hops + 1)
        assert sum(edge_costs[src][dst] for src, dst in pairwise(route)) == cost


@pytest.mark.parametrize(
    ("direction", "delta"), [("both", None), ("out", 4), ("out", 1000)]
)
def test_shortest_paths_handle_hubs_ties_zero_cost_edges_and_self_loops(
    spark, as_if_large, direction, delta
):
    rng = random.Random(2)
    edges = [(hub, vertex, rng.randint(4, 9)) for hub in (0, 1) for vertex in range(80)]
    edges += [
        (rng.randrange(90), rng.randrange(90), rng.randint(0, 3)) for _ in range(70)
    ]
    edges += [(5, 0, 1), (5, 0, 7), (200, 201, 1)]
    seeds = [1, 5, 300]
    paths_df = find_shortest_paths(
        create_df(spark, EDGE_SCHEMA, edges),
        create_df(spark, "vid int", [(s,) for s in seeds]),
        direction,
        delta,
    )
    reverse_edges = (
        [(dst, src, cost) for src, dst, cost in edges] if direction == "both" else []
    )
    assert_shortest_paths(
        tuples(reconstruct_routes(paths_df)), edges + reverse_edges, seeds
    )


def test_payment_graph_routes_match_dijkstra(spark, small_data, scalable_plans):
    cost_sql = "if(vid LIKE 'user:%' OR neighbor LIKE 'user:%', 1, ceil(1000 / n)::INT)"
    seeds = [
        f"user:{user}" for (user,) in query_duckdb(small_data, "FROM user_ids")[:3]
    ]
    routes_df = run_cheapest_routes(spark, small_data)
    assert (
        routes_df.schema.simpleString()
        == "struct<seed:string,vid:string,cost:bigint,hops:int,route:array<string>>"
    )
    assert_shortest_paths(
        tuples(routes_df),
        query_duckdb(small_data, f"SELECT vid, neighbor, {cost_sql} FROM links"),
        seeds,
    )


def test_isolated_seed_reaches_only_itself_and_unknown_seed_is_ignored(
    spark, awkward_data
):
    routes_df = run_cheapest_routes(
        spark, awkward_data, seeds=["user:100", "user:424242"]
    )
    assert tuples(routes_df) == [("user:100", "user:100", 0, 0, ["user:100"])]


@pytest.mark.parametrize("cost", [-1, None])
def test_rejects_null_or_negative_edge_costs(spark, cost):
    with pytest.raises(ValueError, match="null or negative"):
        find_shortest_paths(
            create_df(spark, EDGE_SCHEMA, [(1, 2, cost)]),
            create_df(spark, "vid int", [(1,)]),
        )
