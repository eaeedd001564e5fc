import random
from collections import Counter

import pytest

from cardlens.graph.merging import merge_communities
from cardlens.operators.skew import TASK_ROWS_SETTING
from cardlens.session import preferring
from tests import brute_force
from tests.support import create_df, list_scratch_dirs, tuples

LINK_SCHEMA = "label bigint, other bigint, edges bigint"


def contract_edges(
    edges: list[tuple[int, int]], label_map: dict[int, int]
) -> list[tuple[int, int, int]]:
    endpoints = [(label_map.get(a, a), label_map.get(b, b)) for a, b in edges]
    return sorted(
        (*pair, n)
        for pair, n in Counter(endpoints + [(b, a) for a, b in endpoints]).items()
    )


def generate_clustered_edges() -> list[tuple[int, int]]:
    """Generate sparse clusters, a hub and a ring of equal-weight edges, with labels that exceed double precision."""
    rng = random.Random(0)
    edges = [(a, a // 10 * 10 + rng.randrange(10)) for a in range(40) for _ in range(3)]
    edges += [(-1, a) for a in range(0, 40, 3)] + [
        (100 + a, 100 + (a + 1) % 12) for a in range(12)
    ]
    return [(2**60 + a, 2**60 + b) for a, b in edges]


def test_no_further_merge_improves_modularity(spark):
    edges = generate_clustered_edges()
    initial_scratch_dirs = list_scratch_dirs(spark)
    result = merge_communities(
        create_df(spark, LINK_SCHEMA, contract_edges(edges, {})), len(edges)
    )
    label_map = dict(tuples(result.hosts.select("label", "host")))
    assert tuples(result.links) == contract_edges(edges, label_map)
    assert len(list_scratch_dirs(spark) - initial_scratch_dirs) == len(result)
    labels = {
        vertex: label_map.get(vertex, vertex) for edge in edges for vertex in edge
    }
    final_modularity = brute_force.modularity(edges, labels)
    for src_label, dst_label, _ in contract_edges(edges, label_map):
        merged_labels = {
            vertex: src_label if label == dst_label else label
            for vertex, label in labels.items()
        }
        assert brute_force.modularity(edges, merged_labels) <= final_modularity + 1e-12


@pytest.mark.parametrize("task_rows", [20, 100])
def test_merge_is_independent_of_single_task_threshold(spark, task_rows):
    edges = generate_clustered_edges()
    links_df = create_df(spark, LINK_SCHEMA, contract_edges(edges, {}))
    expected = merge_communities(links_df, len(edges))
    with preferring(spark, {TASK_ROWS_SETTING: str(task_rows)}):
        actual = merge_communities(links_df, len(edges))
    assert tuples(actual.hosts.select("label", "host")) == tuples(expected.hosts)
    assert tuples(actual.links) == tuples(expected.links)


@pytest.mark.parametrize(
    ("edges", "tolerance"),
    [([], 0), ([(1, 1), (2, 2)], 0), (generate_clustered_edges(), 1)],
)
def test_merge_returns_none_without_sufficient_modularity_gain(spark, edges, tolerance):
    assert (
        merge_communities(
            create_df(spark, LINK_SCHEMA, contract_edges(edges, {})),
            len(edges),
            tolerance,
        )
        is None
    )
