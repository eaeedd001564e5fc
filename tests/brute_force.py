"""Brute-force reference implementations used to verify the algorithms."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def components(edges) -> dict:
    """Map each vertex to the smallest vertex in its connected component."""
    adjacency = build_adjacency(edges)
    component_ids = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            vertex = stack.pop()
            if vertex not in component_ids:
                component_ids[vertex] = start
                stack.extend(adjacency[vertex])
    return component_ids


def core_numbers(edges) -> dict:
    adjacency = build_adjacency(edges)
    cores = {}
    k = 0
    while adjacency:
        vertex = min(adjacency, key=lambda v: len(adjacency[v]))
        cores[vertex] = k = max(k, len(adjacency[vertex]))
        for neighbor in adjacency.pop(vertex):
            adjacency[neighbor].discard(vertex)
    return cores


def modularity(edges, community: dict) -> float:
    volumes = Counter(community[vertex] for edge in edges for vertex in edge)
    internal_edge_count = sum(community[a] == community[b] for a, b in edges)
    return internal_edge_count / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def pagerank(vertices: list, weighted_edges, damping: float = 0.85) -> dict:
    index = {vertex: i for i, vertex in enumerate(vertices)}
    n = len(vertices)
    weights = np.zeros((n, n))
    for a, b, weight in weighted_edges:
        weights[index[a], index[b]] = weights[index[b], index[a]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(n) - damping * weights / weights.sum(axis=0),
        np.full(n, (1 - damping) / n),
    )
    return dict(zip(vertices, scores.tolist()))


def haversine_km(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def dbscan(points: dict, radius_km: float, min_neighbors: int) -> list[tuple]:
    neighbors = build_adjacency(
        (a, b)
        for a, b in combinations(points, 2)
        if haversine_km(points[a], points[b]) <= radius_km
    )
    cores = {a for a in points if len(neighbors[a]) >= min_neighbors}
    cluster_ids = components(
        [(a, b) for a in cores for b in {a} | neighbors[a] & cores]
    )
    roles = {
        a: "core" if a in cores else "border" if neighbors[a] & cores else "noise"
        for a in points
    }
    return [
        (
            a,
            roles[a],
            min((cluster_ids[b] for b in ({a} | neighbors[a]) & cores), default=None),
        )
        for a in points
    ]


def frequent_sets(baskets: list, min_count: int) -> dict:
    """Return support counts for itemsets of two or more items that occur in at least `min_count` baskets."""
    support_counts = {}
    items = sorted(set().union(*baskets))

    def extend_itemset(prefix: tuple, prefix_baskets: list) -> None:
        for item in items:
            if not prefix or item > prefix[-1]:
                matching_baskets = [
                    basket for basket in prefix_baskets if item in basket
                ]
                if len(matching_baskets) >= min_count:
                    support_counts[(*prefix, item)] = len(matching_baskets)
                    extend_itemset((*prefix, item), matching_baskets)

    extend_itemset((), [set(basket) for basket in baskets])
    return {
        itemset: count for itemset, count in support_counts.items() if len(itemset) > 1
    }


def pairwise_auc(positive_scores, negative_scores) -> float:
    """Return the fraction of positive-negative pairs in which the positive score is higher; ties count as half."""
    signs = np.sign(
        np.subtract.outer(np.asarray(positive_scores), np.asarray(negative_scores))
    )
    return float((signs.mean() + 1) / 2)
