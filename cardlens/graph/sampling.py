"""Bounded neighbourhood sampling for training a graph neural network on per-user subgraphs.

A user's full three-hop neighbourhood includes most cards, reached through a few categories. As in GraphSAGE
(Hamilton et al., 2017), each vertex is therefore limited to a fixed number of neighbours, resampled at every hop.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit, xxhash64

from cardlens.graph.model import EDGE_KEY, PaymentGraph, vertex_id
from cardlens.graph.neighbors import build_adjacency
from cardlens.operators.ranks import top_k_per_key
from cardlens.operators.skew import look_up
from cardlens.storage.scratch import discard, materialize


def sample_neighbors(
    adjacency: DataFrame, degrees: DataFrame, fan_out: int, hash_seed: Sequence[int]
) -> DataFrame:
    """Sample up to `fan_out` adjacency rows per `vid`, with the inverse sampling probability as `weight`."""
    sort_key = xxhash64(*map(lit, hash_seed), "vid", "neighbor")
    sampled = top_k_per_key(adjacency, ["vid"], [sort_key, "neighbor"], fan_out).join(
        degrees, "vid"
    )
    return sampled.select(
        "vid", "neighbor", greatest(col("degree") / fan_out, lit(1.0)).alias("weight")
    )


def sample_neighborhoods(
    edges: DataFrame, seeds: DataFrame, fan_outs: Sequence[int], epoch: int = 0
) -> DataFrame:
    """Return, per `seed` and `hop`, the sampled edges from each `vid` in the frontier to a `neighbor`.

    Edges are treated as undirected. A sum over the sampled edges weighted by `weight` is an unbiased estimate of the
    sum over all neighbours. Sampling is deterministic given the graph and `epoch`. Isolated seeds produce no rows.
    """
    if not fan_outs or min(fan_outs) < 1:
        raise ValueError("Give a fan-out of at least 1 for every hop.")
    pairs = materialize(edges.select(*EDGE_KEY))
    degrees = materialize(
        build_adjacency(pairs).groupBy("vid").agg(count("*").alias("degree"))
    )
    frontier = seeds.select(col("vid").alias("seed"), "vid")
    layers = []
    for hop, fan_out in enumerate(fan_outs, 1):
        sampled_edges = sample_neighbors(
            build_adjacency(pairs), degrees, fan_out, (epoch, hop)
        )
        frontier_edges = look_up(
            frontier.distinct(), sampled_edges, ["vid"], ["seed"], "inner"
        )
        layers.append(
            materialize(
                frontier_edges.select(
                    "seed", lit(hop).alias("hop"), "vid", "neighbor", "weight"
                )
            )
        )
        frontier = layers[-1].select("seed", col("neighbor").alias("vid"))
    discard(pairs, degrees)
    return reduce(DataFrame.union, layers)


def run_sampled_neighborhoods(
    spark: SparkSession,
    data: str,
    *,
    fan_outs: Sequence[int] = (4, 5, 3),
    epoch: int = 0
) -> DataFrame:
    """Sample a bounded training neighbourhood for every user: their cards, those cards' categories, and other cards."""
    graph = PaymentGraph.load(spark, data)
    users = graph.user_ids.select(vertex_id("user", "id").alias("vid"))
    return sample_neighborhoods(graph.edges(), users, fan_outs, epoch)
