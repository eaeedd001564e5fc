"""The bipartite client-merchant network and its k-core decomposition.

Every edge connects a client to a merchant. The two sides are updated alternately, each from the other side's
latest values, which converges twice as fast as synchronous updates and cannot oscillate.

Vertex tables use sort-merge join hints. Otherwise Spark would broadcast them through the driver in every iteration.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least

from cardlens.graph.model import vertex_id
from cardlens.operators.skew import SpreadRows
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import discard, materialize, materialize_with_metrics

CLIENT, MERCHANT = "client_id", "merchant_id"
OPPOSITE_SIDE = {CLIENT: MERCHANT, MERCHANT: CLIENT}

# Incremental updates are cheaper than a full edge scan once the network has at least this many edges and
# the last iteration reduced the sum of the estimates by less than this ratio.
LARGE_NETWORK_THRESHOLD = 10_000_000
SMALL_DROP_RATIO = 0.05


@dataclass(frozen=True)
class BipartiteNetwork:
    """The edges, partitioned once by client and once by merchant, and each side's vertices with their `degree`."""

    edges: dict[str, SpreadRows]
    degrees: dict[str, DataFrame]
    n_edges: int

    def votes(self, side: str, neighbor_values: DataFrame) -> DataFrame:
        """Count the neighbours (`n`) that hold each distinct value, per vertex of `side`."""
        other_side = OPPOSITE_SIDE[side]
        messages = self.edges[other_side].join(neighbor_values).drop(other_side)
        if not self.edges[side].has_heavy_keys:
            # Repartition so that this count and the caller's per-vertex step share one shuffle.
            messages = messages.repartition(self.edges[side].partitions, side)
        return messages.groupBy(*messages.columns).agg(count("*").alias("n"))

    def vertices(self, clients: DataFrame, merchants: DataFrame) -> DataFrame:
        """Union the client and merchant values into one vertex table with `vid` and `degree`."""
        vertex_dfs = [
            self.degrees[side]
            .join(values.hint("merge"), side)
            .withColumn(side, vertex_id(vertex_type, side))
            .withColumnRenamed(side, "vid")
            for side, vertex_type, values in (
                (CLIENT, "user", clients),
                (MERCHANT, "merchant", merchants),
            )
        ]
        return vertex_dfs[0].unionByName(vertex_dfs[1])


@contextmanager
def placed_network(visits: DataFrame) -> Iterator[BipartiteNetwork]:
    """Yield the network built from distinct client-merchant pairs, cached for the duration of the `with` block."""
    visits, metrics = materialize_with_metrics(visits, edges=count("*"))
    degrees = {
        side: materialize(visits.groupBy(side).agg(count("*").alias("degree")))
        for side in OPPOSITE_SIDE
    }
    with (
        SpreadRows(visits, [CLIENT], [MERCHANT]).kept_in_place() as by_client,
        SpreadRows(visits, [MERCHANT], [CLIENT]).kept_in_place() as by_merchant,
    ):
        yield BipartiteNetwork(
            {CLIENT: by_client, MERCHANT: by_merchant}, degrees, metrics["edges"]
        )


def compute_core_numbers(
    visits: DataFrame, large_network: int = LARGE_NETWORK_THRESHOLD
) -> DataFrame:
    """Return `vid`, `degree` and the exact `core` number, given distinct client-merchant pairs.

    Estimates are initialised to the degree. Each vertex then takes the h-index of its neighbours' estimates
    until convergence (Montresor et al., 2013), which finds all cores at once. In a large network, the many
    late iterations that change little run incrementally and recompute only the affected vertices.
    """
    with placed_network(visits) as network:
        clients, prev_sum = (
            network.degrees[CLIENT].toDF(CLIENT, "core"),
            network.n_edges,
        )
        while True:
            merchants = _compute_h_index(network.votes(MERCHANT, clients), MERCHANT)
            updated_clients, metrics = materialize_with_metrics(
                _compute_h_index(network.votes(CLIENT, merchants), CLIENT),
                sum=F.sum("core"),
            )
            decrease = prev_sum - (metrics["sum"] or 0)
            if decrease == 0 or (
                network.n_edges >= large_network
                and decrease < SMALL_DROP_RATIO * prev_sum
            ):
                break
            discard(clients)
            clients, prev_sum = updated_clients, metrics["sum"]
        cores = {CLIENT: clients, MERCHANT: materialize(merchants)}
        if decrease:
            cores = _propagate_core_updates(network, cores, updated_clients)
    return network.vertices(cores[CLIENT], cores[MERCHANT]).withColumn(
        "core", col("core").cast("int")
    )


def _compute_h_index(votes: DataFrame, side: str) -> DataFrame:
    """Return, per vertex, the largest k such that at least k neighbours have a `core` of k or more."""
    # Window partitions stay small: votes are pre-aggregated, and m edges allow fewer than sqrt(2m) distinct estimates.
    cumulative_count = F.sum("n").over(Window.partitionBy(side).orderBy(desc("core")))
    return (
        votes.withColumn("core", least("core", cumulative_count))
        .groupBy(side)
        .agg(F.max("core").alias("core"))
    )


def _propagate_core_updates(
    network: BipartiteNetwork, cores: dict[str, DataFrame], updates: DataFrame
) -> dict[str, DataFrame]:
    """Apply the client `updates`, then incrementally recompute affected vertices until convergence.

    A vertex is affected when a neighbour's estimate drops below its own.
    """
    cores, side = {
        key: estimates.hint("merge") for key, estimates in cores.items()
    }, CLIENT
    while True:
        other_side = OPPOSITE_SIDE[side]
        comparison = materialize(
            cores[side]
            .toDF(side, "before")
            .join(updates.toDF(side, "after"), side, "left")
        )
        cores[side] = comparison.select(
            side, least("before", "after").alias("core")
        ).hint("merge")
        changes = comparison.filter(col("after") < col("before"))
        if changes.isEmpty():
            return cores
        messages = (
            network.edges[side]
            .join(changes)
            .drop(side)
            .distinct()
            .join(cores[other_side], other_side)
        )
        affected = (
            messages.filter(col("core").between(col("after") + 1, col("before")))
            .select(other_side)
            .distinct()
        )
        affected_edges = network.edges[side].spread_alike(
            network.edges[other_side].join(affected), [other_side]
        )
        neighbor_cores = affected_edges.join(cores[side], merge=True)
        updates = _compute_h_index(
            neighbor_cores.groupBy(other_side, "core").agg(count("*").alias("n")),
            other_side,
        )
        side = other_side


def run_merchant_graph_cores(spark: SparkSession, data: str) -> DataFrame:
    """Compute the k-core number of each client and merchant in the payment network."""
    return compute_core_numbers(Datasets(spark, data).visits())
