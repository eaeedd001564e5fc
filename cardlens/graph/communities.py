"""Client-merchant community detection by alternating label propagation and merging (Liu and Murata, 2010).

In each label propagation pass, merchants and then clients move to the community where their edge count most exceeds
the count expected from its volume (total degree). That penalty stops chains from collapsing into one giant community.
Label propagation alone stalls in a local optimum with many small communities, so these are then contracted to single
vertices and merged. A step is accepted only if it increases modularity, and the search ends when neither phase does.
"""

import math
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    log,
    struct,
    when,
)

from cardlens.graph.merging import ENDPOINT_COLUMNS, merge_communities, renamed
from cardlens.graph.network import (
    CLIENT,
    MERCHANT,
    OPPOSITE_SIDE,
    BipartiteNetwork,
    placed_network,
)
from cardlens.graph.tally import COUNTED_AS_COLUMN, VoteTally
from cardlens.operators.skew import look_up
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import discard, materialize

# Convergence threshold on the modularity gain. By default, any positive gain continues the search.
TOLERANCE = 0.0

# The first merge phase starts once a label propagation pass gains no more than this. Smaller gains are pursued later.
FIRST_MERGE_MIN_GAIN = 0.01

# Maximum number of community volumes to broadcast (about 1 MB). Above this, they are propagated along the edges.
MAX_BROADCAST_VOLUMES = 65_536


@dataclass(frozen=True)
class CommunityAssignment:
    """Each side's vertices with their `degree` and community `label`, and the modularity of the assignment."""

    sides: dict[str, DataFrame]
    modularity: float


def communities(visits: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return `vid`, `degree` and `community` (its smallest member vid), given distinct client-merchant pairs."""
    with placed_network(visits) as network, closing(VoteTally(network)) as tally:
        singletons = CommunityAssignment(
            {CLIENT: network.degrees[CLIENT].withColumn("label", col(CLIENT))},
            -math.inf,
        )
        initial_assignment = _move_vertices(
            network, singletons, max(tolerance, FIRST_MERGE_MIN_GAIN)
        )
        assignment = (
            _run_merge_phase(network, initial_assignment, tolerance)
            or initial_assignment
        )
        # The number of communities never grows, so the broadcast threshold only needs to be checked once.
        can_broadcast = (
            assignment.sides[CLIENT].select("label").distinct().count()
            <= MAX_BROADCAST_VOLUMES
        )
        assignment = _move_vertices(
            network, assignment, tolerance, tally if can_broadcast else None
        )
        while merged := _run_merge_phase(network, assignment, tolerance):
            assignment = _move_vertices(
                network, merged, tolerance, tally if can_broadcast else None
            )
    labelled = materialize(
        network.vertices(
            *[assignment.sides[side].select(side, "label") for side in OPPOSITE_SIDE]
        )
    )
    community_ids = labelled.groupBy("label").agg(F.min("vid").alias("community"))
    return look_up(labelled, community_ids, ["label"], ["vid"], "inner").drop("label")


def run_spending_communities(
    spark: SparkSession, data: str, *, tolerance: float = TOLERANCE
) -> DataFrame:
    """Detect communities of clients and merchants that mostly transact with each other."""
    return communities(Datasets(spark, data).visits(), tolerance)


def _compute_modularity(members: DataFrame, n_edges: int) -> float:
    """Compute modularity from rows of `label`, `degree` and intra-community edge count `n`, using exact sums."""
    totals = members.groupBy("label").agg(
        F.sum("n").alias("n"), F.sum("degree").cast("decimal(18)").alias("volume")
    )
    internal_degree, sum_of_squares = totals.agg(
        F.sum("n"), F.sum(col("volume") * col("volume"))
    ).first()
    return (
        internal_degree / (2 * n_edges) - int(sum_of_squares) / (2 * n_edges) ** 2
        if n_edges
        else 0.0
    )


def _move_vertices(
    network: BipartiteNetwork,
    assignment: CommunityAssignment,
    tolerance: float,
    tally: VoteTally | None = None,
) -> CommunityAssignment:
    """Run label propagation until modularity converges. A `tally` avoids recounting all votes in every pass."""

    def select_best_labels(
        side: str, neighbors: DataFrame, is_first_pass: bool
    ) -> DataFrame:
        other_side = OPPOSITE_SIDE[side]
        vertex_columns = [side, "degree"]
        volumes = neighbors.groupBy("label").agg(F.sum("degree").alias("volume"))
        if tally:
            votes = tally.votes(side, neighbors).join(broadcast(volumes), "label")
            vertex_columns = [*vertex_columns, COUNTED_AS_COLUMN]
        else:
            neighbor_labels = look_up(
                neighbors.select(other_side, "label"),
                volumes,
                ["label"],
                [other_side],
                "inner",
            )
            received_votes = network.edges[side].spread_alike(
                network.votes(side, neighbor_labels), ["label"]
            )
            votes = received_votes.join(network.degrees[side], merge=True)
        best = votes.groupBy(*vertex_columns).agg(
            F.min(_candidate_sort_key(network.n_edges, is_first_pass)).alias("best")
        )
        return materialize(best.select(*vertex_columns, "best.label", "best.n"))

    while True:
        is_first_pass = MERCHANT not in assignment.sides
        if tally and tally.needs_count(assignment.sides):
            previous = assignment
            assignment = CommunityAssignment(
                tally.count(assignment.sides), assignment.modularity
            )
            discard(*previous.sides.values())
        merchants = select_best_labels(
            MERCHANT, assignment.sides[CLIENT], is_first_pass
        )
        clients = select_best_labels(CLIENT, merchants, is_first_pass)
        # Clients are updated last, so only their counts are current. Every edge has exactly one client endpoint.
        members = clients.withColumn("n", 2 * col("n")).union(
            merchants.withColumn("n", lit(0))
        )
        candidate = CommunityAssignment(
            {CLIENT: clients, MERCHANT: merchants},
            _compute_modularity(members, network.n_edges),
        )
        gain = candidate.modularity - assignment.modularity
        obsolete, assignment = (
            (assignment, candidate) if gain > 0 else (candidate, assignment)
        )
        discard(*obsolete.sides.values())
        if gain <= tolerance:
            return assignment


def _candidate_sort_key(n_edges: int, is_first_pass: bool) -> Column:
    """Build a sort key that ranks a vertex's candidate communities, best first."""
    gain = col("n") - col("degree") * (col("volume") / max(n_edges, 1))
    # In the first pass all gains are nearly equal. Rounding them and breaking ties in favour of medium-sized
    # communities lets neighbouring vertices converge on one label instead of each picking the smallest community.
    size_penalty = F.abs(log(col("volume") / math.sqrt(2 * n_edges + 1)))
    return struct(
        -(F.round(gain) if is_first_pass else gain), size_penalty, "label", "n"
    )


def _run_merge_phase(
    network: BipartiteNetwork, assignment: CommunityAssignment, tolerance: float
) -> CommunityAssignment | None:
    """Merge communities until modularity converges. Return None if no merges are applied."""
    merchant_labelled_edges = network.edges[MERCHANT].join(
        assignment.sides[MERCHANT].select(MERCHANT, col("label").alias("other"))
    )
    label_pairs = (
        network.edges[CLIENT]
        .spread_alike(merchant_labelled_edges, [MERCHANT])
        .join(assignment.sides[CLIENT].select(CLIENT, "label"))
    )
    both_directions = array(
        struct(*ENDPOINT_COLUMNS),
        struct(col("other").alias("label"), col("label").alias("other")),
    )
    links = (
        label_pairs.select(inline(both_directions))
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(count("*").alias("edges"))
    )
    merge_result = merge_communities(links, network.n_edges, tolerance)
    if merge_result is None:
        return None
    internal_edges = when(col("label") == col("other"), col("edges")).otherwise(0)
    modularity = _compute_modularity(
        merge_result.links.withColumns({"degree": col("edges"), "n": internal_edges}),
        network.n_edges,
    )
    sides = {
        side: materialize(renamed(df, "label", merge_result.hosts))
        for side, df in assignment.sides.items()
    }
    discard(*merge_result, *assignment.sides.values())
    return CommunityAssignment(sides, modularity)
