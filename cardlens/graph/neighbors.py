"""Neighbourhood operations on any vertex (`vid`) and edge (`src`, `dst`) tables with one edge per vertex pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
)

from cardlens.functions.columns import or_zero, safe_divide
from cardlens.functions.money import TOTAL_TYPE
from cardlens.functions.people import valid_credit_score
from cardlens.graph.model import EDGE_KEY, PaymentGraph, vertex_id
from cardlens.operators.skew import SpreadRows, look_up
from cardlens.storage.scratch import discard, materialize

# The (from, to) column pairs for each traversal direction.
DIRECTIONS = {
    "out": [("src", "dst")],
    "in": [("dst", "src")],
    "both": [("src", "dst"), ("dst", "src")],
}


def build_adjacency(
    edges: DataFrame, direction: str = "both", carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row of `vid`, `neighbor` and the `carry` columns per edge and allowed traversal direction."""
    if direction not in DIRECTIONS:
        raise ValueError(
            f"Unknown direction {direction!r}; use one of {', '.join(DIRECTIONS)}."
        )
    pairs = [
        struct(col(a).alias("vid"), col(b).alias("neighbor"))
        for a, b in DIRECTIONS[direction]
    ]
    return edges.select(inline(array(*pairs)), *carry)


def compute_vertex_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `in_degree` and `out_degree` of every vertex, with 0 for isolated vertices."""
    degrees = (
        edges.select(posexplode(array("src", "dst")).alias("end", "vid"))
        .groupBy("vid")
        .agg(F.sum("end").alias("in_degree"), F.sum(1 - col("end")).alias("out_degree"))
    )
    return vertices.join(degrees, "vid", "left").select(
        "vid", or_zero("in_degree"), or_zero("out_degree")
    )


def run_vertex_degrees(spark: SparkSession, data: str) -> DataFrame:
    """Count the incoming and outgoing edges of every vertex."""
    graph = PaymentGraph.load(spark, data)
    return compute_vertex_degrees(graph.vertices(), graph.edges())


def aggregate_neighbors(
    features: DataFrame, edges: DataFrame, value_col: str, direction: str = "both"
) -> DataFrame:
    """Return each vertex's `n_neighbors` and the `total` and `mean` of its neighbours' non-null `value_col` values."""
    values = materialize(features.select("vid", value_col))
    adjacency = build_adjacency(materialize(edges.select(*EDGE_KEY)), direction)
    stats = (
        look_up(adjacency, values.toDF("neighbor", "value"), ["neighbor"], ["vid"])
        .groupBy("vid")
        .agg(
            count("*").alias("n_neighbors"),
            F.sum("value").alias("total"),
            count("value").alias("n_values"),
        )
    )
    mean = safe_divide("total", "n_values").alias("mean")
    return (
        values.select("vid")
        .join(stats, "vid", "left")
        .select("vid", or_zero("n_neighbors"), "total", mean)
    )


def run_aggregate_neighbors(
    spark: SparkSession, data: str, *, direction: str = "both"
) -> DataFrame:
    """Sum and average the net spending of each vertex's neighbours."""
    graph = PaymentGraph.load(spark, data, attributes=True).read_once()
    stats = aggregate_neighbors(
        graph.features(), graph.edges(), "net_amount", direction
    )
    return stats.withColumn("total", col("total").cast(TOTAL_TYPE))


def find_k_hop_neighbors(
    edges: DataFrame, seeds: DataFrame, k: int, direction: str = "both"
) -> DataFrame:
    """Return `seed`, `vid` and minimum `hops` for all vertices within `k` hops. `seeds.vid` must be unique."""
    visited = frontier = materialize(
        seeds.select(col("vid").alias("seed"), "vid", lit(0).alias("hops"))
    )
    pairs = materialize(edges.select(*EDGE_KEY))
    with SpreadRows(
        build_adjacency(pairs, direction), ["vid"], ["neighbor"]
    ).kept_in_place() as adjacency:
        for hops in range(1, k + 1):
            expanded = (
                adjacency.join(frontier)
                .groupBy("seed", col("neighbor").alias("vid"))
                .agg(lit(hops).alias("hops"))
            )
            frontier = materialize(expanded.join(visited, ["seed", "vid"], "left_anti"))
            if frontier.isEmpty():
                break
            visited = visited.union(frontier)
    discard(pairs)
    return visited


def select_seed_vertices(graph: PaymentGraph, seed_ids: Sequence[str]) -> DataFrame:
    """Return the `vid` of each of `seed_ids` in the graph or, if none are given, of the three lowest-id users."""
    if seed_ids:
        return graph.vertices().filter(col("vid").isin(list(seed_ids))).select("vid")
    return (
        graph.user_ids.orderBy("id")
        .limit(3)
        .select(vertex_id("user", "id").alias("vid"))
    )


def run_graph_neighborhood(
    spark: SparkSession,
    data: str,
    *,
    seeds: Sequence[str] = (),
    hops: int = 3,
    direction: str = "both",
) -> DataFrame:
    """List the k-hop neighbourhood of the seeds, which default to the three users with the smallest ids."""
    graph = PaymentGraph.load(spark, data)
    return find_k_hop_neighbors(
        graph.edges(), select_seed_vertices(graph, seeds), hops, direction
    )


def propagate_features(
    features: DataFrame, edges: DataFrame, num_iterations: int
) -> DataFrame:
    """Smooth every column except `vid` by iteratively averaging each vertex's value with its neighbours' values.

    Nulls are ignored, so a missing value is imputed as soon as any neighbour has a value.
    """
    feature_cols = [name for name in features.columns if name != "vid"]
    values = initial_values = materialize(
        features.select("vid", *[col(name).cast("double") for name in feature_cols])
    )
    adjacency = build_adjacency(materialize(edges.select(*EDGE_KEY))).union(
        values.select("vid", "vid")
    )
    with SpreadRows(
        adjacency, ["vid"], ["neighbor"]
    ).kept_in_place() as cached_adjacency:
        for _ in range(num_iterations):
            messages = cached_adjacency.join(values).groupBy(
                col("neighbor").alias("vid")
            )
            prev_values, values = values, materialize(
                messages.agg(*[avg(name).alias(name) for name in feature_cols])
            )
            if prev_values is not initial_values:
                discard(prev_values)
    return values


def run_propagate_features(
    spark: SparkSession, data: str, *, steps: int = 4
) -> DataFrame:
    """Smooth credit score and income over the graph, imputing missing values from neighbouring vertices."""
    graph = PaymentGraph.load(spark, data)
    user_features = graph.users.select(
        vertex_id("user", "id").alias("vid"),
        valid_credit_score().alias("credit_score"),
        "yearly_income",
    )
    return propagate_features(
        graph.vertices().select("vid").join(user_features, "vid", "left"),
        graph.edges(),
        steps,
    )
