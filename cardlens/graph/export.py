"""Graph export for matrix-based graph tools.

    vertex_index        `vertex_index`, `vid`, `vtype`, and the `edge_offset` at which the vertex's edges start
    indexed_edges       `source`, `target` and `weight`, globally sorted by source and target
    <vtype>_attributes  the text, location, numeric and time attributes of one vertex type, sorted by `vertex_index`

The offsets, targets and weights are the three arrays of a compressed sparse row (CSR) matrix.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)

from cardlens.functions.columns import or_zero
from cardlens.graph.model import USER_ATTRIBUTES, PaymentGraph
from cardlens.operators.sequences import with_window_measures, running_sum
from cardlens.operators.skew import skew_lookup_join
from cardlens.storage.scratch import discard, materialize
from cardlens.storage.store import Store

INDEX, EDGES = "vertex_index", "indexed_edges"
ACTIVITY_COLUMNS = ("n_tx", "net_amount", "first_ts", "last_ts")

# Attribute columns per vertex type. The key order is the order in which the types are indexed.
VERTEX_ATTRIBUTES = {
    "user": ("text", *USER_ATTRIBUTES, *ACTIVITY_COLUMNS),
    "card": ACTIVITY_COLUMNS,
    "category": ("text", *ACTIVITY_COLUMNS),
}


def assign_vertex_indexes(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `vertex_index` and `edge_offset`, ordering users and cards by numeric ID, then categories by code."""
    degrees = edges.groupBy(col("src").alias("vid")).agg(count("*").alias("degree"))
    sort_keys = {
        "type_rank": array_position(lit(list(VERTEX_ATTRIBUTES)), col("vtype")),
        "number": when(
            col("vtype") != "category", substring_index("vid", ":", -1).cast("bigint")
        ),
    }
    with_degrees = materialize(
        vertices.join(degrees, "vid", "left").withColumns(
            sort_keys | {"degree": or_zero("degree")}
        )
    )
    ranked = with_window_measures(
        with_degrees,
        [],
        [*sort_keys, "vid"],
        rank=running_sum(lit(1)),
        reached=running_sum("degree"),
    )
    index_columns = {
        "vertex_index": col("rank") - 1,
        "edge_offset": col("reached") - col("degree"),
    }
    indexed_vertices = materialize(
        ranked.withColumns(index_columns).select(*index_columns, *vertices.columns)
    )
    discard(with_degrees)
    return indexed_vertices


def validate_export(read_table: Callable[[str], DataFrame]) -> None:
    """Raise `ValueError` unless the indexes are unique and contiguous from 0 and every edge references valid ones."""
    index = col("vertex_index")
    summary = read_table(INDEX).agg(
        count("*"), count_distinct(index), F.min(index), F.max(index)
    )
    n_vertices, n_distinct, min_index, max_index = summary.first()
    if n_vertices and (n_distinct, min_index, max_index) != (
        n_vertices,
        0,
        n_vertices - 1,
    ):
        raise ValueError(
            f"{n_vertices} vertices have {n_distinct} different indexes from {min_index} to {max_index}."
        )
    has_valid_endpoints = col("source").between(0, n_vertices - 1) & col(
        "target"
    ).between(0, n_vertices - 1)
    if (
        n_dangling := read_table(EDGES)
        .filter(~has_valid_endpoints.eqNullSafe(True))
        .count()
    ):
        raise ValueError(f"{n_dangling} edges name an index that no vertex has.")


def export_graph(graph: PaymentGraph, store: Store) -> None:
    """Replace the export tables in one commit, provided the written data passes `validate_export`."""
    edges = materialize(graph.edges().select("src", "dst", col("n").alias("weight")))
    vertices = assign_vertex_indexes(graph.features(), edges)
    endpoint_columns = {"src": "source", "dst": "target"}
    index_lookups = {
        key: vertices.select("vid", "vertex_index").toDF(key, name)
        for key, name in endpoint_columns.items()
    }
    indexed_edges = materialize(
        skew_lookup_join(edges, index_lookups, list(endpoint_columns)).select(
            "source", "target", "weight"
        )
    )
    with store.commit() as commit:
        commit.replace(
            INDEX,
            vertices.select("vertex_index", "vid", "vtype", "edge_offset").orderBy(
                "vertex_index"
            ),
        )
        commit.replace(EDGES, indexed_edges.orderBy("source", "target"))
        for vtype, columns in VERTEX_ATTRIBUTES.items():
            attributes = vertices.filter(col("vtype") == vtype).select(
                "vertex_index", *columns
            )
            commit.replace(f"{vtype}_attributes", attributes.orderBy("vertex_index"))
        validate_export(commit.read)
    discard(edges, vertices, indexed_edges)


def read_adjacency_lists(store: Store) -> DataFrame:
    """Return one row per exported vertex, with arrays of its edge `targets` (ascending) and their `weights`."""
    pairs = sort_array(collect_list(struct("target", "weight"))).alias("pairs")
    adjacency = (
        store.read(EDGES).groupBy(col("source").alias("vertex_index")).agg(pairs)
    )
    array_columns = [
        coalesce(f"pairs.{name}", array()).alias(f"{name}s")
        for name in ("target", "weight")
    ]
    return (
        store.read(INDEX)
        .join(adjacency, "vertex_index", "left")
        .select("vid", "vertex_index", "edge_offset", *array_columns)
    )


def run_export_numbered_graph(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Export the graph with contiguous vertex indexes, weighted adjacency lists and attributes in index order."""
    store = Store(spark, output)
    export_graph(PaymentGraph.load(spark, data, attributes=True).read_once(), store)
    return read_adjacency_lists(store)
