"""Connected components of a graph with integer vertex ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    posexplode,
    when,
)

from cardlens.operators.batches import iter_chunks
from cardlens.operators.skew import look_up
from cardlens.storage.scratch import discard, materialize

LINKS_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, chunk_size: int = LINKS_PER_CHUNK
) -> DataFrame:
    """Return each `id` with its `component`, the smallest id connected to it, given a two-column edge list.

    The smallest id of each component is omitted from the result. Each iteration first contracts the edges within
    every partition into star graphs, then relinks all edges to their endpoints' smallest neighbours. This at least
    halves every path, so the number of iterations is logarithmic in the length of the longest one.
    """
    stale_dfs: list[DataFrame] = []
    while True:
        stars = materialize(_build_local_stars(edges.toDF("a", "b"), chunk_size))
        discard(*stale_dfs)
        if _has_converged(stars):
            return stars.toDF("id", "component")
        min_parents = materialize(stars.groupBy("child").agg(F.min("parent")))
        edges = _relink_to_lower_parents(stars, min_parents)
        stale_dfs = [stars, min_parents]


def with_component_ids(df: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Replace each id in `id_col` with the smallest id in its connected component."""
    components = connected_components(edges).toDF(id_col, "_component")
    labelled = look_up(df, components, [id_col], df.columns)
    return labelled.withColumn(id_col, coalesce("_component", id_col)).select(
        *df.columns
    )


def _build_local_stars(edges: DataFrame, chunk_size: int) -> DataFrame:
    def to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_size):
            ids, endpoints = np.unique(
                [chunk["a"].to_numpy(), chunk["b"].to_numpy()], return_inverse=True
            )
            roots = ids[min_component_labels(len(ids), *endpoints.reshape(2, -1))]
            yield pa.record_batch(
                {"child": ids[roots != ids], "parent": roots[roots != ids]}
            )

    rebalanced = edges.filter(col("a") != col("b")).hint("rebalance", "b")
    return rebalanced.mapInArrow(to_stars, "child bigint, parent bigint")


def min_component_labels(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label vertices 0 to `n_vertices` - 1 with the smallest vertex in their component, given edges `src`-`dst`."""
    root = np.arange(n_vertices)
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def _has_converged(stars: DataFrame) -> bool:
    """Return whether every child has exactly one parent and is not itself a parent."""
    endpoints = stars.select(
        posexplode(array("parent", "child")).alias("is_child", "id")
    )
    is_unresolved = (F.max("is_child") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_unresolved.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _relink_to_lower_parents(stars: DataFrame, min_parents: DataFrame) -> DataFrame:
    joined = look_up(
        stars, min_parents.toDF("child", "below_child"), ["child"], ["parent"]
    )
    joined = look_up(
        joined, min_parents.toDF("parent", "below_parent"), ["parent"], ["child"]
    )
    # The edge to a child's smallest parent also relinks the child itself to its grandparent.
    sources = array_compact(
        array("below_child", when(col("parent") == col("below_child"), col("child")))
    )
    return joined.select(
        explode(sources), coalesce("below_parent", "parent")
    ).distinct()
