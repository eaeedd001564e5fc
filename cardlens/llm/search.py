"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector component is treated as a term. Spark sorts the documents by their highest-magnitude terms to cluster
similar ones, then splits them into shards and the shards into blocks. Every shard and block stores the min and max of
each term. A query uses these to compute an upper bound per block, scores blocks through their forward indexes in
descending order of bound, and terminates early when the next bound is below its k-th score. Negative query weights
use the term's minimum, so the bounds also hold for signed vectors.

Shards are pruned the same way. Each query first gets a score threshold: its k-th score in the shard with the highest
bound. Groups of similar queries are then cross-joined with runs (batches) of shards, shuffling only the shards'
min/max statistics. A task reads a shard from shared storage only if it could improve the results of one of its
queries, and Spark merges the top hits of all runs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    forall,
    lit,
    map_from_entries,
    max_by,
    size,
    sort_array,
    struct,
    transform,
)

from cardlens.llm import shared_files
from cardlens.llm.vector_shards import Shard, ShardSearch, score_upper_bounds
from cardlens.operators.batches import iter_chunks, flat
from cardlens.operators.ranks import top_k_per_key
from cardlens.operators.tiles import cross_cogroup
from cardlens.storage.scratch import materialize, new_scratch_path

# Target number of vector components per shard or query group.
COMPONENTS_PER_TASK = 2**20

# Number of shards that a task searches sequentially. Fewer are used if cores would otherwise be idle.
SHARDS_PER_RUN = 32

# Number of highest-magnitude terms in a vector's sort key.
SORT_TERMS = 4

HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and an integer `vector` with floor(scale * x) for each component x of `embedding`.

    Drops null vectors and vectors with a component that is null, non-finite or would overflow 64 bits.
    """

    def scale_component(component: Column) -> Column:
        return component.cast("double") * scale

    valid_df = embeddings.where(
        forall(
            "embedding", lambda component: F.abs(scale_component(component)) < 2.0**63
        )
    )
    vector = transform("embedding", lambda component: floor(scale_component(component)))
    return valid_df.select("vec_id", vector.alias("vector"))


def top_k_search(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    exclude_self: bool = True,
    task_components: int = COMPONENTS_PER_TASK,
) -> DataFrame:
    """Return up to `k` documents per query by highest inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and an integer `vector`. Ties are broken by the smaller id. With `exclude_self`, the
    document with the query's id is skipped. Rows with a null in either column are dropped, short vectors are
    zero-padded, and duplicate ids are deduplicated by keeping the greatest vector. Scores must fit in 64 bits.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    spark, queries, docs = (
        docs.sparkSession,
        _filter_valid_vectors(queries),
        _filter_valid_vectors(docs),
    )
    (n_queries, query_dim), (n_docs, doc_dim) = (
        _get_count_and_max_dim(df) for df in (queries, docs)
    )
    dim = max(1, query_dim, doc_dim)
    task_rows = max(1, task_components // dim)
    folder = shared_files.qualified(spark, new_scratch_path(spark, "vectors"))
    n_groups = n_queries // task_rows + 1
    n_shards = n_docs // task_rows + 1
    n_runs = max(
        math.ceil(n_shards / SHARDS_PER_RUN),
        min(n_shards, spark.sparkContext.defaultParallelism // n_groups),
    )
    groups = write_shards(queries, folder, n_groups, task_rows, dim).select(
        col("shard").alias("group")
    )
    shards = write_shards(docs, folder, n_shards, task_rows, dim)
    # A single run needs no precomputed thresholds, since the k-th scores carry over from shard to shard.
    if n_runs > 1:
        best_shards = _find_best_shards(
            cross_cogroup(groups, "group", n_groups, shards, "shard", n_runs), folder
        )
        thresholds_df = _floors(
            best_shards.repartition(n_groups * n_runs, "group", "shard"),
            folder,
            k,
            exclude_self,
        )
        groups = groups.join(thresholds_df, "group", "left")

    def search_run(query_groups: pa.Table, run: pa.Table) -> pa.Table:
        results = [
            pa.table(list(np.zeros((3, 0), np.int64)), ["query_id", "vec_id", "score"])
        ]
        for group in (
            query_groups.to_pylist(maps_as_pydicts="strict") if len(run) else []
        ):
            batch = Shard.read(folder, group["group"])
            thresholds = group.get("floors") or {}
            searcher = ShardSearch(
                batch,
                _extremes(run),
                k,
                exclude_self,
                list(map(thresholds.get, batch.ids.tolist())),
            )
            results.append(
                searcher.hits(
                    lambda index: Shard.read(folder, run["shard"][index].as_py())
                )
            )
        return pa.concat_tables(results)

    hits = cross_cogroup(
        groups, "group", n_groups, shards, "shard", n_runs
    ).applyInArrow(search_run, HITS_SCHEMA)
    return top_k_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def write_shards(
    df: DataFrame, folder: str, n_shards: int, max_rows: int, dim: int
) -> DataFrame:
    """Cluster similar vectors and write them to about `n_shards` files of at most `max_rows` rows each.

    Returns each file's name (`shard`) and min/max statistics (`extremes`). The id is the last sort key, so identical
    vectors can be split across partitions and don't cause skew.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, chunk in enumerate(iter_chunks(batches, max_rows)):
            shard = Shard.of(chunk, dim)
            name = shared_files.unique_file_name(index, "vectors")
            shard.write(folder, name)
            yield pa.record_batch({"shard": [name], "extremes": [shard.extremes()]})

    def to_weighted_term(component: Column, index: Column) -> Column:
        return struct(
            F.abs(component.cast("double")),
            (2 * index + (component < 0).cast("int")).alias("term"),
        )

    top_terms = F.slice(
        sort_array(transform("vector", to_weighted_term), asc=False), 1, SORT_TERMS
    )["term"]
    keyed_df = (
        df.groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("terms", top_terms)
    )
    sorted_df = keyed_df.repartitionByRange(
        n_shards, "terms", "vec_id"
    ).sortWithinPartitions("terms", "vec_id")
    return materialize(
        sorted_df.drop("terms").mapInArrow(
            write_partition, "shard string, extremes array<bigint>"
        )
    )


def _find_best_shards(tiles: PandasCogroupedOps, folder: str) -> DataFrame:
    """Return the `shard` with the highest upper bound for each query, keyed by `group` and `row` index within it."""

    def find_best_in_run(query_groups: pa.Table, run: pa.Table) -> pa.Table:
        results = [schema.empty_table()]
        for group in query_groups["group"].to_pylist() if len(run) else []:
            bounds = score_upper_bounds(
                Shard.read(folder, group).vectors.astype(float), _extremes(run).T
            )
            best_shards = run["shard"].take(bounds.argmax(axis=1))
            rows = np.arange(len(bounds))
            results.append(
                pa.table(
                    [
                        pa.repeat(group, len(rows)),
                        rows,
                        bounds.max(axis=1),
                        best_shards,
                    ],
                    schema=schema,
                )
            )
        return pa.concat_tables(results)

    schema = pa.schema(
        {
            "group": pa.string(),
            "row": pa.int64(),
            "bound": pa.float64(),
            "shard": pa.string(),
        }
    )
    candidates = tiles.applyInArrow(
        find_best_in_run, "group string, row bigint, bound double, shard string"
    )
    return candidates.groupBy("group", "row").agg(
        max_by("shard", "bound").alias("shard")
    )


def _floors(
    best_shards: DataFrame, folder: str, k: int, exclude_self: bool
) -> DataFrame:
    """Return the pruning thresholds per `group` as `floors`, a map from query id to the k-th score in its best shard.

    Queries with fewer than `k` hits in that shard are omitted.
    """

    def probe_shard(assignments: pa.Table) -> pa.Table:
        group, shard = (
            Shard.read(folder, assignments[name][0].as_py())
            for name in ("group", "shard")
        )
        rows = assignments["row"].to_numpy()
        queries = Shard(group.ids[rows], group.vectors[rows])
        hits = ShardSearch(queries, shard.extremes()[None], k, exclude_self, None).hits(
            lambda _: shard
        )
        return hits.append_column(
            "group", pa.repeat(assignments["group"][0], len(hits))
        )

    hits = best_shards.groupBy("group", "shard").applyInArrow(
        probe_shard, f"{HITS_SCHEMA}, group string"
    )
    min_scores = hits.groupBy("group", "query_id").agg(
        F.min("score").alias("floor"), count("*").alias("hits")
    )
    thresholds = map_from_entries(collect_list(struct("query_id", "floor"))).alias(
        "floors"
    )
    return min_scores.where(col("hits") == k).groupBy("group").agg(thresholds)


def _extremes(shards: pa.Table) -> np.ndarray:
    return flat(shards["extremes"]).reshape(len(shards), -1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    ).dropna()
    return typed_df.where(forall("vector", lambda component: component.isNotNull()))


def _get_count_and_max_dim(df: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    return tuple(df.agg(count("*"), coalesce(F.max(size("vector")), lit(0))).first())
