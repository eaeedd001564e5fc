"""Approximate nearest neighbour search by cosine similarity, with recall measured during the search.

Each ordering sorts the vectors by their most similar pivots, which places similar vectors close together, and
is split into equal-sized blocks. Vectors are only compared within a block, so the cost is linear and duplicate
vectors cannot cause skew. Multiple orderings recover neighbours separated by block boundaries, and more are added
until the target recall is reached on a ground-truth sample. The result never falls below that target: if recall
stops improving, the search falls back to an exact comparison of all block pairs, at quadratic cost.

Only ids are sorted, so each vector is shuffled once per ordering. The positions of the ground-truth neighbours
predict the recall of each block size, which lets large searches skip sizes that would need another pass.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from cardlens.operators.batches import matrix_to_list_array, iter_chunks
from cardlens.operators.ranks import top_k_per_key
from cardlens.operators.sequences import with_window_measures, running_sum
from cardlens.operators.skew import task_rows
from cardlens.operators.tiles import cross_cogroup
from cardlens.operators.vectors import as_matrix, normalize_rows
from cardlens.session import choose_num_partitions
from cardlens.storage.scratch import discard, materialize, materialize_with_metrics

BLOCK_SIZE = 1024
MAX_BLOCK_SIZE = 8192
ORDERINGS_PER_PASS = 8

# Fall back to exact search after this many consecutive passes without an improvement in recall.
PATIENCE = 4

# A sort key encodes the nearest pivot in each of several small pivot sets drawn from the sample.
SAMPLE_SIZE = 512
PIVOT_SETS = 15
PIVOTS_PER_SET = 16

PAIR_SCHEMA = "id bigint, neighbor_id bigint, similarity double"


def find_similar_vectors(
    vectors: DataFrame,
    width: int,
    k: int,
    recall: float = 0.9,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return `id`, `rank`, `neighbor_id` and exact cosine `similarity` for `k` neighbours of each non-zero vector."""
    vectors, metrics = materialize_with_metrics(vectors, rows=count("*"))
    sampled_df = vectors.filter(
        pmod(xxhash64("id"), lit(max(metrics["rows"], 1))) < 2 * SAMPLE_SIZE
    )
    sample = sampled_df.orderBy(F.hash("id"), "id").limit(SAMPLE_SIZE).toArrow()
    block_size = max(block_size, 2 * (k + 1))
    ground_truth = materialize(_exact_neighbors(vectors, sample, width, k))
    thresholds = ground_truth.groupBy("id").agg(F.min("similarity").alias("bar"))
    is_hit = (col("similarity") >= col("bar") - 1e-9).cast("int")
    top_k, recalls = None, []
    while not recalls or recalls[-1] < recall:
        if len(recalls) > PATIENCE and recalls[-1] <= recalls[-1 - PATIENCE]:
            discard(top_k, ground_truth)
            top_k = _top_k_neighbors(
                _compare_all_pairs(
                    vectors, metrics["rows"] // block_size + 1, width, k
                ),
                k,
            )
            break
        num_orderings = min(math.ceil(metrics["rows"] / block_size), ORDERINGS_PER_PASS)
        positions = _ordering_positions(
            vectors, _to_unit_matrix(sample, width), num_orderings, len(recalls)
        )
        if top_k is None and metrics["rows"] > task_rows(vectors.sparkSession):
            block_size = _tune_block_size(
                positions, ground_truth, metrics["rows"], block_size, recall
            )
        pairs = _compare_in_blocks(
            vectors, positions, metrics["rows"], block_size, width, k
        )
        to_discard = [positions]
        if top_k is not None:
            pairs = pairs.unionByName(top_k.drop("rank"))
            to_discard = [positions, top_k]
        # Repartition by id so that deduplication and ranking share a single shuffle.
        deduped = (
            pairs.repartition("id")
            .groupBy("id", "neighbor_id")
            .agg(F.max("similarity").alias("similarity"))
        )
        top_k = materialize(_top_k_neighbors(deduped, k))
        discard(*to_discard)
        recalls.append(
            top_k.join(thresholds, "id").agg(coalesce(avg(is_hit), lit(1.0))).first()[0]
        )
        block_size = max(block_size, min(2 * block_size, MAX_BLOCK_SIZE))
    return top_k.select("id", "rank", "neighbor_id", "similarity")


def _to_unit_matrix(vectors: pa.Table, width: int) -> np.ndarray:
    return normalize_rows(as_matrix(vectors, width).astype(float, copy=False))


def _top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_key(pairs, ["id"], [desc("similarity"), "neighbor_id"], k)


def _top_k_matches(
    queries: pa.Table, candidates: pa.Table, width: int, k: int
) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    cosines = _to_unit_matrix(queries, width) @ _to_unit_matrix(candidates, width).T
    cosines[query_ids[:, None] == candidate_ids] = -np.inf
    rows, matches = np.arange(len(query_ids)), []
    for _ in range(k):
        nearest = cosines.argmax(axis=1)
        pairs = pa.table(
            {
                "id": query_ids,
                "neighbor_id": candidate_ids[nearest],
                "similarity": cosines[rows, nearest],
            }
        )
        matches.append(pairs.filter(np.isfinite(cosines[rows, nearest])))
        cosines[rows, nearest] = -np.inf
    return pa.concat_tables(matches)


def _top_k_matches_batched(
    queries: pa.Table, candidates: pa.Table, width: int, k: int
) -> pa.Table:
    if not len(queries) or not len(candidates):
        return pa.schema(
            {"id": pa.int64(), "neighbor_id": pa.int64(), "similarity": pa.float64()}
        ).empty_table()
    candidates, offsets = candidates.sort_by("id"), range(0, len(queries), BLOCK_SIZE)
    return pa.concat_tables(
        [
            _top_k_matches(queries.slice(offset, BLOCK_SIZE), candidates, width, k)
            for offset in offsets
        ]
    )


def _ordering_positions(
    vectors: DataFrame, sample: np.ndarray, num_orderings: int, seed: int
) -> DataFrame:
    """Materialize the 1-based position (`place`) of every `id` in each `ordering`."""
    pivots = np.random.default_rng(seed).integers(
        max(len(sample), 1), size=(num_orderings, PIVOT_SETS, PIVOTS_PER_SET)
    )
    radix_weights = PIVOTS_PER_SET ** np.arange(PIVOT_SETS, dtype=np.int64)

    def compute_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, BLOCK_SIZE):
            cosines = _to_unit_matrix(chunk, sample.shape[1]) @ sample.T
            keys = matrix_to_list_array(
                cosines[:, pivots].argmax(axis=3) @ radix_weights
            )
            yield from chunk.select(["id"]).append_column("keys", keys).to_batches()

    keys_df = materialize(
        vectors.mapInArrow(
            compute_sort_keys,
            f"{vectors.select('id').schema.toDDL()}, keys array<bigint>",
        )
    )
    exploded = keys_df.select("id", posexplode("keys").alias("ordering", "key"))
    positions = materialize(
        with_window_measures(
            exploded, ["ordering"], ["key", "id"], place=running_sum(lit(1))
        ).drop("key")
    )
    discard(keys_df)
    return positions


def _block_id(position_col: str, num_rows: int, block_size: int) -> Column:
    return floor(
        (col(position_col) - 1) * (math.ceil(num_rows / block_size) / max(num_rows, 1))
    )


def _tune_block_size(
    positions: DataFrame,
    ground_truth: DataFrame,
    num_rows: int,
    block_size: int,
    recall: float,
) -> int:
    """Double the block size until the estimated recall meets the target or the size reaches `MAX_BLOCK_SIZE`."""
    sizes = [block_size]
    while sizes[-1] < MAX_BLOCK_SIZE:
        sizes.append(min(2 * sizes[-1], MAX_BLOCK_SIZE))
    queries = broadcast(positions.join(broadcast(ground_truth), "id"))
    pairs = positions.withColumnsRenamed({"id": "neighbor_id", "place": "other"}).join(
        queries, ["neighbor_id", "ordering"]
    )
    same_block = [
        bool_or(
            _block_id("place", num_rows, size) == _block_id("other", num_rows, size)
        ).cast("int")
        for size in sizes
    ]
    hits = pairs.groupBy("id", "neighbor_id").agg(array(*same_block).alias("met"))
    estimates = hits.agg(*[avg(col("met")[i]) for i in range(len(sizes))]).first()
    return next(
        (
            size
            for size, estimate in zip(sizes, estimates)
            if estimate is None or estimate >= recall
        ),
        sizes[-1],
    )


def _compare_in_blocks(
    vectors: DataFrame,
    positions: DataFrame,
    num_rows: int,
    block_size: int,
    width: int,
    k: int,
) -> DataFrame:
    def search_block(block: pa.Table) -> pa.Table:
        return _top_k_matches_batched(block, block, width, k)

    blocks = positions.select(
        "id", "ordering", _block_id("place", num_rows, block_size).alias("block")
    )
    return (
        vectors.join(blocks.hint("merge"), "id")
        .repartition(choose_num_partitions(vectors), "ordering", "block")
        .groupBy("ordering", "block")
        .applyInArrow(search_block, PAIR_SCHEMA)
    )


def _compare_all_pairs(
    vectors: DataFrame, num_blocks: int, width: int, k: int
) -> DataFrame:
    tiles = cross_cogroup(vectors, "id", num_blocks, vectors, "id", num_blocks)
    return tiles.applyInArrow(
        lambda queries, candidates: _top_k_matches_batched(
            queries, candidates, width, k
        ),
        PAIR_SCHEMA,
    )


def _exact_neighbors(
    vectors: DataFrame, sample: pa.Table, width: int, k: int
) -> DataFrame:
    """Compute the exact `k` nearest neighbours of each sampled `id` in one pass over all vectors."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, MAX_BLOCK_SIZE):
            yield from _top_k_matches(sample, chunk, width, k).to_batches()

    return _top_k_neighbors(vectors.mapInArrow(search_partition, PAIR_SCHEMA), k)
