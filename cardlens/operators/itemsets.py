"""Frequent itemset mining with Apriori (Agrawal and Srikant, 1994), using bitmaps to count support.

Candidates are generated in Spark from frequent itemsets that differ only in their last item. Candidates are
partitioned into groups and baskets into shards, and each task counts one group against one shard. Task memory is
therefore independent of the number of baskets, the number of candidates and item frequency.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    monotonically_increasing_id,
    size,
)

from cardlens.operators.batches import iter_chunks, flat, parent_row_indices
from cardlens.operators.tiles import cross_cogroup
from cardlens.storage.scratch import discard, materialize_with_metrics

BASKETS_PER_BLOCK = 16_384
SHARD_BYTES = 32 * 2**20
CANDIDATES_PER_TASK = 200_000
CANDIDATES_PER_STEP = 512


def frequent_itemsets(
    baskets: DataFrame,
    n_items: int,
    min_count: int,
    min_support: Fraction,
    candidates_per_task: int = CANDIDATES_PER_TASK,
) -> DataFrame:
    """Return `slots`, `n_baskets` and `support` for every itemset of two or more items that meets both thresholds.

    Each basket's `slots` column is an array of distinct item indices less than `n_items`.
    """
    blocks, block_metrics = materialize_with_metrics(
        _build_bitmap_blocks(baskets, n_items), baskets=F.sum("n_baskets")
    )
    n_baskets = block_metrics["baskets"] or 0
    threshold = max(1, min_count, math.ceil(min_support * n_baskets))
    n_shards = n_baskets * n_items // 8 // SHARD_BYTES + 1
    level = baskets.sparkSession.range(n_items).selectExpr("array(int(id)) AS slots")
    n_itemsets = n_items
    levels = []
    while not levels or n_itemsets > 1:
        n_groups = n_itemsets * min(n_itemsets, n_items) // 2 // candidates_per_task + 1
        tiles = cross_cogroup(
            _generate_candidates(level), "slots", n_groups, blocks, "block", n_shards
        )
        partial_counts = tiles.applyInArrow(
            lambda group, shard: _count_support(group, shard, n_items),
            "slots array<int>, n_baskets bigint",
        )
        totals = partial_counts.groupBy("slots").agg(
            F.sum("n_baskets").alias("n_baskets")
        )
        level, level_metrics = materialize_with_metrics(
            totals.filter(col("n_baskets") >= threshold), sets=count("*")
        )
        n_itemsets = level_metrics["sets"]
        levels = [*levels, level]
    discard(blocks)
    return reduce(DataFrame.union, levels).withColumn(
        "support", col("n_baskets") / max(n_baskets, 1)
    )


def _build_bitmap_blocks(baskets: DataFrame, n_items: int) -> DataFrame:
    """Pack each block of baskets into a bitmap with one row per item and one bit per basket."""

    def pack_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_chunks(batches, BASKETS_PER_BLOCK):
            bitmap = np.zeros(
                (n_items, math.ceil(block.num_rows / 64) * 64), dtype=bool
            )
            bitmap[flat(block["slots"]), parent_row_indices(block["slots"])] = True
            yield pa.record_batch(
                {"n_baskets": [block.num_rows], "bits": [np.packbits(bitmap).tobytes()]}
            )

    blocks = baskets.select("slots").mapInArrow(
        pack_bitmaps, "n_baskets bigint, bits binary"
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Merge pairs of sorted itemsets that differ only in their last item. A prefix has at most one itemset per item."""
    prefix = F.slice("slots", 1, size("slots") - 1).alias("stem")
    last_item = element_at("slots", -1)
    return (
        itemsets.groupBy(prefix)
        .agg(collect_list(last_item).alias("endings"))
        .withColumn("first", explode("endings"))
        .withColumn("second", explode("endings"))
        .filter(col("first") < col("second"))
        .select(concat("stem", array("first", "second")).alias("slots"))
    )


def _count_support(itemsets: pa.Table, blocks: pa.Table, n_items: int) -> pa.Table:
    candidates = flat(itemsets["slots"]).reshape(max(1, len(itemsets)), -1)
    counts = np.zeros(len(itemsets), dtype=np.int64)
    for block in blocks["bits"]:
        bitmap = np.frombuffer(block.as_py(), dtype=np.uint64).reshape(n_items, -1)
        for start in range(0, len(itemsets), CANDIDATES_PER_STEP):
            batch = slice(start, start + CANDIDATES_PER_STEP)
            intersection = np.bitwise_and.reduce(bitmap[candidates[batch]], axis=1)
            counts[batch] += np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
    return pa.table(
        {"slots": itemsets["slots"].cast(pa.list_(pa.int32())), "n_baskets": counts}
    ).filter(counts > 0)
