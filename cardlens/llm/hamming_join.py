"""Hamming-distance similarity join of 64-bit fingerprints, implemented as a self-join of binary tries.

The join traverses pairs of trie nodes top-down, tracks the Hamming distance between their prefixes, and prunes a
pair once it exceeds `max_distance`. Matching fingerprints agree on at least one of `max_distance + 1` bit blocks,
so there is one trie per block. Each trie starts with its block and requires an exact match on it, which lets its
subtrees be processed independently.

A node pair with few fingerprints is joined within a single task. A skewed pair, such as one caused by a large
cluster of near duplicates, is split further by Spark until each descendant pair fits in a task. Neither path
loses an edge.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    when,
)

from cardlens.llm.batching import (
    lengths_to_offsets,
    find_run_starts,
    iter_complete_groups,
)
from cardlens.operators.components import min_component_labels
from cardlens.operators.skew import look_up
from cardlens.storage.scratch import materialize

FINGERPRINT_BITS = 64
MAX_TASK_FINGERPRINTS = 100_000

# The number of trie levels Spark descends per pass, and the number of node pairs a task expands at a time.
STRIDE = 4
MAX_FRONTIER_SIZE = 2**16

# A node pair is keyed by its trie and the prefixes of its two nodes, smaller prefix first.
NODE_PAIR_KEY = ["trie", "left", "right"]


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_task_fingerprints: int = MAX_TASK_FINGERPRINTS,
) -> DataFrame:
    """Return edges (`a`, `b`) that form the same connected components as all pairs within `max_distance` bits.

    `fingerprints_df` has one `id` per distinct `fingerprint`. Each task emits a spanning forest, not every match.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1}.")
    depth = FINGERPRINT_BITS // (max_distance + 1)
    keys = array(
        *[_rotate_left("fingerprint", trie * depth) for trie in range(max_distance + 1)]
    )
    members_df = fingerprints_df.select("id", posexplode(keys).alias("trie", "key"))
    members_df = members_df.withColumns({"left": _path(depth), "right": _path(depth)})
    edge_dfs = []
    while depth < FINGERPRINT_BITS:
        stride = min(STRIDE, FINGERPRINT_BITS - depth)
        oversized_df = materialize(
            _find_oversized_pairs(members_df, depth, stride, max_task_fingerprints)
        )
        if oversized_df.isEmpty():
            break
        flagged_df = materialize(
            look_up(members_df, oversized_df, NODE_PAIR_KEY, ["id"])
        )
        edge_dfs.append(
            _join_within_partitions(
                flagged_df.filter(col("size").isNull()), depth, max_distance
            )
        )
        members_df, depth = (
            _expand_to_descendants(
                flagged_df.filter(col("size").isNotNull()), depth, stride, max_distance
            ),
            depth + stride,
        )
    return reduce(
        DataFrame.union,
        [*edge_dfs, _join_within_partitions(members_df, depth, max_distance)],
    )


def find_close_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Traverse node pairs down to their leaves and yield the index pairs of keys within `max_distance` bits.

    A node at `depth` is a range of distinct, ascending keys. Each column of `pairs` holds the start and end of one
    node, the start and end of the other, and their Hamming distance so far. The traversal is depth-first in bounded
    batches, so memory use does not depend on the number of results.
    """
    levels = range(depth, FINGERPRINT_BITS)
    cumulative_ones = {
        level: lengths_to_offsets(keys >> (FINGERPRINT_BITS - 1 - level) & 1).astype(
            np.int32
        )
        for level in levels
    }
    stack = [(depth, pairs)]
    while stack:
        level, pairs = stack.pop()
        # Two single-key nodes cannot branch any further, so compare their remaining bits directly.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = leaves = pairs[[0, 2]][:, is_leaf_pair]
        yield leaves[
            :,
            (a != b)
            & (np.bitwise_count((keys[a] ^ keys[b]).view(np.uint64)) <= max_distance),
        ]
        if not is_leaf_pair.all():
            children = _expand_child_pairs(
                pairs[:, ~is_leaf_pair], cumulative_ones[level], max_distance
            )
            stack += [
                (level + 1, children[:, start : start + MAX_FRONTIER_SIZE])
                for start in range(0, children.shape[1], MAX_FRONTIER_SIZE)
            ]


def _expand_child_pairs(
    pairs: np.ndarray, cumulative_ones: np.ndarray, max_distance: int
) -> np.ndarray:
    def split_node(
        start: np.ndarray, end: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split = end - (cumulative_ones[end] - cumulative_ones[start])
        return [(start, split), (split, end)]

    child_pairs = []
    right_children = split_node(pairs[2], pairs[3])
    for left_bit, left_child in enumerate(split_node(pairs[0], pairs[1])):
        for right_bit, right_child in enumerate(right_children):
            distances = pairs[4] + (left_bit != right_bit)
            # Deduplicate: a node paired with itself would otherwise emit its two children in both orders.
            is_canonical = (left_bit <= right_bit) | (pairs[0] != pairs[2])
            valid_indices = np.flatnonzero(
                (left_child[0] < left_child[1])
                & (right_child[0] < right_child[1])
                & (distances <= max_distance)
                & is_canonical
            )
            child_pairs.append(
                np.stack(
                    [
                        values[valid_indices]
                        for values in (*left_child, *right_child, distances)
                    ]
                )
            )
    return np.concatenate(child_pairs, axis=1)


def _join_within_partitions(
    members_df: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_complete_groups(batches, NODE_PAIR_KEY):
            trie, left, right, path, keys, ids = (
                column.to_numpy() for column in table.columns
            )
            starts = find_run_starts(trie, left, right)
            ends = np.append(starts[1:], len(keys))
            splits = starts + np.add.reduceat(path == left, starts)
            distances = np.bitwise_count((left ^ right)[starts].view(np.uint64))
            pairs = np.stack(
                [starts, splits, np.where(distances, splits, starts), ends, distances]
            ).astype(np.int32)
            roots = indices = np.arange(len(keys))
            for matches in find_close_pairs(keys, pairs, depth, max_distance):
                if matches.size:
                    roots = min_component_labels(len(keys), *roots[matches])[roots]
            yield pa.record_batch(
                {"a": ids[roots != indices], "b": ids[roots[roots != indices]]}
            )

    keyed_df = members_df.select(
        *NODE_PAIR_KEY, _path(depth).alias("path"), "key", "id"
    )
    return (
        keyed_df.repartition(*NODE_PAIR_KEY)
        .sortWithinPartitions(*NODE_PAIR_KEY, "path", "key")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def _rotate_left(column_name: str, bits: int) -> Column:
    return (
        shiftleft(column_name, bits).bitwiseOR(
            shiftrightunsigned(column_name, FINGERPRINT_BITS - bits)
        )
        if bits
        else col(column_name)
    )


def _path(depth: int) -> Column:
    """Return the key's `depth`-bit prefix, which identifies its trie node at that depth."""
    return shiftrightunsigned("key", FINGERPRINT_BITS - depth)


def _find_oversized_pairs(
    members_df: DataFrame, depth: int, stride: int, max_keys: int
) -> DataFrame:
    """Return node pairs with over `max_keys` keys, with a bitmask of each node's descendants `stride` levels down."""
    descendant_bit = call_function(
        "shiftleft", lit(1), pmod(_path(depth + stride), lit(2**stride)).cast("int")
    )
    masks = [
        bit_or(when(_path(depth) == col(side), descendant_bit)).alias(f"below_{side}")
        for side in NODE_PAIR_KEY[1:]
    ]
    return (
        members_df.groupBy(*NODE_PAIR_KEY)
        .agg(count("*").alias("size"), *masks)
        .filter(col("size") > max_keys)
    )


def _expand_to_descendants(
    members_df: DataFrame, depth: int, stride: int, max_distance: int
) -> DataFrame:
    """Replicate each key to every pair of its own descendant and one of the other node's within `max_distance`."""
    is_left = _path(depth) == col("left")
    own_prefix = _path(depth + stride)
    other_prefix = shiftleft(
        when(is_left, col("right")).otherwise(col("left")), stride
    ).bitwiseOR(col("turn"))
    other_exists = (
        getbit(when(is_left, col("below_right")).otherwise(col("below_left")), "turn")
        == 1
    )
    exploded_df = members_df.withColumn("turn", explode(lit(list(range(2**stride)))))
    candidates_df = exploded_df.filter(
        other_exists & (bit_count(own_prefix.bitwiseXOR(other_prefix)) <= max_distance)
    )
    return candidates_df.select(
        "id",
        "trie",
        "key",
        least(own_prefix, other_prefix).alias("left"),
        greatest(own_prefix, other_prefix).alias("right"),
    )
