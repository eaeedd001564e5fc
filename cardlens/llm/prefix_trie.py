"""Build a trie of conversation prefixes to measure how much of a chat corpus is shared and can be processed once.

Each conversation is encoded as a path of one digest per turn, so no text is shuffled. The trie is built bottom-up by
truncating paths one turn at a time. At each depth, from the deepest to 0, the conversations that end there are merged
with the nodes propagated from the level below, and equal paths are grouped into nodes. Each node then drops its last
turn and is propagated to the next level. A node's totals are therefore final in the step that creates it.

To avoid one shuffle per depth, the paths are sorted and split into runs, and a task reduces a run across all depths.
Only the prefixes of a run's first and last path can have members in other runs. These nodes stay open, holding the
run's partial aggregates, and are reduced together in the next, much smaller pass. This also avoids skew:
conversations are spread across tasks no matter how many share a first turn.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    length,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardlens.llm.batching import (
    to_byte_buffer,
    rebatch_by_bytes,
    common_prefix_lengths,
)
from cardlens.llm.tables import whole_text
from cardlens.operators.skew import look_up
from cardlens.storage.scratch import discard, materialize, materialize_with_metrics

DIGEST_BYTES = 16
TURNS_PER_RUN = 2**18

# The ids of duplicate conversations are shuffled in blocks of at most 2**ID_BLOCK_BITS.
ID_BLOCK_BITS = 12

BATCH_ROWS = 4096

TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

# An open node stores its `path`, text `sizes` and partial totals over the conversations ending there and its closed
# children. Those children reference it by `parent_key`, and it retains that `key` once closed.
NODE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("conv_id", "depth", "parent_conv_id", *TOTAL_COLUMNS)
    ]
    + [("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary())]
    + [("path", pa.binary()), ("sizes", pa.list_(pa.int32()))]
)

# In-memory node used while reducing a run. It spans the run's rows `first` to `last`; `ends_row` and `key_row` index
# the rows that supply its `ends_sha256` and `key`, or are -1 if there is none.
_NODE_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("first", "last", "ends_row", "key_row", "conv_id", *TOTAL_COLUMNS)
    ]
)
_MERGE_UFUNCS = dict(
    zip(
        _NODE_DTYPE.names,
        [np.minimum, *[np.maximum] * 3, np.minimum, *[np.add] * len(TOTAL_COLUMNS)],
    )
)


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    turns_per_run: int = TURNS_PER_RUN,
) -> DataFrame:
    """Return one row per distinct conversation prefix of `depth` turns, including the root at depth 0.

    A node's members are the conversations that start with its prefix. `conv_id` is the smallest member id, and
    `parent_conv_id` is the parent node's `conv_id`. `n_convs`, `n_children` and `n_leaves` count its members, children
    and subtree leaves. `saved_tokens` is the number of code points saved in its subtree by storing each node's last
    text once for all members. `ends_sha256` is the digest of the sorted, comma-joined ids of the members ending there.

    Turns are compared by `role` and `text`, treating null as empty. They are ordered by `turn` with nulls first and
    ties broken deterministically by content. Duplicate rows count as separate turns. Ids that appear only in
    `conversations` end at the root. Rows with a null `conv_id` and all other columns are ignored, and there is no root
    if there are no conversations. Texts may have any length; a task holds 20 bytes per turn of a single conversation.
    """
    pending = terminal_nodes = materialize(
        _build_terminal_nodes(build_conversation_paths(turns, conversations))
    )
    closed_dfs, is_final_pass = [], False
    while True:
        reduced = _run_reduce_pass(pending, turns_per_run, is_final_pass)
        reduced, open_metrics = materialize_with_metrics(
            reduced, turns=F.sum(length("path") / DIGEST_BYTES + 1)
        )
        closed_dfs.append(reduced.where(col("path").isNull()))
        if open_metrics["turns"] is None:
            break
        # Double the run size each pass to guarantee termination even if all paths are prefixes of one another.
        turns_per_run *= 2
        pending = reduced.where(col("path").isNotNull())
        is_final_pass = open_metrics["turns"] <= turns_per_run
    discard(terminal_nodes)

    nodes = reduce(DataFrame.union, closed_dfs)
    needs_parent_lookup = col("parent_key").isNotNull()
    parents = (
        nodes.dropna(subset="key")
        .select("key", "conv_id")
        .toDF("parent_key", "parent_conv_id")
    )
    resolved_nodes = look_up(
        nodes.where(needs_parent_lookup).drop("parent_conv_id"),
        parents,
        ["parent_key"],
        ["conv_id", "depth"],
    )
    trie = (
        nodes.where(~needs_parent_lookup)
        .unionByName(resolved_nodes)
        .fillna({"ends_sha256": hashlib.sha256().hexdigest()})
    )
    return trie.select(
        "conv_id", "depth", "parent_conv_id", *TOTAL_COLUMNS, "ends_sha256"
    )


def build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return one row per `conv_id` with its `path` of concatenated turn digests and text `sizes` in code points."""
    role = whole_text("role")
    text = whole_text()
    conv_id = col("conv_id").cast("bigint")
    digest = substring(
        unhex(sha2(concat_ws(":", length(role), role, text), 256)), 1, DIGEST_BYTES
    )
    steps = turns.select(
        conv_id,
        struct("turn", digest.alias("digest"), length(text).alias("size")).alias(
            "step"
        ),
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    sorted_steps = (
        steps.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("steps"))
    )
    path = unhex(array_join(transform("steps", lambda step: F.hex(step["digest"])), ""))
    return sorted_steps.select(
        "conv_id", path.alias("path"), col("steps.size").alias("sizes")
    )


def reduce_sorted_run(rows: pa.RecordBatch, is_final_pass: bool) -> pa.RecordBatch:
    """Reduce a run of open nodes, sorted by path, to closed and open nodes. If `is_final_pass`, close all of them."""
    digests, offsets = to_byte_buffer(rows["path"])
    offsets = offsets // DIGEST_BYTES
    sizes = rows["sizes"].flatten().to_numpy()
    lcp_lengths = common_prefix_lengths(
        offsets, *digests.view(np.uint64).reshape(-1, 2).T
    )
    lcp_lengths[0] = -1
    lengths = np.diff(offsets)
    inputs_by_depth = np.split(
        _to_node_array(rows)[np.argsort(lengths, kind="stable")],
        np.cumsum(np.bincount(lengths))[:-1],
    )

    def is_open(nodes: np.ndarray) -> np.ndarray:
        return ((nodes["first"] == 0) | (nodes["last"] == len(rows) - 1)) & (
            not is_final_pass
        )

    levels = []
    contributions = np.empty(0, _NODE_DTYPE)
    for depth in reversed(range(len(inputs_by_depth))):
        nodes = _merge_by_prefix(
            np.concatenate([contributions, inputs_by_depth[depth]]), lcp_lengths, depth
        )
        is_closed = ~is_open(nodes)
        nodes["n_leaves"] += is_closed & (nodes["n_children"] == 0)
        if depth:
            nodes["saved_tokens"] += (
                is_closed
                * (nodes["n_convs"] - 1)
                * sizes[offsets[nodes["first"]] + depth - 1]
            )
        levels.append(nodes)
        contributions = _to_parent_contributions(nodes, is_closed)
    return _to_node_batch(
        rows, levels[::-1], np.concatenate([is_open(nodes) for nodes in levels[::-1]])
    )


def _build_terminal_nodes(paths: DataFrame) -> DataFrame:
    """Return one open node per distinct conversation. Ids are hashed in blocks to handle any number of duplicates."""

    def merge_blocks(blocks: Iterator[dict]) -> dict:
        node = next(blocks)
        hasher = hashlib.sha256(node["ids"].encode())
        for block in blocks:
            hasher.update(f",{block['ids']}".encode())
            node["n_convs"] += block["n_convs"]
        return (
            dict.fromkeys(TOTAL_COLUMNS, 0) | node | {"ends_sha256": hasher.hexdigest()}
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        nodes = (
            merge_blocks(blocks) for _, blocks in groupby(rows, itemgetter("path"))
        )
        while node_batch := list(islice(nodes, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(node_batch, NODE_SCHEMA)

    blocks = paths.groupBy(
        "path", "sizes", shiftright("conv_id", ID_BLOCK_BITS).alias("block")
    ).agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids"),
    )
    sorted_blocks = blocks.repartition("path").sortWithinPartitions("path", "block")
    return sorted_blocks.mapInArrow(merge_partition, from_arrow_schema(NODE_SCHEMA))


def _run_reduce_pass(
    pending: DataFrame, turns_per_run: int, is_final_pass: bool
) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            [pa.concat_batches(list(batches))]
            if is_final_pass
            else rebatch_by_bytes(batches, "path", turns_per_run * DIGEST_BYTES)
        )
        return (reduce_sorted_run(run, is_final_pass) for run in runs)

    partitioned = (
        pending.repartition(1) if is_final_pass else pending.repartitionByRange("path")
    )
    return partitioned.sortWithinPartitions("path").mapInArrow(
        reduce_partition, pending.schema
    )


def _to_node_array(rows: pa.RecordBatch) -> np.ndarray:
    nodes = np.empty(len(rows), _NODE_DTYPE)
    row_indices = np.arange(len(rows))
    nodes["first"] = nodes["last"] = row_indices
    for field, name in (("ends_row", "ends_sha256"), ("key_row", "key")):
        nodes[field] = np.where(
            rows[name].is_valid().to_numpy(zero_copy_only=False), row_indices, -1
        )
    for name in ("conv_id", *TOTAL_COLUMNS):
        nodes[name] = rows[name].to_numpy()
    return nodes


def _merge_by_prefix(
    partial_nodes: np.ndarray, lcp_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Merge partial nodes that share their first `depth` turns, using each row's common prefix with the previous row."""
    partial_nodes = partial_nodes[np.argsort(partial_nodes["first"], kind="stable")]
    group_starts = np.flatnonzero(lcp_lengths[partial_nodes["first"]] < depth)
    nodes = np.empty(len(group_starts), _NODE_DTYPE)
    for name, ufunc in _MERGE_UFUNCS.items():
        nodes[name] = ufunc.reduceat(partial_nodes[name], group_starts)
    return nodes


def _to_parent_contributions(nodes: np.ndarray, is_closed: np.ndarray) -> np.ndarray:
    """Return each node's contribution to its parent. Open nodes add zero because they are reprocessed in the next pass."""
    contributions = nodes.copy()
    contributions["n_children"], contributions["ends_row"], contributions["key_row"] = (
        1,
        -1,
        -1,
    )
    for name in TOTAL_COLUMNS:
        contributions[name] *= is_closed
    return contributions


def _to_node_batch(
    rows: pa.RecordBatch, levels: list[np.ndarray], is_open: np.ndarray
) -> pa.RecordBatch:
    """Convert all levels, root first, to a `NODE_SCHEMA` batch, dropping open nodes with no contribution from this run."""
    nodes = np.concatenate(levels)
    depths = np.repeat(np.arange(len(levels)), [len(level) for level in levels])
    sort_keys = depths * len(rows) + nodes["first"]
    parent_indices = np.searchsorted(sort_keys, sort_keys - len(rows), "right") - 1
    has_parent = (depths > 0) & ~is_open

    open_indices = np.flatnonzero(is_open & (nodes["n_convs"] > 0))
    prefixes = list(
        zip(nodes["first"][open_indices].tolist(), depths[open_indices].tolist())
    )
    paths = [
        rows["path"][row].as_buffer()[: depth * DIGEST_BYTES].to_pybytes()
        for row, depth in prefixes
    ]
    sizes = [rows["sizes"][row].values[:depth].to_numpy() for row, depth in prefixes]
    keys = pa.array(
        [hashlib.sha256(path).digest()[:DIGEST_BYTES] for path in paths], pa.binary()
    )
    prefix_indices = np.full(len(nodes), -1)
    prefix_indices[open_indices] = np.arange(len(open_indices))

    def take_or_null(values: pa.Array, indices: np.ndarray) -> pa.Array:
        return values.take(pa.array(indices, mask=indices < 0))

    columns = {name: nodes[name] for name in ("conv_id", *TOTAL_COLUMNS)} | {
        "depth": depths,
        "parent_conv_id": pa.array(
            nodes["conv_id"][parent_indices], mask=~has_parent | is_open[parent_indices]
        ),
        "ends_sha256": take_or_null(rows["ends_sha256"], nodes["ends_row"]),
        "key": take_or_null(keys, prefix_indices).fill_null(
            take_or_null(rows["key"], nodes["key_row"])
        ),
        "parent_key": take_or_null(
            keys, np.where(has_parent, prefix_indices[parent_indices], -1)
        ),
        "path": take_or_null(pa.array(paths, pa.binary()), prefix_indices),
        "sizes": take_or_null(
            pa.array(sizes, NODE_SCHEMA.field("sizes").type), prefix_indices
        ),
    }
    return pa.record_batch(columns, NODE_SCHEMA).filter(nodes["n_convs"] > 0)
