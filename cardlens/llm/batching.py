"""Utilities for splitting partitions into size-bounded chunks and converting arrays between NumPy and Arrow."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20

# Limit the Arrow batches Spark sends to Python to one chunk. Default batches hold up to 64 MB, and each task keeps
# several copies outside the JVM heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}

# Fixed per-row cost added to the text size, so that chunks of empty strings are bounded too.
ROW_OVERHEAD_BYTES = 16


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive rows with about `chunk_bytes` bytes of text. Oversized texts are never split."""
    row_bytes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
    chunk_starts = find_run_starts(lengths_to_offsets(row_bytes)[:-1] // chunk_bytes)
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a partition's batches into chunks with about `chunk_bytes` bytes in the `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], chunk_bytes)
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a partition so that each batch but the last has `min_bytes` to twice `min_bytes` bytes in `column`."""
    buffered, buffered_bytes = [], 0
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch[column], min_bytes)
    ):
        buffered.append(chunk)
        buffered_bytes += chunk[column].nbytes + ROW_OVERHEAD_BYTES * len(chunk)
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield a partition as tables that never split a group. The partition must be sorted by `keys`."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_run_starts(*[batch[key].to_numpy() for key in keys])[-1]
        if last_group_start:
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's rows as dicts, converting one at a time. Intended for tables with very large rows."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column differs from the previous row, including index 0."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def common_prefix_lengths(offsets: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Return each segment's common prefix length with the previous segment across all columns, or 0 for the first."""
    lengths = np.diff(offsets)
    segment_ids = offsets_to_segment_ids(offsets)
    prev_lengths = np.append(0, lengths[:-1])
    lcp = np.minimum(lengths, prev_lengths)
    prev_indices = np.arange(len(segment_ids)) - prev_lengths[segment_ids]
    mismatches = np.flatnonzero(
        np.any([column != column[prev_indices] for column in columns], axis=0)
    )
    np.minimum.at(
        lcp, segment_ids[mismatches], mismatches - offsets[segment_ids[mismatches]]
    )
    return lcp


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment as float64, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return sums


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
