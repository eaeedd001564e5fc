"""Varint encoding (seven bits per byte) for lists of non-negative integers, to reduce shuffle size for small ids."""

import numpy as np
import pyarrow as pa

from cardlens.llm.batching import from_byte_buffer, to_byte_buffer, lengths_to_offsets

CONTINUATION_BIT = 0x80


def pack_varints(
    values: np.ndarray, offsets: np.ndarray, ascending: bool = False
) -> pa.Array:
    """Encode each segment of `values` as one binary value. If `ascending`, segments are delta-encoded."""
    values = values.astype(np.int64, copy=False)
    if ascending:
        segment_starts = offsets[:-1][np.diff(offsets) > 0]
        first_values = values[segment_starts]
        values = np.diff(values, prepend=0)
        values[segment_starts] = first_values
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 2**bits
    starts = lengths_to_offsets(byte_lengths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(positions):
        has_more = values >= CONTINUATION_BIT
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values.take(pending) >> 7
        positions = positions.take(pending) + 1
    return from_byte_buffer(data, starts[offsets]).cast(pa.binary())


def unpack_varints(
    packed: pa.Array | pa.ChunkedArray, ascending: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_varints` back into values and offsets."""
    data, byte_offsets = to_byte_buffer(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    starts = np.append(0, np.flatnonzero(data < CONTINUATION_BIT) + 1)
    first_bytes = data.take(starts[:-1])
    values = (first_bytes & CONTINUATION_BIT - 1).astype(np.int64)
    pending = np.flatnonzero(first_bytes >= CONTINUATION_BIT)
    byte_index = 1
    while len(pending):
        next_bytes = data.take(starts.take(pending) + byte_index)
        values[pending] |= (next_bytes & CONTINUATION_BIT - 1).astype(
            np.int64
        ) << 7 * byte_index
        pending = pending[next_bytes >= CONTINUATION_BIT]
        byte_index = byte_index + 1
    offsets = np.searchsorted(starts, byte_offsets)
    if ascending:
        prefix_sums = lengths_to_offsets(values)
        values = prefix_sums[1:] - np.repeat(
            prefix_sums[offsets[:-1]], np.diff(offsets)
        )
    return values, offsets
