"""Elias-Fano encoding: n sorted integers up to u in about 2 + log2(u / n) bits each, searchable without decoding.

The low bits of each value are bit-packed. The high bits are unary-coded: the i-th value sets bit `high + i` of a
bit vector, so values with the same high bits form a run of ones between two zeros. A rank index holding the number
of ones before each block of that vector is also stored, so that loading a sequence does not require a scan.
"""

import numpy as np

from cardlens.llm.batching import lengths_to_offsets

WORD_DTYPE = np.dtype("<u8")
BLOCK_BYTES = 256


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of non-negative integers."""
    count = len(values)
    max_value = int(values.max(initial=0))
    width = max(0, (max_value // max(1, count)).bit_length() - 1)
    bit_offsets = np.arange(count) * width
    lows = (values & (2**width - 1)).astype(WORD_DTYPE)
    low_words = np.zeros(_count_low_words(count, width), WORD_DTYPE)
    shifts = (bit_offsets & 63).astype(WORD_DTYPE)
    np.add.at(low_words, bit_offsets >> 6, lows << shifts)
    np.add.at(low_words, (bit_offsets >> 6) + 1, lows >> 1 >> 63 - shifts)
    high_bits = np.zeros((max_value >> width) + count + 1, bool)
    high_bits[(values >> width) + np.arange(count)] = True
    highs = np.packbits(high_bits, bitorder="little")
    popcounts = np.add.reduceat(
        np.bitwise_count(highs), np.arange(0, len(highs), BLOCK_BYTES), dtype=np.int64
    )
    return b"".join(
        [
            np.array([count, width, len(popcounts)], WORD_DTYPE),
            lengths_to_offsets(popcounts).astype(WORD_DTYPE),
            low_words,
            highs,
        ]
    )


class EliasFano:
    """Zero-copy reader for an encoded sequence, with vectorized lookups by position or value."""

    def __init__(self, buffer: memoryview | bytes):
        header = np.frombuffer(buffer, WORD_DTYPE, 3)
        self.count, self._width, num_blocks = header.tolist()
        self._ones_before = np.frombuffer(buffer, "<i8", num_blocks + 1, header.nbytes)
        lows_offset = header.nbytes + self._ones_before.nbytes
        self._lows = np.frombuffer(
            buffer, WORD_DTYPE, _count_low_words(self.count, self._width), lows_offset
        )
        self._highs = np.frombuffer(
            buffer, np.uint8, offset=lows_offset + self._lows.nbytes
        )
        block_offsets = (BLOCK_BYTES * np.arange(num_blocks + 1)).clip(
            max=len(self._highs)
        )
        self._zeros_before = 8 * block_offsets - self._ones_before

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._select(positions, self._ones_before, 0) - positions
        ) << self._width | self._low_bits(positions)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first element >= each value (`count` if none) and whether it is an exact match."""
        positions = np.full(len(values), self.count)
        is_equal = np.zeros(len(values), bool)
        query_idx = np.flatnonzero(values >> self._width < self._zeros_before[-1])
        highs, lows = values[query_idx] >> self._width, values[query_idx] & (
            2**self._width - 1
        )
        start = np.where(
            highs > 0,
            self._select((highs - 1).clip(min=0), self._zeros_before, 255) + 1 - highs,
            0,
        )
        end = self._select(highs, self._zeros_before, 255) - highs
        # Binary search among the elements with the same high bits.
        while len(query_idx):
            positions[query_idx] = start
            active = np.flatnonzero(start < end)
            query_idx, lows, start, end = (
                array.take(active) for array in (query_idx, lows, start, end)
            )
            mid = (start + end) >> 1
            mid_lows = self._low_bits(mid)
            is_equal[query_idx[mid_lows == lows]] = True
            start, end = np.where(mid_lows < lows, mid + 1, start), np.where(
                mid_lows < lows, end, mid
            )
        return positions, is_equal

    def _select(
        self, ranks: np.ndarray, rank_index: np.ndarray, xor_mask: int
    ) -> np.ndarray:
        """Return the bit positions of the ones with the given ranks, or of the zeros if `xor_mask` is 255.

        Only the blocks between the lowest and highest rank are read, so batch nearby ranks together.
        """
        if not len(ranks):
            return ranks
        first, last = (
            np.searchsorted(rank_index, [ranks.min(), ranks.max()], "right") - 1
        )
        bits = np.unpackbits(
            self._highs[BLOCK_BYTES * first : BLOCK_BYTES * (last + 1)] ^ xor_mask,
            bitorder="little",
        )
        return 8 * BLOCK_BYTES * first + np.flatnonzero(bits.view(bool)).take(
            ranks - rank_index[first]
        )

    def _low_bits(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        word_idx = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(WORD_DTYPE)
        combined = (
            self._lows.take(word_idx) >> shifts
            | self._lows.take(word_idx + 1) << 1 << 63 - shifts
        )
        return combined.view(np.int64) & (2**self._width - 1)


def _count_low_words(count: int, width: int) -> int:
    return count * width // 64 + 2
