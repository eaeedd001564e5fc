"""Vectorized hashing of words and character n-grams over batches of texts."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np

from cardlens.llm.batching import lengths_to_offsets, find_run_starts

# Number of characters hashed per step. Bounds memory use regardless of text length and fits in the CPU cache.
STEP = 2**17

# Fibonacci hashing: odd multipliers near 2^32 and 2^64 divided by the golden ratio spread values over the high bits.
HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that similar inputs produce unrelated outputs."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER_64
    return values ^ (values >> np.uint64(29))


class CodePointBuffer:
    """Lowercased texts stored as one code point array, with 0 padding each text and replacing non-word characters.

    `is_word_char` is a vectorized predicate that selects word characters. Null texts are treated as empty.
    """

    def __init__(
        self,
        texts: Sequence[str | None],
        is_word_char: Callable[[np.ndarray], np.ndarray],
    ):
        padded = [f" {(text or '').lower()} " for text in texts]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        alphabet = np.arange(codes.max(initial=0) + 1, dtype="<u4")
        self.codes = (alphabet * is_word_char(alphabet.view("<U1"))).take(codes)
        self.offsets = lengths_to_offsets([len(text) for text in padded])

    def ngrams(
        self, lengths: Sequence[int], bits: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hash each word's character n-grams to `bits` bits, counting both word boundaries as characters.

        Yields pieces of a sparse (CSR) matrix with one row per text, as pairs of row offsets and column indices.
        """
        for start in range(0, len(self.codes), STEP):
            size = min(STEP, len(self.codes) - start)
            window = np.pad(
                self.codes[start : start + size + max(lengths)], (0, max(lengths))
            )
            hashes = np.full(size, HASH_MULTIPLIER_32)
            within_word = np.ones(size, bool)
            for length in range(1, max(lengths) + 1):
                last_chars = window[length - 1 :][:size]
                hashes = (
                    hashes ^ (hashes >> np.uint32(15)) ^ last_chars
                ) * HASH_MULTIPLIER_32
                if length > 2:
                    within_word &= window[length - 2 :][:size] != 0
                if length in lengths:
                    ngram_starts = np.flatnonzero(
                        within_word if length > 2 else (window[:size] | last_chars) != 0
                    )
                    column_indices = (
                        hashes.take(ngram_starts) >> np.uint32(32 - bits)
                    ).astype(np.intp)
                    yield np.searchsorted(
                        ngram_starts, self.offsets - start
                    ), column_indices

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of each text's words and a 64-bit hash of every word."""
        in_word = self.codes != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        hashes = np.zeros(len(starts), np.uint64)
        for lo, hi in pairwise([*find_run_starts(starts // STEP), len(starts)]):
            span = slice(starts[lo], ends[hi - 1])
            lengths = ends[lo:hi] - starts[lo:hi]
            offsets = lengths_to_offsets(lengths)
            positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
            weights = mix64(
                np.arange(1, lengths.max() + 1, dtype=np.uint64)
            ) | np.uint64(1)
            hashes[lo:hi] = np.add.reduceat(
                weights.take(positions) * self.codes[span][in_word[span]], offsets[:-1]
            )
        return np.searchsorted(starts, self.offsets), mix64(hashes)
