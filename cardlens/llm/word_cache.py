"""A per-worker word cache with bounded memory use.

As Python objects, a word and its ids take several times their raw size, and the process retains much of that memory
after they are freed. This cache packs all entries into one buffer, indexed by a sorted array of hashes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardlens.llm.batching import to_byte_buffer


class WordCache:
    """Maps up to `max_words` binary words to binary values, using at most `max_bytes` bytes plus 16 per word.

    There is no eviction: once the cache is full, new words are dropped. Hashes are valid only in the process that
    populated the cache.
    """

    def __init__(self, max_words: int, max_bytes: int):
        # Words and values are interleaved. A key is the word's hash with its entry index in the low bits.
        self._data = np.empty(max_bytes, np.uint8)
        self._offsets = np.zeros(2 * max_words + 1, np.int32)
        self._keys = np.zeros(0, np.int64)
        self._place_mask = 2 ** (2 * max_words).bit_length() - 1

    def __len__(self) -> int:
        return len(self._keys)

    def get(self, words: pa.Array) -> pa.Array:
        """Return the cached value for each word, or null on a cache miss."""
        if not len(self):
            return pa.nulls(len(words), pa.large_binary())
        hashes = self._hashes(words)
        indices = np.empty(len(words), np.int64)
        order = hashes.argsort()
        indices[order] = (
            self._keys.take(np.searchsorted(self._keys, hashes[order]), mode="clip")
            & self._place_mask
        )
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        entries = pa.Array.from_buffers(pa.binary(), 2 * len(self), buffers)
        is_hit = pc.equal(entries.take(indices), words)
        return entries.take(pc.if_else(is_hit, indices + 1, None)).cast(
            pa.large_binary()
        )

    def add(self, words: pa.Array, values: pa.Array) -> None:
        """Insert as many of the given uncached words as the remaining capacity allows."""
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        data, offsets = to_byte_buffer(
            pa.concat_arrays([words, values]).take(interleaved_indices)
        )
        next_index = 2 * len(self)
        start = int(self._offsets[next_index])
        free_slots = self._offsets[next_index + 1 :]
        count = min(
            len(free_slots) // 2,
            np.searchsorted(offsets[2::2], len(self._data) - start, "right"),
        )
        if count:
            self._data[start : start + offsets[2 * count]] = data[: offsets[2 * count]]
            free_slots[: 2 * count] = start + offsets[1 : 2 * count + 1]
            keys = np.sort(
                self._hashes(words[:count]) | (next_index + 2 * np.arange(count))
            )
            self._keys = np.insert(self._keys, np.searchsorted(self._keys, keys), keys)

    def _hashes(self, words: pa.Array) -> np.ndarray:
        return (
            np.fromiter(
                map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
            )
            & ~self._place_mask
        )
