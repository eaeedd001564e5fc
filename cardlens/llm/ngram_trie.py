"""An n-gram trie with Elias-Fano encoded levels, following Pibiri and Venturini (2017).

A node's children are stored contiguously in the next level, sorted by word id. Each level has two monotone
sequences: the pointers to each parent's first child, and the word ids, each offset by the last value of the
preceding sibling group. Looking up a word in a context is then a single successor search relative to that
offset. Each node value is quantized to one byte, using codebooks that don't depend on the other nodes. Levels are
read in place from the file's buffer, without copying.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cardlens.llm import elias_fano
from cardlens.llm.batching import lengths_to_offsets, find_run_starts
from cardlens.llm.elias_fano import WORD_DTYPE, EliasFano

NOT_FOUND = -1
CODEBOOK_SIZE = 256
PARTS_PER_LEVEL = 4


@dataclass(frozen=True)
class LevelNodes:
    """The nodes of one level, sorted by `parents` and `words`, with any number of rows of `values`.

    Each row is quantized to the nearest entries of its codebook in `codebooks`, `CODEBOOK_SIZE` ascending numbers.
    """

    parents: np.ndarray
    words: np.ndarray
    values: Sequence[np.ndarray] = ()
    codebooks: Sequence[np.ndarray] = ()


def encode_trie(levels: Sequence[LevelNodes]) -> bytes:
    """Serialize the levels to the bytes of a trie file. Nodes in the first level have parent 0."""
    parts, parent_count = [], 1
    for nodes in levels:
        pointers = lengths_to_offsets(
            np.bincount(nodes.parents, minlength=parent_count)
        )
        deltas = np.diff(nodes.words, prepend=0)
        run_starts = find_run_starts(nodes.parents)
        deltas[run_starts] = nodes.words[run_starts] + 1
        quantized = [
            _quantize(*row) for row in zip(nodes.values, nodes.codebooks, strict=True)
        ]
        parts += [
            elias_fano.encode(pointers),
            elias_fano.encode(lengths_to_offsets(deltas)),
        ]
        parts += [b"".join(pair[i] for pair in quantized) for i in (0, 1)]
        parent_count = len(nodes.words)
    header = np.array([len(parts), *map(len, parts)], WORD_DTYPE).tobytes()
    return b"".join(
        part + bytes(-len(part) % WORD_DTYPE.itemsize) for part in [header, *parts]
    )


class TrieLevel:
    """One level of an encoded trie."""

    def __init__(
        self,
        pointers: memoryview,
        words: memoryview,
        codebooks: memoryview,
        codes: memoryview,
    ):
        self._pointers = EliasFano(pointers)
        self._words = EliasFano(words)
        self._codebooks = np.frombuffer(codebooks, "<f8").reshape(-1, CODEBOOK_SIZE)
        self._codes = np.frombuffer(codes, np.uint8).reshape(
            len(self._codebooks), self._words.count - 1
        )

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the node index of each word under its parent, or `NOT_FOUND` if the word or the parent is missing."""
        nodes = np.full(len(words), NOT_FOUND)
        valid_indices = np.flatnonzero(parents != NOT_FOUND)
        run_starts = find_run_starts(parents[valid_indices])
        contexts = parents[valid_indices[run_starts]]
        run_lengths = np.diff(run_starts, append=len(valid_indices))
        base_values = self._words[self._pointers[contexts]]
        ends = self._pointers[contexts + 1]
        positions, is_equal = self._words.successor(
            np.repeat(base_values, run_lengths) + words[valid_indices] + 1
        )
        nodes[valid_indices] = np.where(
            is_equal & (positions <= np.repeat(ends, run_lengths)),
            positions - 1,
            NOT_FOUND,
        )
        return nodes

    def values(
        self, row: int, nodes: np.ndarray, default: np.ndarray | float
    ) -> np.ndarray:
        """Return the nodes' dequantized values from the given row, using `default` for missing nodes."""
        values = np.full(len(nodes), default, float)
        found_indices = np.flatnonzero(nodes != NOT_FOUND)
        values[found_indices] = self._codebooks[row].take(
            self._codes[row].take(nodes[found_indices])
        )
        return values


def open_trie(buffer: memoryview) -> list[TrieLevel]:
    """Parse the bytes of a trie file into its levels."""
    part_count = int(np.frombuffer(buffer, WORD_DTYPE, 1)[0])
    sizes = np.frombuffer(buffer, WORD_DTYPE, part_count, WORD_DTYPE.itemsize).astype(
        np.int64
    )
    starts = WORD_DTYPE.itemsize * (part_count + 1) + lengths_to_offsets(
        sizes + -sizes % WORD_DTYPE.itemsize
    )
    parts = [
        buffer[start : start + size]
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    return [
        TrieLevel(*parts[i : i + PARTS_PER_LEVEL])
        for i in range(0, part_count, PARTS_PER_LEVEL)
    ]


def _quantize(values: np.ndarray, codebook: np.ndarray) -> tuple[bytes, bytes]:
    """Serialize the codebook and the index of each value's nearest codebook entry."""
    codes = np.searchsorted((codebook[1:] + codebook[:-1]) / 2, values).astype(np.uint8)
    return codebook.astype("<f8").tobytes(), codes.tobytes()
