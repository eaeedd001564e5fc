"""Executor-side logic for the trigram model: partition n-grams into shards, then smooth, write and query each shard.

The probability of w given u v is interpolated with the lower-order estimate, using a smoothing strength s:

    P(w)       = (c(w) + 1) / (N + V + 1)
    P(w | v)   = (c(v w) + s(v) P(w)) / (c(v) + s(v))           s(v) grows with c(v), like v's number of successors
    P(w | u v) = (c(u v w) / s + P(w | v)) b(u v)               b(u v) = s / (c(u v) + s)

The model is hash-partitioned by the pair v w, and each shard's trie has the levels v, w and u. The node for v w
stores P(w | v) and b(v w); the node for u v w stores P(w | u v) / b(u v). Each token's score includes the back-off
weight b of the context it completes, so a text's total is exact even though each token queries only one shard.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cardlens.llm import shared_files
from cardlens.llm.batching import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_starts,
)
from cardlens.llm.characters import mix64
from cardlens.llm.ngram_trie import (
    CODEBOOK_SIZE,
    TrieLevel,
    LevelNodes,
    encode_trie,
    open_trie,
)
from cardlens.llm.sorting import dense_rank_keys, dense_rank_sorted_keys, sort_keys
from cardlens.llm.varints import pack_varints, unpack_varints
from cardlens.llm.vocabulary import Unigrams

# Row indices into a trie level's node values.
PROBABILITY, BACK_OFF = 0, 1

# Trigrams per search batch, small enough to fit in the CPU cache.
SEARCH_STEP = 2**14


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing strengths: `bigram * c(v) ** growth` for one-word contexts and `trigram` for two-word contexts."""

    bigram: float = 20.0
    growth: float = 0.75
    trigram: float = 1000.0

    def after(self, counts: np.ndarray) -> np.ndarray:
        return self.bigram * np.maximum(counts, 1) ** self.growth


@dataclass(frozen=True)
class Trigrams:
    """Distinct `pairs` v w, plus each distinct trigram's pair index (`pair_of`), first word u (`earlier`) and count."""

    pairs: np.ndarray
    pair_of: np.ndarray
    earlier: np.ndarray
    counts: np.ndarray

    @classmethod
    def in_blocks(cls, blocks: pa.Table | pa.RecordBatch) -> "Trigrams":
        """Decode the blocks and concatenate their trigrams in block order."""
        fan_outs, first_words, counts = (
            unpack_varints(blocks[name])[0]
            for name in ("fan_outs", "earlier", "counts")
        )
        return cls(
            unpack_varints(blocks["pairs"], ascending=True)[0],
            offsets_to_segment_ids(lengths_to_offsets(fan_outs)),
            first_words,
            counts,
        )


@dataclass(frozen=True)
class ShardingSpec:
    """Model metadata that a task needs to count, store and look up n-grams."""

    folder: str
    shards: int
    end: int
    smoothing: SmoothingParams
    unigrams: Unigrams

    @property
    def base(self) -> int:
        """The number of word ids. A pair v w is packed into the single integer key `v * base + w`."""
        return self.unigrams.unknown + 1

    def blocks(
        self, ids: np.ndarray, documents: np.ndarray | None = None
    ) -> dict[str, pa.Array]:
        """Partition the tokens' trigrams into one block per non-empty shard, including their `documents` if given."""
        prev_words = np.append(self.end, ids[:-1])
        first_words = np.where(
            prev_words == self.end, self.end, np.append(self.end, prev_words[:-1])
        )
        pairs, pair_order = sort_keys(prev_words * self.base + ids)
        pairs, pair_indices = dense_rank_sorted_keys(pairs)
        shard_ids = (mix64(pairs.view(np.uint64)) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        shard_order = np.argsort(shard_ids, kind="stable")
        pair_positions = np.empty(len(pairs), np.int64)
        pair_positions[shard_order] = np.arange(len(pairs))
        keys, order = sort_keys(
            pair_positions.take(pair_indices) * self.base + first_words.take(pair_order)
        )
        token_offsets = np.append(find_run_starts(keys), len(keys))
        pair_indices, first_words = self._split(keys.take(token_offsets[:-1]))
        trigram_offsets = np.append(find_run_starts(pair_indices), len(pair_indices))
        shard_offsets = np.append(find_run_starts(shard_ids[shard_order]), len(pairs))
        blocks = {
            "shard": pa.array(shard_ids[shard_order[shard_offsets[:-1]]], pa.int64()),
            "pairs": pack_varints(
                pairs.take(shard_order), shard_offsets, ascending=True
            ),
            "fan_outs": pack_varints(np.diff(trigram_offsets), shard_offsets),
            "earlier": pack_varints(first_words, trigram_offsets[shard_offsets]),
            "counts": pack_varints(
                np.diff(token_offsets), trigram_offsets[shard_offsets]
            ),
        }
        if documents is not None:
            shard_token_offsets = token_offsets[trigram_offsets[shard_offsets]]
            documents = documents.take(pair_order.take(order))
            blocks |= {
                "documents": pack_varints(documents, shard_token_offsets),
                "share": np.diff(shard_token_offsets) / len(ids),
            }
        return blocks

    def merge(self, parts: list[Trigrams]) -> Trigrams:
        """Merge partial counts into distinct trigrams in ascending order, summing the counts of duplicates."""
        pairs, ranks = dense_rank_keys(np.concatenate([part.pairs for part in parts]))
        part_offsets = lengths_to_offsets([len(part.pairs) for part in parts])
        keys = np.concatenate(
            [
                ranks.take(offset + part.pair_of) * self.base + part.earlier
                for offset, part in zip(part_offsets, parts)
            ]
        )
        keys, order = sort_keys(keys)
        starts = find_run_starts(keys)
        counts = np.add.reduceat(
            np.concatenate([part.counts for part in parts]).take(order), starts
        )
        return Trigrams(pairs, *self._split(keys.take(starts)), counts)

    def store(self, shard: int, trigrams: Trigrams) -> None:
        """Smooth the counts of a shard's merged trigrams and write its trie."""
        prev_words, words = self._split(trigrams.pairs)
        contexts, context_indices = dense_rank_sorted_keys(prev_words)
        pair_counts = np.bincount(trigrams.pair_of, trigrams.counts)
        context_counts = self.unigrams.count(contexts)
        bigram_strengths = self.smoothing.after(context_counts)
        trigram_strength = self.smoothing.trigram
        bigram_probs = pair_counts + bigram_strengths[
            context_indices
        ] * self.unigrams.probability(words)
        bigram_probs /= (context_counts + bigram_strengths)[context_indices]
        # Contexts never cross a document boundary.
        back_off = np.where(
            words == self.end, 1, trigram_strength / (pair_counts + trigram_strength)
        )
        has_context = prev_words[trigrams.pair_of] != self.end
        trigram_values = (
            trigrams.counts[has_context] / trigram_strength
            + bigram_probs[trigrams.pair_of[has_context]]
        )
        *pair_codebooks, trigram_codebook = self._codebooks()
        levels = [
            LevelNodes(np.zeros_like(contexts), contexts),
            LevelNodes(
                context_indices,
                words,
                np.log10([bigram_probs, back_off]),
                pair_codebooks,
            ),
            LevelNodes(
                trigrams.pair_of[has_context],
                trigrams.earlier[has_context],
                np.log10([trigram_values]),
                [trigram_codebook],
            ),
        ]
        shared_files.write_atomically(
            self.folder, _shard_file_name(shard), encode_trie(levels)
        )

    def look_up(self, shard: int, queries: Trigrams) -> np.ndarray:
        """Return each trigram's contribution, per occurrence, to the log10 probability of its text."""
        # Deduplicate and sort: chunks query many of the same n-grams, and searches are fastest in ascending order.
        pairs, ranks = dense_rank_keys(queries.pairs)
        keys, ranks = dense_rank_keys(
            ranks.take(queries.pair_of) * self.base + queries.earlier
        )
        with shared_files.open_random_access(
            self.folder, _shard_file_name(shard)
        ) as file:
            trie = open_trie(memoryview(file.read_buffer()))
            scores = [
                self._search(trie, pairs, keys[start : start + SEARCH_STEP])
                for start in range(0, len(keys), SEARCH_STEP)
            ]
        return np.concatenate(scores).take(ranks)

    def _codebooks(self) -> list[np.ndarray]:
        """Return the quantization codebooks for bigram probabilities, back-off weights and trigram values.

        All shards share them. Their ranges derive from the highest word count, so scores do not depend on the
        number of shards.
        """
        max_count = int(self.unigrams.counts[0])
        strength = self.smoothing.trigram
        pair_counts = np.maximum(
            np.arange(CODEBOOK_SIZE), np.geomspace(1, max_count + 1, CODEBOOK_SIZE) - 1
        )
        return [
            np.linspace(
                -np.log10(max_count + self.smoothing.after(max_count)), 0, CODEBOOK_SIZE
            ),
            np.log10(strength / (pair_counts[::-1] + strength)),
            np.linspace(
                -np.log10(strength), np.log10(max_count / strength + 1), CODEBOOK_SIZE
            ),
        ]

    def _split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack keys into quotients and remainders by `base`. Unlike `divmod`, floor division is vectorized."""
        quotients = keys // self.base
        return quotients, keys - quotients * self.base

    def _search(
        self, trie: list[TrieLevel], pairs: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        contexts, bigrams, trigrams = trie
        pair_indices, first_words = self._split(keys)
        prev_words, words = self._split(pairs[pair_indices[0] : pair_indices[-1] + 1])
        context_starts = find_run_starts(prev_words)
        pair_indices = pair_indices - pair_indices[0]
        context_indices = offsets_to_segment_ids(
            np.append(context_starts, len(prev_words))
        )
        context_counts = self.unigrams.count(prev_words[context_starts])
        strengths = self.smoothing.after(context_counts)
        unseen_log_probs = np.log10(
            (strengths / (context_counts + strengths))[context_indices]
            * self.unigrams.probability(words)
        )
        pair_nodes = bigrams.find(
            contexts.find(np.zeros_like(context_starts), prev_words[context_starts])[
                context_indices
            ],
            words,
        )
        trigram_nodes = trigrams.find(pair_nodes[pair_indices], first_words)
        bigram_log_probs = bigrams.values(PROBABILITY, pair_nodes, unseen_log_probs)[
            pair_indices
        ]
        return (
            trigrams.values(PROBABILITY, trigram_nodes, bigram_log_probs)
            + bigrams.values(BACK_OFF, pair_nodes, 0)[pair_indices]
        )


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:08d}.trie"
