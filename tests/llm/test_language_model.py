import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cardlens.llm import elias_fano, varints
from cardlens.llm.batching import lengths_to_offsets
from cardlens.llm.jobs import run_text_likelihoods
from cardlens.llm.language_model import (
    SmoothingParams,
    TrigramModel,
    train_and_score,
    train_language_model,
)
from cardlens.llm.ngram_trie import (
    NOT_FOUND,
    CODEBOOK_SIZE,
    LevelNodes,
    encode_trie,
    open_trie,
)
from cardlens.llm.sorting import dense_rank_keys, sort_keys
from cardlens.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, tuples

INTEGER_STRATEGY = st.integers(0, 40) | st.integers(0, 2**62)
SMOOTHING = SmoothingParams(bigram=2, growth=0.5, trigram=3)


class ReferenceModel:
    """Dictionary-based reference trigram model that computes probabilities one token at a time."""

    def __init__(self, texts: list[str | None], smoothing: SmoothingParams = SMOOTHING):
        self.smoothing = smoothing
        ngrams = [ngram for text in texts for ngram in self.steps(text)]
        self.counts = Counter(
            (*context[n:], word)
            for context, word in ngrams
            for n in range(len(context) + 1)
        )
        self.contexts = Counter(
            context[n:] for context, _ in ngrams for n in range(len(context) + 1)
        )
        self.words = {word for _, word in ngrams}

    @staticmethod
    def steps(text: str | None) -> list[tuple]:
        tokens = ["start", *(text or "").encode().lower().split(), "end"]
        return [
            (tuple(tokens[max(0, i - 2) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    def probability(self, context: tuple, word: object) -> float:
        count = self.counts[(*context, word)]
        total = self.contexts[context]
        if not context:
            return (count + 1) / (total + len(self.words) + 1)
        smoothing = self.smoothing
        strength = (
            smoothing.trigram
            if len(context) == 2
            else smoothing.bigram * max(total, 1) ** smoothing.growth
        )
        return (count + strength * self.probability(context[1:], word)) / (
            total + strength
        )

    def row(self, text: str | None) -> tuple:
        ngrams = self.steps(text)
        unigram_score = sum(
            math.log10(self.probability((), word)) for _, word in ngrams
        )
        trigram_score = sum(math.log10(self.probability(*ngram)) for ngram in ngrams)
        scores = pytest.approx(unigram_score), pytest.approx(
            trigram_score, abs=0.02 + 0.004 * len(ngrams)
        )
        return (
            len(ngrams),
            sum(word in self.words for _, word in ngrams),
            self.contexts[()],
            *scores,
        )


@settings(deadline=None, database=None)
@given(st.lists(INTEGER_STRATEGY), st.lists(INTEGER_STRATEGY))
def test_elias_fano_access_and_successors(values, queries):
    values, queries = np.array(sorted(values), np.int64), np.array(
        queries + values, np.int64
    )
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    positions, is_equal = sequence.successor(queries)
    assert (sequence[np.arange(len(values))] == values).all()
    assert (positions == np.searchsorted(values, queries)).all() and (
        is_equal == np.isin(queries, values)
    ).all()


def test_elias_fano_handles_long_runs_of_ones_and_zeros():
    rng = np.random.default_rng(0)
    values = np.sort(
        np.concatenate(
            [rng.integers(0, 10**6, 9000), np.full(9000, 2 * 10**6), [10**7]]
        )
    )
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    for indices in np.array_split(np.arange(len(values)), 50):
        assert (sequence[indices] == values[indices]).all()
    for queries in np.array_split(np.arange(0, 10**7 + 5000, 500), 50):
        assert (
            sequence.successor(queries)[0] == np.searchsorted(values, queries)
        ).all()


@settings(deadline=None, database=None)
@given(st.lists(st.lists(INTEGER_STRATEGY)), st.booleans())
def test_varint_lists_round_trip(lists, ascending):
    values = np.array(
        [x for sublist in lists for x in (sorted(sublist) if ascending else sublist)],
        np.int64,
    )
    offsets = lengths_to_offsets([len(sublist) for sublist in lists])
    unpacked = varints.unpack_varints(
        varints.pack_varints(values, offsets, ascending), ascending
    )
    assert (unpacked[0] == values).all() and (unpacked[1] == offsets).all()


@settings(deadline=None, database=None)
@given(st.lists(INTEGER_STRATEGY) | st.lists(st.integers(0, 40)))
def test_stable_sort_and_dense_rank_match_numpy_for_any_key_width(keys):
    keys = np.array(keys * 2, np.int64)
    expected = [
        np.sort(keys),
        np.argsort(keys, kind="stable"),
        *np.unique(keys, return_inverse=True),
    ]
    assert all(
        map(np.array_equal, [*sort_keys(keys), *dense_rank_keys(keys)], expected)
    )


def test_trie_is_compact_and_finds_only_stored_paths():
    rng = np.random.default_rng(0)
    pairs = np.unique(rng.integers(0, 50_000, 10_000))
    values = rng.uniform(-8, 0, len(pairs))
    roots = np.arange(60)
    codebook = np.linspace(-8, 0, CODEBOOK_SIZE)
    encoded = encode_trie(
        [
            LevelNodes(roots * 0, roots),
            LevelNodes(pairs // 1000, pairs % 1000, [values], [codebook]),
        ]
    )
    first_level, second_level = open_trie(memoryview(encoded))
    queries = np.arange(70_000)
    nodes = second_level.find(
        first_level.find(queries * 0, queries // 1000), queries % 1000
    )
    assert (queries[nodes != NOT_FOUND] == pairs).all() and len(encoded) < 2 * len(
        pairs
    )
    assert np.abs(second_level.values(0, nodes, 0)[pairs] - values).max() < 0.03


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(
        [generate_text(seed, 20, "a b") for seed in range(10)] + [""]
    )
    for context in [
        ("start",),
        ("start", b"a"),
        (b"a", b"b"),
        (b"new", b"a"),
        (b"a", b"new"),
    ]:
        assert sum(
            model.probability(context, word) for word in [*model.words, b"new"]
        ) == pytest.approx(1)


def test_scores_match_reference_model(spark, tmp_path, as_if_large):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed, "a b c") for seed in range(60)),
        "a b a b",
        "a b a b",
    ]
    train_language_model(
        corpus(spark, train_texts), str(tmp_path / "model"), SMOOTHING, shard_tokens=300
    )
    eval_rows = [
        *enumerate([*train_texts, "never seen", generate_text(99, 20_000, "a b c d")]),
        (0, None),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, TEXT_SCHEMA, eval_rows), "chunk", "learns", "score"
    ).repartition(2)
    reference = ReferenceModel(train_texts)
    scored = TrigramModel(spark, str(tmp_path / "model")).score(docs)
    assert tuples(scored) == [
        (doc_id, *reference.row(text)) for doc_id, text in sort_rows(eval_rows)
    ]


@pytest.mark.parametrize("texts", [[], ["two words"]])
def test_handles_empty_training_set(spark, tmp_path, texts):
    scored = train_and_score(corpus(spark, texts), lit(None), str(tmp_path / "model"))
    assert tuples(scored) == [(0, 3, 0, 0, 0.0, 0.0)][: len(texts)]


def test_scores_do_not_depend_on_shard_count(spark, tmp_path):
    docs = corpus(spark, [generate_text(seed, seed) for seed in range(80)])
    few_shards, many_shards = (
        train_and_score(docs, lit(True), str(tmp_path / str(n)), shard_tokens=n)
        for n in (10**6, 200)
    )
    assert tuples(few_shards.select("doc_id", "score")) == tuples(
        many_shards.select("doc_id", "score")
    )


def test_job_matches_reference_model_and_beats_unigrams_on_held_out_text(
    spark, small_data
):
    docs = tuples(read_table(spark, small_data, "documents").select("doc_id", "text"))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs}
    reference = ReferenceModel(
        [text for doc_id, text in docs if not held_out[doc_id]], SmoothingParams()
    )
    scored = run_text_likelihoods(spark, small_data)
    assert tuples(scored) == [
        (doc_id, held_out[doc_id], *reference.row(text)) for doc_id, text in docs
    ]
    unigram_score, trigram_score = (
        scored.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert unigram_score < trigram_score < 0
