"""Tests for the language and toxicity models, evaluated on held-out rows. The insults are synthetic test data."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardlens.llm import characters, language, toxicity
from cardlens.llm.batching import offsets_to_segment_ids
from cardlens.llm.characters import CodePointBuffer
from cardlens.llm.jobs import run_document_languages, run_toxicity_scores
from cardlens.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_identifier,
)
from cardlens.llm.tables import read_table
from cardlens.llm.toxicity import train_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, tuples

LABELLED = "text string, lang string"
LABELS = "doc_id bigint, toxic int"
TOXIC_TEXT = "zsch grk brr tzk"


@pytest.mark.parametrize("step", [7, 2**17])
def test_ngrams_are_extracted_from_space_padded_words(monkeypatch, step):
    monkeypatch.setattr(characters, "STEP", step)
    texts = [*EDGE_CASE_TEXTS[:-1], "abab, ab-ABAB"]
    actual_counts = [Counter() for _ in texts]
    for offsets, columns in CodePointBuffer(texts, np.strings.isalpha).ngrams(
        (1, 2, 4), 32
    ):
        for row, column in zip(offsets_to_segment_ids(offsets), columns):
            actual_counts[row][column] += 1
    for text, counts in zip(texts, actual_counts):
        words = [
            f" {word} "
            for word in "".join(
                c if c.isalpha() else " " for c in (text or "").lower()
            ).split()
        ]
        ngrams = Counter(
            word[i : i + n]
            for word in words
            for n in (1, 2, 4)
            for i in range(len(word) - n + 1)
        )
        del ngrams[" "]
        assert sorted(counts.values()) == sorted(ngrams.values())


def test_language_accuracy_on_held_out_documents(spark, medium_data):
    predictions = run_document_languages(spark, medium_data).join(
        read_table(spark, medium_data, "documents"), "doc_id"
    )
    held_out = tuples(predictions.filter("held_out").select("lang", "lang_pred"))
    assert (
        len(held_out) > 200
        and np.mean([actual == predicted for actual, predicted in held_out]) >= 0.98
    )


def test_language_identification_handles_edge_cases(spark):
    examples = [
        row
        for seed in range(5)
        for row in (
            (generate_text(seed, 30), "soft"),
            (generate_text(seed, 30, TOXIC_TEXT), "hard"),
        )
    ]
    model = train_language_identifier(
        create_df(
            spark,
            LABELLED,
            [*examples, (None, "none"), ("12", "digits"), ("kalo", None)],
        )
    )
    assert model.languages == ["hard", "soft"] and np.exp(
        model.log_priors
    ) == pytest.approx([0.5, 0.5])
    docs = with_conflicting_columns(
        corpus(
            spark,
            [
                *EDGE_CASE_TEXTS,
                generate_text(9, 50) + " " + generate_text(9, 200_000, TOXIC_TEXT),
            ],
        ),
        "score",
    )
    predictions = tuples(
        identify_languages(docs, model).select("doc_id", "lang_pred", "score")
    )
    assert [row[0] for row in predictions if row[1:] == ("und", 0)] == [0, 1, 2, 5]
    assert predictions[-1][1] == "hard" and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    assert tuples(filter_by_language(docs, model)) == [
        row for row in tuples(docs) if row[0] not in (0, 1, 2, 5)
    ]


def test_posteriors_match_reference_naive_bayes_counting_duplicates(spark):
    def count_ngrams(text: str) -> Counter:
        hashed = CodePointBuffer([text], np.strings.isalpha).ngrams(
            language.NGRAM_LENGTHS, language.HASH_BITS
        )
        return Counter(column for _, columns in hashed for column in columns.tolist())

    examples = [(generate_text(seed, 12), "abc"[seed % 3]) for seed in range(9)] + [
        (generate_text(0, 12), "a")
    ] * 3
    counts = {
        label: sum(
            (count_ngrams(text) for text, lang in examples if lang == label), Counter()
        )
        for label in "abc"
    }

    def compute_joint(text: str, label: str) -> float:
        smoothed_total = (
            counts[label].total() + language.SMOOTHING * 2**language.HASH_BITS
        )
        known_ngrams = [
            ngram
            for ngram in count_ngrams(text).elements()
            if any(ngram in lang_counts for lang_counts in counts.values())
        ]
        prior = sum(lang == label for _, lang in examples)
        return prior * math.prod(
            (counts[label][ngram] + language.SMOOTHING) / smoothed_total
            for ngram in known_ngrams
        )

    docs = corpus(
        spark, [generate_text(seed, 1) + " zq" * (seed % 2) for seed in range(100, 130)]
    )
    for row in identify_languages(
        docs, train_language_identifier(create_df(spark, LABELLED, examples))
    ).collect():
        joint_scores = {label: compute_joint(row.text, label) for label in counts}
        assert row.lang_pred == max(joint_scores, key=joint_scores.get)
        assert row.score == pytest.approx(
            max(joint_scores.values()) / sum(joint_scores.values()), rel=1e-4
        )


def test_language_ties_and_empty_training_set(spark):
    docs = corpus(spark, ["same", "42"])
    tied_model = train_language_identifier(
        create_df(spark, LABELLED, [("same", label) for label in "cba"])
    )
    assert tuples(identify_languages(docs, tied_model))[0] == (
        0,
        "same",
        pytest.approx(1 / 3),
        "a",
    )
    assert filter_by_language(docs, tied_model).isEmpty()
    empty_model = train_language_identifier(create_df(spark, LABELLED, []))
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert tuples(filter_by_language(docs, empty_model)) == [(0, "same")]


def test_toxicity_scores_match_reference_mean_pooling_and_softmax(spark):
    def get_subword_ids(text: str | None) -> list[int]:
        return [
            column
            for _, columns in toxicity._hash_subwords([text or ""])
            for column in columns.tolist()
        ]

    texts = [*EDGE_CASE_TEXTS, *[generate_text(seed, seed) for seed in range(20)]]
    rng = np.random.default_rng(1)
    subwords = np.unique(
        [column for text in texts for column in get_subword_ids(text)]
    )[::2]
    embeddings, weights, bias = (
        rng.normal(0, 0.1, shape) for shape in ((len(subwords), 4), (4, 2), 2)
    )
    vectors = dict(zip(subwords.tolist(), embeddings))
    model = toxicity.ToxicityModel(subwords, embeddings, weights, bias)
    for row in score_toxicity(corpus(spark, texts), model).collect():
        mean_embedding = np.mean(
            [
                vectors.get(column, np.zeros(4))
                for column in get_subword_ids(row.text) or [None]
            ],
            axis=0,
        )
        exp_logits = np.exp(
            toxicity.AVERAGE_SCALE * (mean_embedding[:, None] * weights).sum(axis=0)
            + bias
        )
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-5)


def test_fit_converges_to_stationary_point_of_reference_loss():
    rng = np.random.default_rng(2)
    inputs = rng.uniform(0, 1, (60, 3))
    targets = rng.integers(0, 2, 60)
    shares = (inputs / toxicity.AVERAGE_SCALE).tolist()
    bags = pa.table(
        {
            "toxic": targets,
            "weight": np.ones(60),
            "columns": [[0, 1, 2]] * 60,
            "shares": shares,
        }
    )
    embeddings, weights, bias = parameters = toxicity._fit(
        bags, np.ones(3), dimensions=4, steps=2000
    )

    def compute_loss() -> float:
        logits = np.einsum("ts,sd,dc->tc", inputs, embeddings, weights) + bias
        return np.mean(
            np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(60), targets]
        )

    fitted_loss = compute_loss()
    for parameter in parameters:
        for index in np.ndindex(parameter.shape):
            parameter[index] += 1e-6
            assert abs(compute_loss() - fitted_loss) < 1e-6 * 1e-3
            parameter[index] -= 1e-6
    assert np.abs(embeddings).max() > 0.01


def test_toxicity_accuracy_and_auc_on_held_out_documents(spark, medium_data):
    predictions = run_toxicity_scores(spark, medium_data).join(
        read_table(spark, medium_data, "labels"), "doc_id"
    )
    held_out = tuples(
        predictions.filter("held_out").select("toxic", "predicted", "score")
    )
    assert np.mean([toxic == predicted for toxic, predicted, _ in held_out]) >= 0.95
    assert (
        np.mean([a[2] > b[2] for a in held_out if a[0] for b in held_out if not b[0]])
        >= 0.9
    )


@pytest.mark.parametrize(
    "bounds", [{}, {"max_rows_per_class": 60, "max_bag_entries": 1000}]
)
def test_unseen_misspellings_are_classified_as_toxic(spark, bounds):
    texts = [
        generate_text(seed, 40) + [" dunderhead", " wonderful", "", ""][seed % 4]
        for seed in range(120)
    ]
    labels = [(seed, int(seed % 4 == 0)) for seed in range(120)] + [
        (0, 1),
        (None, 1),
        (120, None),
        (121, 0),
        (999, 1),
    ]
    examples = with_conflicting_columns(
        corpus(spark, [*texts, "", None]), "toxic", "key"
    )
    model = train_toxicity_model(examples, create_df(spark, LABELS, labels), **bounds)
    eval_texts = [
        generate_text(500, 40) + suffix
        for suffix in (" DUNDERHEEAD!", " dunnderheads", "", " wonderful")
    ]
    docs = with_conflicting_columns(
        corpus(spark, [*eval_texts, *EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        "score",
        "predicted",
    )
    scored = tuples(score_toxicity(docs, model).select("doc_id", "predicted", "score"))
    assert [doc_id for doc_id, predicted, _ in scored if predicted] == [0, 1]
    assert all(0 <= score <= 1 for _, _, score in scored)


@pytest.mark.parametrize("bounds", [{}, {"max_bag_entries": 100_000}])
def test_detects_rare_insult_despite_many_near_duplicates(spark, bounds):
    near_duplicates = [
        f"{generate_text(0, 20, TOXIC_TEXT)} dunderhead {i}" for i in range(500)
    ]
    rare_texts = [f"{generate_text(seed, 20)} blockfaxy" for seed in range(8)]
    texts = [
        *near_duplicates,
        *rare_texts,
        *[generate_text(seed, 20) for seed in range(8, 1000)],
    ]
    labels = [
        (doc_id, int(doc_id < len(near_duplicates + rare_texts)))
        for doc_id in range(len(texts))
    ]
    model = train_toxicity_model(
        corpus(spark, texts), create_df(spark, LABELS, labels), **bounds
    )
    eval_texts = [
        f"{near_duplicates[0]} again",
        f"{generate_text(2000, 20)} blockfaxy",
        *[generate_text(seed, 20) for seed in range(2000, 2020)],
    ]
    assert tuples(
        score_toxicity(corpus(spark, eval_texts), model)
        .filter("predicted = 1")
        .select("doc_id")
    ) == [(0,), (1,)]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_scores_are_low_without_toxic_training_examples(spark, labels):
    docs = corpus(spark, ["one text", "another", None])
    scores = [
        row.score
        for row in score_toxicity(
            docs, train_toxicity_model(docs, create_df(spark, LABELS, labels))
        ).collect()
    ]
    assert len(scores) == 3 and all(
        math.isfinite(score) and score < 0.26 for score in scores
    )


def test_empty_corpus_returns_no_scores(spark):
    docs = corpus(spark, [])
    assert score_toxicity(
        docs, train_toxicity_model(docs, create_df(spark, LABELS, [(0, 1)]))
    ).isEmpty()
