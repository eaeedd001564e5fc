"""Tests that text metrics and expectation-maximisation (EM) rule weights match pure-Python references.

All low-quality texts are synthetic.
"""

import math
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, lit

from cardlens.llm import quality
from cardlens.llm.definitions import TEXT_MEASURES_SQL
from cardlens.llm.jobs import run_document_quality
from cardlens.llm.quality import (
    QualityRule,
    assess_quality,
    filter_by_quality,
    train_quality_model,
    measure_documents,
)
from cardlens.llm.tables import read_table
from cardlens.llm.text_measures import SENTENCE_TERMINATORS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PYTHON_PLAN_NODES,
    TEXT_SCHEMA,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, executed_plans, create_df, tuples

WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(f"[^{WHITESPACE_CHARS}]+", text)
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE_CHARS)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    categories = [unicodedata.category(character) for character in "".join(words)]
    return (
        len(words),
        len(categories),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        sum(not any(map(str.isalpha, word)) for word in words),
        sum(category[0] in "LM" for category in categories),
        categories.count("Lu"),
        categories.count("Nd"),
        len(lines),
        sum(
            line.rstrip(WHITESPACE_CHARS)[-1] in SENTENCE_TERMINATORS for line in lines
        ),
    )


def generate_sentences(seed: int, count: int = 6) -> str:
    return "\n".join(
        generate_text(seed * 100 + i, 15).capitalize() + "." for i in range(count)
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "a",
        "b",
        "A.",
        "7",
        "|",
        "😀",
        "𝒳",
        " ",
        " ",
        *WHITESPACE_CHARS,
        *" " * 9,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c a b c",
        "ab c d a bc d",
        generate_text(1, 300_000),
        "la " * 100_000,
    ]
    expected = [
        (doc_id, *reference_quality_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert tuples(measure_documents(corpus(spark, texts))) == expected


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    grouped_by_hash = spark.range(300_000).groupBy(
        F.hash(col("id").cast("string"), lit("b"), lit("c"))
    )
    first, second = (
        grouped_by_hash.agg(collect_list("id").alias("ids"))
        .filter("size(ids) = 2")
        .first()
        .ids
    )
    assert (
        measure_documents(corpus(spark, [f"{first} b c {second} b c"]))
        .first()
        .n_repeat_words
        == 0
    )


def reference_em_estimates(votes: list[tuple], iterations: int) -> list[float]:
    """Estimate the class prior and rule accuracies with per-document EM, multiplying probabilities directly."""
    initial_accuracies = [quality.START_ON_GOOD, quality.START_ON_BAD]
    prior, accuracies = quality.START_SHARE_GOOD, [initial_accuracies] * len(votes[0])

    def likelihood(row: tuple, label: int) -> float:
        rates = [pair[label < 0] for pair in accuracies]
        return math.prod(
            rate if vote == label else 1 - rate
            for vote, rate in zip(row, rates)
            if vote
        )

    def estimate_accuracy(weights: list[float], rule: int, label: int) -> float:
        correct, total = (
            sum(w for w, row in zip(weights, votes) if row[rule] in labels)
            for labels in ([label], [1, -1])
        )
        return (correct + 10 * initial_accuracies[label < 0]) / (total + 10)

    for _ in range(iterations):
        posteriors = [
            1 / (1 + (1 - prior) * likelihood(row, -1) / prior / likelihood(row, 1))
            for row in votes
        ]
        prior = (sum(posteriors) + 10 * quality.START_SHARE_GOOD) / (len(votes) + 10)
        rates = [
            (
                estimate_accuracy(posteriors, rule, 1),
                estimate_accuracy([1 - p for p in posteriors], rule, -1),
            )
            for rule in range(len(accuracies))
        ]
        accuracies = [
            (sensitivity, max(specificity, 1 - sensitivity))
            for sensitivity, specificity in rates
        ]
    return [prior, *[value for pair in accuracies for value in pair]]


def test_em_recovers_true_accuracies_without_labels(spark):
    rng = random.Random(1)
    true_accuracies = [(0.95, 0.9), (0.9, 0.7), (0.99, 0.6), (0.85, 0.85), (0.6, 0.4)]

    def sample_vote(is_good: bool, accuracies: tuple) -> int:
        return (rng.random() < 0.85) * (
            1 if is_good == (rng.random() < accuracies[not is_good]) else -1
        )

    votes = [
        tuple(sample_vote(i % 10 < 7, accuracies) for accuracies in true_accuracies)
        for i in range(6000)
    ]
    metrics = create_df(spark, "a int, b int, c int, d int, e int", votes).withColumn(
        "one", lit(1)
    )
    rules = {name: QualityRule(name, "one", good=1, bad=-1) for name in "abcde"}
    estimates = train_quality_model(
        metrics, rules, tolerance=0, max_steps=15
    ).estimates()
    assert estimates == pytest.approx(reference_em_estimates(votes, 15), abs=1e-7)
    assert estimates == pytest.approx(
        [0.7, *[value for pair in true_accuracies for value in pair]], abs=0.04
    )


def test_filter_tolerates_one_failed_rule_but_drops_low_quality_documents(spark):
    good_texts = [generate_sentences(seed) for seed in range(60)] + [
        generate_sentences(seed).replace(".", "") for seed in range(60, 80)
    ]
    bad_texts = [
        generate_sentences(seed).replace(" ", separator)
        for seed in range(5)
        for separator in (" | ", "### ", " $1234 ")
    ]
    docs = with_conflicting_columns(
        corpus(spark, good_texts + bad_texts), "n_words", "votes", "kept", "count"
    )
    assessed = tuples(
        assess_quality(docs).select("doc_id", "base_failed", "kept", "objections")
    )
    assert [row[1:3] for row in assessed] == [(False, True)] * len(good_texts) + [
        (False, False)
    ] * len(bad_texts)
    assert assessed[70][3] == "whole_sentences"
    filtered = filter_by_quality(docs, train_quality_model(measure_documents(docs)))
    assert tuples(filtered) == tuples(docs.filter(col("doc_id") < len(good_texts)))


@pytest.mark.parametrize("size", [1, 300])
def test_homogeneous_corpus_is_entirely_kept_or_dropped(spark, size):
    for separator, is_kept in ((" ", True), (" <#> ", False)):
        docs = corpus(
            spark,
            [generate_sentences(seed).replace(" ", separator) for seed in range(size)],
        )
        assert tuples(assess_quality(docs).select("kept")) == [(is_kept,)] * size


def test_handles_nulls_duplicates_base_rule_thresholds_and_empty_input(spark):
    words = [f"w{'o' * (i % 7)}{chr(97 + i // 7)}" for i in range(75)]
    at_repeat_limit, over_repeat_limit = (
        " ".join(words[:size] + words[:25]) + " ." * (size == 73) for size in (75, 73)
    )
    rows = [
        (None, generate_sentences(1)),
        (1, None),
        (1, None),
        (2, ""),
        (3, " ".join(words[:49])),
        (4, " ".join(words[:50])),
    ]
    assessed = assess_quality(
        create_df(
            spark, TEXT_SCHEMA, [*rows, (5, at_repeat_limit), (6, over_repeat_limit)]
        )
    )
    expected = [
        (None, False),
        (1, True),
        (1, True),
        (2, True),
        (3, True),
        (4, False),
        (5, False),
        (6, True),
    ]
    assert (
        tuples(assessed.select("doc_id", "base_failed"))
        == expected
        == tuples(assessed.selectExpr("doc_id", "NOT kept"))
    )
    assert assess_quality(corpus(spark, [])).isEmpty()


def test_job_matches_reference_sql_and_held_out_labels_without_python_udfs(
    spark, medium_data
):
    with executed_plans(spark) as plans:
        assessed = run_document_quality(spark, medium_data)
        assert_matches_sql(
            assessed.drop("kept", "quality", "objections"),
            TEXT_MEASURES_SQL,
            medium_data,
        )
    assert plans and not any(map(PYTHON_PLAN_NODES.search, plans))
    labelled = (
        assessed.filter("NOT base_failed")
        .drop("quality")
        .join(read_table(spark, medium_data, "labels"), "doc_id")
    )
    (_, bad_keep_rate), (_, good_keep_rate) = tuples(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int")))
    )
    assert bad_keep_rate < 0.05 and good_keep_rate > 0.99
