"""Tests that source divergence matches a brute-force sum over all terms and source pairs."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cardlens.llm.batching import lengths_to_offsets
from cardlens.llm.definitions import SOURCE_DIVERGENCE_SQL
from cardlens.llm.jobs import run_source_divergence
from cardlens.llm.source_divergence import build_prefix_tree, source_divergence
from cardlens.session import preferring
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, create_df, sort_rows, tuples

DOCUMENT_SCHEMA = "lang string, source string, text string"


def reference_divergence(
    rows: list[tuple], min_documents: int, top_terms: int
) -> list[tuple]:
    def smoothed_distribution(counts: Counter, vocab: list[bytes]) -> dict[bytes, int]:
        total = sum(counts[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocab}

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    docs = [
        (
            a or "",
            b or "",
            re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower()),
        )
        for a, b, text in rows
    ]
    result = []
    for lang in {doc[0] for doc in docs}:
        lang_docs = [doc[1:] for doc in docs if doc[0] == lang]
        vocab = [
            term
            for term, n in Counter(
                t for _, terms in lang_docs for t in set(terms)
            ).items()
            if n >= min_documents
        ]
        counts = {
            name: Counter(
                t for source, terms in lang_docs if source == name for t in terms
            )
            for name, _ in lang_docs
        }
        q, by_source = smoothed_distribution(sum(counts.values(), Counter()), vocab), {
            s: smoothed_distribution(n, vocab) for s, n in counts.items()
        }
        for source, p in by_source.items():
            pairs = {
                s.encode(): sum(term_divergence(p[t], other[t]) for t in vocab)
                for s, other in by_source.items()
                if s != source
            }
            terms = {
                t: term_divergence(p[t], q[t])
                for t in vocab
                if counts[source][t] and p[t] > q[t]
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted((-value, item) for item, value in values.items())[
                    :limit
                ]
                result += [
                    (lang, source, part, item.decode(), -v, rank)
                    for rank, (v, item) in enumerate(ranked, 1)
                ]
    return sort_rows(result)


@pytest.mark.parametrize(("min_documents", "batch_rows"), [(1, 10_000), (3, 17)])
def test_divergence_matches_reference_with_edge_cases_and_skewed_source(
    spark, as_if_large, scalable_plans, min_documents, batch_rows
):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "B", "é", "￿", "😀", "", None]
    rows = [
        (rng.choice(["x", "y", None, ""]), rng.choice(sources), generate_text(seed, 40))
        for seed in range(120)
    ]
    rows += [("x", rng.choice(sources), text) for text in EDGE_CASE_TEXTS * 3] + rows[
        :5
    ] * 3
    rows += [
        ("x", "silent", "123"),
        ("x", "long", generate_text(0, 200_000)),
        ("alone", "a", "word"),
    ]
    rows += [("wordless", source, None) for source in "abc"] + [
        ("twins", source, "Same_same1SAME") for source in "abc"
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows).repartition(3),
        "term",
        "count",
        "item",
        "value",
        "zero",
    )
    with preferring(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert tuples(
            source_divergence(docs, min_documents, 4)
        ) == reference_divergence(rows, min_documents, 4)


def test_empty_input_returns_no_rows(spark):
    assert source_divergence(create_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()


def test_rows_with_common_prefix_share_nodes():
    rows = [[1, 2], [1, 2, 3], [1, 4], [2, 4]]
    items = np.concatenate(rows)
    nodes, depths, weights = build_prefix_tree(
        lengths_to_offsets([*map(len, rows)]), np.array([5, 1, 2, 7]), items
    )
    paths = [
        tuple(items[node - depth : node + 1].tolist())
        for node, depth in zip(nodes, depths)
    ]
    assert dict(zip(paths, weights)) == {
        (1,): 8,
        (2,): 7,
        (1, 2): 6,
        (1, 4): 2,
        (2, 4): 7,
        (1, 2, 3): 1,
    }
    assert len(paths) == 6


def test_job_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        run_source_divergence(spark, medium_data), SOURCE_DIVERGENCE_SQL, medium_data
    )
