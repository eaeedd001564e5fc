import random
import re

import numpy as np
import pytest
import xxhash

from cardlens.llm.hamming_join import find_close_pairs, find_spanning_edges
from cardlens.llm.jobs import run_near_duplicates
from cardlens.llm.simhash import drop_near_duplicates, fingerprint
from cardlens.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_component_labels(node_count: int, edges) -> list[int]:
    labels = list(range(node_count))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_near_duplicates(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for b in range(len(fingerprints))
        for a in range(b)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def generate_clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(count)
    fingerprints = {0, 2**64 - 1, rng.getrandbits(64)}
    while len(fingerprints) < count:
        base_fingerprint = rng.choice(sorted(fingerprints))
        fingerprints.add(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted(fingerprints)


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "a b c d", "a b " * 40_000], ids=len
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_finds_each_pair_within_hamming_distance_exactly_once(budget):
    fingerprints = generate_clustered_fingerprints(400)
    root = np.array([[0, 400, 0, 400, 0]], np.int32).T
    pairs = np.hstack(
        list(
            find_close_pairs(
                np.array(fingerprints, np.uint64).view(np.int64), root, 0, budget
            )
        )
    )
    assert sorted(map(tuple, pairs.T.tolist())) == sorted(
        brute_force_near_duplicates(fingerprints, budget)
    )


@pytest.mark.parametrize(("budget", "task_fingerprints"), [(3, 25), (4, 1000)])
def test_spanning_edges_preserve_connected_components(spark, budget, task_fingerprints):
    fingerprints = generate_clustered_fingerprints(300)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_df(
        spark, "id bigint, fingerprint bigint", list(enumerate(signed))
    )
    edges = tuples(find_spanning_edges(fingerprints_df, budget, task_fingerprints))
    assert reference_component_labels(300, edges) == reference_component_labels(
        300, brute_force_near_duplicates(fingerprints, budget)
    )


def test_job_matches_brute_force(spark, small_data):
    fingerprints = [
        reference_fingerprint(row[1])
        for row in tuples(read_table(spark, small_data, "documents"))
    ]
    labels = reference_component_labels(
        len(fingerprints), brute_force_near_duplicates(fingerprints, 3)
    )
    assert tuples(run_near_duplicates(spark, small_data)) == [
        (i, f"{x:016x}", labels[i]) for i, x in enumerate(fingerprints)
    ]


def test_keeps_one_row_per_near_duplicate_cluster(spark, as_if_large):
    text = generate_text(0, 4000)
    rows = [
        (5, text),
        (5, text),
        (9, text.upper() + " more"),
        (None, "no id"),
        (2, None),
        (3, " "),
        (4, generate_text(1, 50)),
    ]
    docs = with_conflicting_columns(
        create_df(spark, TEXT_SCHEMA, rows + [(i, text) for i in range(10, 70)]),
        "count",
        "fingerprint",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and [
        row[:2] for row in tuples(deduplicated)
    ] == [rows[4], rows[6], rows[0]]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_df(spark, TEXT_SCHEMA, [])).isEmpty()
