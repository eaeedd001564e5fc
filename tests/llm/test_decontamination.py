import random
import unicodedata
from fractions import Fraction

import pytest

from cardlens.llm.decontamination import drop_contaminated, find_contamination
from cardlens.llm.jobs import run_benchmark_leaks
from cardlens.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, tuples

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(
    docs: list[tuple], items: list[tuple], threshold: Fraction
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        spaced = "".join(
            f" {c} " if unicodedata.name(c, "").startswith("CJK") else c
            for c in (text or "").lower()
        )
        return "".join(c if c.isalnum() else " " for c in spaced).split()

    def build_shingles(words: list[str], *sizes: int) -> set[tuple]:
        return {
            tuple(words[i : i + size])
            for size in sizes
            for i in range(len(words) - size + 1)
        } - {()}

    docs = [(key, build_shingles(tokenize(text), 1, 2, 3, 4, 5)) for key, text in docs]
    items = [
        (key, build_shingles(tokenize(text), min(5, len(tokenize(text)))))
        for key, text in items
    ]
    counts = [
        (doc_id, item_id, len(item & doc), len(item))
        for doc_id, doc in docs
        for item_id, item in items
        if item
    ]
    return sort_rows(
        (*ids, overlap / size, overlap, size)
        for *ids, overlap, size in counts
        if overlap >= threshold * size
    )


def test_job_matches_brute_force(spark, medium_data):
    docs, items = (
        tuples(read_table(spark, medium_data, name))
        for name in ("documents", "benchmark")
    )
    expected = brute_force_contamination(
        [row[:2] for row in docs], items, Fraction(4, 5)
    )
    assert expected and tuples(run_benchmark_leaks(spark, medium_data)) == expected


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_perturbed_items_of_varying_length_near_threshold(
    spark, as_if_large, threshold
):
    rng = random.Random(0)
    items = [
        generate_text(size, size)
        for size in (1, 4, 5, 6, 9, 14, 20, 21, 36, 37, 70, 300)
    ] + EDGE_CASE_TEXTS
    texts = [
        *EDGE_CASE_TEXTS,
        items[1].upper(),
        f"{generate_text(0, 150_000)} {items[5]}",
    ]
    for seed in range(200):
        words = rng.choice(items[:12]).split()
        prefix = words[: round(len(words) * rng.uniform(0.6, 1.1))]
        split_index = rng.randint(0, len(prefix))
        parts = [
            generate_text(seed, 30),
            ", ".join(prefix[:split_index]),
            generate_text(-seed, seed % 2 * 40),
            *prefix[split_index:],
        ]
        texts.append(" ".join(parts))
    matches = find_contamination(
        corpus(spark, texts),
        create_df(spark, ITEM_SCHEMA, list(enumerate(items))),
        5,
        threshold,
    )
    assert tuples(matches) == brute_force_contamination(
        list(enumerate(texts)), list(enumerate(items)), threshold
    )


def test_detects_items_shorter_than_shingle_size_in_longer_documents(spark):
    items = ["Zebra", "red fox", "a slow loris", "two old grey owls"]
    texts = [
        f"{generate_text(1, 30)} {item.upper()}, {generate_text(2, 30)}"
        for item in items
    ]
    docs = corpus(
        spark,
        [*texts, f"zebras fox red a loris slow {generate_text(3, 30)} two old grey"],
    )
    benchmark = create_df(spark, ITEM_SCHEMA, list(enumerate(items)))
    assert tuples(find_contamination(docs, benchmark)) == [
        (i, i, 1.0, 1, 1) for i in range(4)
    ]
    assert tuples(drop_contaminated(docs, benchmark).select("doc_id")) == [(4,)]


def test_detects_cjk_items_in_longer_sentences(spark):
    # Synthetic Chinese sentences.
    items = ["早上下雨了所以我们留在家里", "下雪"]
    texts = [
        "今天早上下雨了，所以我们留在家里看书。",
        "今天我们留在家里",
        "昨天abc下雪了",
    ]
    matches = tuples(
        find_contamination(
            corpus(spark, texts), create_df(spark, ITEM_SCHEMA, list(enumerate(items)))
        )
    )
    assert matches == brute_force_contamination(
        list(enumerate(texts)), list(enumerate(items)), Fraction(4, 5)
    )
    assert [row[:2] for row in matches] == [(0, 0), (2, 1)]


def test_common_phrases_are_only_reported_but_widespread_leaks_are_dropped(spark):
    items = list(enumerate(["The", "zebra", generate_text(1, 20)]))
    texts = [
        f"the {generate_text(seed + 9, 20)} {items[2][1] * (seed < 30)}"
        for seed in range(99)
    ] + ["the zebra"]
    docs = corpus(spark, texts)
    benchmark = create_df(spark, ITEM_SCHEMA, items)
    assert tuples(find_contamination(docs, benchmark)) == brute_force_contamination(
        list(enumerate(texts)), items, Fraction(4, 5)
    )
    assert tuples(drop_contaminated(docs, benchmark)) == list(enumerate(texts))[30:99]
    assert drop_contaminated(docs, benchmark, common_share=1).isEmpty()


def test_drop_contaminated_preserves_clean_rows(spark):
    item = generate_text(1, 20)
    rows = [
        (1, f"So: {item}."),
        (1, f"So: {item}."),
        (2, generate_text(2, 50)),
        (2, generate_text(2, 50)),
        (3, None),
        (None, item),
    ]
    docs = with_conflicting_columns(
        create_df(spark, TEXT_SCHEMA, rows), "item_id", "doc", "sketch"
    )
    items = create_df(spark, ITEM_SCHEMA, [(None, item), (7, item), (7, item)])
    assert [row[:2] for row in tuples(find_contamination(docs, items))] == [
        (1, None),
        (1, 7),
    ]
    assert tuples(drop_contaminated(docs, items)) == [
        row for row in tuples(docs) if row[0] in (2, 3)
    ]
    assert find_contamination(docs, items.limit(0)).isEmpty()
