"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, create_map, lit

from cardlens.llm.jobs import run_personal_data_spans
from cardlens.llm.personal_data import (
    discover_identifiers,
    find_personal_data,
    redact_personal_data,
    find_rule_spans,
)
from cardlens.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PYTHON_PLAN_NODES,
    TEXT_SCHEMA,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import executed_plans, create_df, sort_rows, tuples

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NUMERIC_FRAGMENTS = [
    "255.",
    "256.",
    "0001.",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "9999",
]
FRAGMENTS = [*"@.-+ ()_é😀\n0", "a@b.c", *NUMERIC_FRAGMENTS]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "card":
        luhn_checksum = sum(
            sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(1500)]
    texts += ["1 " * 50_000, "a@b" + ".c" * 50_000, "é 10.0.0.1, " * 3000]
    rows = corpus(spark, texts).select("doc_id", find_rule_spans(col("text"))).collect()
    assert [[span[:3] for span in spans] for _, spans in sorted(rows)] == list(
        map(plain_spans, texts)
    )


def test_job_reports_only_rule_spans_and_secrets(spark, medium_data):
    texts = dict(
        tuples(read_table(spark, medium_data, "documents").select("doc_id", "text"))
    )
    with executed_plans(spark) as plans:
        rows = tuples(run_personal_data_spans(spark, medium_data))
    assert len(rows) == len(texts) and not any(map(PYTHON_PLAN_NODES.search, plans))
    for doc_id, *counts, digest, reported_spans in rows:
        spans = plain_spans(texts[doc_id])
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        rule_spans = [":".join(map(str, span)) for span in spans]
        secret_spans = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer('token = "([0-9a-f]+)"', texts[doc_id])
        ]
        assert reported_spans == ",".join(rule_spans + secret_spans)
        assert digest == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
    assert any("secret" in row[-1] for row in rows)


def make_bootstrap_texts() -> list[str]:
    """Return texts that need multiple bootstrapping passes.

    The seeds lift the "ring me" pattern above the confidence threshold. The local numbers it matches do the same
    for "hotline:", which then matches one more number.
    """
    return [
        "é😀 hotline: 555-0199 now",
        "our order 555-0142 shipped",
        *[
            f"{generate_text(i, 3)} ring me 555-017{i} {generate_text(-i, 3)}"
            for i in range(6)
        ],
        *[f"{generate_text(i, 4)} Hotline: 555-017{i}" for i in range(6)],
        *[f"{generate_text(i, 5)} hotline: +1 202 555 010{i}" for i in range(2)],
        *[f"{generate_text(i, 6)} Ring me +1 202 555 01{i}." for i in range(10, 70)],
        *["our order +1 202 555 0110 shipped"] * 30,
    ]


def test_patterns_discover_identifiers_in_several_passes(spark, as_if_large):
    texts = make_bootstrap_texts()
    rows = find_personal_data(
        with_conflicting_columns(corpus(spark, texts), "spans", "learned", "row")
    ).collect()
    learned = {
        row.doc_id: (s.kind, row.text[s.start : s.end])
        for row in rows
        for s in row.spans
        if s.learned
    }
    assert learned == {0: ("phone", "555-0199")} | {
        2 + i: ("phone", f"555-017{i % 6}") for i in range(12)
    }
    assert all(
        [s[:3] for s in row.spans if not s.learned] == plain_spans(row.text)
        for row in rows
    )


def test_custom_seeds_bootstrap_kind_not_covered_by_rules(spark):
    texts = [
        f"{generate_text(i, 3)} customer no. KD-7700{i} {generate_text(-i, 3)}"
        for i in range(6)
    ]
    texts += ["KD-77000 is a@b.example", "part KD-99999 is sold out"]
    valid_seeds = [(f"KD-7700{i}", "customer") for i in range(5)]
    edge_case_seeds = [
        valid_seeds[0],
        ("KD-77000", "supplier"),
        ("a@b.example", "customer"),
        ("KD-99999", None),
        (None, "customer"),
    ]
    seeds = with_conflicting_columns(
        create_df(
            spark, "identifier string, kind string", valid_seeds + edge_case_seeds
        ),
        "score",
        "rule",
    )
    rows = sorted(find_personal_data(corpus(spark, texts), seeds=seeds).collect())
    assert [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ] == [
        *[[("customer", f"KD-7700{i}")] for i in range(6)],
        [("email", "a@b.example"), ("customer", "KD-77000")],
        [],
    ]


def test_bootstrap_generalizes_from_few_seeds_and_to_shorter_secrets(spark):
    pii_texts = [
        f"{generate_text(i, 3)} customer no. KD-77{i:03d} {generate_text(-i, 3)}"
        for i in range(100)
    ]
    pii_texts += [
        f'{generate_text(i, 3)} password: "{f"{i}abc" * length}"'
        for i, length in enumerate([5, 6, 7, 8, 2])
    ]
    clean_texts = [
        f"{generate_text(i, 3)} part no. KD-99{i:03d} is sold out" for i in range(50)
    ]
    seeds = create_df(
        spark,
        "identifier string, kind string",
        [(f"KD-77{i:03d}", "customer") for i in range(5)],
    )
    redacted = [
        text
        for _, text in tuples(
            redact_personal_data(corpus(spark, pii_texts + clean_texts), seeds=seeds)
        )
    ]
    expected = [
        re.sub('".*"', '"[SECRET]"', re.sub("KD-77...", "[CUSTOMER]", text))
        for text in pii_texts
    ]
    assert redacted == expected + clean_texts


def test_redacts_seeds_of_any_length_or_format_and_preserves_map_column(
    spark, as_if_large
):
    token = "k" * 1999 + "7"
    names = ["Alice Smith", "J. (Jo) O'Neil"]
    texts = [
        f"use {token} now",
        f"é {names[0]} met {names[1]} and {names[0]}.",
        "Malice Smithy and Bob Smith",
    ] * 40
    seeds = create_df(
        spark,
        "identifier string, kind string",
        [(token, "key"), *[(name, "name") for name in names]],
    )
    docs = corpus(spark, texts).withColumn("tags", create_map(lit("id"), "doc_id"))
    redacted = sorted(redact_personal_data(docs, seeds=seeds).collect())
    assert [row.text for row in redacted] == [
        "use [KEY] now",
        "é [NAME] met [NAME] and [NAME].",
        texts[2],
    ] * 40
    assert all(row.tags == {"id": row.doc_id} for row in redacted)
    with pytest.raises(ValueError, match="letter or a digit"):
        redact_personal_data(docs, seeds=seeds.withColumn("identifier", lit("--")))
    assert find_personal_data(corpus(spark, [])).isEmpty()


def reference_bootstrap(edges: set[tuple], seeds: dict[str, str]) -> list[tuple]:
    known, identifiers_by_pattern = {
        identifier: (1.0, kind) for identifier, kind in seeds.items()
    }, defaultdict(set)
    for pattern, identifier in edges:
        identifiers_by_pattern[pattern].add(identifier)
    while True:
        votes = defaultdict(list)
        for identifiers in identifiers_by_pattern.values():
            unknown, known_matches = identifiers - known.keys(), [
                known[name] for name in identifiers & known.keys()
            ]
            for kind in {kind for _, kind in known_matches}:
                scores = [
                    score for score, match_kind in known_matches if match_kind == kind
                ]
                confidence = round(
                    sum(scores) / (len(known_matches) + 0.01 * len(unknown) + 1), 9
                )
                for identifier in (
                    unknown if len(scores) >= 3 and confidence >= 0.7 else ()
                ):
                    votes[identifier].append((confidence, kind))
        if not votes:
            return [
                (name, kind, pytest.approx(score))
                for name, (score, kind) in sorted(known.items())
            ]
        known |= {
            identifier: max(candidates) for identifier, candidates in votes.items()
        }


def test_identifier_discovery_matches_reference_bootstrap(spark):
    rng = random.Random(3)
    edges = {
        (f"p{start} _", f"id{start + rng.randrange(30)}")
        for start in range(0, 200, 5)
        for _ in range(25)
    }
    seeds = {
        f"id{n}": "a" if n < 100 else "b"
        for n in (*range(20), *range(90, 110), *range(200, 220))
    }
    mentions = create_df(
        spark,
        "patterns array<string>, identifier string",
        [([pattern], name) for pattern, name in edges],
    )
    discovered = tuples(
        discover_identifiers(
            mentions,
            seeds=create_df(spark, "identifier string, kind string", seeds.items()),
        )
    )
    assert discovered == reference_bootstrap(edges, seeds) and len(
        discovered
    ) > 2 * len(seeds)


def test_redaction_changes_only_pii_spans(spark):
    redactions = {
        "é😀 hotline: 555-0199 now": "é😀 hotline: [PHONE] now",
        "ü a@10.0.0.1 and 10.0.0.2/4111-1111-1111-1111": "ü [EMAIL] and [IP]/[CARD]",
        "ß 10.0.0.1, " * 400: "ß [IP], " * 400,
    }
    rows = [
        (None, text)
        for text in [
            *redactions,
            *redactions,
            *EDGE_CASE_TEXTS,
            "a" * 500_000 + "@",
            "4111 1111 1111 1112",
        ]
    ]
    docs = with_conflicting_columns(
        create_df(spark, TEXT_SCHEMA, [*rows, *enumerate(make_bootstrap_texts())]),
        "spans",
        "text_key",
    )
    redacted = redact_personal_data(docs)
    assert redacted.dtypes == docs.dtypes
    expected = [
        (None, redactions.get(text, text), "extra", "extra", "extra")
        for _, text in rows
    ]
    assert tuples(redacted.filter("doc_id IS NULL")) == sort_rows(expected)
