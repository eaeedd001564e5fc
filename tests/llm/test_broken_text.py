"""Tests that invalid UTF-8 bytes are decoded as U+FFFD. The corrupted texts and email address are synthetic."""

import pytest
from pyspark.sql.functions import col

from cardlens.llm import jobs
from cardlens.llm.personal_data import redact_personal_data
from cardlens.llm.tables import read_table
from tests.llm.support import generate_text
from tests.support import create_df, tuples

BENCHMARK_ITEM = generate_text(1, 20)

# Invalid start bytes, a truncated multibyte sequence, a surrogate and an overlong encoding.
INVALID_UTF8_TEXTS = [
    b"\xff\xfe\xff write to kalo@example.com now",
    BENCHMARK_ITEM.encode() + b" \xe6\xbc",
    b"ka\xed\xa0\x80lo \xc0\xaf mi",
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> list[str]:
    """Return two corpus directories: one with invalid UTF-8, and one with the invalid bytes replaced by U+FFFD."""
    corpus_dirs = []
    for texts in (
        INVALID_UTF8_TEXTS,
        [text.decode(errors="replace").encode() for text in INVALID_UTF8_TEXTS],
    ):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        df = create_df(
            spark, "id bigint, raw binary", list(enumerate(texts))
        ).selectExpr("id", "string(raw) AS text")
        tables = {
            "documents": df.selectExpr(
                "id AS doc_id", "text", "string(id % 2) AS lang"
            ),
            "benchmark": df.filter("id = 1").selectExpr("id AS item_id", "text"),
            "labels": df.selectExpr("id AS doc_id", "id % 2 AS toxic"),
            "conversations": df.selectExpr(
                "0 AS conv_id", "id AS turn", "'assistant' AS role", "text"
            ),
        }
        for name, table in tables.items():
            table.coalesce(1).write.parquet(str(corpus_dir / f"{name}.parquet"))
        corpus_dirs.append(str(corpus_dir))
    return corpus_dirs


@pytest.mark.parametrize(
    "job",
    [
        jobs.run_toxicity_scores,
        jobs.run_benchmark_leaks,
        jobs.run_formatted_conversations,
        jobs.run_near_duplicates,
        jobs.run_text_likelihoods,
        jobs.run_packed_pieces,
        jobs.run_stored_tokens,
        jobs.run_document_languages,
        jobs.run_personal_data_spans,
    ],
)
def test_invalid_utf8_gives_same_results_as_repaired_text(spark, folders, job):
    actual, expected = (tuples(job(spark, corpus_dir)) for corpus_dir in folders)
    assert actual and actual == expected


def test_invalid_utf8_does_not_shift_redaction_offsets(spark, folders):
    redacted = redact_personal_data(read_table(spark, folders[0], "documents"))
    texts = [
        text
        for _, text in tuples(redacted.select("doc_id", col("text").cast("binary")))
    ]
    assert texts == ["��� write to [EMAIL] now".encode(), *INVALID_UTF8_TEXTS[1:]]
