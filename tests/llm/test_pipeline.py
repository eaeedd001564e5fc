"""Tests that each pipeline stage removes exactly the data it targets. The email address and secret are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cardlens.llm.jobs import PACKING_TOKENIZER
from cardlens.llm.tables import read_table
from cardlens.llm.tokens import resolve_tokenizer_path
from cardlens.storage.scratch import materialize
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import create_df, list_scratch_dirs, tuples

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text(100, 25)


def test_each_stage_filters_or_redacts_expected_documents(spark, tmp_path):
    texts = [
        generate_text(0, 900),
        generate_text(0, 900) + " ka",
        None,
        "1 2 3",
        f"{generate_text(4, 80)} {BENCHMARK_ITEM}",
        "Write to kalo@example.com",
    ]
    rows = [
        (i, text, "soft" if i % 2 else None, None, len(text or ""))
        for i, text in enumerate(texts)
    ]
    create_df(
        spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = input_docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*rows, rows[0]]),
        "score",
        "count",
        "spans",
        "ids",
    )
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES, [[0, 0, 1, 4, 5], [0, 4, 5], [0, 5], [0, 5]]
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert (
            docs.dtypes == input_docs.dtypes
            and sorted(row.doc_id for row in docs.collect()) == expected_ids
        )
    assert docs.filter("doc_id = 5").first().n_chars == len("Write to [EMAIL]")
    segments = (
        corpus_pipeline.pack(spark, docs, str(tmp_path))
        .filter("doc_id = 5")
        .orderBy("start")
        .collect()
    )
    token_ids = np.frombuffer(
        b"".join(segment.ids for segment in segments), "<u4"
    ).tolist()
    assert (
        Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER)).decode(
            token_ids[:-1]
        )
        == "Write to [EMAIL]"
    )


def test_language_filter_drops_unknown_languages_and_keeps_clean_documents(
    spark, medium_data
):
    # Synthetic samples: Russian, Chinese and random consonants.
    unknown_texts = [
        "Сегодня утром шёл дождь, и мы остались дома.",
        "今天早上下雨了，所以我们留在家里。",
        "xkcdq zzvbw qqrtp hjkzx",
    ]
    clean_docs = read_table(spark, medium_data, "documents").select(
        "doc_id", "text", "lang"
    )
    unknown_docs = create_df(
        spark,
        "doc_id bigint, text string, lang string",
        [(-1, text, None) for text in unknown_texts],
    )
    assert tuples(
        corpus_pipeline.keep_known_languages(
            spark, clean_docs.union(unknown_docs), medium_data
        )
    ) == tuples(clean_docs)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, "item_id bigint, text string", []).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_long_document_is_fully_packed_with_trailing_secret_redacted(spark, tmp_path):
    text = f'{generate_text(1, 120_000)} token = "{"0123456789abcdef" * 2}"'
    create_df(
        spark, DOCUMENT_SCHEMA, [(1, text, "soft", None, len(text))]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(
        spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    scratch_dirs_before = list_scratch_dirs(spark)
    segments = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert len(list_scratch_dirs(spark) - scratch_dirs_before) == 1
    token_ids = np.frombuffer(
        b"".join(segment.ids for segment in segments), "<u4"
    ).tolist()
    decoded = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER)).decode(
        token_ids[:-1]
    )
    assert decoded == f'{generate_text(1, 120_000)} token = "[SECRET]"'
