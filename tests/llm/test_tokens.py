"""Token IDs match the tokenizer library's output and round-trip through packing and storage."""

import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from cardlens.llm.jobs import (
    PACKING_TOKENIZER,
    STORAGE_TOKENIZER,
    run_packed_pieces,
    run_stored_tokens,
)
from cardlens.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_pieces_to_sequences,
)
from cardlens.llm.packing_plan import (
    enumerate_full_combinations,
    plan_packing,
    solve_repeat_counts,
)
from cardlens.llm.tables import read_table
from cardlens.llm.token_files import DICTIONARY_FILE, TokenFiles, write_token_files
from cardlens.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from cardlens.llm.word_cache import WordCache
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, tuples

FRAGMENTS = [
    *" \n\t\r\x1c\x85  ̸́.,=!'-<|1éΣ漢😀",
    "  ",
    "s",
    "ll",
    "The",
    "<|endoftext|>",
]


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None], eos_id: int
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, eos_id], "<u4").tobytes() for encoding in encodings
    ]


def sequence_lengths(pieces: list, max_length: int) -> list[int]:
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id] and piece.length > 0
        end_offsets[piece.sequence_id] += piece.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= max_length
    )
    return list(end_offsets.values())


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
def test_per_word_encoding_matches_reference_tokenizer(name):
    encoder = DocumentEncoder(resolve_tokenizer_path(name), 7)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_ids_match()


def test_trailing_whitespace_is_encoded_separately_from_next_text():
    texts = ["", "\n\n", "a", "b\n\n", "", "c"]
    ids, _ = DocumentEncoder(resolve_tokenizer_path(PACKING_TOKENIZER), 1).encode(
        pa.array(texts)
    )
    assert ids.tobytes() == b"".join(reference_token_ids(PACKING_TOKENIZER, texts, 1))


def test_falls_back_to_full_text_encoding_when_tokenizer_requires_it(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    text = "One, two.\nThree"
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    ids, _ = DocumentEncoder(str(tmp_path / "spaced.json"), 0).encode(pa.array([text]))
    assert ids.tolist() == [*tokenizer.encode(text).ids, 0]


def test_cached_words_use_little_memory_beyond_preallocated_buffers():
    encoder = DocumentEncoder(resolve_tokenizer_path(PACKING_TOKENIZER), 1)
    text = " ".join(f"w{i}" for i in range(50_000))
    tracemalloc.start()
    try:
        encoder.encode(pa.array([text]))
        retained_bytes = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert retained_bytes < 20 * 50_000
    assert [encoder.encode(pa.array([text]))[0].tobytes()] == reference_token_ids(
        PACKING_TOKENIZER, [text], 1
    )


@pytest.mark.parametrize(
    "max_words, max_bytes, kept", [(9, 99, 5), (3, 99, 3), (9, 7, 2), (9, 2, 0)]
)
def test_word_cache_respects_capacity_limits(max_words, max_bytes, kept):
    words = pa.array([b"a", b"bcde", b"f", b"\0", b"gh"], pa.large_binary())
    values = pa.array([b"gh", b"", b"1", b"22", b"a"], pa.large_binary())
    cache = WordCache(max_words, max_bytes)
    for batch_slice in (slice(0, 0), slice(0, 3), slice(3, 5)):
        cache.add(words[batch_slice], values[batch_slice])
    assert cache.get(words).to_pylist() == values[:kept].to_pylist() + [None] * (
        5 - kept
    )


def test_hash_collisions_do_not_affect_token_ids(monkeypatch):
    monkeypatch.setattr(
        WordCache, "_hashes", lambda _, words: np.zeros(len(words), np.int64)
    )
    encoder = DocumentEncoder(resolve_tokenizer_path(PACKING_TOKENIZER), 1)
    texts = [generate_text(0, 200), "", generate_text(1, 200)]
    assert [
        encoder.encode(pa.array([text]))[0].tobytes() for text in texts
    ] == reference_token_ids(PACKING_TOKENIZER, texts, 1)


def test_packing_task_encodes_texts_in_small_batches(spark):
    class BatchSizeEncoder:
        """Stub encoder that emits one token ID per text: the size of its input batch in bytes."""

        def encode(self, texts):
            return np.full(len(texts), texts.get_total_buffer_size(), "<u4"), np.arange(
                len(texts) + 1
            )

    docs = spark.range(2000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 1000) AS text"
    )
    batch_sizes = [
        int.from_bytes(piece.ids, "little")
        for piece in pack_documents(docs, BatchSizeEncoder(), 16).collect()
    ]
    assert len(batch_sizes) == 2000 and max(batch_sizes) < 2**21


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**10), min_size=1, max_size=40))
def test_repeat_counts_are_optimal_and_plans_are_exact(counts):
    histogram = np.array([0, *counts])
    combinations = enumerate_full_combinations(len(counts))
    matrix = np.stack(
        [np.bincount(sizes, minlength=len(histogram))[1:] for sizes in combinations],
        axis=1,
    )
    repeats = solve_repeat_counts(combinations, histogram)
    neg_gradient = matrix.T @ (counts - matrix @ repeats) / max(1, *counts)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[repeats > 0]).max(initial=0) < 1e-6
    )
    packed_counts = Counter()
    for pattern, count in plan_packing(histogram).items():
        assert sum(pattern) <= len(counts) and count > 0
        packed_counts.update({size: count * pattern.count(size) for size in pattern})
    assert [packed_counts[size] for size in range(len(histogram))] == histogram.tolist()


def test_packing_job_packs_every_token_exactly_once(spark, small_data):
    texts = [row[1] for row in tuples(read_table(spark, small_data, "documents"))]
    ids = reference_token_ids(PACKING_TOKENIZER, texts, 1)
    pieces = sorted(run_packed_pieces(spark, small_data).collect())
    packed_counts = Counter()
    for piece in pieces:
        token_bytes = ids[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_bytes) // 4,
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_bytes[4 * piece.start : 4 * (piece.start + piece.length)]
        )
        packed_counts[piece.doc_id] += piece.length
    assert list(packed_counts.values()) == [
        len(token_bytes) // 4 for token_bytes in ids
    ]
    assert np.mean(sequence_lengths(pieces, 2048)) > 0.98 * 2048


def test_packed_sequences_preserve_edge_case_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 3000)]),
        (3, "one"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, TEXT_SCHEMA, rows), "ids", "row", "length"
    )
    packed_df = pack_documents(
        docs, DocumentEncoder(resolve_tokenizer_path(PACKING_TOKENIZER), 1), window=100
    )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.start)
    reassembled = defaultdict(bytes)
    for piece in pieces:
        reassembled[piece.doc_id] += piece.ids
    expected = dict(
        zip(
            [doc_id for doc_id, _ in rows],
            reference_token_ids(PACKING_TOKENIZER, [text for _, text in rows], 1),
        )
    )
    assert reassembled == expected | {3: expected[3] * 2}
    for sequence in assemble_sequences(packed_df, pad_id=9, window=100).collect():
        token_bytes = b"".join(
            p.ids
            for p in sorted(pieces, key=lambda p: p.offset)
            if p.sequence_id == sequence.sequence_id
        )
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        assert sequence.ids == token_bytes + b"\x09\0\0\0" * padding


def test_lengths_without_matching_pattern_are_packed_without_padding(
    spark, as_if_large
):
    pieces = create_df(
        spark,
        "doc_id bigint, start bigint, length bigint",
        [(i, 0, 1100 + i % 2) for i in range(200)],
    )
    lengths = sequence_lengths(assign_pieces_to_sequences(pieces).collect(), 2048)
    assert sum(lengths) == 220_100 and len(lengths) == 108


def test_storage_job_matches_reference_token_ids(spark, small_data):
    ids = reference_token_ids(
        STORAGE_TOKENIZER,
        [row[1] for row in tuples(read_table(spark, small_data, "documents"))],
        2,
    )
    starts = accumulate((len(token_bytes) // 4 for token_bytes in ids), initial=0)
    expected = [
        (i, start, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for i, (token_bytes, start) in enumerate(zip(ids, starts))
    ]
    assert tuples(run_stored_tokens(spark, small_data)) == expected


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)], -4),
            (5, "zz"),
            (None, "no id"),
        ],
    ],
)
def test_edge_case_rows_and_large_token_ids_round_trip(spark, tmp_path, rows):
    encoder = DocumentEncoder(resolve_tokenizer_path(STORAGE_TOKENIZER), 70_000)
    docs = create_df(spark, TEXT_SCHEMA, rows[::-1])
    files = write_token_files(
        with_conflicting_columns(docs, "ids", "start"),
        str(tmp_path / "my files"),
        encoder,
    )
    stored_rows = files.read().orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows[:-1]]
    assert [row.ids for row in stored_rows] == reference_token_ids(
        STORAGE_TOKENIZER, [text for _, text in rows[:-1]], 70_000
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path / "my files"), encoder)


def test_dictionary_improves_short_document_compression_and_is_validated(
    spark, tmp_path
):
    texts = [
        f"{generate_text(seed % 7, 30)} {generate_text(seed, 3)}" for seed in range(600)
    ]
    encoder = DocumentEncoder(resolve_tokenizer_path(STORAGE_TOKENIZER), 2)
    docs = corpus(spark, texts)
    with_dictionary = write_token_files(docs, str(tmp_path / "with"), encoder)
    without_dictionary = write_token_files(
        docs, str(tmp_path / "without"), encoder, sample_rows=0
    )
    sizes = [
        files.manifest.groupBy().sum("n_bytes").first()[0]
        for files in (with_dictionary, without_dictionary)
    ]
    assert sizes[0] < 0.6 * sizes[1]
    assert [
        row[-1] for row in tuples(with_dictionary.read([5, 599, -1]))
    ] == reference_token_ids(STORAGE_TOKENIZER, texts[5::594], 2)
    (tmp_path / "with" / DICTIONARY_FILE).write_bytes(b"another dictionary")
    with pytest.raises(Exception, match="not written with this dictionary"):
        TokenFiles(spark, str(tmp_path / "with")).read().collect()


def test_dictionary_is_built_when_all_texts_are_long(spark, tmp_path):
    texts = [generate_text(seed, 3000) for seed in range(6)]
    encoder = DocumentEncoder(resolve_tokenizer_path(STORAGE_TOKENIZER), 2)
    files = write_token_files(corpus(spark, texts), str(tmp_path), encoder)
    assert (tmp_path / DICTIONARY_FILE).stat().st_size > 0
    assert [row[-1] for row in tuples(files.read())] == reference_token_ids(
        STORAGE_TOKENIZER, texts, 2
    )


def test_empty_table_yields_no_pieces_or_documents(spark, tmp_path):
    encoder = DocumentEncoder(resolve_tokenizer_path(PACKING_TOKENIZER), 1)
    docs = corpus(spark, [])
    assert (
        pack_documents(docs, encoder).isEmpty()
        and write_token_files(docs, str(tmp_path), encoder).read().isEmpty()
    )
