"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

The containment of an item in a document is the fraction of the item's distinct word shingles found in the document.
Unlike Jaccard similarity, it does not decrease as the document grows.

1. Items are partitioned by shingle count, in powers of two. An item's MinHash signature is its k smallest shingle
   hashes, where k slightly exceeds the number of shingles a contained item in that partition may be missing.
   Items with fewer words than a shingle get one partition per length, searched with shingles of that length.
2. For each partition, a document's sketch consists of its hashes up to the maximum in that partition's signatures.
   The sketch grows with the document and is sparser for partitions of longer items.
3. Sketches are joined to signatures. A pair is a candidate if no more signature hashes are missing than the
   threshold allows, so there are no false negatives.
4. Candidates are verified against the actual shingles.

Neither table is broadcast. A size-bounded Bloom filter drops documents with no matches before they are shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    count,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from cardlens.llm.batching import (
    offsets_to_segment_ids,
    find_run_starts,
    iter_text_chunks,
)
from cardlens.llm.characters import HASH_MULTIPLIER_64, CodePointBuffer, mix64
from cardlens.llm.tables import repartition_small_input, whole_text
from cardlens.operators.skew import look_up
from cardlens.session import broadcast
from cardlens.storage.scratch import discard, materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = Fraction(4, 5)

# Scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and the CJK ideograph blocks.
UNSPACED_SCRIPT_PATTERN = re.compile("[฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff]")

# Signatures are sized so that a candidate needs this many matches, which skips most verification of common phrases.
SIGNATURE_MATCHES = 3

# Use 63-bit hashes so that Spark and NumPy sort them in the same order.
HASH_BITS = 63

# Bloom filter bits per signature hash, capped at 32 MB in total. Each hash sets three bits within one 64-bit word.
FILTER_BITS_PER_HASH = 1024
MAX_FILTER_WORDS = 2**22


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    min_containment: Fraction = MIN_CONTAINMENT,
) -> DataFrame:
    """Return (`doc_id`, `item_id`) pairs whose `containment` (`shared` / `item_shingles`) reaches `min_containment`.

    Words are lowercased runs of letters and digits; each character matching `UNSPACED_SCRIPT_PATTERN` is its own word.
    An item with fewer than `shingle_size` words is a single shingle, which matches documents containing those words
    consecutively. Null texts, texts without words and documents with a null ID never match. Duplicate IDs produce one
    pair with the highest containment. Other columns are ignored, and the result is empty if either input is empty.
    """
    threshold = Fraction(str(min_containment))
    if not 0 < threshold <= 1:
        raise ValueError("The containment must be above 0 and at most 1.")
    items_df = _add_item_signatures(
        benchmark_df.select("item_id", whole_text()).distinct(), shingle_size, threshold
    )
    signatures_df = items_df.select(
        "item", "size_class", "needed", explode("signature").alias("hash")
    )
    sketches_df = _prefilter_documents(
        docs_df.select("doc_id", whole_text()).dropna(), signatures_df, shingle_size
    )
    matches_df = look_up(
        sketches_df.select("doc", inline("sketch")),
        signatures_df,
        ["size_class", "hash"],
        ["doc"],
        "inner",
    )
    candidates_df = (
        matches_df.groupBy("doc", "item", "needed")
        .count()
        .filter(col("count") >= col("needed"))
    )
    scored_df = _verify_candidates(
        materialize(candidates_df.select("doc", "item")),
        sketches_df,
        items_df,
        shingle_size,
    )
    best = F.max(
        struct(
            (col("shared") / col("item_shingles")).alias("containment"),
            "shared",
            "item_shingles",
        )
    )
    return (
        scored_df.filter(
            col("shared") * threshold.denominator
            >= col("item_shingles") * threshold.numerator
        )
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    min_containment: Fraction = MIN_CONTAINMENT,
    common_share: float = 0.01,
) -> DataFrame:
    """Drop rows whose `doc_id` is null or flagged by `find_contamination`, leaving the other rows unchanged.

    Matches on common phrases such as "The" do not indicate leakage and are ignored. A common phrase is a single-shingle
    item found in more than `1 + common_share * row count` documents. With `common_share=1`, every item counts.
    """
    matches_df = materialize(
        find_contamination(docs_df, benchmark_df, shingle_size, min_containment)
    )
    doc_counts_df = (
        matches_df.filter(col("item_shingles") == 1)
        .groupBy("item_id", "item_shingles")
        .count()
    )
    common_items_df = doc_counts_df.filter(
        col("count") > 1 + common_share * docs_df.count()
    )
    leaks_df = look_up(
        matches_df,
        common_items_df,
        ["item_id", "item_shingles"],
        ["doc_id"],
        "left_anti",
    )
    contaminated_ids_df = materialize(leaks_df.select("doc_id").distinct())
    discard(matches_df)
    non_null_df = docs_df.filter(col("doc_id").isNotNull())
    return non_null_df.join(
        contaminated_ids_df,
        non_null_df["doc_id"] == contaminated_ids_df["doc_id"],
        "left_anti",
    )


def extract_shingles(text: str, shingle_size: int) -> set[tuple[str, ...]]:
    """Return the distinct shingles of `shingle_size` consecutive words in a text."""
    words = _words(text)
    return set(
        zip(*[words[offset:] for offset in range(min(shingle_size, len(words)))])
    )


def hash_shingles(
    texts: Sequence[str], shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every shingle in `texts`, as in `extract_shingles` but including duplicates."""
    return _hash_word_ngrams(*_hash_words(texts), shingle_size)


def _pad_unspaced_chars(text: str) -> str:
    return text if text.isascii() else UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", text)


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", _pad_unspaced_chars(text).lower())


def _hash_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    return CodePointBuffer(
        [*map(_pad_unspaced_chars, texts)], np.strings.isalnum
    ).words()


def _hash_word_ngrams(
    offsets: np.ndarray, word_hashes: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    row_ids = offsets_to_segment_ids(offsets)
    positions = np.arange(len(word_hashes))
    words_remaining = offsets[1:][row_ids] - positions
    padded = np.pad(word_hashes, (0, ngram_size))
    hashes = np.zeros_like(word_hashes)
    for i in range(ngram_size):
        hashes = hashes * HASH_MULTIPLIER_64 + padded[i:][: len(word_hashes)] * (
            words_remaining > i
        )
    is_ngram_start = (words_remaining >= ngram_size) | (positions == offsets[row_ids])
    return row_ids[is_ngram_start], (
        mix64(hashes[is_ngram_start]) >> np.uint64(64 - HASH_BITS)
    ).view(np.int64)


def _add_surrogate_key(df: DataFrame, key_col: str) -> DataFrame:
    """Add a surrogate key that is unique even when the source IDs are not, and materialize the result."""
    return materialize(df.withColumn(key_col, monotonically_increasing_id()))


def _add_item_signatures(
    items_df: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Add each item's `size_class`, `signature` and the number of signature hashes `needed` for a match.

    For an item shorter than a shingle, the size class is its negated word count.
    """

    def max_missing(num_shingles: int) -> int:
        return (
            num_shingles
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )

    def build_signature(text: str, hashes: np.ndarray) -> dict:
        if len(hashes) == 1 and 0 < (num_words := len(_words(text))) < shingle_size:
            return {
                "size_class": -num_words,
                "needed": 1,
                "signature": hash_shingles([text], num_words)[1],
            }
        size_class = (len(hashes) - 1).bit_length()
        signature = hashes[: max_missing(2**size_class) + SIGNATURE_MATCHES]
        return {
            "size_class": size_class,
            "needed": len(signature) - max_missing(len(hashes)),
            "signature": signature,
        }

    @arrow_udf("size_class bigint, needed bigint, signature array<bigint>")
    def signature_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_chunks(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            texts = batch["text"].to_pylist()
            row_ids, hashes = hash_shingles(texts, shingle_size)
            by_item = np.split(
                hashes, np.searchsorted(row_ids, np.arange(1, len(batch)))
            )
            yield pa.array(
                [
                    build_signature(text, np.unique(item_hashes))
                    for text, item_hashes in zip(texts, by_item)
                ]
            )

    return _add_surrogate_key(
        items_df.withColumn("signed", signature_udf("text")).select(
            "item_id", "text", "signed.*"
        ),
        "item",
    )


def _build_bloom_filter(signatures_df: DataFrame, num_hashes: int) -> np.ndarray:
    num_words = min(
        MAX_FILTER_WORDS, 2 ** (num_hashes * FILTER_BITS_PER_HASH // 64).bit_length()
    )
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in (0, 6, 12))
    )
    nonzero_words = (
        signatures_df.groupBy(shiftright("hash", 18) % num_words)
        .agg(bit_or(bit_mask))
        .toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bloom_filter


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be present in a filter from `_build_bloom_filter`."""
    filter_words = bloom_filter.take(hashes >> 18 & len(bloom_filter) - 1)
    indices = np.flatnonzero(filter_words)
    for shift in (0, 6, 12):
        indices = indices[
            filter_words[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
        ]
    return indices


def _prefilter_documents(
    docs_df: DataFrame, signatures_df: DataFrame, shingle_size: int
) -> DataFrame:
    """Keep documents with at least one sketch entry that passes the Bloom filter, and add those entries as `sketch`."""
    class_stats = (
        signatures_df.groupBy("size_class").agg(F.max("hash"), count("*")).collect()
    )
    size_classes, max_hashes, counts = np.array(class_stats, np.int64).reshape(-1, 3).T
    bloom_filter_bc = broadcast(
        docs_df.sparkSession, _build_bloom_filter(signatures_df, int(counts.sum()))
    )
    class_widths = np.where(size_classes < 0, -size_classes, shingle_size)
    all_widths = sorted({shingle_size, *class_widths.tolist()})

    def probe_shingles(
        offsets: np.ndarray, word_hashes: np.ndarray, width: int
    ) -> np.ndarray:
        row_ids, hashes = _hash_word_ngrams(offsets, word_hashes, width)
        hits = _probe_bloom_filter(bloom_filter_bc.value, hashes)
        return np.stack([row_ids[hits], hashes[hits], np.full(len(hits), width)])

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            offsets, word_hashes = _hash_words(batch["text"].to_pylist())
            hits = np.hstack(
                [probe_shingles(offsets, word_hashes, width) for width in all_widths]
            )
            row_ids, hashes, widths = np.unique(hits, axis=1)
            hit_idx, class_idx = np.nonzero(
                (hashes[:, None] <= max_hashes) & (widths[:, None] == class_widths)
            )
            starts = find_run_starts(row_ids[hit_idx])
            entries = pa.StructArray.from_arrays(
                [size_classes[class_idx], hashes[hit_idx]], ["size_class", "hash"]
            )
            sketches = pa.ListArray.from_arrays(
                np.append(starts, len(hit_idx)).astype(np.int32), entries
            )
            yield batch.take(row_ids[hit_idx][starts]).append_column("sketch", sketches)

    schema = f"{docs_df.schema.toDDL()}, sketch array<struct<size_class: bigint, hash: bigint>>"
    return _add_surrogate_key(
        repartition_small_input(docs_df).mapInArrow(build_sketches, schema), "doc"
    )


def _verify_candidates(
    pairs_df: DataFrame, docs_df: DataFrame, items_df: DataFrame, shingle_size: int
) -> DataFrame:
    """Count shared shingles per candidate pair. Each document's text is shuffled once and sorted before its items."""

    def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_id = None
        doc_text = ""
        doc_shingles_by_width = {}
        for batch in iter_text_chunks(batches):
            doc_ids, counts = [], []
            for row in batch.to_pylist():
                if row["doc_id"] is None:
                    item_shingles = extract_shingles(row["text"], shingle_size)
                    width = len(next(iter(item_shingles), ()))
                    if width not in doc_shingles_by_width:
                        doc_shingles_by_width[width] = extract_shingles(doc_text, width)
                    doc_ids.append(doc_id)
                    counts.append(
                        (
                            len(item_shingles & doc_shingles_by_width[width]),
                            len(item_shingles),
                        )
                    )
                else:
                    doc_id = row["doc_id"]
                    doc_text = row["text"]
                    doc_shingles_by_width = {}
            ids = [
                pa.array(doc_ids, batch["doc_id"].type),
                batch["item_id"].filter(batch["doc_id"].is_null()),
            ]
            yield pa.record_batch(
                [*ids, *np.array(counts, np.int64).reshape(-1, 2).T], column_names
            )

    item_texts_df = look_up(
        pairs_df, items_df.select("item", "item_id", "text"), ["item"], ["doc"], "inner"
    ).drop("item")
    doc_texts_df = docs_df.select("doc", "doc_id", "text").join(
        pairs_df.select("doc"), "doc", "left_semi"
    )
    combined_df = doc_texts_df.unionByName(item_texts_df, allowMissingColumns=True)
    sorted_df = combined_df.repartition("doc").sortWithinPartitions(
        "doc", col("doc_id").isNull()
    )
    schema = (
        combined_df.select("doc_id", "item_id")
        .schema.toNullable()
        .add("shared", "long")
        .add("item_shingles", "long")
    )
    column_names = schema.names
    return sorted_df.mapInArrow(count_shared, schema)
