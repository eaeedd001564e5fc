"""Term frequencies per language and source.

A term is a sequence of ASCII letters and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, posexplode, when

from cardlens.llm.batching import (
    from_byte_buffer,
    to_byte_buffer,
    offsets_to_segment_ids,
    find_run_starts,
    iter_text_chunks,
)
from cardlens.llm.tables import repartition_small_input, whole_text

# Bytes of text that a task pre-aggregates at a time before the shuffle.
COUNT_BATCH_BYTES = 2**23

# Translation table that maps term bytes to lowercase and delimiters to 0.
_LOWERCASE_LETTER_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()


def term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return the nonzero `count` per `lang`, `term` and `source`, and the term's `lang_count` across all sources.

    Keeps only terms that occur in at least `min_documents` rows of their language. A null `text`, `lang` or `source`
    is treated as empty.
    """
    texts = repartition_small_input(
        docs.select(*map(whole_text, ("lang", "source", "text")))
    )
    schema = "lang string, term string, n_docs bigint, source array<string>, count array<bigint>"
    term_window = Window.partitionBy("lang", "term")
    return (
        texts.mapInArrow(_count_terms_in_batches, schema)
        .repartition("lang", "term")
        .select(
            "lang",
            "term",
            "n_docs",
            posexplode(arrays_zip("source", "count")).alias("place", "cell"),
        )
        .groupBy("lang", "term", "cell.source")
        .agg(
            F.sum("cell.count").alias("count"),
            F.sum(when(col("place") == 0, col("n_docs"))).alias("n_docs"),
        )
        .withColumns(
            {
                "lang_count": F.sum("count").over(term_window),
                "n_docs": F.sum("n_docs").over(term_window),
            }
        )
        .filter(col("n_docs") >= min_documents)
        .drop("n_docs")
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize non-null texts. Return the terms as bytes and the index of the text that each term came from."""
    data, offsets = to_byte_buffer(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(_LOWERCASE_LETTER_TABLE), np.uint8
    )
    in_term = normalized != 0
    after_boundary = np.append(True, ~in_term)
    after_boundary[offsets] = True
    is_term_start = in_term & after_boundary[:-1]
    terms = from_byte_buffer(
        normalized[in_term], np.flatnonzero(np.append(is_term_start[in_term], True))
    )
    return terms, offsets_to_segment_ids(
        np.searchsorted(np.flatnonzero(is_term_start), offsets)
    )


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each chunk of text, yield the document frequency and per-source counts by language and term."""
    for docs in iter_text_chunks(batches, COUNT_BATCH_BYTES):
        docs = docs.sort_by([("lang", "ascending"), ("source", "ascending")])
        langs, sources = (
            docs[name].dictionary_encode().indices.to_numpy()
            for name in ("lang", "source")
        )
        terms, doc_indices = split_terms(docs["text"])
        terms = terms.dictionary_encode()
        postings, counts = np.unique(
            terms.indices.to_numpy().astype(np.int64) * len(docs) + doc_indices,
            return_counts=True,
        )
        term, doc = np.divmod(postings, len(docs))
        row_starts = find_run_starts(term, langs[doc])
        source_starts = find_run_starts(term, langs[doc], sources[doc])
        offsets = pa.array(
            np.append(np.searchsorted(source_starts, row_starts), len(source_starts)),
            pa.int32(),
        )
        yield pa.record_batch(
            {
                "lang": docs["lang"].take(doc[row_starts]),
                "term": terms.dictionary.take(term[row_starts]).cast(pa.string()),
                "n_docs": np.diff(row_starts, append=len(postings)),
                "source": pa.ListArray.from_arrays(
                    offsets, docs["source"].take(doc[source_starts])
                ),
                "count": pa.ListArray.from_arrays(
                    offsets, np.add.reduceat(counts, source_starts)
                ),
            }
        )
