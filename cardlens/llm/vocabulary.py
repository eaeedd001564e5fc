"""Assign frequency-ranked ids to all words in a corpus without collecting the vocabulary on one machine.

Documents are processed in chunks. Words are deduplicated within each chunk, so even the most frequent word adds only
one row per chunk to the vocabulary join. Since ids are ordered by frequency, the count for any id can be looked up in
the list of distinct counts. That list is broadcast; it has fewer than sqrt(2 N) entries for N tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    monotonically_increasing_id,
    posexplode,
)

from cardlens.llm.batching import lengths_to_offsets, segment_sums, iter_text_chunks
from cardlens.llm.numbering import numbered
from cardlens.llm.tables import repartition_small_input, whole_text
from cardlens.llm.varints import pack_varints, unpack_varints
from cardlens.operators.batches import flat
from cardlens.session import broadcast
from cardlens.storage.scratch import discard, materialize

# End-of-document token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
CHUNK_BYTES = 6 * 2**20


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded unigram counts: the distinct `counts` in descending order and the first id for each.

    The last id is reserved for out-of-vocabulary words.
    """

    counts: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def of(cls, word_counts: DataFrame) -> "Unigrams":
        """Build from a DataFrame with one row per word and a `count` column."""
        histogram = (
            word_counts.groupBy("count")
            .agg(F.count("*").alias("words"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        return cls(
            np.append(histogram["count"].to_numpy(), 0),
            lengths_to_offsets(histogram["words"].to_numpy()),
        )

    @property
    def unknown(self) -> int:
        return int(self.first_ids[-1])

    @property
    def tokens(self) -> int:
        return int(self.counts[:-1] @ np.diff(self.first_ids))

    def count(self, ids: np.ndarray) -> np.ndarray:
        return self.counts.take(np.searchsorted(self.first_ids, ids, "right") - 1)

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return unigram probabilities with add-one smoothing over the vocabulary and the unknown word."""
        return (self.count(ids) + 1) / (self.tokens + self.unknown + 1)


def split_into_chunks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize documents into materialized chunks with their distinct `words`, word `counts` and `tokens`.

    Only documents matching `is_training` contribute to `counts`. Lowercasing and whitespace splitting are ASCII-only.
    """

    def tokenize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches, CHUNK_BYTES):
            # The trailing space makes the split emit one final empty token, which is END_TOKEN.
            terminated_text = pc.binary_join_element_wise(
                pc.ascii_lower(batch["text"]), END_TOKEN, " "
            )
            doc_tokens = pc.ascii_split_whitespace(
                pc.ascii_ltrim_whitespace(terminated_text)
            )
            tokens = doc_tokens.flatten().dictionary_encode()
            lengths = doc_tokens.value_lengths()
            local_ids = tokens.indices.to_numpy()
            training_ids = local_ids[
                np.repeat(batch["learns"].to_numpy(zero_copy_only=False), lengths)
            ]
            counts = pa.array(
                np.bincount(training_ids, minlength=len(tokens.dictionary))
            )
            list_columns = {
                "doc_id": batch["doc_id"],
                "learns": batch["learns"],
                "n_tokens": lengths.cast(pa.int64()),
            }
            list_columns |= {"words": tokens.dictionary, "counts": counts}
            row = {
                name: _to_single_list_array(values)
                for name, values in list_columns.items()
            }
            yield pa.record_batch(
                row | {"tokens": pack_varints(local_ids, np.array([0, len(local_ids)]))}
            )

    input_df = docs.select(
        col("doc_id").cast("bigint"),
        whole_text(),
        is_training.eqNullSafe(True).alias("learns"),
    )
    schema = "doc_id array<bigint>, learns array<boolean>, n_tokens array<bigint>"
    schema += ", words array<string>, counts array<bigint>, tokens binary"
    chunks = repartition_small_input(input_df).mapInArrow(tokenize_chunks, schema)
    return materialize(chunks.withColumn("chunk", monotonically_increasing_id()))


def write_vocabulary(chunks: DataFrame, path: str) -> None:
    """Write `word`, `count` and `id` for every training word. Ids are ordered by descending count, then by word."""
    chunk_counts = chunks.select(inline(arrays_zip("words", "counts"))).filter(
        col("counts") > 0
    )
    word_counts = materialize(
        chunk_counts.groupBy(col("words").alias("word")).agg(
            F.sum("counts").alias("count")
        )
    )
    with numbered(word_counts, [-col("count"), "word"], "id") as vocabulary:
        vocabulary.write.parquet(path)
    discard(word_counts)


def encode_chunks(
    chunks: DataFrame, vocabulary: DataFrame, unigrams: Unigrams
) -> DataFrame:
    """Return materialized chunks with `tokens` mapped to vocabulary ids, plus per-document `n_known` and `base_score`."""
    unigrams_bc = broadcast(chunks.sparkSession, unigrams)

    def encode(chunk: pa.Table, id_mapping: pa.Table) -> pa.Table:
        local_ids, chunk_offsets = unpack_varints(chunk["tokens"])
        vocab_ids = np.full(local_ids.max() + 1, unigrams_bc.value.unknown)
        vocab_ids[id_mapping["place"].to_numpy()] = id_mapping["id"].to_numpy()
        doc_offsets = lengths_to_offsets(flat(chunk["n_tokens"]))
        n_known = segment_sums(
            (vocab_ids != unigrams_bc.value.unknown).take(local_ids), doc_offsets
        ).astype(np.int64)
        base_score = segment_sums(
            np.log10(unigrams_bc.value.probability(vocab_ids)).take(local_ids),
            doc_offsets,
        )
        new_columns = {
            "n_known": _to_single_list_array(pa.array(n_known)),
            "base_score": _to_single_list_array(pa.array(base_score)),
        }
        input_columns = dict(zip(chunk.column_names, chunk.columns))
        return pa.table(
            input_columns
            | {"tokens": pack_varints(vocab_ids.take(local_ids), chunk_offsets)}
            | new_columns
        )

    chunk_words = chunks.select(
        col("chunk").alias("owner"), posexplode("words").alias("place", "word")
    )
    id_mapping = chunk_words.join(vocabulary.hint("shuffle_hash"), "word").select(
        "owner", "place", "id"
    )
    token_chunks = chunks.drop("words", "counts")
    schema = f"{token_chunks.schema.toDDL()}, n_known array<bigint>, base_score array<double>"
    return materialize(
        token_chunks.groupBy("chunk")
        .cogroup(id_mapping.groupBy("owner"))
        .applyInArrow(encode, schema)
    )


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
