"""Near-duplicate detection with SimHash: similar texts get fingerprints with a small Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_or, col, count
from xxhash import xxh64_intdigest

from cardlens.llm.hamming_join import (
    FINGERPRINT_BITS,
    MAX_TASK_FINGERPRINTS,
    find_spanning_edges,
)
from cardlens.llm.tables import repartition_small_input, whole_text
from cardlens.operators.components import with_component_ids
from cardlens.operators.skew import look_up
from cardlens.storage.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Largest batch of shingles that cannot overflow the 16-bit per-bit counters.
SHINGLES_PER_STEP = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash: a bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Lowercasing and whitespace tokenization are ASCII-only. A text with fewer than `shingle_words` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Apply `fingerprint` to a non-null text column."""

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    fingerprints_per_task: int = MAX_TASK_FINGERPRINTS,
) -> DataFrame:
    """Return each row's `doc_id`, the `fingerprint` of its full `text` and the `component_id` of its group.

    Groups are the connected components of fingerprints within Hamming distance `max_distance`, and `component_id` is
    the smallest id in the group. Null text is treated as empty, rows with a null id are dropped, and duplicate rows
    are preserved. Fingerprints are deduplicated before the similarity join, so exact copies don't add to its cost.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = repartition_small_input(
        docs.select(col("doc_id").cast("bigint"), whole_text()).dropna()
    )
    hashed_df = materialize(
        texts.select("doc_id", simhash(col("text"), shingle_words).alias("fingerprint"))
    )
    vertices = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    edges = find_spanning_edges(vertices, max_distance, fingerprints_per_task)
    groups = materialize(
        with_component_ids(vertices, "id", edges).withColumnRenamed(
            "id", "component_id"
        )
    )
    return look_up(hashed_df, groups, ["fingerprint"], ["doc_id"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id`, unchanged, from each group found by `find_near_duplicate_groups`.

    Rows with the same id are treated as copies of one document.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    by_id = groups.groupBy("doc_id").agg(
        count("*").alias("rows"), F.max("component_id").alias("component_id")
    )
    is_first = col("doc_id") == col("component_id")
    # Usually few documents have rows to drop, so Spark can broadcast their ids and avoid shuffling the rest.
    affected, metrics = materialize_with_metrics(
        by_id.filter(~is_first | (col("rows") > 1)), repeats=bool_or(is_first)
    )
    unaffected = docs.filter("doc_id IS NOT NULL").join(
        affected, docs["doc_id"] == affected["doc_id"], "left_anti"
    )
    if not metrics["repeats"]:
        return unaffected
    duplicate_rows = docs.join(
        affected.filter(is_first), docs["doc_id"] == affected["doc_id"], "left_semi"
    )
    return unaffected.union(duplicate_rows.dropDuplicates(["doc_id"]))
