"""Pack tokenized documents into fixed-length training sequences.

Spark computes a histogram of piece lengths, `packing_plan` converts it into packing patterns, and each piece is
assigned a sequence and slot by its rank among pieces of the same length. Only the histogram and the plan are held on
the driver, and both are bounded by the window size. Token ids are not shuffled until the pieces have been assigned.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from cardlens.llm.batching import (
    SMALL_BATCH_CONF,
    from_byte_buffer,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_text_chunks,
)
from cardlens.llm.numbering import numbered
from cardlens.llm.packing_plan import Pattern, plan_packing
from cardlens.llm.tables import repartition_small_input, whole_text
from cardlens.llm.tokens import ENCODE_BATCH_BYTES, TOKEN_ID_DTYPE, DocumentEncoder
from cardlens.session import broadcast, preferring
from cardlens.storage.scratch import materialize

WINDOW_SIZE = 2048

# Lengths are rounded up into at most this many size buckets to keep the least-squares problem small.
MAX_SIZES = 512


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    window: int = WINDOW_SIZE,
    max_padding: float = 0.03,
) -> DataFrame:
    """Tokenize each `text` without truncation and assign every token to exactly one piece of one sequence.

    Returns one row per piece with `doc_id`, `start` within the document, `length`, `ids`, the document's `doc_tokens`,
    `sequence_id` and `offset` within the sequence. Each input row is a separate document, even if its `doc_id` is
    null or duplicated, and null text is treated as empty. See `chunk_documents` and `assign_pieces_to_sequences` for
    how documents are split. Other columns are ignored, and empty input produces no pieces.
    """
    with preferring(
        docs.sparkSession,
        SMALL_BATCH_CONF | {"spark.sql.parquet.compression.codec": "zstd"},
    ):
        chunks = materialize(
            chunk_documents(docs, encoder, window).withColumn(
                "piece", monotonically_increasing_id()
            )
        )
    assignments = assign_pieces_to_sequences(chunks.drop("ids"), window, max_padding)
    pieces = chunks.select("piece", "ids", col("start").alias("origin")).join(
        assignments.hint("shuffle_hash"), "piece"
    )
    ids = substring(
        "ids",
        (col("start") - col("origin")) * TOKEN_ID_DTYPE.itemsize + 1,
        col("length") * TOKEN_ID_DTYPE.itemsize,
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def chunk_documents(
    docs: DataFrame, encoder: DocumentEncoder, window: int = WINDOW_SIZE
) -> DataFrame:
    """Tokenize and split each row into full windows plus a remainder: `doc_id`, `start`, `length`, `doc_tokens`, `ids`."""
    broadcast_encoder = broadcast(docs.sparkSession, encoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches, ENCODE_BATCH_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // window))
            doc_indices = offsets_to_segment_ids(piece_offsets)
            starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * window
            boundaries = np.append(offsets[doc_indices] + starts, len(ids))
            metadata = {
                "start": starts,
                "length": np.diff(boundaries),
                "doc_tokens": np.diff(offsets)[doc_indices],
            }
            token_bytes = from_byte_buffer(
                ids, boundaries * TOKEN_ID_DTYPE.itemsize
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    **metadata,
                    "ids": token_bytes,
                }
            )

    texts = repartition_small_input(
        docs.select(col("doc_id").cast("bigint"), whole_text())
    )
    return texts.mapInArrow(
        chunk_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, window: int = WINDOW_SIZE, max_padding: float = 0.03
) -> DataFrame:
    """Add `sequence_id` and `offset` to distinct pieces that have a `start` and a `length` of at most one window.

    If a planned sequence would exceed the padding fraction `max_padding`, e.g. when most documents are just over half
    a window long, its pieces are concatenated instead and split again at window boundaries.
    """
    spark = pieces.sparkSession
    passthrough_cols = pieces.drop("start", "length").columns
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    lengths, slots = _build_layout_tables(spark, histogram, max_padding)

    has_slot = col("_rank") < col("_with_slots")
    bucket_rank = col("_rank") + col("_before")
    slot_condition = (
        (col("_size") == col("_slot_size"))
        & has_slot
        & bucket_rank.between(col("_first"), col("_last"))
    )
    unsplit_piece = _piece_struct(
        col("start"),
        col("length"),
        col("_sequence") + bucket_rank - col("_first"),
        col("_order"),
    )
    position = col("_position") + (col("_rank") - col("_with_slots")) * col("length")
    cumulative_window = (
        Window.partitionBy("sequence_id")
        .orderBy("_order")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with numbered(pieces, ["length", *passthrough_cols, "start"], "_rank") as ordered:
        ranked = ordered.join(F.broadcast(lengths), "length").withColumn(
            "_rank", col("_rank") - col("_shorter")
        )
        assigned = ranked.join(F.broadcast(slots), slot_condition, "left")
        parts = assigned.select(
            *passthrough_cols,
            inline(
                when(has_slot, array(unsplit_piece)).otherwise(_cut(position, window))
            )
        )
        return materialize(
            parts.withColumn(
                "offset", F.sum("length").over(cumulative_window) - col("length")
            ).drop("_order")
        )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = WINDOW_SIZE
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` as bytes and the ordered `doc_ids` and `lengths` of its pieces.

    Each sequence is padded to the window size unless its length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    padded_byte_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
        * TOKEN_ID_DTYPE.itemsize
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    ids = rpad(
        concatenated_ids,
        padded_byte_length,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    metadata_cols = [
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    ]
    return sequences.select("sequence_id", "n_tokens", ids.alias("ids"), *metadata_cols)


def _piece_struct(
    start: Column, length: Column, sequence_id: Column, order: Column
) -> Column:
    return struct(
        start.alias("start"),
        length.alias("length"),
        sequence_id.alias("sequence_id"),
        order.alias("_order"),
    )


def _cut(position: Column, window: int) -> Column:
    """Split the piece at global token offset `position` on the window boundary, returning one or two parts."""
    sequence_id = call_function("div", position, lit(window))
    offset = position % window
    head_length = least(col("length"), window - offset)
    head = _piece_struct(col("start"), head_length, sequence_id, offset)
    tail = _piece_struct(
        col("start") + head_length,
        col("length") - head_length,
        sequence_id + 1,
        offset * 0,
    )
    return F.filter(array(head, tail), lambda part: part["length"] > 0)


def _build_layout_tables(
    spark: SparkSession, histogram: np.ndarray, max_padding: float
) -> tuple[DataFrame, DataFrame]:
    """Compute the packing plan and return it as a per-length lookup table and a slot table.

    For each length, `_size` is its size bucket, `_shorter` counts all shorter pieces and `_before` counts those in the
    same bucket. `_with_slots` counts its pieces that get a slot; the rest are concatenated starting at `_position`.
    """
    window = len(histogram) - 1
    lengths = np.arange(len(histogram))
    capacity = min(window, MAX_SIZES)
    bucket_by_length = -(-lengths * capacity // window)
    bucket_starts = np.searchsorted(bucket_by_length, np.arange(capacity + 1))
    plan = plan_packing(np.add.reduceat(histogram, bucket_starts))
    plan = {
        pattern: count
        for pattern, count in plan.items()
        if sum(pattern) >= (1 - max_padding) * capacity
    }
    slots, slot_counts = _build_slot_table(plan)
    n_shorter = lengths_to_offsets(histogram)[:-1]
    n_shorter_in_bucket = n_shorter - n_shorter[bucket_starts[bucket_by_length]]
    n_with_slots = np.clip(
        [slot_counts[size] for size in bucket_by_length] - n_shorter_in_bucket,
        0,
        histogram,
    )
    position = (
        sum(plan.values()) * window
        + lengths_to_offsets((histogram - n_with_slots) * lengths)[:-1]
    )
    length_columns = dict(
        length=lengths,
        _size=bucket_by_length,
        _before=n_shorter_in_bucket,
        _with_slots=n_with_slots,
        _position=position,
    )
    return spark.createDataFrame(
        pa.table(length_columns | {"_shorter": n_shorter})
    ), spark.createDataFrame(slots)


def _build_slot_table(plan: dict[Pattern, int]) -> tuple[pa.Table, Counter[int]]:
    """Return a table of slot ranges and the number of slots per size bucket.

    Each range maps a bucket's pieces `_first` to `_last` to the same slot in consecutive sequences, starting at
    `_sequence`.
    """
    slot_ranges = []
    slot_counts = Counter()
    sequence_id = 0
    for pattern, count in plan.items():
        for order, size in enumerate(pattern):
            slot_ranges.append(
                (
                    size,
                    slot_counts[size],
                    slot_counts[size] + count - 1,
                    sequence_id,
                    order,
                )
            )
            slot_counts[size] += count
        sequence_id += count
    columns = list(np.array(slot_ranges, np.int64).reshape(-1, 5).T)
    return (
        pa.table(columns, ["_slot_size", "_first", "_last", "_sequence", "_order"]),
        slot_counts,
    )
