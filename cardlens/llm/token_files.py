"""Token id storage, compressed per document with a shared zstandard dictionary.

Short documents compress poorly on their own, and a single compressed stream does not support random access. A
dictionary trained on serialized id arrays solves both problems. An output folder contains:

    dictionary.zdict    the compression dictionary
    shard-*.ids         one doc_id range per shard: a header with the token id width and the dictionary's SHA-256,
                        one zstandard frame per document, a frame index, and the document count
    manifest/           Parquet, written last: each shard's file name, doc_id range and global token offset
"""

import hashlib
import struct
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    sequence,
    substring,
    transform,
)

from cardlens.llm import shared_files
from cardlens.llm.batching import (
    from_byte_buffer,
    iter_rows,
    lengths_to_offsets,
    find_run_starts,
    iter_text_chunks,
)
from cardlens.llm.tables import sample_by_doc_id, whole_text
from cardlens.llm.tokens import (
    ENCODE_BATCH_BYTES,
    TOKEN_ID_DTYPE,
    DocumentEncoder,
    with_token_ids,
)
from cardlens.operators.sequences import with_window_measures, running_sum
from cardlens.session import broadcast, choose_num_partitions
from cardlens.storage.files import Location
from cardlens.storage.scratch import discard, materialize

MAGIC = b"IDSZSTD1"
HEADER, FOOTER = "<8sQ32s", "<Q"
INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("size", "<u4"), ("n_tokens", "<u4")]
)
DICTIONARY_FILE = "dictionary.zdict"
SHARD_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, n_bytes bigint"

# Short documents benefit most from a dictionary, so longer ones are split into training samples of this many ids.
IDS_PER_PIECE = 1024

# Segment size for the dictionary trainer, and the minimum number of training samples it requires.
SEGMENT_BYTES, MIN_PIECES = 256, 10

TOKENS_PER_READ = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    sample_rows: int = 2000,
    dictionary_bytes: int = 2**16,
    compression_level: int = 3,
) -> "TokenFiles":
    """Tokenize the full `text` of each document and write the token ids to a new folder, sorted by `doc_id`.

    A null text is treated as empty and encodes to just the end id. Rows with a null `doc_id` cannot be ordered and
    are dropped. Rows with duplicate ids are all written, ordered by text. Other columns are ignored, and empty input
    produces no documents. The dictionary is trained on a deterministic sample of at most `sample_rows` chunks, drawn
    from as many documents of any length. It is empty only if the sample is below the few kilobytes training requires.
    """
    spark = docs.sparkSession
    if Location(spark, folder).names():
        raise FileExistsError(folder)
    output_dir = shared_files.qualified(spark, folder)
    texts = docs.select(col("doc_id").cast("bigint"), whole_text()).dropna(
        subset="doc_id"
    )
    storage_dtype = np.dtype("<u2") if encoder.largest_id < 2**16 else TOKEN_ID_DTYPE
    dictionary = _train_dictionary(
        texts, encoder, storage_dtype, sample_rows, dictionary_bytes
    )
    with shared_files.create(output_dir, DICTIONARY_FILE) as file:
        file.write(dictionary)
    broadcast_encoder = broadcast(spark, encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches, ENCODE_BATCH_BYTES)
        first_chunk = next(chunks, None)
        if first_chunk is None:
            return
        compressor = zstandard.ZstdCompressor(
            compression_level,
            _loaded(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        file_name = shared_files.unique_file_name(
            TaskContext.get().partitionId(), "ids"
        )
        index_entries = []
        with shared_files.create(output_dir, file_name) as file:
            file.write(_pack_header(storage_dtype, dictionary))
            for chunk in chain([first_chunk], chunks):
                ids, offsets = broadcast_encoder.value.encode(chunk["text"])
                frames = [
                    compressor.compress(ids[start:end].astype(storage_dtype))
                    for start, end in pairwise(offsets)
                ]
                sizes = [len(frame) for frame in frames]
                fields = [
                    chunk["doc_id"].to_numpy(),
                    file.tell() + lengths_to_offsets(sizes)[:-1],
                    sizes,
                    np.diff(offsets),
                ]
                index_entries.append(np.rec.fromarrays(fields, INDEX_DTYPE))
                file.write(b"".join(frames))
            index = np.concatenate(index_entries)
            file.write(index.tobytes() + struct.pack(FOOTER, len(index)))
            manifest_row = [
                file_name,
                *index["doc_id"][[0, -1]].tolist(),
                len(index),
                int(index["n_tokens"].sum()),
                file.tell(),
            ]
        yield pa.record_batch(
            [[value] for value in manifest_row], SHARD_SCHEMA.split()[::2]
        )

    sorted_texts = texts.repartitionByRange(
        choose_num_partitions(texts), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    shard_metadata = materialize(sorted_texts.mapInArrow(write_shard, SHARD_SCHEMA))
    manifest = with_window_measures(
        shard_metadata, [], ["first_doc_id"], start=running_sum("n_tokens")
    )
    manifest.withColumn("start", col("start") - col("n_tokens")).write.parquet(
        f"{output_dir}/manifest"
    )
    discard(shard_metadata)
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for a folder fully written by `write_token_files`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = shared_files.qualified(spark, folder)
        self.manifest = spark.read.parquet(f"{self.folder}/manifest")
        with shared_files.open_random_access(self.folder, DICTIONARY_FILE) as file:
            self.dictionary = file.read()

    def read(self, doc_ids: Sequence[int] | None = None) -> DataFrame:
        """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` for all or the requested documents.

        If `doc_ids` is given, only the matching shards' indexes and the requested frames are read. Reading fails if
        a shard was written with a different dictionary or a frame fails its checksum.
        """
        folder, dictionary = self.folder, self.dictionary
        requested_ids = None if doc_ids is None else np.array(doc_ids, np.int64)

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in iter_rows(batches):
                if (
                    requested_ids is None
                    or (
                        (shard["first_doc_id"] <= requested_ids)
                        & (requested_ids <= shard["last_doc_id"])
                    ).any()
                ):
                    with shared_files.open_random_access(folder, shard["file"]) as file:
                        yield from _read_documents(
                            file, dictionary, shard["start"], requested_ids
                        )

        shards = self.manifest.repartition(max(1, self.manifest.count()))
        return shards.mapInArrow(
            read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )


def _pack_header(storage_dtype: np.dtype, dictionary: bytes) -> bytes:
    return struct.pack(
        HEADER, MAGIC, storage_dtype.itemsize, hashlib.sha256(dictionary).digest()
    )


def _loaded(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _train_dictionary(
    texts: DataFrame,
    encoder: DocumentEncoder,
    storage_dtype: np.dtype,
    sample_rows: int,
    dictionary_bytes: int,
) -> bytes:
    sample = (
        sample_by_doc_id(texts, sample_rows, texts.count()).select("text").distinct()
    )
    encoded = with_token_ids(
        sample.repartition(texts.sparkSession.sparkContext.defaultParallelism), encoder
    )
    chunk_bytes = IDS_PER_PIECE * TOKEN_ID_DTYPE.itemsize
    chunks = transform(
        sequence(lit(1), length("ids"), lit(chunk_bytes)),
        lambda start: substring("ids", start, chunk_bytes),
    )
    sampled_chunks = (
        encoded.select(explode(chunks).alias("ids"))
        .orderBy(F.hash("ids"), "ids")
        .limit(sample_rows)
    )
    training_samples = [
        np.frombuffer(row.ids, TOKEN_ID_DTYPE).astype(storage_dtype).tobytes()
        for row in sampled_chunks.collect()
    ]
    dictionary_bytes = min(dictionary_bytes, sum(map(len, training_samples)) // 10)
    if len(training_samples) < MIN_PIECES or dictionary_bytes < SEGMENT_BYTES:
        return b""
    return zstandard.train_dictionary(
        dictionary_bytes, training_samples, k=SEGMENT_BYTES, d=6
    ).as_bytes()


def _read_documents(
    file: pa.NativeFile,
    dictionary: bytes,
    shard_start: int,
    requested_ids: np.ndarray | None,
) -> Iterator[pa.RecordBatch]:
    header = file.read_at(struct.calcsize(HEADER), 0)
    storage_dtype = next(
        (
            dtype
            for dtype in (np.dtype("<u2"), TOKEN_ID_DTYPE)
            if header == _pack_header(dtype, dictionary)
        ),
        None,
    )
    if storage_dtype is None:
        raise ValueError("The shard was not written with this dictionary.")
    index_end = file.size() - struct.calcsize(FOOTER)
    (n_docs,) = struct.unpack(FOOTER, file.read_at(struct.calcsize(FOOTER), index_end))
    index = np.frombuffer(
        file.read_at(
            n_docs * INDEX_DTYPE.itemsize, index_end - n_docs * INDEX_DTYPE.itemsize
        ),
        INDEX_DTYPE,
    )
    doc_starts = shard_start + lengths_to_offsets(index["n_tokens"])[:-1]
    selected_rows = (
        np.arange(n_docs)
        if requested_ids is None
        else np.flatnonzero(np.isin(index["doc_id"], requested_ids))
    )
    decompressor = zstandard.ZstdDecompressor(_loaded(dictionary))
    for rows in np.split(
        selected_rows, find_run_starts(doc_starts[selected_rows] // TOKENS_PER_READ)
    )[1:]:
        frames = (
            file.read_at(size, offset) for _, offset, size, _ in index[rows].tolist()
        )
        arrays = [
            np.frombuffer(decompressor.decompress(frame), storage_dtype)
            for frame in frames
        ]
        offsets = lengths_to_offsets([len(array) for array in arrays])
        ids = from_byte_buffer(
            np.concatenate(arrays, dtype=TOKEN_ID_DTYPE),
            offsets * TOKEN_ID_DTYPE.itemsize,
        ).cast(pa.binary())
        columns = {
            "doc_id": index["doc_id"][rows],
            "start": doc_starts[rows],
            "n_tokens": np.diff(offsets),
            "ids": ids,
        }
        yield pa.record_batch(columns)
