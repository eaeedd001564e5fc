"""A trigram language model over all n-grams of a corpus, stored as memory-mapped Elias-Fano tries.

No n-grams are pruned and no trie is broadcast. Each chunk of documents sends one block of deduplicated n-grams to
each shard, so a frequent n-gram is shuffled only once per chunk. Tasks memory-map the shard's file for lookups and
return partial sums per document, which are joined back to the chunk. See `trigram_shards` for the probabilities.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, explode, floor, lit, pmod, xxhash64

from cardlens.llm import shared_files
from cardlens.llm.batching import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_chunk_slices,
    find_run_starts,
)
from cardlens.llm.sorting import sort_keys
from cardlens.llm.trigram_shards import ShardingSpec, SmoothingParams, Trigrams
from cardlens.llm.varints import pack_varints, unpack_varints
from cardlens.llm.vocabulary import (
    END_TOKEN,
    Unigrams,
    encode_chunks,
    split_into_chunks,
    write_vocabulary,
)
from cardlens.operators.batches import flat
from cardlens.session import broadcast, preferring
from cardlens.storage.files import Location
from cardlens.storage.scratch import discard, materialize

SHARD_TOKENS = 1_000_000
TASK_TOKENS = 2 * SHARD_TOKENS
RESPONSE_BYTES = 2**21
BLOCK_SCHEMA = (
    "shard bigint, pairs binary, fan_outs binary, earlier binary, counts binary"
)

# Log probabilities are summed as integer multiples of this step, so scores do not depend on summation order.
QUANTIZATION_STEP = 2.0**-12

# Each step materializes its result, so its shuffle files can be cleaned up. Chunks are large rows, so read few at once.
STEP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.parquet.compression.codec": "zstd",
}


class TrigramModel:
    """A trained model, loaded from the output folder of a completed `train_language_model` or `train_and_score`."""

    def __init__(self, spark: SparkSession, folder: str):
        folder = shared_files.qualified(spark, folder)
        settings = json.loads(Location(spark, f"{folder}/settings.json").read_text())
        self.vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        smoothing = SmoothingParams(**settings["smoothing"])
        self.sharding = ShardingSpec(
            folder,
            settings["shards"],
            settings["end"],
            smoothing,
            Unigrams.of(self.vocabulary),
        )

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens` and two log10 probabilities of each row's full `text`.

        `base_score` comes from the unigram model and `score` from the trigram model. Tokens are the words plus an end
        token, so a null or empty text has one token. Each row is scored independently, even if its id is null or
        duplicated. Other columns are ignored, and empty input returns no rows.
        """
        with preferring(docs_df.sparkSession, STEP_CONF):
            chunks_df = split_into_chunks(docs_df, lit(False))
            return _score(
                _encode(chunks_df, self.vocabulary, self.sharding), self.sharding
            )


def train_language_model(
    docs_df: DataFrame,
    folder: str,
    smoothing: SmoothingParams = SmoothingParams(),
    shard_tokens: int = SHARD_TOKENS,
) -> TrigramModel:
    """Count the n-grams in each row's full `text` and write the model to a new folder. Null text counts as empty."""
    with preferring(docs_df.sparkSession, STEP_CONF):
        discard(_train_model(docs_df, lit(True), folder, smoothing, shard_tokens)[0])
    return TrigramModel(docs_df.sparkSession, folder)


def train_and_score(
    docs_df: DataFrame,
    train_filter: Column,
    folder: str,
    smoothing: SmoothingParams = SmoothingParams(),
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on the rows matching `train_filter` and score all rows, scanning the texts only once.

    If the training set is empty, every token is out of vocabulary and all scores are 0.
    """
    with preferring(docs_df.sparkSession, STEP_CONF):
        return _score(
            *_train_model(docs_df, train_filter, folder, smoothing, shard_tokens)
        )


def _encode(
    chunks_df: DataFrame, vocabulary_df: DataFrame, sharding: ShardingSpec
) -> DataFrame:
    encoded_df = encode_chunks(chunks_df, vocabulary_df, sharding.unigrams)
    discard(chunks_df)
    return encoded_df


def _train_model(
    docs_df: DataFrame,
    train_filter: Column,
    folder: str,
    smoothing: SmoothingParams,
    shard_tokens: int,
) -> tuple[DataFrame, ShardingSpec]:
    spark = docs_df.sparkSession
    folder = shared_files.qualified(spark, folder)
    chunks_df = split_into_chunks(docs_df, train_filter)
    write_vocabulary(chunks_df, f"{folder}/vocabulary")
    vocabulary_df = spark.read.parquet(f"{folder}/vocabulary")
    unigrams = Unigrams.of(vocabulary_df)
    end_token_rows = vocabulary_df.filter(col("word") == END_TOKEN).collect()
    if (unigrams.unknown + 1) ** 2 >= 2**63:
        raise ValueError(
            "A pair of word ids must fit 63 bits, which allows three billion distinct words."
        )
    num_shards = max(
        unigrams.tokens // shard_tokens + 1,
        min(spark.sparkContext.defaultParallelism, unigrams.tokens),
    )
    sharding = ShardingSpec(
        folder,
        num_shards,
        end_token_rows[0].id if end_token_rows else unigrams.unknown,
        smoothing,
        unigrams,
    )
    encoded_df = _encode(chunks_df, vocabulary_df, sharding)
    _write_tries(encoded_df, sharding)
    settings = {
        "shards": num_shards,
        "end": sharding.end,
        "smoothing": asdict(smoothing),
    }
    Location(spark, f"{folder}/settings.json").create_text(json.dumps(settings))
    return encoded_df, sharding


def _write_tries(encoded_df: DataFrame, sharding: ShardingSpec) -> None:
    spark = encoded_df.sparkSession
    broadcast_sharding = broadcast(spark, sharding)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_single_row_batches(batches):
            train_mask = chunk["learns"].flatten().to_numpy(zero_copy_only=False)
            if train_mask.any():
                token_ids = unpack_varints(chunk["tokens"])[0][
                    np.repeat(train_mask, flat(chunk["n_tokens"]))
                ]
                yield pa.record_batch(broadcast_sharding.value.blocks(token_ids))

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials: list[Trigrams] = []
        for batch in batches:
            # Merge incrementally so that memory is bounded by the number of distinct n-grams in the shard.
            if sum(len(partial.counts) for partial in partials[1:]) > max(
                SHARD_TOKENS, len(partials[0].counts) if partials else 0
            ):
                partials = [broadcast_sharding.value.merge(partials)]
            partials.append(Trigrams.in_blocks(batch))
        partials = [broadcast_sharding.value.merge(partials)]
        broadcast_sharding.value.store(key[0].as_py(), partials[0])
        yield pa.record_batch({"shard": [key[0].as_py()]})

    blocks_df = encoded_df.select("learns", "n_tokens", "tokens").mapInArrow(
        count_ngrams, BLOCK_SCHEMA
    )
    # Add an empty block per shard so that every shard writes a file and a missing file is always an error.
    blocks_df = blocks_df.union(
        spark.range(sharding.shards).select("id", *[lit(b"")] * 4)
    )
    _group_blocks(blocks_df, sharding.unigrams.tokens, "shard").applyInArrow(
        write_shard, "shard bigint"
    ).count()


def _score(encoded_df: DataFrame, sharding: ShardingSpec) -> DataFrame:
    broadcast_sharding = broadcast(encoded_df.sparkSession, sharding)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_single_row_batches(batches):
            blocks = broadcast_sharding.value.blocks(
                unpack_varints(chunk["tokens"])[0],
                offsets_to_segment_ids(lengths_to_offsets(flat(chunk["n_tokens"]))),
            )
            yield pa.record_batch(
                blocks | {"asker": np.repeat(chunk["chunk"], len(blocks["shard"]))}
            )

    def compute_partial_scores(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for blocks in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["documents"], RESPONSE_BYTES)
        ):
            trigrams, (doc_indices, offsets) = Trigrams.in_blocks(
                blocks
            ), unpack_varints(blocks["documents"])
            log_probs = broadcast_sharding.value.look_up(key[0].as_py(), trigrams)
            quantized = np.repeat(
                np.rint(log_probs / QUANTIZATION_STEP).astype(np.int64), trigrams.counts
            )
            keys, order = sort_keys(offsets_to_segment_ids(offsets) << 32 | doc_indices)
            starts = find_run_starts(keys)
            keys = keys.take(starts)
            sums = np.add.reduceat(quantized.take(order), starts)
            block_offsets = np.searchsorted(keys, np.arange(len(blocks) + 1) << 32)
            packed = [
                pack_varints(keys & 2**32 - 1, block_offsets, ascending=True),
                pack_varints(np.abs(sums) << 1 | (sums < 0), block_offsets),
            ]
            yield pa.record_batch(
                [blocks["asker"], *packed], ["asker", "documents", "sums"]
            )

    def sum_partial_scores(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        doc_indices = unpack_varints(responses["documents"], ascending=True)[0]
        sums = unpack_varints(responses["sums"])[0]
        score = np.bincount(
            doc_indices,
            (sums >> 1) * np.where(sums & 1, -QUANTIZATION_STEP, QUANTIZATION_STEP),
        )
        return pa.table(
            {name: chunk[name][0].values for name in passthrough_columns}
            | {"score": score}
        )

    passthrough_columns = ["doc_id", "n_tokens", "n_known", "base_score"]
    total_tokens = (
        encoded_df.select(explode("n_tokens")).groupBy().sum().first()[0] or 0
    )
    schema = f"{BLOCK_SCHEMA}, documents binary, share double, asker bigint"
    requests_df = encoded_df.select("chunk", "n_tokens", "tokens").mapInArrow(
        build_requests, schema
    )
    # Salt hot shards, estimating load from a block's share of its chunk. Any number of tasks can map a shard's file.
    num_salts = floor(col("share") * (total_tokens / TASK_TOKENS)) + 1
    grouped_requests = _group_blocks(
        requests_df.withColumn("reader", pmod(xxhash64("asker"), num_salts)),
        total_tokens,
        "shard",
        "reader",
    )
    responses_df = grouped_requests.applyInArrow(
        compute_partial_scores, "asker bigint, documents binary, sums binary"
    )
    by_chunk = (
        encoded_df.select("chunk", *passthrough_columns)
        .groupBy("chunk")
        .cogroup(responses_df.groupBy("asker"))
    )
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    scores_df = materialize(by_chunk.applyInArrow(sum_partial_scores, schema))
    discard(encoded_df)
    train_tokens = lit(sharding.unigrams.tokens).cast("bigint").alias("train_tokens")
    return scores_df.select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def _group_blocks(blocks_df: DataFrame, total_tokens: int, *keys: str) -> GroupedData:
    """Group blocks by `keys`, scaling the shuffle partition count with `total_tokens` to keep tasks small."""
    num_partitions = max(
        blocks_df.sparkSession.sparkContext.defaultParallelism,
        total_tokens // TASK_TOKENS,
    )
    return blocks_df.repartition(num_partitions, *keys).groupBy(*keys)


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
