"""Toxicity classifier that feeds averaged subword embeddings into a linear softmax layer.

Each text is represented as a bag of words and character n-grams, so an unseen misspelling shares most of its
embeddings with the original word (Joulin et al., 2017). A few insults barely affect the average of a long text,
and a model with an embedding for every subword tends to overfit. Spark therefore first selects features by their
evidence, the total information gain about the class. Selected subwords get an embedding whose learning rate grows
with the evidence; all other embeddings stay zero. Evidence is measured on an absolute scale and near-duplicates
are downweighted, so that a heavily repeated message does not mask a rare insult.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    log,
    pmod,
    size,
    xxhash64,
)

from cardlens.llm.batching import (
    offsets_to_segment_ids,
    iter_chunk_slices,
    find_run_starts,
    segment_sums,
    iter_text_chunks,
)
from cardlens.llm.characters import CodePointBuffer, mix64
from cardlens.llm.decontamination import hash_shingles
from cardlens.llm.tables import sample_by_doc_id, whole_text
from cardlens.operators.batches import flat, parent_row_indices
from cardlens.session import broadcast
from cardlens.storage.scratch import discard, materialize

NGRAM_LENGTHS = (3, 4, 5, 6)
HASH_BITS = 21

# Subwords with evidence above this threshold get an embedding. One in 370 reaches it by chance.
MIN_EVIDENCE = 4.5

# Embeddings with at least this much evidence train at the full learning rate.
FULL_EVIDENCE = 50.0

# MinHash signature length and word shingle size. Near-duplicates match on most of the signature.
SKETCH_HASHES = 31
SHINGLE_WORDS = 3

LEARNING_RATE = 0.3
WEIGHT_DECAY = 1e-6

# Scale factor for the mean over subwords, which keeps the embeddings near unit magnitude.
AVERAGE_SCALE = 300.0


@dataclass(frozen=True)
class ToxicityModel:
    """The selected subword hashes, their embeddings, and the softmax layer for the classes (clean, toxic)."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        # The layer is linear, so it can be applied to each embedding before averaging instead of after.
        subword_margins = np.zeros(2**HASH_BITS, np.float32)
        subword_margins[self.subwords] = _margins(self.embeddings, self.weights)
        margin_sums = np.zeros(len(texts))
        subword_counts = np.zeros(len(texts))
        for chunk_slice in iter_chunk_slices(texts):
            for offsets, hashes in _hash_subwords(texts[chunk_slice].to_pylist()):
                margin_sums[chunk_slice] += segment_sums(
                    subword_margins.take(hashes), offsets
                )
                subword_counts[chunk_slice] += np.diff(offsets)
        logits = (
            AVERAGE_SCALE * margin_sums / np.maximum(subword_counts, 1)
            + self.bias[1]
            - self.bias[0]
        )
        return np.exp(-np.logaddexp(0, -logits))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 20_000,
    max_bag_entries: int = 5_000_000,
    dimensions: int = 16,
    steps: int = 200,
    min_evidence: float = MIN_EVIDENCE,
) -> ToxicityModel:
    """Train the model on the full `text` of documents whose `labels.toxic` is 0 or 1, joined on `doc_id`.

    Training uses a deterministic sample of at most `max_rows_per_class` documents per class, whose bags total at
    most `max_bag_entries` entries (one per distinct selected subword in a text). Other labels and null ids are
    ignored. Identical texts are deduplicated and labeled toxic if any copy is, and n near-duplicates in the same
    class have a combined weight of about 1 + ln n. A subword gets an embedding if its evidence exceeds
    `min_evidence`, regardless of the number of examples. Other columns are ignored. With no training examples,
    every text scores 0.25.
    """
    valid_labels = (
        labels.select("doc_id", col("toxic").try_cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    class_counts = {0: 0, 1: 0} | dict(valid_labels.groupBy("toxic").count().collect())
    clean, toxic = (
        sample_by_doc_id(valid_labels.filter(f"toxic = {label}"), max_rows_per_class, n)
        for label, n in class_counts.items()
    )
    examples = materialize(_sample_training_examples(docs, clean.union(toxic)))
    weighted_examples = materialize(_with_example_weights(examples))
    subwords, evidence = _select_informative_subwords(weighted_examples, min_evidence)
    bags = materialize(_build_subword_bags(weighted_examples, subwords))
    sampled_bags = _priority_sample_bags(bags, max_bag_entries).toArrow()
    discard(examples, weighted_examples, bags)
    confidence = np.minimum(1, evidence / FULL_EVIDENCE)
    embeddings, weights, bias = _fit(
        sampled_bags.sort_by("key"), confidence, dimensions, steps
    )
    # Correct the class priors for downsampling, which makes a class look rarer during training.
    bias += np.log(
        [max(1, count / max_rows_per_class) for count in class_counts.values()]
    )
    return ToxicityModel(subwords, embeddings, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic, and `predicted`, which is 1 if `score` >= 0.5.

    A text that is null or has no words is scored as an empty bag. Existing columns with these names are replaced.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.score(texts))

    return docs.withColumn("score", score(whole_text())).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def _hash_subwords(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    code_points = CodePointBuffer(texts, np.strings.isalnum)
    yield from code_points.ngrams(NGRAM_LENGTHS, HASH_BITS)
    offsets, word_hashes = code_points.words()
    yield offsets, (word_hashes >> np.uint64(64 - HASH_BITS)).astype(np.intp)


def _count_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and count of each distinct subword in each text, sorted by row and hash."""
    packed_keys = [
        offsets_to_segment_ids(offsets) << HASH_BITS | hashes
        for offsets, hashes in _hash_subwords(texts.to_pylist())
    ]
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return unique_keys >> HASH_BITS, unique_keys & (2**HASH_BITS - 1), counts


def _sample_training_examples(docs: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Return `key`, `text` and `toxic` for a bounded label sample, broadcast to avoid shuffling the corpus."""
    labeled_docs = docs.select("doc_id", whole_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = (
        labeled_docs.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("key", xxhash64("text"))
    )
    return deduplicated.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "key"
    )


def _with_example_weights(examples: DataFrame) -> DataFrame:
    """Add a `weight` column that decreases from 1 with the number of near-duplicates in the same class."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            rows, hashes = hash_shingles(batch["text"].to_pylist(), SHINGLE_WORDS)
            starts = find_run_starts(rows)
            hashes = hashes.view(np.uint64)
            signatures = np.zeros((SKETCH_HASHES, len(batch)), np.uint64)
            for min_hashes in signatures:
                hashes = mix64(hashes)
                min_hashes[rows[starts]] = np.minimum.reduceat(hashes, starts)
            # Store the label in the lowest bit so that texts from different classes never match.
            yield pa.record_batch(
                [
                    batch["key"],
                    *(signatures.view(np.int64) & ~1 | batch["toxic"].to_numpy()),
                ],
                column_names,
            )

    column_names = ["key", *[f"hash{i}" for i in range(SKETCH_HASHES)]]
    keys, *hash_columns = (
        examples.mapInArrow(
            compute_signatures, ", ".join(f"{name} bigint" for name in column_names)
        )
        .toArrow()
        .columns
    )
    groups = [np.unique_all(hashes.to_numpy()) for hashes in hash_columns]
    duplicate_counts = np.median(
        [group.counts[group.inverse_indices] for group in groups], axis=0
    )
    # Use float32 weights so that their float64 sum does not depend on summation order.
    weights = pa.table(
        {
            "key": keys.to_numpy(),
            "weight": ((1 + np.log(duplicate_counts)) / duplicate_counts).astype(
                np.float32
            ),
        }
    )
    return examples.join(
        F.broadcast(examples.sparkSession.createDataFrame(weights)), "key"
    )


def _select_informative_subwords(
    examples: DataFrame, min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the subwords that get embeddings, and their evidence.

    Evidence is the total information gain about the class from a subword's presence in a text.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**HASH_BITS))
        for batch in iter_text_chunks(batches):
            rows, hashes, _ = _count_subwords(batch["text"])
            weights = batch["weight"].to_numpy().astype(np.float64)
            np.add.at(
                counts.reshape(-1),
                batch["toxic"].to_numpy()[rows] << HASH_BITS | hashes,
                weights[rows],
            )
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"subword": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
        )

    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "subword bigint, clean double, toxic double"
    )
    class_totals = {0: 0.0, 1: 0.0} | dict(
        examples.groupBy("toxic").sum("weight").collect()
    )
    total_clean = lit(class_totals[0])
    total_toxic = lit(class_totals[1])
    clean = F.sum("clean")
    toxic = F.sum("toxic")
    information_gain = (
        _weighted_entropy(total_clean, total_toxic)
        - _weighted_entropy(clean, toxic)
        - _weighted_entropy(total_clean - clean, total_toxic - toxic)
    )
    scored = partial_counts.groupBy("subword").agg(
        F.round(information_gain, 6).alias("evidence")
    )
    selected = (
        scored.filter(col("evidence") > min_evidence).toArrow().sort_by("subword")
    )
    return selected["subword"].to_numpy(), selected["evidence"].to_numpy()


def _weighted_entropy(clean: Column, toxic: Column) -> Column:
    """Return the entropy of two class counts, multiplied by their total."""
    one = lit(1)
    return sum(
        count * log(greatest(clean + toxic, one) / greatest(count, one))
        for count in (clean, toxic)
    )


def _build_subword_bags(examples: DataFrame, subwords: np.ndarray) -> DataFrame:
    """Return each example's selected subword indices (`columns`) and frequencies among all its subwords (`shares`)."""

    def to_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_to_column = np.full(2**HASH_BITS, -1, np.int32)
        hash_to_column[subwords] = np.arange(len(subwords))
        for batch in iter_text_chunks(batches):
            rows, hashes, counts = _count_subwords(batch["text"])
            frequencies = (counts / np.bincount(rows, counts)[rows]).astype(np.float32)
            is_selected = hash_to_column[hashes] >= 0
            offsets = np.searchsorted(
                rows[is_selected], np.arange(len(batch) + 1)
            ).astype(np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (
                    hash_to_column[hashes[is_selected]],
                    frequencies[is_selected],
                )
            ]
            yield pa.record_batch(
                [batch["key"], batch["toxic"], batch["weight"], *list_arrays],
                column_names,
            )

    column_names = ["key", "toxic", "weight", "columns", "shares"]
    return examples.mapInArrow(
        to_bags,
        "key bigint, toxic int, weight float, columns array<int>, shares array<float>",
    )


def _priority_sample_bags(bags: DataFrame, max_entries: int) -> DataFrame:
    """Sample bags by weight, up to `max_entries` entries in total (priority sampling, Duffield et al., 2007).

    Near-duplicates tend to be dropped first, and the remaining ones are reweighted to compensate.
    """
    prioritized = bags.withColumn(
        "priority", col("weight") / (pmod("key", lit(2**52)) + 1) * 2**52
    )
    bag_sizes = (
        prioritized.select("priority", size("columns"))
        .toArrow()
        .sort_by([("priority", "descending")])
    )
    excluded_priorities = bag_sizes["priority"].to_numpy()[
        np.cumsum(bag_sizes[1].to_numpy()) > max_entries
    ]
    threshold = lit(float(excluded_priorities.max(initial=0)))
    return (
        prioritized.filter(col("priority") > threshold)
        .withColumn("weight", greatest("weight", threshold))
        .drop("priority")
    )


def _margins(embeddings: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each embedding's toxic minus clean logit. `einsum` avoids BLAS, whose threads can hang after a fork."""
    return np.einsum("sd,d->s", embeddings, weights[:, 1] - weights[:, 0])


def _fit(
    bags: pa.Table, confidence: np.ndarray, dimensions: int, steps: int
) -> list[np.ndarray]:
    """Fit the embeddings, weights and bias by minimizing the weighted cross-entropy with Adam."""
    targets = bags["toxic"].to_numpy()
    sample_weights = bags["weight"].to_numpy()
    rows = parent_row_indices(bags["columns"])
    columns = flat(bags["columns"])
    frequencies = AVERAGE_SCALE * flat(bags["shares"])
    embeddings = np.zeros((len(confidence), dimensions))
    weights = np.random.default_rng(0).normal(0, dimensions**-0.5, (dimensions, 2))
    bias = np.log(np.bincount(targets, sample_weights, 2) + [3, 1])
    parameters = [embeddings, weights, bias]
    lr_scales = [confidence[:, None], 0.1, 1.0]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    offsets = np.searchsorted(rows, np.arange(len(bags) + 1))
    columns = columns.astype(np.intp)
    # The errors of the two classes differ only in sign, so one pass over the bags computes both.
    signs = np.array([-1, 1])
    for step in range(1, steps + 1 if len(bags) else 0):
        logits = (
            segment_sums(
                frequencies * _margins(embeddings, weights).take(columns), offsets
            )
            + bias[1]
            - bias[0]
        )
        errors = (
            (np.exp(-np.logaddexp(0, -logits)) - targets)
            * sample_weights
            / sample_weights.sum()
        )
        subword_errors = np.bincount(
            columns, frequencies * errors.take(rows), len(confidence)
        )
        gradients = [
            np.outer(subword_errors, weights[:, 1] - weights[:, 0])
            + WEIGHT_DECAY * embeddings / confidence[:, None] ** 2,
            np.outer(np.einsum("sd,s->d", embeddings, subword_errors), signs)
            + WEIGHT_DECAY * weights,
            errors.sum() * signs,
        ]
        for parameter, gradient, lr_scale, (first_moment, second_moment) in zip(
            parameters, gradients, lr_scales, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
            )
            parameter -= LEARNING_RATE * (1 - step / (steps + 1)) * lr_scale * update
    return parameters
