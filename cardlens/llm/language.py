"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task counts the n-grams in its labelled texts, and Spark aggregates the partial counts. The resulting
log-probability matrix has a fixed number of columns and a bounded number of rows. It is broadcast, and a batch
of texts is scored by multiplying the batch's sparse n-gram matrix by it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from cardlens.llm.batching import iter_chunk_slices, segment_sums, iter_text_chunks
from cardlens.llm.characters import CodePointBuffer
from cardlens.llm.tables import repartition_small_input, whole_text
from cardlens.session import broadcast

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 2, 3, 4)
HASH_BITS = 16
SMOOTHING = 0.1
UNIFORM_LOG_PROB = -HASH_BITS * np.log(2)

# Caps the matrix at 128 MB.
MAX_LANGUAGES = 512

# Each language's row has one count per hash bucket, followed by its document count.
CELLS_PER_ROW = 2**HASH_BITS + 1


class Prediction(NamedTuple):
    """The most likely `lang`, its posterior probability `score` and the best language's `fit`, for each text.

    The posterior only compares the known languages with each other. `fit` is the mean log-likelihood ratio per
    n-gram of the best language against uniformly random n-grams. It is negative for text in none of the languages.
    """

    lang: np.ndarray
    score: np.ndarray
    fit: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages in alphabetical order, each with a log prior and a row of n-gram log probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> Prediction:
        """Classify the texts in a single pass over their n-grams."""
        if not self.languages:
            return Prediction(
                np.full(len(texts), UNDETERMINED), *np.zeros((2, len(texts)))
            )
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        ngram_counts, unseen_counts = np.zeros((2, len(texts)))
        is_unseen = self.log_probabilities[0] == 0
        for offsets, buckets in _extract_ngrams(texts):
            ngram_counts += np.diff(offsets)
            unseen_counts += segment_sums(is_unseen.take(buckets), offsets)
            log_likelihoods += [
                segment_sums(row.take(buckets), offsets)
                for row in self.log_probabilities
            ]
        log_joint = log_likelihoods + self.log_priors[:, None]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        best_languages = np.array(self.languages)[log_joint.argmax(axis=0)]
        # For the fit, an n-gram unseen in training scores no better than a language's rarest, and well below chance.
        unseen_log_probs = np.minimum(
            self.log_probabilities.min(axis=1),
            np.float32(UNIFORM_LOG_PROB + np.log(SMOOTHING)),
        )
        fit = (
            (log_likelihoods + np.outer(unseen_log_probs, unseen_counts)).max(axis=0)
            - UNIFORM_LOG_PROB * ngram_counts
        ) / np.maximum(ngram_counts, 1)
        return Prediction(
            np.where(ngram_counts > 0, best_languages, UNDETERMINED),
            np.where(ngram_counts > 0, posterior, 0.0),
            fit,
        )


def train_language_identifier(docs_df: DataFrame) -> LanguageModel:
    """Fit the model on the full `text` of every row that has a `lang` label.

    Rows with a null in either column or with no letters are ignored. Duplicate rows are counted each time.
    The texts are scanned once.
    """
    labelled_df = docs_df.select(whole_text(), col("lang").cast("string")).filter(
        col("lang").isNotNull()
    )
    languages = [
        row.lang
        for row in labelled_df.select("lang")
        .distinct()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    sparse_counts = _count_ngrams(
        repartition_small_input(labelled_df), languages
    ).toArrow()
    count_matrix = np.zeros((len(languages), CELLS_PER_ROW))
    count_matrix.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    nonempty_rows = np.flatnonzero(count_matrix[:, -1])
    ngram_counts = count_matrix[nonempty_rows, :-1]
    doc_counts = count_matrix[nonempty_rows, -1]
    smoothed_counts = ngram_counts + SMOOTHING
    # Ignore n-grams unseen in every language, which would otherwise favor the language with the least data.
    log_probabilities = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    ) * ngram_counts.any(axis=0)
    log_priors = np.log(doc_counts / max(1, doc_counts.sum()))
    return LanguageModel(
        [languages[row] for row in nonempty_rows],
        log_priors,
        log_probabilities.astype(np.float32),
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of each row's full `text`, and its probability `score`.

    Texts that are null or have no letters get `und` and 0, as do all texts if the model is empty. Ties are broken
    alphabetically. Existing columns with either name are overwritten.
    """
    predictions_df = docs_df.withColumn("score", _predict_language(docs_df, model))
    return predictions_df.withColumns(
        {"lang_pred": col("score.lang"), "score": col("score.score")}
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    min_fit: float | None = None,
) -> DataFrame:
    """Return the rows, unchanged, whose text is in one of `languages` with a probability of at least `min_score`.

    That probability is close to 1 even for a language the model was not trained on. To reject such texts too, set
    `min_fit`, a threshold on `Prediction.fit`; 0 requires a language to explain the text at least as well as chance.
    All trained languages are allowed by default. An empty model rejects only texts with no letters.
    """
    if not model.languages:
        return docs_df.filter(whole_text().rlike(r"\p{L}"))
    prediction = _predict_language(docs_df, model)
    allowed_languages = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    is_match = prediction["lang"].isin(allowed_languages) & (
        prediction["score"] >= min_score
    )
    return repartition_small_input(docs_df).filter(
        is_match if min_fit is None else is_match & (prediction["fit"] >= min_fit)
    )


def _extract_ngrams(
    texts: Sequence[str | None],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return CodePointBuffer(texts, np.strings.isalpha).ngrams(NGRAM_LENGTHS, HASH_BITS)


def _count_ngrams(labelled_df: DataFrame, languages: list[str]) -> DataFrame:
    """Return the count `n` of each nonzero `cell` in the flattened count matrix."""
    row_offset_by_lang = {
        lang: row * CELLS_PER_ROW for row, lang in enumerate(languages)
    }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * CELLS_PER_ROW, np.int64)
        for batch in iter_text_chunks(batches):
            row_offsets = np.array(
                [row_offset_by_lang[lang] for lang in batch["lang"].to_pylist()]
            )
            has_letter = np.zeros(len(batch), bool)
            for offsets, buckets in _extract_ngrams(batch["text"].to_pylist()):
                has_letter |= np.diff(offsets) > 0
                np.add.at(counts, np.repeat(row_offsets, np.diff(offsets)) + buckets, 1)
            np.add.at(counts, row_offsets[has_letter] + CELLS_PER_ROW - 1, 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_cells.astype(np.int32), "n": counts[nonzero_cells]}
        )

    return (
        labelled_df.mapInArrow(count_partition, "cell int, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )


def _predict_language(docs_df: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = broadcast(docs_df.sparkSession, model)

    @arrow_udf("lang string, score double, fit double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            broadcast_model.value.predict(texts[chunk_slice].to_pylist())
            for chunk_slice in iter_chunk_slices(texts)
        ]
        return pa.StructArray.from_arrays(
            [np.concatenate(column) for column in zip(*predictions)], Prediction._fields
        )

    return predict(whole_text())
