"""Models of each client's category mix: clustering, PCA, similarity search and recommendations."""

import math
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    collect_set,
    count,
    lit,
    size,
    sqrt,
    transform,
    zip_with,
)

from cardlens.functions.columns import safe_divide
from cardlens.functions.dates import start_of_day
from cardlens.operators.similarity import BLOCK_SIZE, find_similar_vectors
from cardlens.operators.vectors import (
    Moments,
    Vocabulary,
    dense_values,
    inverse,
    iter_matrix_chunks,
    principal_axes,
    build_sparse_vectors,
)
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import materialize, materialize_with_metrics

MIN_TRANSACTIONS = 10

# A total variance below this is treated as rounding error: all clients have the same category shares.
VARIANCE_EPSILON = 1e-14


def compute_category_shares(
    transactions: DataFrame,
    mcc_vocab: Vocabulary,
    min_transactions: int = MIN_TRANSACTIONS,
) -> DataFrame:
    """Return the count `n_tx` and a vector of MCC shares for each client with enough transactions in known MCCs."""
    counts = mcc_vocab.encode(transactions).groupBy("client_id", "slot").count()
    return (
        build_sparse_vectors(counts, ["client_id"], "count")
        .withColumn(
            "n_tx", aggregate("values", lit(0.0), lambda acc, n: acc + n).cast("bigint")
        )
        .filter(col("n_tx") >= min_transactions)
        .withColumn("values", transform("values", lambda n: n / col("n_tx")))
    )


def _load_category_shares(
    spark: SparkSession, data: str
) -> tuple[DataFrame, Vocabulary]:
    datasets = Datasets(spark, data)
    mcc_vocab = Vocabulary(datasets.categories(), "mcc")
    return (
        compute_category_shares(datasets.transactions("client_id", "mcc"), mcc_vocab),
        mcc_vocab,
    )


def cluster_clients(
    category_shares: DataFrame, mcc_vocab: Vocabulary, k: int, seed: int = 0
) -> DataFrame:
    """Return each client's k-means `cluster` and its `distance` from the mean of the clients in that cluster."""
    dense = category_shares.withColumn("values", dense_values(len(mcc_vocab))).drop(
        "slots"
    )
    dense, metrics = materialize_with_metrics(dense, clients=count("*"))
    points = dense.withColumn("features", array_to_vector("values"))
    if metrics["clients"]:
        model = KMeans(k=k, seed=seed, predictionCol="cluster", tol=1e-3).fit(points)
        points = model.transform(points)
    else:
        points = points.withColumn("cluster", lit(0))
    centroids = points.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    squared_diffs = zip_with("values", "mean", lambda value, mean: (value - mean) ** 2)
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return points.join(broadcast(centroids), "cluster").select(
        "client_id", "n_tx", "cluster", distance.alias("distance")
    )


def run_cluster_clients(spark: SparkSession, data: str, *, k: int = 6) -> DataFrame:
    """Segment clients by clustering their category shares."""
    return cluster_clients(*_load_category_shares(spark, data), k)


def spend_components(
    category_shares: DataFrame, mcc_vocab: Vocabulary, k: int
) -> DataFrame:
    """Return the top `k` principal components with their variance and each MCC's `loading`.

    The result is empty if there are too few clients or MCCs.
    """
    moments = Moments(category_shares, len(mcc_vocab))
    n_components = k if moments.count > k and len(mcc_vocab) >= k else 0
    variances, axes = principal_axes(moments.covariance, n_components)
    loadings = pa.table(
        {
            "component": np.repeat(
                np.arange(1, n_components + 1, dtype=np.int32), len(mcc_vocab)
            ),
            "mcc": pa.array(mcc_vocab.values * n_components, pa.string()),
            "variance": np.repeat(
                np.where(variances > VARIANCE_EPSILON, variances, 0), len(mcc_vocab)
            ),
            "loading": axes.T.ravel(),
        }
    )
    total_variance = float(np.trace(moments.covariance))
    variance_share = safe_divide(
        "variance", lit(total_variance if total_variance > VARIANCE_EPSILON else 0.0)
    ).alias("variance_share")
    return category_shares.sparkSession.createDataFrame(loadings).select(
        "component", "mcc", "variance", variance_share, "loading"
    )


def run_spend_components(spark: SparkSession, data: str, *, k: int = 5) -> DataFrame:
    """Compute the principal components of clients' category shares."""
    return spend_components(*_load_category_shares(spark, data), k)


def run_approx_similar_clients(
    spark: SparkSession,
    data: str,
    *,
    k: int = 5,
    recall: float = 0.9,
    block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find each client's approximate nearest neighbours by category shares."""
    category_shares, mcc_vocab = _load_category_shares(spark, data)
    vectors = category_shares.select(col("client_id").alias("id"), "slots", "values")
    return find_similar_vectors(
        vectors, len(mcc_vocab), k, recall, block_size
    ).withColumnRenamed("id", "client_id")


def recommend_categories(
    history: DataFrame, mcc_vocab: Vocabulary, k: int, shrinkage: float = 7.0
) -> DataFrame:
    """Recommend the `k` known MCCs that each client has not used yet and is most likely to start using.

    Each MCC's usage is regressed on that of all others, which has a closed-form solution (EASE; Steck, 2019). The
    L2 penalty is `shrinkage` times the square root of the number of clients, as noise in the counts grows at that rate.
    """
    n_categories = len(mcc_vocab)
    interactions = (
        mcc_vocab.encode(history)
        .groupBy("client_id")
        .agg(collect_set("slot").alias("slots"))
    )
    interactions = materialize(interactions).withColumn(
        "values", array_repeat(lit(1.0), size("slots"))
    )
    moments = Moments(interactions, n_categories)
    precision = inverse(
        moments.products
        + shrinkage * math.sqrt(moments.count + 1) * np.eye(n_categories)
    )
    weights = -precision / np.diag(precision)

    def recommend_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for clients, usage in iter_matrix_chunks(batches, n_categories):
            scores = np.where(usage > 0, -np.inf, usage @ weights)
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            scores = np.take_along_axis(scores, top_indices, axis=1)
            row_idx, rank_idx = np.nonzero(np.isfinite(scores))
            yield pa.record_batch(
                {
                    "client_id": clients["client_id"].to_numpy()[row_idx],
                    "rank": rank_idx.astype(np.int32) + 1,
                    "slot": top_indices[row_idx, rank_idx].astype(np.int32),
                    "score": scores[row_idx, rank_idx],
                }
            )

    recommendations = interactions.mapInArrow(
        recommend_top_k, "client_id bigint, rank int, slot int, score double"
    )
    return recommendations.select(
        "client_id", "rank", mcc_vocab.decode("slot").alias("mcc"), "score"
    )


def run_recommend_categories(
    spark: SparkSession, data: str, *, k: int = 5, before: date = date(2019, 11, 1)
) -> DataFrame:
    """Predict categories that each client is likely to start using, based on transactions before a cutoff date."""
    datasets = Datasets(spark, data)
    history = datasets.raw("transactions_data").filter(col("ts") < start_of_day(before))
    return recommend_categories(history, Vocabulary(datasets.categories(), "mcc"), k)
