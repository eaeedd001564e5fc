"""Unsupervised anomaly detection that ranks clients by how far their behaviour deviates from their profile.

Each behavioural feature is regressed on the profile features. A client's score is the Mahalanobis distance of the
residuals, so it also detects unusual combinations of features that look normal individually.
The model is fitted twice, with the outliers from the first fit excluded from the second.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    weekday,
    zip_with,
)

from cardlens.functions.dates import to_day
from cardlens.functions.geo import (
    CELL_COLUMNS,
    grid_cell_columns,
    has_valid_coordinates,
)
from cardlens.functions.people import valid_credit_score
from cardlens.learning.features import (
    is_night,
    magnitude,
    profile_features,
    impute_with_indicators,
)
from cardlens.operators.sequences import with_window_measures, running_sum
from cardlens.operators.skew import look_up
from cardlens.operators.vectors import Moments, inverse, inverse_sqrt, project
from cardlens.plans.enrichment import filter_known_categories
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import materialize, materialize_with_metrics

CLIENT_FEATURES = (
    "frequency",
    "spending",
    "largest_purchase",
    "refunds",
    "night_use",
    "weekend_use",
    "rare_categories",
    "foreign_cards",
    "cards_used_by_others",
    "merchants_unknown_nearby",
)

# Rates are smoothed with this many pseudo-transactions at the prior rate, so that clients with a short history
# are not flagged by chance.
PRIOR_ROWS = 10

# Clients with a score above this are excluded from the second fit. A typical client's score is about 1.
EXTREME_SCORE = 3.0

# Prevents near-constant features from turning tiny differences into large scores.
MIN_VARIANCE = 0.02**2


@dataclass(frozen=True)
class Norm:
    """Affine map from a client's feature vector to its standardized residuals, followed by the whitened residuals."""

    matrix: np.ndarray
    offset: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, dim: int) -> "Norm":
        moments = Moments(vectors, dim)
        n = len(CLIENT_FEATURES)
        covariance = moments.covariance
        profile_cov = covariance[n:, n:]
        coefficients = (
            inverse(profile_cov + np.diag(0.01 * np.diag(profile_cov) + 1e-6))
            @ covariance[n:, :n]
        )
        residual_map = np.vstack([np.eye(n), -coefficients])
        residual_cov = (
            residual_map.T @ covariance @ residual_map + MIN_VARIANCE * np.eye(n)
        )
        matrix = np.hstack(
            [
                residual_map / np.sqrt(np.diag(residual_cov)),
                residual_map @ inverse_sqrt(residual_cov),
            ]
        )
        return cls(matrix, -moments.mean @ matrix)

    def assess(self, vectors: DataFrame) -> DataFrame:
        """Replace `values` with the anomaly `score` and the per-feature `deviations`, in standard deviations."""
        n = len(CLIENT_FEATURES)
        sum_of_squares = aggregate(
            F.slice("values", n + 1, n), lit(0.0), lambda acc, x: acc + x * x
        )
        score_columns = {
            "score": sqrt(sum_of_squares / n),
            "deviations": F.slice("values", 1, n),
        }
        return (
            project(vectors, self.matrix, self.offset)
            .withColumns(score_columns)
            .drop("values")
        )


def build_client_features(
    transactions: DataFrame, cards: DataFrame, users: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one row per client with transactions, with a numeric column for each of the `CLIENT_FEATURES`."""
    owners = cards.select("card_id", col("client_id").alias("owner"))
    with_owner = materialize(
        look_up(transactions, owners, ["card_id"], ["transaction_id"])
    )
    mcc_counts, metrics = materialize_with_metrics(
        filter_known_categories(with_owner, categories).groupBy("mcc").count(),
        log_count=try_divide(F.sum(col("count") * log("count")), F.sum("count")),
    )
    rarity = (metrics["log_count"] or 0.0) - log("count")
    purchase_amount = greatest("amount", lit(0))
    client_stats = (
        with_owner.join(mcc_counts, "mcc", "left")
        .groupBy("client_id")
        .agg(
            count("*").alias("n_tx"),
            magnitude(count("*")).alias("frequency"),
            magnitude(F.sum(purchase_amount)).alias("spending"),
            magnitude(F.max(purchase_amount)).alias("largest_purchase"),
            _smoothed_rate(col("amount") < 0).alias("refunds"),
            _smoothed_rate(is_night(), usual=0.1).alias("night_use"),
            _smoothed_rate(weekday(to_day("ts")) >= 5, usual=2 / 7).alias(
                "weekend_use"
            ),
            (F.sum(rarity) / (count(rarity) + PRIOR_ROWS)).alias("rare_categories"),
            _smoothed_rate(col("owner") != col("client_id")).alias("foreign_cards"),
        )
    )
    non_owner_counts = (
        with_owner.filter(col("owner") != col("client_id"))
        .groupBy(col("owner").alias("client_id"))
        .count()
    )
    return (
        client_stats.join(non_owner_counts, "client_id", "left")
        .withColumn(
            "cards_used_by_others",
            col("count") / (col("count") + col("n_tx") + PRIOR_ROWS),
        )
        .join(_compute_exclusive_merchant_share(with_owner, users), "client_id", "left")
        .select("client_id", "n_tx", *CLIENT_FEATURES)
        .fillna(0.0, subset=CLIENT_FEATURES)
    )


def _smoothed_rate(condition: Column, usual: float = 0.0) -> Column:
    return (count_if(condition) + usual * PRIOR_ROWS) / (count("*") + PRIOR_ROWS)


def _compute_exclusive_merchant_share(
    transactions: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute the share of each client's merchants that no other client in the same one-degree grid cell uses."""
    client_cells = users.filter(has_valid_coordinates()).select(
        col("id").alias("client_id"), *grid_cell_columns()
    )
    client_merchants = (
        transactions.select("client_id", "merchant_id").dropna().distinct()
    )
    client_merchants = materialize(
        look_up(client_merchants, client_cells, ["client_id"], ["merchant_id"], "inner")
    )
    exclusive_counts = (
        client_merchants.groupBy(*CELL_COLUMNS, "merchant_id")
        .agg(F.min("client_id").alias("client_id"), (count("*") == 1).alias("alone"))
        .groupBy("client_id")
        .agg(count_if("alone").alias("n_alone"))
    )
    share = (col("n_alone") / (col("count") + PRIOR_ROWS)).alias(
        "merchants_unknown_nearby"
    )
    return (
        client_merchants.groupBy("client_id")
        .count()
        .join(exclusive_counts, "client_id")
        .select("client_id", share)
    )


def unusual_clients(client_features: DataFrame, users: DataFrame) -> DataFrame:
    """Return each client's `rank` and `score`, with its most anomalous feature (`trait`) and signed `deviation`."""
    feature_columns = [
        *CLIENT_FEATURES,
        *profile_features(),
        *impute_with_indicators([valid_credit_score()]),
    ]
    vectors = materialize(
        client_features.join(
            users.withColumnRenamed("id", "client_id"), "client_id", "left"
        ).select("client_id", "n_tx", array(*feature_columns).alias("values"))
    )
    initial_scores = Norm.fit(vectors, len(feature_columns)).assess(
        vectors.withColumn("inputs", col("values"))
    )
    inliers = initial_scores.filter(col("score") <= EXTREME_SCORE).select(
        col("inputs").alias("values")
    )
    feature_deviations = zip_with(
        "deviations",
        lit(list(CLIENT_FEATURES)),
        lambda z, name: struct(F.abs(z), name.alias("trait"), z.alias("deviation")),
    )
    scored = (
        Norm.fit(inliers, len(feature_columns))
        .assess(vectors)
        .withColumn("worst", array_max(feature_deviations))
    )
    scored = materialize(
        scored.select("client_id", "n_tx", "score", "worst.trait", "worst.deviation")
    )
    ranked = with_window_measures(
        scored, [], [-col("score"), "client_id"], rank=running_sum(lit(1))
    )
    return ranked.select("client_id", "rank", "score", "trait", "deviation", "n_tx")


def run_unusual_clients(spark: SparkSession, data: str) -> DataFrame:
    """Rank clients by how anomalous their spending, timing and graph features are for their profile."""
    datasets = Datasets(spark, data)
    transactions = datasets.transactions(
        "client_id", "card_id", "ts", "amount", "mcc", "merchant_id"
    )
    users = materialize(datasets.users())
    client_features = build_client_features(
        transactions, datasets.cards("client_id"), users, datasets.categories()
    )
    return unusual_clients(client_features, users)
