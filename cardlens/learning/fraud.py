"""Transaction fraud scoring, trained on the review labels available as of a cutoff date."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log, lower, trim, when

from cardlens.functions.columns import safe_divide
from cardlens.functions.dates import to_day, start_of_day
from cardlens.functions.people import valid_credit_score
from cardlens.learning.features import (
    is_night,
    clamp,
    indicator,
    magnitude,
    impute_with_indicators,
)
from cardlens.operators.sequences import with_window_measures, running_sum
from cardlens.plans.cards import card_velocity
from cardlens.plans.enrichment import enrich_transactions
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import materialize, materialize_with_metrics


def build_fraud_features(
    transactions: DataFrame, is_selected: Column, cards: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the selected transactions with point-in-time features (`inputs`) that use no later transactions."""
    order_by, one = ["ts", "transaction_id"], lit(1)
    timestamped = transactions.filter(col("ts").isNotNull())
    client_history = with_window_measures(
        timestamped.select(
            "client_id",
            *order_by,
            magnitude(F.abs("amount")).alias("size"),
            is_selected.alias("wanted")
        ),
        ["client_id"],
        order_by,
        n_client=running_sum(one),
        size_sum=running_sum("size"),
    )
    merchant_visits = with_window_measures(
        timestamped.select(
            "client_id", "merchant_id", *order_by, is_selected.alias("wanted")
        ),
        ["client_id", "merchant_id"],
        order_by,
        n_visits=running_sum(one),
    )
    velocity = card_velocity(
        timestamped.select("card_id", *order_by, "amount", is_selected.alias("wanted"))
    ).filter("wanted")
    with_history = materialize(
        timestamped.filter(is_selected)
        .join(
            velocity.select("transaction_id", "n_1h", "n_24h", "amount_24h"),
            "transaction_id",
            "left",
        )
        .join(
            client_history.filter("wanted").select(
                "transaction_id", "n_client", "size_sum"
            ),
            "transaction_id",
        )
        .join(
            merchant_visits.filter("wanted").select("transaction_id", "n_visits"),
            "transaction_id",
        )
        .fillna(0, ["n_1h", "n_24h", "amount_24h"])
    )
    feature_columns = [
        indicator(is_night()),
        indicator(col("amount") < 0),
        indicator(col("n_visits") == 1),
        indicator(col("card_owner_id") != col("client_id")),
        indicator(to_day("ts") > col("expires_on")),
        indicator(lower(trim("card_type")) == "credit"),
        *map(magnitude, ["n_1h", "n_24h", "amount_24h", "n_client", "n_visits"]),
        *impute_with_indicators(
            [
                magnitude(F.abs("amount")),
                col("size_sum") / col("n_client"),
                clamp(safe_divide("amount_24h", "credit_limit"), 0, 2),
                log("yearly_income"),
                valid_credit_score(),
            ]
        ),
    ]
    return enrich_transactions(with_history, cards, users).select(
        *transactions.columns, array(*feature_columns).alias("inputs")
    )


def score_fraud(
    transactions: DataFrame,
    reviews: DataFrame,
    cards: DataFrame,
    users: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Predict the fraud probability of each transaction from `cutoff` onwards, by logistic regression on earlier labels.

    `is_fraud` is the transaction's ground-truth label, included for evaluation only; it does not affect the `score`.
    """
    is_scored = col("ts") >= start_of_day(cutoff)
    label = when(
        (col("reviewed_at") < start_of_day(cutoff)) & ~is_scored,
        col("is_fraud").cast("double"),
    )
    labelled = materialize(
        transactions.join(reviews, "transaction_id", "left").withColumn("label", label)
    )
    df, label_stats = materialize_with_metrics(
        build_fraud_features(
            labelled, is_scored | col("label").isNotNull(), cards, users
        ).select("transaction_id", "ts", "is_fraud", "label", "inputs"),
        rate=avg("label"),
    )
    if label_stats["rate"] in (None, 0.0, 1.0):
        scored = df.withColumn("score", lit(label_stats["rate"] or 0.0))
    else:
        df = df.withColumn("features", array_to_vector("inputs"))
        model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-3).fit(
            df.dropna(subset="label")
        )
        scored = model.transform(df).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored.filter(is_scored).select("transaction_id", "score", "is_fraud")


def run_score_fraud(
    spark: SparkSession, data: str, *, cutoff: date = date(2019, 11, 1)
) -> DataFrame:
    """Train on past fraud labels and score later transactions using transaction, card and client features."""
    datasets = Datasets(spark, data)
    transactions = datasets.transactions(
        "client_id", "card_id", "ts", "amount", "merchant_id"
    )
    return score_fraud(
        transactions,
        datasets.raw("fraud_reviews"),
        datasets.cards(),
        datasets.users(),
        cutoff,
    )
