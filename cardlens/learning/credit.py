"""Credit score prediction from profile and spending features."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from cardlens.functions.activity import volume
from cardlens.functions.people import CREDIT_SCORE_RANGE, valid_credit_score
from cardlens.learning.features import (
    clamp,
    magnitude,
    profile_features,
    impute_with_indicators,
)
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import materialize_with_metrics


def predict_credit_score(
    users: DataFrame, transactions: DataFrame, is_holdout: Column
) -> DataFrame:
    """Return each user's `predicted` score, using ridge regression trained on non-holdout users with a valid score."""
    spending = transactions.groupBy(col("client_id").alias("id")).agg(*volume())
    feature_columns = profile_features() + impute_with_indicators(
        [magnitude("n_tx"), magnitude("net_amount")]
    )
    training_label = when(col("is_training"), col("actual"))
    df, label_range = materialize_with_metrics(
        users.join(spending, "id", "left").select(
            "id",
            (valid_credit_score().isNotNull() & ~is_holdout).alias("is_training"),
            valid_credit_score().alias("actual"),
            array(*feature_columns).alias("inputs"),
        ),
        lowest=F.min(training_label),
        highest=F.max(training_label),
    )
    if label_range["lowest"] == label_range["highest"]:
        df = df.withColumn(
            "prediction", lit(label_range["lowest"] or sum(CREDIT_SCORE_RANGE) / 2)
        )
    else:
        df = df.withColumn("features", array_to_vector("inputs"))
        regression = LinearRegression(labelCol="actual", regParam=0.5, solver="normal")
        df = regression.fit(df.filter("is_training")).transform(df)
    return df.select(
        "id",
        "is_training",
        "actual",
        clamp("prediction", *CREDIT_SCORE_RANGE).alias("predicted"),
    )


def run_predict_credit_score(
    spark: SparkSession, data: str, *, hold_out_every: int = 5
) -> DataFrame:
    """Predict every user's credit score. IDs divisible by `hold_out_every` are held out as a test set."""
    datasets = Datasets(spark, data)
    is_holdout = col("id") % hold_out_every == 0
    return predict_credit_score(
        datasets.users(), datasets.transactions("client_id", "amount"), is_holdout
    )
