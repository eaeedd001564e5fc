"""Naive Bayes classification of a transaction's category from its memo text and amount.

The features are the unigrams and bigrams of the full text, and the amount's order of magnitude. They are hashed
into a fixed number of buckets, so the model size is bounded regardless of the number of merchants.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, get, lit, size, transform

from cardlens.learning.features import magnitude, words
from cardlens.operators.vectors import Vocabulary
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import materialize

BUCKETS = 2**14

# Total pseudo-count per MCC for additive smoothing, spread evenly over the buckets.
PRIOR_FEATURE_COUNT = 200.0


def infer_category(
    transactions: DataFrame,
    categories: DataFrame,
    is_holdout: Column,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Return each transaction's `predicted` MCC, training on non-holdout transactions with a known MCC."""
    df = materialize(
        transactions.join(
            categories.select("mcc", col("mcc").alias("actual")), "mcc", "left"
        )
        .withColumn("words", words("memo"))
        .select(
            "transaction_id",
            (col("actual").isNotNull() & ~is_holdout).alias("is_training"),
            "actual",
            _memo_features(),
        )
    )
    mcc_vocab = Vocabulary(
        df.filter("is_training").select("actual").distinct(), "actual"
    )
    if not mcc_vocab:
        return df.drop("clues").withColumn("predicted", lit(None).cast("string"))
    hashed = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=buckets, binary=True
    ).transform(df)
    model = NaiveBayes(labelCol="slot", smoothing=PRIOR_FEATURE_COUNT / buckets).fit(
        mcc_vocab.encode(hashed.filter("is_training"))
    )
    predicted = mcc_vocab.decode(col("prediction").cast("int")).alias("predicted")
    return model.transform(hashed).select(
        "transaction_id", "is_training", "actual", predicted
    )


def _memo_features() -> Column:
    amount_bin = F.hash(F.round(2 * magnitude(F.abs("amount"))).cast("int"))
    unigrams = transform("words", lambda word: F.hash(word))
    bigrams = transform(
        F.slice("words", 2, size("words")),
        lambda word, i: F.hash(get("words", i), word),
    )
    return concat(array(amount_bin), unigrams, bigrams).alias("clues")


def run_infer_missing_category(
    spark: SparkSession, data: str, *, hold_out_every: int = 10, buckets: int = BUCKETS
) -> DataFrame:
    """Predict a category for every transaction. IDs divisible by `hold_out_every` are held out from training."""
    datasets = Datasets(spark, data)
    is_holdout = col("transaction_id") % hold_out_every == 0
    return infer_category(
        datasets.transactions("amount", "mcc", "memo"),
        datasets.categories(),
        is_holdout,
        buckets,
    )
