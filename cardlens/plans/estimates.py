"""Approximate aggregations using mergeable sketches, for queries whose exact result needs a very large shuffle."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from cardlens.functions.dates import trunc_to_month
from cardlens.functions.money import AMOUNT_TYPE
from cardlens.operators.batches import iter_chunks
from cardlens.operators.skew import look_up
from cardlens.operators.subtotals import cube_with_grand_total
from cardlens.plans.enrichment import filter_known_categories
from cardlens.session import overriding
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import discard, materialize, materialize_with_metrics
from cardlens.storage.store import Store

# HyperLogLog (HLL) sketches have 2^precision registers, giving standard errors of about 0.8% and 1.6% respectively.
ACTIVE_CLIENT_PRECISION = 14
REACH_PRECISION = 12

# Maximum number of merchant sketches to broadcast (about 16 MB in total).
MAX_CHAINS = 4096
MIN_CHAIN_CLIENTS = 64

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# The quantile sketch stores doubles, which keep cent precision below this. Larger amounts are recovered with a join.
MAX_EXACT_DOUBLE_AMOUNT = 1e13

ROWS_PER_CHUNK = 2_000_000


def client_sketches(transactions: DataFrame, categories: DataFrame) -> DataFrame:
    """Build an HLL sketch of client IDs, `clients`, per month and known MCC."""
    return (
        filter_known_categories(transactions.filter(col("ts").isNotNull()), categories)
        .groupBy(trunc_to_month("ts").alias("month"), "mcc")
        .agg(hll_sketch_agg("client_id", ACTIVE_CLIENT_PRECISION).alias("clients"))
    )


def estimate_active_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per month and MCC, with all subtotals, using only the output of `client_sketches`."""
    return cube_with_grand_total(
        sketches,
        ["month", "mcc"],
        n_clients=hll_sketch_estimate(hll_union_agg("clients")),
    )


def run_approx_active_clients(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Estimate active clients per month and category, with subtotals, from persisted, mergeable sketches."""
    datasets = Datasets(spark, data)
    sketches = client_sketches(datasets.raw("transactions_data"), datasets.categories())
    return estimate_active_clients(
        Store(spark, output).publish("client_sketches", sketches)
    )


def estimate_amount_quantiles(
    transactions: DataFrame, categories: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Return an observed purchase amount near each requested percentile for every known MCC."""
    amount = col("amount")
    estimates = percentile_approx(
        amount.cast("double"),
        [percent / 100 for percent in percents],
        QUANTILE_ACCURACY,
    )
    quantiles, metrics = materialize_with_metrics(
        filter_known_categories(transactions.filter(amount > 0), categories)
        .groupBy("mcc")
        .agg(
            count("*").alias("n_tx"),
            map_from_arrays(lit(list(percents)), estimates).alias("estimates"),
        )
        .select("mcc", explode("estimates").alias("percent", "estimate"), "n_tx"),
        largest=F.max("estimate"),
    )
    if (metrics["largest"] or 0) < MAX_EXACT_DOUBLE_AMOUNT:
        return quantiles.withColumn("amount", col("estimate").cast(AMOUNT_TYPE)).drop(
            "estimate"
        )
    exact_amounts = transactions.groupBy(
        "mcc", amount.cast("double").alias("estimate")
    ).agg(F.min(amount).alias("amount"))
    return quantiles.join(exact_amounts, ["mcc", "estimate"]).drop("estimate")


def run_approx_amount_quantiles(
    spark: SparkSession, data: str, *, percents: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate purchase amount percentiles for every category."""
    datasets = Datasets(spark, data)
    return estimate_amount_quantiles(
        datasets.transactions("amount", "mcc"), datasets.categories(), percents
    )


def estimate_top_merchants(
    transactions: DataFrame, min_share: float, error: float
) -> DataFrame:
    """Find heavy hitters: merchants with at least `min_share` of the rows that have a non-null `merchant_id`.

    Merchants within `error` of that threshold may also be returned. Each task counts its rows in chunks and emits
    only counts above `error` times the chunk size (lossy counting; Manku and Motwani, 2002). The long tail of small
    merchants is never shuffled, and `n_rows` undercounts by at most `error` times the total row count.
    """

    def count_heavy_hitters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, ROWS_PER_CHUNK):
            merchant_ids, counts = np.unique(
                chunk["merchant_id"].to_numpy(), return_counts=True
            )
            is_frequent = counts > error * chunk.num_rows
            # Emit the remaining counts as one row with a null merchant ID so the grand total stays exact.
            output_ids = pa.array([*merchant_ids[is_frequent], None], pa.int64())
            yield pa.record_batch(
                {
                    "merchant_id": output_ids,
                    "n_rows": np.append(
                        counts[is_frequent], counts[~is_frequent].sum()
                    ),
                }
            )

    partial_counts = (
        transactions.select("merchant_id")
        .dropna()
        .mapInArrow(count_heavy_hitters, "merchant_id bigint, n_rows bigint")
    )
    counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("merchant_id").agg(F.sum("n_rows").alias("n_rows")),
        rows=F.sum("n_rows"),
    )
    return counts.dropna().filter(
        col("n_rows") >= (min_share - error) * (metrics["rows"] or 0)
    )


def run_approx_top_merchants(
    spark: SparkSession, data: str, *, min_share: float = 0.002, error: float = 0.0002
) -> DataFrame:
    """Find merchants that account for a large share of all transactions, with approximate counts."""
    return estimate_top_merchants(
        Datasets(spark, data).raw("transactions_data"), min_share, error
    )


def estimate_client_reach(visits: DataFrame) -> DataFrame:
    """Count each client's merchants and estimate how many other clients use any of them.

    `visits` holds distinct (`client_id`, `merchant_id`) pairs. Each merchant's clients are aggregated into an HLL
    sketch of bounded size, and the sketches are unioned per client, so no client pairs are generated.
    """
    visits = materialize(visits)
    sketches = materialize(
        visits.groupBy("merchant_id").agg(
            count("*").alias("n_clients"),
            hll_sketch_agg("client_id", REACH_PRECISION).alias("clients"),
        )
    )
    # Chains are the merchants with the most clients, up to `MAX_CHAINS` of them. Their sketches are large and join
    # to very many clients, so broadcast the sketches and shuffle only the chain IDs.
    sorted_client_counts = sketches.select("n_clients").orderBy(desc("n_clients"))
    first_excluded = sorted_client_counts.offset(MAX_CHAINS).first()
    is_chain = col("n_clients") > max(
        MIN_CHAIN_CLIENTS, first_excluded.n_clients if first_excluded else 0
    )
    chain_sketches = broadcast(
        sketches.filter(is_chain).select(col("merchant_id").alias("chain"), "clients")
    )
    is_local = col("chain").isNull()
    client_partials = (
        look_up(visits, sketches.filter(~is_chain), ["merchant_id"], ["client_id"])
        .groupBy("client_id")
        .agg(
            count("clients").alias("n"),
            hll_union_agg("clients").alias("local"),
            collect_list(when(col("clients").isNull(), col("merchant_id"))).alias(
                "chains"
            ),
        )
        .withColumn("chain", explode(array_append("chains", lit(None))))
        .withColumns(
            {
                "local": when(is_local, col("local")),
                "n": when(is_local, col("n")).otherwise(1),
            }
        )
        .withColumn("n_merchants", F.sum("n").over(Window.partitionBy("client_id")))
    )
    # The window sorts the rows by client while they are still narrow, so a sort aggregate can merge chain sketches
    # as they stream out of the join. A hash aggregate would sort and spill a copy of a sketch for every visit.
    estimate = hll_sketch_estimate(hll_union_agg(coalesce("local", "clients")))
    by_client = client_partials.join(chain_sketches, "chain", "left").groupBy(
        "client_id"
    )
    with overriding(
        visits.sparkSession, {"spark.sql.execution.replaceHashWithSortAgg": "true"}
    ):
        reach = materialize(
            by_client.agg(
                F.max("n_merchants").alias("n_merchants"),
                greatest(estimate - 1, lit(0)).alias("reach"),
            )
        )
    discard(visits, sketches)
    return reach


def run_approx_client_reach(spark: SparkSession, data: str) -> DataFrame:
    """Estimate for every client how many other clients are two hops away through shared merchants."""
    return estimate_client_reach(Datasets(spark, data).visits())
