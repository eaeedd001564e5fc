"""Estimates stay within their error bounds, and frequent itemsets are exact."""

import math
import re
from bisect import bisect_left, bisect_right
from decimal import Decimal

import numpy as np

from cardlens.plans import estimates
from cardlens.plans.categories import run_frequent_category_sets
from tests import brute_force
from tests.support import (
    assert_same_rows,
    executed_plans,
    create_df,
    query_duckdb,
    tuples,
)


def fraction_within_tolerance(
    estimated: list, exact: list, rel_tol: float, abs_tol: int
) -> float:
    return float(
        np.mean(
            np.abs(np.subtract(estimated, exact))
            <= np.maximum(rel_tol * np.array(exact), abs_tol)
        )
    )


def test_active_clients(spark, realistic_data, scalable_plans):
    exact = query_duckdb(
        realistic_data,
        """SELECT grouping(month, mcc), month, mcc, count(DISTINCT client_id)
        FROM (SELECT *, date_trunc('month', ts)::DATE AS month FROM listed_tx WHERE ts IS NOT NULL)
        GROUP BY CUBE (month, mcc)""",
    )
    rows = tuples(estimates.run_approx_active_clients(spark, realistic_data))
    assert [row[:3] for row in rows] == [row[:3] for row in exact]
    counts = [row[3] for row in rows], [row[3] for row in exact]
    assert (
        fraction_within_tolerance(*counts, 0.05, 2) >= 0.99
        and fraction_within_tolerance(*counts, 0.15, 3) == 1
    )


def test_amount_quantiles(spark, realistic_data, scalable_plans):
    query = "SELECT mcc, list_sort(list(amount)) FROM listed_tx WHERE amount > 0 GROUP BY mcc"
    amounts = dict(query_duckdb(realistic_data, query))
    rows = tuples(estimates.run_approx_amount_quantiles(spark, realistic_data))
    assert len(rows) == 6 * len(amounts)
    for mcc, percentile, n_tx, amount in rows:
        lower_rank = bisect_left(amounts[mcc], amount)
        upper_rank = bisect_right(amounts[mcc], amount)
        assert n_tx == len(amounts[mcc]) and lower_rank < upper_rank
        assert (
            100 * lower_rank <= (percentile + 0.5) * n_tx
            and 100 * upper_rank >= (percentile - 0.5) * n_tx
        )


def test_quantile_returns_input_amount_beyond_double_precision(spark):
    amounts = [
        ("1", Decimal("9999999999999999.99")),
        ("2", Decimal("1234567890123456.78")),
        ("3", Decimal("0.07")),
    ]
    purchases = create_df(spark, "mcc string, amount decimal(18,2)", amounts)
    medians = estimates.estimate_amount_quantiles(
        purchases, purchases.select("mcc"), [50]
    )
    assert tuples(medians.select("mcc", "amount")) == amounts


def test_top_merchants(spark, realistic_data, scalable_plans):
    exact = dict(
        query_duckdb(
            realistic_data,
            "SELECT merchant_id, count(merchant_id) FROM transactions_data GROUP BY 1",
        )
    )
    estimated = dict(tuples(estimates.run_approx_top_merchants(spark, realistic_data)))
    n_tx = sum(exact.values())
    assert estimated.keys() >= {
        merchant for merchant, count in exact.items() if count >= 0.002 * n_tx
    }
    assert all(
        exact[m] >= 0.0015 * n_tx and abs(count - exact[m]) <= 0.0005 * n_tx
        for m, count in estimated.items()
    )


def test_finds_heavy_hitter_concentrated_in_one_partition(spark):
    merchant_expr = (
        "CASE WHEN id < 188 OR id % 6000 = 5999 THEN -1 ELSE id END AS merchant_id"
    )
    df = spark.range(100_000, numPartitions=4).selectExpr(merchant_expr)
    [(merchant_id, n_rows)] = tuples(
        estimates.estimate_top_merchants(df, 0.002, 0.0002)
    )
    assert merchant_id == -1 and 204 - 20 <= n_rows < 204


def test_client_reach(spark, realistic_data, scalable_plans):
    exact = query_duckdb(
        realistic_data,
        """WITH v AS (SELECT DISTINCT client_id, merchant_id FROM transactions_data)
        SELECT a.client_id, count(DISTINCT merchant_id), count(DISTINCT b.client_id) - 1
        FROM v a JOIN v b USING (merchant_id) GROUP BY 1""",
    )
    rows = tuples(estimates.run_approx_client_reach(spark, realistic_data))
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    counts = [row[2] for row in rows], [row[2] for row in exact]
    assert (
        fraction_within_tolerance(*counts, 0.1, 2) >= 0.95
        and fraction_within_tolerance(*counts, 0.3, 3) == 1
    )


def test_chain_sketches_are_merged_without_sorting(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(estimates, "MAX_CHAINS", 2)
    visits = [(client, size) for size in (3, 70, 80, 100) for client in range(size)] + [
        (-1, 0)
    ]
    with executed_plans(spark) as plans:
        rows = tuples(
            estimates.estimate_client_reach(
                create_df(spark, "client_id bigint, merchant_id bigint", visits)
            )
        )
    assert rows == [
        (-1, 1, 0),
        *[(client, sum(c == client for c, _ in visits), 99) for client in range(100)],
    ]
    [merge_plan] = [plan for plan in plans if "hll_union_agg" in plan]
    post_join_plan, join_node, _ = merge_plan.partition("BroadcastHashJoin [chain")
    assert join_node and not re.search(
        r"ObjectHashAggregate|Sort \[|Exchange", post_join_plan
    )


def test_frequent_category_sets(spark, realistic_data, scalable_plans):
    query = "SELECT list(mcc) FROM listed_tx WHERE ts IS NOT NULL GROUP BY client_id, date_trunc('month', ts)"
    baskets = [codes for (codes,) in query_duckdb(realistic_data, query)]
    itemset_counts = brute_force.frequent_sets(
        baskets, max(25, math.ceil(len(baskets) / 200))
    )
    expected = [
        (",".join(codes), len(codes), n, n / len(baskets))
        for codes, n in itemset_counts.items()
    ]
    assert_same_rows(
        tuples(run_frequent_category_sets(spark, realistic_data)), expected
    )
