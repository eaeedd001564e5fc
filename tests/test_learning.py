"""Check that models beat simple baselines on held-out data, avoid data leakage and handle edge cases."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardlens.graph.model import PaymentGraph, vertex_id
from cardlens.jobs import discover_jobs
from cardlens.learning.embeddings import vertex_embeddings
from cardlens.sources.schemas import SCHEMAS
from tests.brute_force import pairwise_auc
from tests.support import (
    assert_same_rows,
    make_datasets,
    query_duckdb,
    read_dataset,
    tuples,
)

JOBS = discover_jobs()
NOVEMBER = datetime(2019, 11, 1)
DECEMBER = datetime(2019, 12, 1)
JANUARY = datetime(2020, 1, 1)


def compute_category_shares(data_dir: str) -> tuple[list[int], np.ndarray]:
    """Return clients with at least ten known-MCC transactions and their share per MCC, in ascending MCC order."""
    codes = [mcc for (mcc,) in query_duckdb(data_dir, "SELECT mcc FROM mcc_codes")]
    rows = query_duckdb(
        data_dir,
        "SELECT client_id, list(mcc) FROM listed_tx GROUP BY 1 HAVING count(*) >= 10",
    )
    return [client for client, _ in rows], np.array(
        [[mccs.count(mcc) / len(mccs) for mcc in codes] for _, mccs in rows]
    )


def copy_with_transforms(data_dir: str, output_dir, **transforms) -> str:
    """Copy all datasets, applying a row-level transform to each dataset named in `transforms`."""
    datasets = {name: read_dataset(data_dir, name) for name in SCHEMAS}
    rows = {
        name: [row | transform(row) for row in datasets[name].to_pylist()]
        for name, transform in transforms.items()
    }
    return make_datasets(output_dir, **datasets | rows)


def is_on_or_after(row: dict, start: datetime) -> bool:
    return row["ts"] is not None and row["ts"] >= start


def test_clusters_have_low_inertia_and_correct_centroid_distances(
    spark, medium_data, scalable_plans
):
    clients, vectors = compute_category_shares(medium_data)
    ids, _, clusters, distances = map(
        np.array, zip(*tuples(JOBS["cluster_clients"](spark, medium_data)))
    )
    assert ids.tolist() == clients and set(clusters) == set(range(6))
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    assert distances == pytest.approx(
        np.linalg.norm(vectors - centroids[clusters], axis=1)
    )
    assert (distances**2).sum() <= 0.85 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_principal_components_are_covariance_eigenvectors(
    spark, realistic_data, scalable_plans
):
    covariance = np.cov(compute_category_shares(realistic_data)[1], rowvar=False)
    rows = np.array(
        [row[2:] for row in tuples(JOBS["spend_components"](spark, realistic_data))]
    ).reshape(5, -1, 3)
    variances = rows[:, 0, 0]
    variance_ratios = rows[:, 0, 1]
    axes = rows[:, :, 2]
    assert variances == pytest.approx(np.linalg.eigvalsh(covariance)[::-1][:5])
    assert variance_ratios == pytest.approx(variances / np.trace(covariance))
    assert axes @ covariance == pytest.approx(
        axes * variances[:, None]
    ) and axes @ axes.T == pytest.approx(np.eye(5))


def test_approx_similar_clients_meets_recall_target(
    spark, realistic_data, scalable_plans
):
    clients, vectors = compute_category_shares(realistic_data)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = normalized @ normalized.T - 2 * np.eye(len(normalized))
    neighbors_df = JOBS["approx_similar_clients"](spark, realistic_data, block_size=16)
    ids, ranks, neighbor_ids, similarities = zip(*tuples(neighbors_df))
    client_idx = np.searchsorted(clients, ids)
    neighbor_idx = np.searchsorted(clients, neighbor_ids)
    assert list(ranks) == [1, 2, 3, 4, 5] * len(
        clients
    ) and similarities == pytest.approx(cosines[client_idx, neighbor_idx])
    assert np.mean(similarities >= np.sort(cosines)[client_idx, -5] - 1e-9) >= 0.8


def test_recommendations_beat_popularity_baseline(spark, medium_data, scalable_plans):
    train_mccs = defaultdict(set)
    test_mccs = defaultdict(set)
    for client, mcc, ts in query_duckdb(
        medium_data, "SELECT client_id, mcc, ts FROM listed_tx WHERE ts IS NOT NULL"
    ):
        (train_mccs if ts < NOVEMBER else test_mccs)[client].add(mcc)
    client_counts = Counter(mcc for used in train_mccs.values() for mcc in used)
    popular = sorted(client_counts, key=lambda mcc: (-client_counts[mcc], mcc))
    baseline = sum(
        len(test_mccs[c].intersection([m for m in popular if m not in used][:5]))
        for c, used in train_mccs.items()
    )
    rows = tuples(JOBS["recommend_categories"](spark, medium_data))
    assert not any(mcc in train_mccs[client] for client, _, mcc, _ in rows)
    assert Counter(row[0] for row in rows) == +Counter(
        {c: min(5, 109 - len(used)) for c, used in train_mccs.items()}
    )
    assert (
        sum(mcc in test_mccs[client] for client, _, mcc, _ in rows) >= 1.05 * baseline
    )


def test_credit_score_predictions_beat_mean_baseline(
    spark, medium_data, scalable_plans
):
    rows = tuples(JOBS["predict_credit_score"](spark, medium_data))
    train_mean = np.mean([actual for _, is_training, actual, _ in rows if is_training])
    actual, predicted = np.array(
        [row[2:] for row in rows if not row[1] and row[2] is not None]
    ).T
    assert np.linalg.norm(predicted - actual) <= 0.85 * np.linalg.norm(
        train_mean - actual
    )


def test_categories_are_inferred_from_memos(spark, medium_data, scalable_plans):
    rows = tuples(JOBS["infer_missing_category"](spark, medium_data))
    assert (
        np.mean(
            [
                actual == predicted
                for _, is_training, actual, predicted in rows
                if actual and not is_training
            ]
        )
        >= 0.7
    )


def test_unused_mccs_do_not_affect_inferred_categories(spark, small_data, tmp_path):
    mcc_codes = read_dataset(small_data, "mcc_codes").to_pylist() + [
        {"mcc": f"unused {i}"} for i in range(3000)
    ]
    extended_data = make_datasets(
        tmp_path,
        transactions_data=read_dataset(small_data, "transactions_data"),
        mcc_codes=mcc_codes,
    )
    assert_same_rows(
        *[
            tuples(JOBS["infer_missing_category"](spark, data_dir))
            for data_dir in (small_data, extended_data)
        ]
    )


def test_fraud_scores_meet_auc_threshold(spark, medium_data, scalable_plans):
    rows = tuples(JOBS["score_fraud"](spark, medium_data))
    fraud_scores, legit_scores = (
        [score for _, score, is_fraud in rows if is_fraud is label]
        for label in (True, False)
    )
    assert pairwise_auc(fraud_scores, legit_scores) >= 0.8


def test_forecasts_beat_previous_month_and_zero_baselines(
    spark, medium_data, scalable_plans
):
    rows = tuples(JOBS["forecast_client_spend"](spark, medium_data))
    previous, actual, forecast = np.array([row[1:] for row in rows], dtype=float).T
    assert np.abs(forecast - actual).mean() <= min(
        0.9 * np.abs(previous - actual).mean(), actual.mean()
    )


def test_embeddings_predict_held_out_edges(spark, medium_data):
    graph = PaymentGraph.load(spark, medium_data, attributes=True)
    is_held_out = (col("etype") == "spent_in") & (F.hash("src", "dst") % 10 == 0)
    endpoints = vertex_id("card", "card_id"), vertex_id("category", "mcc")
    train_graph = replace(
        graph, transactions=graph.transactions.filter(F.hash(*endpoints) % 10 != 0)
    )
    embeddings_df = vertex_embeddings(train_graph.features(), train_graph.edges())
    vectors = {vid: np.array(embedding) for vid, _, embedding in tuples(embeddings_df)}
    existing_edges = set(tuples(graph.edges().select("src", "dst")))
    # Permute the targets to sample negative edges of equal popularity, so popularity alone gives an AUC of 0.5.
    for edges_df, min_auc in (
        (graph.edges().filter(is_held_out), 0.6),
        (graph.edges().filter("etype = 'owns'"), 0.95),
    ):
        sources, targets = zip(*tuples(edges_df.select("src", "dst")))
        permuted_targets = np.random.default_rng(0).permutation(targets)
        positive_scores = [vectors[a] @ vectors[b] for a, b in zip(sources, targets)]
        negative_scores = [
            vectors[a] @ vectors[b]
            for a, b in zip(sources, permuted_targets)
            if (a, b) not in existing_edges
        ]
        assert pairwise_auc(positive_scores, negative_scores) >= min_auc


def test_similar_users_are_nearest_neighbors_by_embedding(
    spark, awkward_data, scalable_plans
):
    embeddings = tuples(JOBS["vertex_embeddings"](spark, awkward_data))
    user_vectors = {
        int(vid.removeprefix("user:")): vector
        for vid, kind, vector in embeddings
        if kind == "user"
    }
    rows = tuples(JOBS["similar_users"](spark, awkward_data, k=2))
    assert len(rows) == 2 * len(user_vectors)
    for user, rank, neighbor, similarity in rows:
        cosines = sorted(
            np.dot(user_vectors[user], vector)
            for candidate, vector in user_vectors.items()
            if candidate != user
        )
        assert [
            cosines[-rank],
            np.dot(user_vectors[user], user_vectors[neighbor]),
        ] == pytest.approx([similarity] * 2, abs=1e-5)


def test_cloned_user_has_original_as_nearest_neighbor(spark, small_data, tmp_path):
    """Each clone has the original's profile, its own cards and about 80% of the original's transactions."""
    active_users_sql = (
        "SELECT id FROM users JOIN tx ON id = client_id GROUP BY 1 HAVING count(*) > 30"
    )
    original_ids = [user for (user,) in query_duckdb(small_data, active_users_sql)[:5]]
    id_offset = 10**15
    datasets = {name: read_dataset(small_data, name).to_pylist() for name in SCHEMAS}
    for name, user_col in (
        ("user_data", "id"),
        ("card_data", "client_id"),
        ("transactions_data", "client_id"),
    ):
        rows = [
            row
            for row in datasets[name]
            if row[user_col] in original_ids and row.get("transaction_id", 1) % 5
        ]
        keys = ("id", "client_id", "card_id", "transaction_id")
        datasets[name] += [
            row
            | {key: row[key] + id_offset for key in keys if row.get(key) is not None}
            for row in rows
        ]
    neighbors_df = JOBS["similar_users"](
        spark, make_datasets(tmp_path, **datasets), k=1
    )
    nearest = dict(tuples(neighbors_df.select("id", "neighbor_id")))
    assert [nearest[user + id_offset] for user in original_ids] == original_ids


def test_injected_anomalies_rank_highest_with_expected_reason(
    spark, medium_data, tmp_path, scalable_plans
):
    typical_clients = query_duckdb(
        medium_data,
        "SELECT client_id FROM tx GROUP BY 1 HAVING count(*) BETWEEN 60 AND 90",
    )
    (night_client,), (refund_client,), (foreign_card_client,) = typical_clients[:3]

    def inject_anomaly(row: dict) -> dict:
        anomalies = {
            night_client: {"ts": row["ts"] and row["ts"].replace(hour=3)},
            foreign_card_client: {"card_id": 0},
        }
        if row["transaction_id"] % 3 == 0:
            anomalies[refund_client] = {"amount": "-$30.00"}
        return anomalies.get(row["client_id"], {})

    rows = tuples(
        JOBS["unusual_clients"](
            spark,
            copy_with_transforms(
                medium_data, tmp_path, transactions_data=inject_anomaly
            ),
        )
    )
    assert sorted(row[1] for row in rows) == list(range(1, len(rows) + 1))
    top_anomalies = {
        client: reason
        for client, rank, _, reason, *_ in rows
        if rank <= len(rows) // 50
    }
    assert top_anomalies.items() >= {
        (night_client, "night_use"),
        (refund_client, "refunds"),
        (foreign_card_client, "foreign_cards"),
    }


@pytest.mark.parametrize(
    ("name", "dataset", "change"),
    [
        (
            "predict_credit_score",
            "user_data",
            lambda r: {} if (r["id"] or 0) % 5 else {"credit_score": 300},
        ),
        (
            "infer_missing_category",
            "transactions_data",
            lambda r: {} if r["transaction_id"] % 10 else {"mcc": "7776"},
        ),
        (
            "infer_missing_category",
            "transactions_data",
            lambda r: {"memo": r["memo"] and r["memo"].swapcase()},
        ),
        (
            "recommend_categories",
            "transactions_data",
            lambda r: {"mcc": "7776"} if is_on_or_after(r, NOVEMBER) else {},
        ),
        (
            "forecast_client_spend",
            "transactions_data",
            lambda r: {"amount": "9"} if is_on_or_after(r, JANUARY) else {},
        ),
    ],
)
def test_predictions_ignore_held_out_data_and_memo_case(
    spark, small_data, tmp_path, name, dataset, change
):
    data_dirs = small_data, copy_with_transforms(
        small_data, tmp_path, **{dataset: change}
    )
    results = [JOBS[name](spark, data_dir).drop("actual") for data_dir in data_dirs]
    assert_same_rows(*map(tuples, results))


def test_fraud_scores_ignore_future_labels_and_transactions(
    spark, small_data, tmp_path
):
    modified_data = copy_with_transforms(
        small_data,
        tmp_path,
        fraud_reviews=lambda row: (
            {"is_fraud": True} if row["reviewed_at"] >= NOVEMBER else {}
        ),
        transactions_data=lambda row: (
            {"amount": "9", "ts": row["ts"] + timedelta(1)}
            if is_on_or_after(row, DECEMBER)
            else {}
        ),
    )
    november_ids = {
        tx_id
        for (tx_id,) in query_duckdb(
            small_data, "SELECT transaction_id FROM tx WHERE month(ts) = 11"
        )
    }
    results = [
        tuples(JOBS["score_fraud"](spark, data_dir).drop("is_fraud"))
        for data_dir in (small_data, modified_data)
    ]
    assert_same_rows(
        *([row for row in rows if row[0] in november_ids] for rows in results)
    )


@pytest.mark.parametrize(
    ("name", "given", "is_sound"),
    [
        (
            "cluster_clients",
            "SELECT client_id, count(*) FROM listed_tx GROUP BY 1 HAVING count(*) >= 10",
            lambda cluster, distance: 0 <= cluster < 6 and distance >= 0,
        ),
        (
            "predict_credit_score",
            """SELECT id, s IS NOT NULL AND id % 5 <> 0, s
            FROM (SELECT id, CASE WHEN credit_score BETWEEN 300 AND 850 THEN credit_score END AS s FROM users)""",
            lambda predicted: 300 <= predicted <= 850,
        ),
        (
            "infer_missing_category",
            """SELECT transaction_id, m.mcc IS NOT NULL AND transaction_id % 10 <> 0, m.mcc
            FROM tx LEFT JOIN mcc_codes m ON m.mcc = tx.mcc""",
            lambda predicted: len(predicted) == 4,
        ),
        (
            "score_fraud",
            "SELECT transaction_id FROM tx WHERE ts >= '2019-11-01'",
            lambda score, _: 0 <= score <= 1,
        ),
        (
            "forecast_client_spend",
            """SELECT client_id, sum(if(strftime(ts, '%Y%m') = '201912', amount, 0)),
                   sum(if(strftime(ts, '%Y%m') = '202001', amount, 0))
            FROM tx WHERE amount > 0 GROUP BY 1 HAVING min(ts) < '2020-01-01'""",
            lambda forecast: 0 <= forecast < math.inf,
        ),
        (
            "vertex_embeddings",
            "SELECT * FROM vertices",
            lambda vector: np.linalg.norm(vector) == pytest.approx(1),
        ),
        (
            "unusual_clients",
            "SELECT DISTINCT client_id FROM tx",
            lambda rank, score, *_: 0 <= score < math.inf,
        ),
    ],
    ids=lambda value: value if isinstance(value, str) and " " not in value else "",
)
def test_edge_case_rows_produce_valid_results(
    spark, awkward_data, as_if_large, name, given, is_sound
):
    rows = tuples(JOBS[name](spark, awkward_data))
    expected = query_duckdb(awkward_data, given)
    num_exact_cols = len(expected[0])
    assert [row[:num_exact_cols] for row in rows] == expected
    assert all(is_sound(*row[num_exact_cols:]) for row in rows)
