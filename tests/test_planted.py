"""Jobs detect patterns planted in synthetic test data. Expected results are calculated by hand."""

import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from cardlens.graph.sampling import sample_neighborhoods
from cardlens.graph.turnover import run_edge_turnover
from cardlens.learning.drift import run_transaction_drift
from cardlens.plans.anonymity import run_release_anonymous_profiles
from cardlens.plans.merchants import (
    find_impossible_travel,
    infer_merchant_locations,
    run_common_purchase_points,
    run_far_from_home_purchases,
)
from cardlens.sources.client_files import EXPECTED_HEADER, diff_resent_records
from tests.support import assert_same_rows, at, create_df, make_datasets, tuples


def test_common_purchase_points_ranks_compromised_merchant_first_and_excludes_chain(
    spark, tmp_path
):
    """All 400 cards visit chain merchant 0 monthly, plus one small merchant. Of merchant 1's 20 cards, 10 see fraud."""
    start = at("2019-01-01")
    defrauded_cards = [*range(0, 200, 20), *range(1, 20)]
    visits = [(card, 0, 30 * month) for card in range(400) for month in range(12)]
    visits += [
        (card, 1 + card % 20, 200 if card % 20 < 4 else 20) for card in range(400)
    ]
    visits += [(card, None, 220) for card in defrauded_cards]
    rows = [
        {
            "transaction_id": i,
            "card_id": card,
            "merchant_id": merchant,
            "ts": start + timedelta(day),
        }
        for i, (card, merchant, day) in enumerate(visits)
    ]
    reviews = [
        {"transaction_id": row["transaction_id"], "is_fraud": True}
        for row in rows[-len(defrauded_cards) :]
    ]
    data_dir = make_datasets(tmp_path, transactions_data=rows, fraud_reviews=reviews)
    (result,) = run_common_purchase_points(spark, data_dir).collect()
    assert (result.rank, result.merchant_id, result.n_cards, result.n_defrauded) == (
        1,
        1,
        20,
        10,
    )
    assert result.by_chance < 1e-6


def test_infers_merchant_locations_across_degree_boundary_and_antimeridian(spark):
    homes_by_merchant = {
        1: [(47.99, 11.5)] * 3 + [(48.01, 11.5)] * 3 + [(-30.0, 20.0)],
        2: [(10.0, 179.99)] * 3 + [(10.0, -179.97)] * 3,
        3: [(10.0 * i, 10.0 * i) for i in range(6)],
    }
    homes = [
        (merchant, *home)
        for merchant, coordinates in homes_by_merchant.items()
        for home in coordinates
    ]
    schema = "id bigint, merchant_id bigint, latitude double, longitude double"
    users_df = create_df(spark, schema, [(i, *home) for i, home in enumerate(homes)])
    locations_df = infer_merchant_locations(
        users_df.selectExpr("id AS client_id", "merchant_id"),
        users_df.drop("merchant_id"),
    )
    assert tuples(locations_df) == [
        pytest.approx(location, abs=1e-4)
        for location in [(1, 48, 11.5), (2, 10, -179.99)]
    ]


def test_far_from_home_flags_only_distant_purchase(spark, tmp_path):
    users = [dict(id=i, latitude=48.0 if i else 58.0, longitude=11.0) for i in range(4)]
    rows = [
        dict(
            transaction_id=i,
            client_id=i % 4,
            merchant_id=5,
            amount="$1" if i < 4 else "-$1",
        )
        for i in range(5)
    ]
    result_df = run_far_from_home_purchases(
        spark, make_datasets(tmp_path, user_data=users, transactions_data=rows)
    )
    assert tuples(result_df) == [(0, 0, 5, 1, pytest.approx(1111.95, abs=0.01))]


def test_impossible_travel_flags_only_trip_above_max_speed(spark):
    """Merchants 1 and 2 are 1,112 km apart, merchant 3 is near merchant 1, and chain merchant 9 has no location."""
    merchants = [(1, 48.0, 11.0), (2, 58.0, 11.0), (3, 48.5, 11.0)]
    visits = [
        (1, "08:00", 1),
        (3, "08:00", 1),
        (2, "11:00", 1),
        (1, "11:10", -1),
        (9, "11:20", 1),
        (1, "11:30", 1),
    ]
    rows = [
        (i, 5, merchant, at(f"2019-03-01 {time}"), amount)
        for i, (merchant, time, amount) in enumerate(visits)
    ]
    rows += [(10, 6, 2, at("2019-03-01 11:31"), 1), (11, 5, 2, None, 1)]
    schema = "transaction_id bigint, card_id bigint, merchant_id bigint, ts timestamp_ntz, amount int"
    locations_df = create_df(
        spark, "merchant_id bigint, latitude double, longitude double", merchants
    )
    result_df = find_impossible_travel(
        create_df(spark, schema, rows), locations_df, 900
    )
    assert tuples(result_df) == [
        (5, 5, 2, 1800 * 10**6, pytest.approx(1111.95, abs=0.01))
    ]


def test_neighborhood_sampling_caps_and_weights_hub_neighbors(
    spark, as_if_large, scalable_plans
):
    edges = [("user", "card0"), *[(f"card{i}", "hub") for i in range(90)]]
    edges_df = create_df(spark, "src string, dst string", edges)
    seeds_df = create_df(spark, "vid string", [("user",), ("user",), ("loner",)])
    rows = tuples(sample_neighborhoods(edges_df, seeds_df, (2, 2, 3)).drop("seed"))
    non_hub_rows = [
        (1, "user", "card0", 1),
        (2, "card0", "hub", 1),
        (2, "card0", "user", 1),
        (3, "user", "card0", 1),
    ]
    assert [row for row in rows if row[1] != "hub"] == non_hub_rows
    assert [
        (hop, weight) for hop, vid, card, weight in rows if (card, vid) in edges[1:]
    ] == [(3, 30)] * 3
    assert (
        tuples(
            sample_neighborhoods(edges_df.repartition(5), seeds_df, (2, 2, 3)).drop(
                "seed"
            )
        )
        == rows
    )
    assert (
        tuples(
            sample_neighborhoods(edges_df, seeds_df, (2, 2, 3), epoch=1).drop("seed")
        )
        != rows
    )


def test_edge_turnover_counts_new_kept_lost_and_returned_edges(spark, tmp_path):
    rows = [
        dict(transaction_id=month, card_id=1, mcc="0742", ts=at(f"2019-0{month}-15"))
        for month in (1, 2, 4)
    ]
    data_dir = make_datasets(
        tmp_path,
        transactions_data=rows,
        card_data=[{"card_id": 1}],
        mcc_codes=[{"mcc": "0742"}],
    )
    counts = tuples(
        run_edge_turnover(spark, data_dir).select(
            "month", "n_new", "n_kept", "n_lost", "n_returned"
        )
    )
    assert [row[1:] for row in counts] == [
        (1, 0, 0, 0),
        (0, 1, 0, 0),
        (0, 0, 1, 0),
        (0, 0, 0, 1),
    ]


def test_resent_record_diff_reports_only_changed_fields(spark):
    records = {"b": "1,7,,$1,0742\n2,7,,$2,0742", "a": "1,7,,$1.00,0742\n2,8,,$3,0742"}
    files = [
        (
            f"{folder}/client_1_transactions_data.csv",
            at(f"2020-02-0{day}"),
            f"{EXPECTED_HEADER}\n{lines}",
        )
        for day, (folder, lines) in enumerate(records.items(), 1)
    ]
    diff_df = diff_resent_records(
        create_df(
            spark, "file_path string, delivered_at timestamp_ntz, content string", files
        )
    )
    assert tuples(diff_df.drop("first_file_path", "last_file_path")) == [
        (2, 2, "card_id,amount", 2, 3)
    ]


def test_profiles_are_released_at_finest_k_anonymous_level(spark, tmp_path):
    profiles = zip(
        [31, 34, 36, 31, 21, 38, 50, 50, 99],
        [-0.5, -0.1, -0.5, -4.0, -0.5, -29.0, 91.0, None, 0.0],
    )
    users = [
        dict(id=i, current_age=age, latitude=lat, longitude=7.0)
        for i, (age, lat) in enumerate(profiles)
    ]
    data_dir = make_datasets(tmp_path / "data", user_data=users)
    log_df = run_release_anonymous_profiles(
        spark, data_dir, output=str(tmp_path / "out"), min_group=2
    )
    groups = [
        (1, None, 30, -1, 7, 2),
        (2, None, 30, -5, 5, 2),
        (3, None, 20, -30, 0, 2),
        (1, None, 50, None, None, 2),
    ]
    assert tuples(log_df) == [(i, *groups[i // 2]) for i in range(8)] + [
        (8, *[None] * 6)
    ]
    shared_profiles = pq.read_table(tmp_path / "out" / "shared_profiles")
    assert shared_profiles.num_rows == 8
    assert shared_profiles.column_names == [
        *log_df.columns[1:-1],
        "yearly_income",
        "total_debt",
        "credit_score",
    ]


def test_detects_drift_only_in_shifted_feature(spark, tmp_path):
    postings = [("2019-10-31", "0001")] * 4 + [("2019-11-01", None)] * 4
    rows = [
        dict(transaction_id=i, posted_at=at(day), mcc=mcc, amount=f"${i % 4}")
        for i, (day, mcc) in enumerate(postings)
    ]
    drift_df = run_transaction_drift(
        spark, make_datasets(tmp_path, transactions_data=rows)
    )
    assert_same_rows(
        tuples(drift_df.filter("psi > 0")),
        [(date(2019, 11, 1), "mcc", 4, 2 * 0.8 * math.log(9))],
    )
