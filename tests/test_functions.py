import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from cardlens.functions.columns import floor_to_multiple
from cardlens.functions.dates import micros_between
from cardlens.functions.geo import EARTH_RADIUS_KM, distance_km, position
from cardlens.functions.money import is_unreadable_money, parse_money
from cardlens.functions.people import age_on
from cardlens.plans.categories import search_categories
from cardlens.plans.profiles import split_address
from tests.support import assert_same_rows, at, create_df, tuples

VALID_AMOUNTS = {
    "$41,050": "41050",
    "$0": "0",
    "$1234": "1234",
    "$12.34": "12.34",
    "$1,234,567.89": "1234567.89",
    "12.5": "12.5",
    "-$77.50": "-77.5",
    "$-77.50": "-77.5",
    "  -007 ": "-7",
    "$9999999999999999.99": "9999999999999999.99",
    "0" + ",000" * 5000: "0",
}
MALFORMED_AMOUNTS = [
    "$4,56",
    "$7.891",
    "-$-5",
    "abc",
    "1e3",
    "$",
    "5.",
    ".5",
    "+5",
    "$ 5",
    "$1.00\n",
    "\t5",
    "٣",
    "1234,567",
]
OVERFLOW_AMOUNTS = ["1" + "0" * 16, "$10000000000000000.00", "9" * 60]
MISSING_AMOUNTS = [None, "", "   "]


def test_parse_money_returns_exact_value_or_null(spark):
    texts = create_df(
        spark,
        "text string",
        [
            (text,)
            for text in [
                *VALID_AMOUNTS,
                *MALFORMED_AMOUNTS,
                *OVERFLOW_AMOUNTS,
                *MISSING_AMOUNTS,
            ]
        ],
    )
    assert_same_rows(
        tuples(texts.select("text", parse_money("text"), is_unreadable_money("text"))),
        [(text, Decimal(value), False) for text, value in VALID_AMOUNTS.items()]
        + [(text, None, True) for text in MALFORMED_AMOUNTS + OVERFLOW_AMOUNTS]
        + [(text, None, False) for text in MISSING_AMOUNTS],
    )


def test_floor_to_multiple_rounds_toward_negative_infinity(spark):
    scores = create_df(spark, "score int", [(-1,), (0,), (49,), (850,), (None,)])
    assert tuples(scores.select("score", floor_to_multiple("score", 50))) == [
        (None, None),
        (-1, -50),
        (0, 0),
        (49, 0),
        (850, 850),
    ]


def test_time_differences_ignore_daylight_saving(spark):
    dst_gap_row = (at("2019-03-10 01:30"), at("2019-03-10 02:30:00.000001"))
    times = create_df(spark, "a timestamp_ntz, b timestamp_ntz", [dst_gap_row])
    assert tuples(times.select(micros_between("a", "b"), micros_between("b", "a"))) == [
        (3_600_000_001, -3_600_000_001)
    ]


def test_age_increments_on_birthday(spark):
    births = create_df(
        spark,
        "birth_year int, birth_month int",
        [(1990, 2), (1990, 3), (1990, 13), (2020, 3)],
    )
    ages = tuples(births.select("*", age_on(date(2020, 2, 1))))
    assert ages == [(1990, 2, 30), (1990, 3, 29), (1990, 13, None), (2020, 3, -1)]


@pytest.mark.parametrize(
    ("a", "b", "degrees"),
    [
        ((0, 179.5), (0, -179.5), 1),
        ((89, 0), (89, 180), 2),
        ((10, 20), (-10, -160), 180),
        ((90, 5), (90, 99), 0),
    ],
)
def test_distances_across_antimeridian_and_poles(spark, a, b, degrees):
    df = create_df(spark, "latitude double, longitude double", [a]).withColumn(
        "a", position()
    )
    df = df.withColumns({"latitude": lit(b[0]), "longitude": lit(b[1])})
    distance = df.select(distance_km(col("a"), position())).first()[0]
    assert distance == pytest.approx(math.radians(degrees) * EARTH_RADIUS_KM, abs=1e-9)


def test_split_address_requires_house_number_and_at_least_two_words(spark):
    addresses = create_df(
        spark,
        "address string",
        [("  012  Old   Mill Road ",), ("12 Main",), ("9B Tarn Way",)],
    )
    assert tuples(split_address(addresses).drop("address")) == [
        (None,) * 3,
        (None,) * 3,
        ("012", "Old Mill", "Road"),
    ]


def test_category_search_is_literal(spark):
    categories = create_df(
        spark,
        "mcc string, description string",
        [("0001", "Tea (A.B)"), ("0002", "Tea (AxB)")],
    )
    assert tuples(search_categories(categories, "(a.b").select("mcc")) == [("0001",)]
    assert tuples(
        search_categories(categories, code_range=("0002", "0002")).select("mcc")
    ) == [("0002",)]
