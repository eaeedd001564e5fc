"""Small edge-case datasets with ties, missing values, duplicates, boundary values and skew toward one client.

All people, addresses, payments and malformed files are synthetic test data.
"""

import math
import random
from datetime import date, datetime, timedelta

MAX_BIGINT_ID = 2**63 - 1
BUSY_CLIENT, BUSY_CARD = 7, 3
MCC_CODES = ["0500", "0742", "4111", "5812", "5999", "7999", "8000"]
CSV_HEADER = "transaction_id,card_id,ts,amount,mcc"
BYTE_ORDER_MARK = chr(0xFEFF)

EDGE_CASE_AMOUNTS = [None, "", "  ", "n/a", "$0", "-$5", "$-5.5", " $1,234.50 "]
EDGE_CASE_AMOUNTS += ["$4,56", "$7.891", "1e3", "$5\n", "\t5", "＄１２"]
POINTS = [(40.0 + i / 100, -70.0 - j / 50) for i in range(4) for j in range(4)]
EDGE_CASE_POINTS = [
    (0.0, 179.99),
    (-0.0, -179.99),
    (0.0, 180.0),
    (0.01, -180.0),
    (89.99, 0.0),
    (89.99, 180.0),
    (90.0, 45.0),
    (-40.0, 110.3),
    (40.05, -70.0),
    (91.0, 0.0),
    (math.nan, 1.0),
    (None, 1.0),
]
ADDRESSES = [
    "1 Élm Way",
    " 1  ÉLM way ",
    "007 Old Mill Road",
    "Box 9",
    "9B Tarn Way",
    '2 "A",\nB Row',
    "",
    "  ",
    None,
]

# Year and month boundaries, and the hours skipped or repeated by DST transitions in New York.
BASE_TIMESTAMPS = [
    "2018-12-31 23:30",
    "2019-03-10 01:30",
    "2019-05-09 01:30",
    "2019-10-31 23:00",
    "2019-11-03 00:30",
]
BASE_TIMESTAMPS += ["2019-12-31 23:00", "2020-01-31 23:00"]
OFFSET_SECONDS = [
    0,
    0,
    120,
    120.000001,
    900,
    1800,
    1800.000001,
    3599.999999,
    3600,
    5400,
    7200,
    86400,
    86399.999999,
]


def generate_edge_case_datasets(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    transactions = _generate_transactions(rng)
    return {
        "user_data": _add_duplicates(rng, _generate_users(rng)),
        "card_data": _add_duplicates(rng, _generate_cards(rng)),
        "transactions_data": _add_duplicates(rng, transactions + transactions[:1] * 60),
        "mcc_codes": [
            {"mcc": code, "description": f"ECONOMY {'.*é'[i % 3]}"}
            for i, code in enumerate(MCC_CODES)
        ],
        "mcc_files": _generate_lookup_files(),
        "client_files": _generate_client_files(rng),
        "user_updates": _add_duplicates(rng, _generate_updates(rng)),
        "transaction_fixes": _add_duplicates(rng, _generate_fixes(rng)),
        "fraud_reviews": _generate_reviews(rng, transactions),
    }


def _choose_value(rng: random.Random, typical_values: list, edge_cases: list):
    return rng.choice(edge_cases if rng.random() < 0.15 else typical_values)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def _time(rng: random.Random) -> datetime:
    return datetime.fromisoformat(rng.choice(BASE_TIMESTAMPS)) + timedelta(
        seconds=rng.choice(OFFSET_SECONDS)
    )


def _generate_profile(rng: random.Random, point: tuple | None = None) -> dict:
    latitude, longitude = point or rng.choice(POINTS[:1] * 8 + POINTS)
    return {
        "current_age": _choose_value(rng, [29, 30, 39], [None, -1]),
        "retirement_age": _choose_value(rng, [25, 65], [None, 9000, -3000, 2**31 - 1]),
        "birth_year": _choose_value(
            rng, [1990, 1980], [None, 0, 2021, 9999, 2**31 - 1]
        ),
        "birth_month": _choose_value(rng, [1, 2, 3], [None, 0, 13]),
        "gender": _choose_value(
            rng, ["Male", "Female"], [None, "", " male ", "FEMALE"]
        ),
        "address": rng.choice(ADDRESSES),
        "latitude": latitude,
        "longitude": longitude,
        "per_capita_income": _choose_value(rng, ["$20,000"], EDGE_CASE_AMOUNTS),
        "yearly_income": _choose_value(
            rng,
            ["$40,000", "40000.00", "$55,500"],
            [*EDGE_CASE_AMOUNTS, "$9,999,999,999,999,999.99"],
        ),
        "total_debt": _choose_value(
            rng, ["$1,000"], [*EDGE_CASE_AMOUNTS, "$10000000000000000.00"]
        ),
        "credit_score": _choose_value(rng, [300, 700, 850], [None, -1, 299, 851]),
        "num_credit_cards": _choose_value(rng, [0, 1, 2], [None]),
    }


def _generate_users(rng: random.Random) -> list[dict]:
    ids = [*range(40), MAX_BIGINT_ID, -1, 5, 5, None, None]
    geo_edge_cases = [
        {"id": 100 + i, **_generate_profile(rng, point)}
        for i, point in enumerate(EDGE_CASE_POINTS + EDGE_CASE_POINTS[:2])
    ]
    return [
        {"id": user_id, **_generate_profile(rng)} for user_id in ids
    ] + geo_edge_cases


def _generate_cards(rng: random.Random) -> list[dict]:
    cards = [
        {
            "card_id": card_id,
            "client_id": _choose_value(
                rng, [card_id if card_id < 40 else BUSY_CLIENT], [None, 999]
            ),
            "card_type": _choose_value(rng, ["Credit", "Debit"], [None, "", " credit"]),
            "credit_limit": _choose_value(rng, ["$20", "$30.00"], EDGE_CASE_AMOUNTS),
            "expires_on": _choose_value(
                rng, [date(2024, 1, 31), date(2019, 10, 31)], [None]
            ),
        }
        for card_id in range(70)
    ]
    cards[BUSY_CARD] |= {"client_id": BUSY_CLIENT, "credit_limit": "$100"}
    return cards


def _generate_payment(rng: random.Random) -> dict:
    client_id = (
        BUSY_CLIENT
        if rng.random() < 0.4
        else rng.choice([*range(30), 999, MAX_BIGINT_ID, -1])
    )
    client_card_id = BUSY_CARD if client_id == BUSY_CLIENT else client_id
    return {
        "client_id": client_id,
        "card_id": _choose_value(
            rng, [client_card_id], [None, 999, 999, None, rng.randrange(70)]
        ),
        "ts": _choose_value(rng, [_time(rng)], [None]),
        "amount": _choose_value(
            rng,
            ["$10.00", "10", "$10.0", "-$10.00", "$12.34"],
            [*EDGE_CASE_AMOUNTS, "$90,000.01"],
        ),
        "mcc": _choose_value(rng, MCC_CODES[:-1], [None, "", "742", "5812 ", "9999"]),
    }


def _generate_transactions(rng: random.Random) -> list[dict]:
    rows = [
        {
            **_generate_payment(rng),
            "merchant_id": _choose_value(rng, [1] * 6 + list(range(14)), [None]),
            "memo": _choose_value(
                rng,
                ["CORNER SHOP", "corner shop #2"],
                [None, "", 'Å "x"\n상점', "word " * 3000],
            ),
        }
        for _ in range(700)
    ]
    for card_id, gap_days in enumerate(
        [(0, 26, 35, 30), (0, 25, 30, 30), (0, 30, 30, 30, 36), (0, 0, 30, 30)]
    ):
        timestamps = [
            datetime(2019, 1, 5) + timedelta(days=sum(gap_days[: i + 1]))
            for i in range(len(gap_days))
        ]
        rows += [
            {
                "client_id": card_id,
                "card_id": card_id,
                "ts": ts,
                "amount": "$8.99",
                "merchant_id": 50,
            }
            for ts in timestamps
        ]
    delays = [0, 60, 86400, 86400.000001, -60, 45 * 86400]
    return [
        {
            "transaction_id": i,
            "posted_at": (row["ts"] or _time(rng))
            + timedelta(seconds=rng.choice(delays)),
            **row,
        }
        for i, row in enumerate(rows)
    ]


def _generate_updates(rng: random.Random) -> list[dict]:
    profile_pool = [_generate_profile(rng), _generate_profile(rng), {}]
    rows = []
    for update_id in range(150):
        deleted = rng.random() < 0.25
        user_id = (
            BUSY_CLIENT if rng.random() < 0.5 else rng.choice([*range(20), 500, 999])
        )
        profile = {} if deleted else rng.choice(profile_pool)
        rows.append(
            {
                "update_id": update_id,
                "changed_at": _time(rng),
                "deleted": deleted,
                "id": user_id,
                **profile,
            }
        )
    return rows


def _generate_fixes(rng: random.Random) -> list[dict]:
    rows = []
    for fix_id in range(120):
        voided = rng.random() < 0.3
        transaction_id = rng.choice([*range(40), *range(5000, 5010)])
        payment = {"client_id": 1} if voided else _generate_payment(rng)
        fixed_at = datetime(2020, 2, rng.randint(1, 3))
        rows.append(
            {
                "fix_id": fix_id,
                "transaction_id": transaction_id,
                "fixed_at": fixed_at,
                "voided": voided,
                **payment,
            }
        )
    return rows


def _generate_reviews(rng: random.Random, transactions: list[dict]) -> list[dict]:
    delays = [0, -0.000001, 3600, 30 * 86400, 30 * 86400 + 0.000001]
    reviewed = [
        *rng.sample(transactions[1:], 150),
        transactions[0],
        {"transaction_id": -5, "posted_at": _time(rng)},
    ]
    return [
        {
            "transaction_id": row["transaction_id"],
            "reviewed_at": row["posted_at"] + timedelta(seconds=rng.choice(delays)),
            "is_fraud": rng.random() < 0.1,
        }
        for row in reviewed
    ]


def _generate_lookup_files() -> list[dict]:
    contents = [
        '{\r\n  "0742": "Vets, \\"large\\" animals",\r\n  " 1 ": "Caf\\u00e9 \\ud83d\\ude00", "": ""\r\n}',
        '{"1": "same", "2": "same"}\n',
        '{"1": "same", "\\u0031": "same"}',
        '{"1": "a", "1": 5}',
        '{"1": null}',
        '{"1": {"2": "nested"}}',
        '{"1": "a"} {"2": "b"}',
        '{"1": "cut',
        "{'1': 'single quotes'}",
        '[{"1": "a"}]',
        " { } ",
        "null",
        "",
    ]
    return [
        {"file_path": f"release_{i}/codes.json", "content": content}
        for i, content in enumerate(contents)
    ]


def _generate_client_files(rng: random.Random) -> list[dict]:
    def generate_record() -> str:
        fields = [
            _choose_value(
                rng,
                [str(rng.randrange(60))],
                ["", "x", '"7"', "007", " 7", "9" * 18, "9" * 19, "-1", "７"],
            ),
            _choose_value(rng, ["3"], ["", '""', '"3', "3.0"]),
            _choose_value(
                rng,
                ["2020-02-29 23:59:59", "2019-03-10 02:30:00"],
                [
                    "",
                    "2020-02-30 00:00:00",
                    "2020-02-01 24:00:00",
                    "2020-2-1 1:00:00",
                    '"2020-02-01 00:00:00"',
                ],
            ),
            _choose_value(
                rng,
                ["$1.50", '"$1,234.00"', f"{rng.randrange(99)}"],
                ["", " $2 ", "n/a", "$1,234", 'a"b'],
            ),
            _choose_value(rng, ["0742"], ["", "5812 ", '"a,""b"""', '""', "1,extra"]),
        ]
        return _choose_value(
            rng, [",".join(fields)], ["", " ", ",".join(fields[:3]), CSV_HEADER]
        )

    def generate_csv() -> str:
        invalid_headers = [
            CSV_HEADER.upper(),
            "card_id,transaction_id,ts,amount,mcc",
            "",
        ]
        header = _choose_value(
            rng, [CSV_HEADER, BYTE_ORDER_MARK + CSV_HEADER], invalid_headers
        )
        return rng.choice(["\n", "\r\n"]).join(
            [header, *(generate_record() for _ in range(12))]
        )

    file_names = [
        f"client_{client_id}_transactions_data.csv"
        for client_id in ("0", "007", "10", "x1", "9" * 19)
    ]
    file_names += [
        "client_1_transactions_data.csv.bak",
        "my_client_1_transactions_data.csv",
    ]
    contents = [
        "",
        BYTE_ORDER_MARK,
        "\n",
        CSV_HEADER,
        CSV_HEADER + "\r\n",
        "99,,,,\n98,,,,",
        *(generate_csv() for _ in range(35)),
    ]
    return [
        {
            "file_path": f"batch_{i}/{file_names[i % len(file_names)] if i > 25 else rng.choice(file_names[:3])}",
            "delivered_at": datetime(2020, 3, rng.randint(1, 2)),
            "content": text,
        }
        for i, text in enumerate(contents)
    ]
