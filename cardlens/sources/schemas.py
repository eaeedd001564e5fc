"""Explicit schemas for every dataset. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
REAL = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DAY = DateType()
TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# Profile columns, excluding the ID. Money columns are strings in every raw dataset.
_PROFILE_FIELDS = dict(
    current_age=INT,
    retirement_age=INT,
    birth_year=INT,
    birth_month=INT,
    gender=TEXT,
    address=TEXT,
    latitude=REAL,
    longitude=REAL,
    per_capita_income=TEXT,
    yearly_income=TEXT,
    total_debt=TEXT,
    credit_score=INT,
    num_credit_cards=INT,
)

# Transaction columns that a correction overwrites.
_PAYMENT_FIELDS = dict(client_id=ID, card_id=ID, ts=TIME, amount=TEXT, mcc=TEXT)

PROFILE_COLUMNS = tuple(_PROFILE_FIELDS)
PAYMENT_COLUMNS = tuple(_PAYMENT_FIELDS)
PROFILE_MONEY_COLUMNS = ("per_capita_income", "yearly_income", "total_debt")
MONEY_COLUMNS = (*PROFILE_MONEY_COLUMNS, "credit_limit", "amount")

# Sort order for deduplicating delivered records: the last record per key is kept.
DELIVERY_ORDER = ("delivered_at", "file_path", "line")

SCHEMAS = {
    "user_data": _schema(id=ID, **_PROFILE_FIELDS),
    "card_data": _schema(
        card_id=ID, client_id=ID, card_type=TEXT, credit_limit=TEXT, expires_on=DAY
    ),
    "transactions_data": _schema(
        transaction_id=ID, **_PAYMENT_FIELDS, merchant_id=ID, memo=TEXT, posted_at=TIME
    ),
    "mcc_codes": _schema(mcc=TEXT, description=TEXT),
    "mcc_files": _schema(file_path=TEXT, content=TEXT),
    "client_files": _schema(file_path=TEXT, delivered_at=TIME, content=TEXT),
    "user_updates": _schema(
        update_id=ID, changed_at=TIME, deleted=FLAG, id=ID, **_PROFILE_FIELDS
    ),
    "transaction_fixes": _schema(
        fix_id=ID, transaction_id=ID, fixed_at=TIME, voided=FLAG, **_PAYMENT_FIELDS
    ),
    "fraud_reviews": _schema(transaction_id=ID, reviewed_at=TIME, is_fraud=FLAG),
}
