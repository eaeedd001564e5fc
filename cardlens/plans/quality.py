"""Run data quality checks on the raw datasets and quarantine invalid transactions."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from cardlens.functions.columns import matching_labels, or_zero
from cardlens.functions.money import is_unreadable_money, parse_money
from cardlens.functions.people import CREDIT_SCORE_RANGE, SNAPSHOT_DATE, age_on
from cardlens.operators.skew import look_up, skew_lookup_join
from cardlens.sources.datasets import Datasets, cast_money_columns
from cardlens.sources.schemas import PROFILE_MONEY_COLUMNS
from cardlens.storage.scratch import discard, materialize
from cardlens.storage.store import Commit, Store

COPIES_PER_ROW = 10_000


def normalize_money(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse money strings as decimals and add `money_errors`, listing the columns that failed to parse."""
    errors = concat_ws(
        ",", *[when(is_unreadable_money(name), name) for name in columns]
    )
    return df.withColumns(
        {**{name: parse_money(name) for name in columns}, "money_errors": errors}
    )


def run_normalize_money(spark: SparkSession, data: str) -> DataFrame:
    """Parse the profiles' money strings as decimals and list the columns that failed to parse."""
    return normalize_money(
        Datasets(spark, data).raw("user_data").select("id", *PROFILE_MONEY_COLUMNS),
        PROFILE_MONEY_COLUMNS,
    )


def validate_users(
    raw_users: DataFrame, as_of: date, score_range: tuple[int, int] = CREDIT_SCORE_RANGE
) -> DataFrame:
    """Return `id` and `rule` for each rule a raw profile row violates. A null value can only violate `null_id`."""
    violations = matching_labels(
        null_id=col("id").isNull(),
        bad_month=~col("birth_month").between(1, 12),
        bad_coordinates=~col("latitude").between(-90, 90)
        | ~col("longitude").between(-180, 180),
        bad_money=greatest(*map(is_unreadable_money, PROFILE_MONEY_COLUMNS)),
        bad_score=~col("credit_score").between(*score_range),
        age_mismatch=col("current_age") != age_on(as_of),
    )
    # Report every row of a duplicated id. The rows are regenerated from their count, in chunks, to avoid a join.
    row_count = col("count")
    duplicates = (
        raw_users.groupBy("id")
        .count()
        .filter(col("id").isNotNull() & (row_count > 1))
        .withColumn(
            "done", explode(sequence(lit(0), row_count - 1, lit(COPIES_PER_ROW)))
        )
        .repartition("id", "done")
        .withColumn(
            "portion", least(row_count - col("done"), lit(COPIES_PER_ROW)).cast("int")
        )
        .select("id", explode(array_repeat(lit("duplicate_id"), "portion")))
    )
    return raw_users.select("id", explode(violations).alias("rule")).union(duplicates)


def run_validate_users(
    spark: SparkSession, data: str, *, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """List every rule violation in the raw profiles."""
    return validate_users(Datasets(spark, data).raw("user_data"), as_of)


def audit_card_counts(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the users whose `declared` card count differs from the `actual` count, with the `delta`."""
    card_counts = cards.groupBy(col("client_id").alias("id")).agg(
        count("*").alias("actual")
    )
    return (
        users.join(card_counts, "id", "left")
        .select("id", col("num_credit_cards").alias("declared"), or_zero("actual"))
        .withColumn("delta", col("actual") - col("declared"))
        .filter(col("delta") != 0)
    )


def run_audit_card_counts(spark: SparkSession, data: str) -> DataFrame:
    """Find users whose declared number of cards differs from the cards on file."""
    datasets = Datasets(spark, data)
    return audit_card_counts(datasets.users(), datasets.cards("client_id"))


def _with_reference_violations(
    transactions: DataFrame, cards: DataFrame, user_ids: DataFrame
) -> DataFrame:
    """Add the flags `unknown_user`, `unknown_card` and `wrong_owner`.

    Each distinct (client, card) pair is validated once. Transactions are then joined once, to the invalid pairs only.
    """
    flags = ["unknown_user", "unknown_card", "wrong_owner"]
    join_keys = ["client_id", "card_id"]
    known_users = user_ids.select(
        col("id").alias("client_id"), lit(False).alias("unknown_user")
    )
    known_cards = cards.select(
        "card_id", col("client_id").alias("owner"), lit(False).alias("unknown_card")
    )
    pairs = materialize(transactions.select(*join_keys).distinct())
    invalid_pairs = materialize(
        skew_lookup_join(
            pairs, {"client_id": known_users, "card_id": known_cards}, join_keys
        )
        .fillna(True, ["unknown_user", "unknown_card"])
        .withColumn("wrong_owner", col("owner") != col("client_id"))
        .filter(col("unknown_user") | col("unknown_card") | col("wrong_owner"))
        # A struct key makes the join null-safe: a pair still matches if one of its ids is null.
        .select(struct(*join_keys).alias("_link"), *flags)
    )
    discard(pairs)
    keyed = transactions.withColumn("_link", struct(*join_keys))
    return (
        look_up(keyed, invalid_pairs, ["_link"], ["transaction_id"])
        .drop("_link")
        .fillna(False, flags)
    )


def audit_references(
    transactions: DataFrame,
    cards: DataFrame,
    user_ids: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Return `rule` and `row_id` for each unmatched foreign key or owner mismatch in cards and transactions."""
    orphan_cards = look_up(
        cards, user_ids.toDF("client_id"), ["client_id"], ["card_id"], "left_anti"
    )
    violations = matching_labels(
        tx_unknown_user=col("unknown_user"),
        tx_unknown_card=col("unknown_card"),
        tx_unknown_mcc=col("listed").isNull(),
        tx_wrong_owner=col("wrong_owner"),
    )
    return (
        _with_reference_violations(transactions, cards, user_ids)
        .join(categories.select("mcc", lit(True).alias("listed")), "mcc", "left")
        .select(
            explode(violations).alias("rule"), col("transaction_id").alias("row_id")
        )
        .union(orphan_cards.select(lit("card_unknown_user"), "card_id"))
    )


def run_audit_references(spark: SparkSession, data: str) -> DataFrame:
    """List cards and transactions that reference missing users, cards or categories, or another client's card."""
    datasets = Datasets(spark, data)
    transactions = datasets.transactions("client_id", "card_id", "mcc")
    return audit_references(
        transactions,
        datasets.cards("client_id"),
        datasets.user_ids(),
        datasets.categories(),
    )


def with_status(
    transactions: DataFrame, cards: DataFrame, user_ids: DataFrame
) -> DataFrame:
    """Add `status` to typed transactions: the first failed check, or `clean` if all checks pass."""
    status = (
        when(col("ts").isNull(), "no_time")
        .when(col("amount").isNull(), "bad_amount")
        .when(col("unknown_user"), "unknown_user")
        .when(col("unknown_card"), "unknown_card")
        .when(col("wrong_owner"), "wrong_owner")
        .otherwise("clean")
    )
    return _with_reference_violations(transactions, cards, user_ids).select(
        *transactions.columns, status.alias("status")
    )


def write_curated_tables(
    commit: Commit,
    df: DataFrame,
    clean_columns: Sequence[str],
    quarantine_columns: Sequence[str],
) -> None:
    """Write the output of `with_status` to the `clean` and `quarantine` tables, with the given columns."""
    target_table = when(col("status") == "clean", "clean").otherwise("quarantine")
    commit.split(
        df,
        target_table,
        {"clean": clean_columns, "quarantine": quarantine_columns},
        key=["transaction_id"],
    )


def run_curate_transactions(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Write the typed `clean` table and the raw `quarantine` table, and return the status of every transaction.

    The quarantine table includes `status` and keeps the unparsed amount in `raw_amount`.
    """
    datasets = Datasets(spark, data)
    store = Store(spark, output)
    raw = datasets.raw("transactions_data")
    deduplicated = raw.groupBy(*raw.columns).agg(count("*").alias("copies"))
    typed = cast_money_columns(deduplicated.withColumn("raw_amount", col("amount")))
    validated = with_status(typed, datasets.cards("client_id"), datasets.user_ids())
    with store.commit() as commit:
        write_curated_tables(
            commit, validated, deduplicated.columns, validated.drop("amount").columns
        )
    clean = store.read("clean").select(
        "transaction_id", "copies", lit("clean").alias("status")
    )
    return clean.union(store.read("quarantine").select(*clean.columns))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, top value frequency and maximum string length.

    All columns are profiled in one scan and one shuffle, and only value counts are shuffled.
    """
    dtypes = list(dict.fromkeys(dtype for _, dtype in df.dtypes))
    value_fields = {dtype: f"value{i}" for i, dtype in enumerate(dtypes)}
    cells = [
        struct(
            lit(index).alias("column"),
            df[name].isNull().alias("is_null"),
            *[
                (df[name] if dtype == column_dtype else lit(None).cast(dtype)).alias(
                    field
                )
                for dtype, field in value_fields.items()
            ],
        )
        for index, (name, column_dtype) in enumerate(df.dtypes)
    ]
    value_counts = (
        df.select(inline(array(*cells)))
        .groupBy("column", "is_null", *value_fields.values())
        .count()
    )
    # Add a null count of zero for every column so that an empty table still lists its columns.
    zero_counts = df.sparkSession.range(len(cells), numPartitions=1).select(
        col("id").cast("int").alias("column"),
        lit(True).alias("is_null"),
        lit(0).alias("count"),
    )
    non_null_count = when(col("is_null"), 0).otherwise(col("count"))
    length = (
        F.length(value_fields["string"])
        if "string" in value_fields
        else lit(None).cast("int")
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(get(lit(df.columns), "column").alias("column_name"))
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(col("count") - non_null_count).alias("n_null"),
            count_if(~col("is_null")).alias("n_distinct"),
            F.max(non_null_count).alias("top_count"),
            F.max(length).alias("max_length"),
        )
    )


def run_profile_columns(
    spark: SparkSession,
    data: str,
    *,
    tables: Sequence[str] = ("user_data", "card_data", "transactions_data"),
) -> DataFrame:
    """Profile every column of the raw datasets: nulls, distinct values, skew and length."""
    datasets = Datasets(spark, data)
    profiles = [
        profile_columns(datasets.raw(name)).select(lit(name).alias("table_name"), "*")
        for name in tables
    ]
    return reduce(DataFrame.union, profiles)
