"""Load and audit the per-client CSV transaction files.

Each file is a row of `file_path`, `delivered_at` and `content`. The client id appears only in the file name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    when,
)

from cardlens.functions.columns import evaluate_once
from cardlens.functions.money import parse_money
from cardlens.functions.text import null_if_empty
from cardlens.sources.datasets import Datasets
from cardlens.sources.schemas import DELIVERY_ORDER
from cardlens.sources.whole_files import read_whole_files
from cardlens.storage.scratch import materialize
from cardlens.storage.store import Store

# The required file name and header of a client file.
FILE_NAME_PATTERN = r"(?:^|/)client_([0-9]{1,18})_transactions_data\.csv\z"
EXPECTED_HEADER = "transaction_id,card_id,ts,amount,mcc"
_BYTE_ORDER_MARK = r"^\x{FEFF}"

# Record format: transaction id, optional card id, optional timestamp and two text fields. Any may be double-quoted.
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TEXT_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'
RECORD_PATTERN = rf'^("?)([0-9]{{1,18}})\1,("?)([0-9]{{0,18}})\3,("?)({_TIMESTAMP_PATTERN})?\5,{_TEXT_FIELD_PATTERN},{_TEXT_FIELD_PATTERN}\z'
_FIELD_PER_LINE_REPLACEMENT = "$2\n$4\n$6\n$7$8\n$9$10"

RECORD_COLUMNS = (
    "file_path",
    "client_id",
    "transaction_id",
    "card_id",
    "ts",
    "amount",
    "mcc",
)
REJECT_COLUMNS = ("file_path", "line", "error", "text")


def validate_files(files: DataFrame) -> DataFrame:
    """Replace `content` with `client_id`, `status`, `first_line` and, if the status is `ok`, the remaining `lines`.

    The other statuses are `bad_name`, `empty` and `bad_header`. A file with reordered columns is
    rejected so that it is never read with swapped columns.
    """
    lines = split(regexp_replace("content", _BYTE_ORDER_MARK, ""), r"\r?\n")
    client_id = regexp_extract("file_path", FILE_NAME_PATTERN, 1).try_cast("bigint")
    first_line = col("lines")[0]
    status = (
        when(col("client_id").isNull(), "bad_name")
        .when((size("lines") == 1) & (first_line == ""), "empty")
        .when(first_line != EXPECTED_HEADER, "bad_header")
        .otherwise("ok")
    )
    return (
        files.withColumn("client_id", client_id)
        .withColumn("lines", evaluate_once(lines))
        .withColumns({"status": status, "first_line": first_line})
        .withColumn(
            "lines", when(col("status") == "ok", F.slice("lines", 2, size("lines")))
        )
        .drop("content")
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Return one row per line after the header, or a single row for a rejected or header-only file.

    `is_good` is true for a valid record, whose typed fields are populated, false for a malformed record, and null
    if the row has no record. An unparseable amount becomes null and does not invalidate its record.
    Lines are rebalanced across tasks before parsing, because one client's file may contain most of them.
    """
    # A single regex pass both validates and splits the record: only a match yields five fields.
    fields = split(
        regexp_replace("text", RECORD_PATTERN, _FIELD_PER_LINE_REPLACEMENT), "\n"
    )

    def get_field(index: int) -> Column:
        return get("fields", index)

    timestamp = get_field(2).try_cast("timestamp_ntz")
    is_record = col("line").isNotNull() & (col("text") != "")
    is_valid = (size("fields") == 5) & ((get_field(2) == "") | timestamp.isNotNull())
    return (
        validate_files(files)
        .select("*", posexplode_outer("lines").alias("line", "text"))
        .withColumn("text", coalesce("text", "first_line"))
        .drop("lines", "first_line")
        .hint("rebalance")
        .withColumn("fields", evaluate_once(fields))
        .select(
            "file_path",
            "delivered_at",
            "client_id",
            "status",
            coalesce(col("line") + 2, lit(1)).alias("line"),
            "text",
            when(is_record, is_valid).alias("is_good"),
            get_field(0).try_cast("bigint").alias("transaction_id"),
            get_field(1).try_cast("bigint").alias("card_id"),
            timestamp.alias("ts"),
            parse_money(get_field(3)).alias("amount"),
            null_if_empty(replace(get_field(4), lit('""'), lit('"'))).alias("mcc"),
        )
    )


def add_error_column(lines: DataFrame) -> DataFrame:
    """Filter `parse_lines` output to records and rejected files, and add `error`, which is null for a valid record."""
    is_rejected_file = col("status") != "ok"
    error = when(is_rejected_file, col("status")).when(~col("is_good"), "bad_record")
    return lines.filter(is_rejected_file | col("is_good").isNotNull()).withColumn(
        "error", error
    )


def get_rejected_records(lines: DataFrame) -> DataFrame:
    """Return `file_path`, `line`, `error` and `text` for rejected files and malformed records from `parse_lines`."""
    return add_error_column(lines).dropna(subset="error").select(*REJECT_COLUMNS)


def parse_and_materialize(files: DataFrame) -> DataFrame:
    """Materialize the output of `parse_lines` for reuse. Only rejected lines keep their text."""
    return materialize(
        parse_lines(files).withColumn(
            "text", when(col("is_good"), None).otherwise(col("text"))
        )
    )


def audit_client_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its client, status and counts of valid and malformed records."""
    return (
        parse_lines(files)
        .groupBy("file_path", "client_id", "status")
        .agg(
            count_if("is_good").alias("n_good"),
            count_if(~col("is_good")).alias("n_bad"),
        )
    )


def diff_resent_records(files: DataFrame) -> DataFrame:
    """Return the transactions whose last valid record differs from their first, with the fields that changed."""
    fields = ("client_id", "card_id", "ts", "amount", "mcc")
    version = struct(*DELIVERY_ORDER, *fields)
    changed_fields = [
        when(~col("first")[name].eqNullSafe(col("last")[name]), name) for name in fields
    ]
    return (
        parse_lines(files)
        .filter("is_good")
        .groupBy("transaction_id")
        .agg(
            count("*").alias("n_records"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
        .select(
            "transaction_id",
            "n_records",
            concat_ws(",", *changed_fields).alias("changed"),
            *[
                col(side)[name].alias(f"{side}_{name}")
                for name in ("file_path", "amount")
                for side in ("first", "last")
            ],
        )
        .filter(col("changed") != "")
    )


def store_client_files(files: DataFrame, store: Store) -> DataFrame:
    """Write valid records to `transactions` and return them; invalid input is written to `quarantine`.

    Files whose names do not match `FILE_NAME_PATTERN` are not meant for this job and are skipped.
    """
    lines = add_error_column(
        parse_lines(files.filter(col("file_path").rlike(FILE_NAME_PATTERN)))
    )
    table_columns = {
        "transactions": (*RECORD_COLUMNS, "delivered_at", "line"),
        "quarantine": REJECT_COLUMNS,
    }
    with store.commit() as commit:
        commit.split(
            lines,
            when(col("error").isNull(), "transactions").otherwise("quarantine"),
            table_columns,
        )
    return store.read("transactions").select(*RECORD_COLUMNS)


def load_client_folder(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load the per-client CSV files under a folder into one typed table, quarantining invalid input."""
    return store_client_files(read_whole_files(spark, folder), Store(spark, output))


def run_load_transactions(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Load the per-client CSV files in `client_files` into one typed table, quarantining invalid input."""
    return store_client_files(
        Datasets(spark, data).raw("client_files"), Store(spark, output)
    )


def run_audit_client_files(spark: SparkSession, data: str) -> DataFrame:
    """Report whether each delivered file can be loaded and how many of its records are valid."""
    return audit_client_files(Datasets(spark, data).raw("client_files"))


def run_resent_record_changes(spark: SparkSession, data: str) -> DataFrame:
    """Report the fields that suppliers changed when resending a transaction."""
    return diff_resent_records(Datasets(spark, data).raw("client_files"))
