"""Load well-formed profile, card and transaction files in CSV, JSON Lines or Parquet format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    bool_or,
    count,
    json_object_keys,
    lit,
    regexp_extract,
    size,
    when,
)
from pyspark.sql.types import StructField, StructType

from cardlens.functions.text import null_if_empty
from cardlens.sources.datasets import cast_money_columns
from cardlens.sources.schemas import PAYMENT_COLUMNS, SCHEMAS
from cardlens.storage.store import Store

# Reader options per format. A CSV header must match the schema, as its columns would otherwise bind by
# position, and a type mismatch fails the load instead of producing a null.
READ_OPTIONS = {
    "csv": {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "escape": '"',
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}

# Writer options that let every value round-trip unchanged.
WRITE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
    "parquet": {},
}

REQUIRED_CARD_COLUMNS = ("card_id", "client_id")

# Path pattern and default schema of a client dataset: a file or directory whose name contains the client ID.
CLIENT_DATASET_PATTERN = (
    r"/client_([0-9]{1,18})_transactions_data(?:\.(?:csv|jsonl?|parquet))?(?:/[^/]*)?\z"
)
CLIENT_DATASET_SCHEMA = (
    "transaction_id bigint, card_id bigint, ts timestamp_ntz, amount string, mcc string"
)


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "csv",
    **options: object,
) -> DataFrame:
    """Read the files at `path`, converting empty strings to null in every format. Other values are unchanged."""
    if file_format not in READ_OPTIONS:
        raise ValueError(
            f"Unknown format {file_format!r}; use one of {', '.join(READ_OPTIONS)}."
        )
    df = spark.read.load(
        path, file_format, schema, **READ_OPTIONS[file_format] | options
    )
    return df.withColumns(
        {
            name: null_if_empty(f"`{name}`")
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def require_columns(
    spark: SparkSession,
    path: str,
    file_format: str,
    required_schema: StructType,
    file_filter: Column | bool = True,
) -> None:
    """Raise ValueError if required columns are missing. For Parquet and JSON, Spark would silently read them as null.

    Every Parquet file must contain them. JSON writers may omit null fields, so one record with the field is enough.
    CSV headers are validated on read. `file_filter` is a predicate on `_metadata`.
    """
    file_path, missing = path, []
    if file_format == "parquet":
        file_path, missing = _find_incomplete_parquet_file(
            spark, path, required_schema, file_filter
        ) or (path, [])
    elif file_format == "json":
        keys_df = (
            spark.read.text(path)
            .filter(lit(file_filter))
            .select(json_object_keys("value").alias("keys"))
        )
        presence = keys_df.agg(
            *[bool_or(array_contains("keys", name)) for name in required_schema.names]
        ).first()
        missing = [
            name
            for name, is_present in zip(required_schema.names, presence)
            if is_present is False
        ]
    if missing:
        raise ValueError(f"{file_path} lacks {' and '.join(missing)}.")


def write_files(df: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write a DataFrame to a new directory with options compatible with `read_files`."""
    df.write.save(path, file_format, **WRITE_OPTIONS[file_format])


def load_users(
    spark: SparkSession,
    path: str,
    *,
    output: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Load profile files into the `users` table, keeping every row and leaving money columns as strings."""
    users_df = read_files(spark, path, SCHEMAS["user_data"], file_format)
    require_columns(spark, path, file_format, users_df.select("id").schema)
    return Store(spark, output).publish("users", users_df)


def load_cards(
    spark: SparkSession,
    path: str,
    *,
    output: str | None = None,
    file_format: str = "csv",
    schema: str | StructType | None = None,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a supplier's card files into the `cards` table, renaming the required columns and keeping the rest.

    `schema` defaults to the standard card schema, using the source column names from `rename`.
    """
    source_names = {target: source for source, target in (rename or {}).items()}
    default_schema = StructType(
        [
            StructField(source_names.get(f.name, f.name), f.dataType)
            for f in SCHEMAS["card_data"]
        ]
    )
    source_df = read_files(spark, path, schema or default_schema, file_format)
    cards_df = _rename_columns(source_df, rename, REQUIRED_CARD_COLUMNS)
    require_columns(
        spark,
        path,
        file_format,
        _get_source_schema(source_df, rename, REQUIRED_CARD_COLUMNS),
    )
    return Store(spark, output).publish("cards", cards_df)


def load_client_datasets(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    file_format: str = "csv",
    schema: str | StructType = CLIENT_DATASET_SCHEMA,
    rename: Mapping[str, str] | None = None,
    client_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Load the `client_<id>_transactions_data` datasets of all or selected clients into the `transactions` table.

    Uses a single scan that splits large files across tasks and prunes the files of unselected clients.
    A malformed record fails the load; `load_client_folder` quarantines such records instead.
    """
    path = f"{folder}/client_*_transactions_data*"
    source_df = read_files(spark, path, schema, file_format, multiLine=False)
    client_id = regexp_extract(
        "_metadata.file_path", CLIENT_DATASET_PATTERN, 1
    ).try_cast("bigint")
    client_filter = (
        client_id.isNotNull()
        if client_ids is None
        else client_id.isin(list(client_ids))
    )
    df = source_df.filter(client_filter).withColumn("client_id", client_id)
    df = _rename_columns(df, rename, ("transaction_id", *PAYMENT_COLUMNS))
    require_columns(
        spark,
        path,
        file_format,
        _get_source_schema(source_df, rename, ["transaction_id"]),
        client_filter,
    )
    return Store(spark, output).publish("transactions", cast_money_columns(df))


def _find_incomplete_parquet_file(
    spark: SparkSession,
    path: str,
    required_schema: StructType,
    file_filter: Column | bool,
) -> Row | None:
    """Return the path and missing columns of the first non-empty file that lacks required columns, or None.

    Spark applies a column default only to files that lack the column. A column is therefore missing if it has
    non-null values only when read with a default. The check runs on the executors, so it scales to any number of files.
    """

    def find_non_null_columns(schema: StructType, alias: str) -> DataFrame:
        non_null_cols = array_compact(
            array(*[when(count(f"`{name}`") > 0, name) for name in schema.names])
        )
        df = spark.read.schema(schema).parquet(path).filter(lit(file_filter))
        return df.groupBy("_metadata.file_path").agg(non_null_cols.alias(alias))

    def with_default(field: StructField) -> StructField:
        default_expr = f"CAST('0' AS {field.dataType.simpleString()})"
        return StructField(
            field.name, field.dataType, metadata={"EXISTS_DEFAULT": default_expr}
        )

    candidates_df = find_non_null_columns(required_schema, "stored").filter(
        size("stored") < len(required_schema)
    )
    if candidates_df.isEmpty():
        return None
    joined_df = candidates_df.join(
        find_non_null_columns(
            StructType(list(map(with_default, required_schema))), "defaulted"
        ),
        "file_path",
    )
    missing_df = joined_df.select(
        "file_path", array_except("defaulted", "stored").alias("missing")
    )
    return missing_df.filter(size("missing") > 0).orderBy("file_path").first()


def _rename_columns(
    df: DataFrame, rename: Mapping[str, str] | None, required_cols: Sequence[str]
) -> DataFrame:
    df = df.withColumnsRenamed(dict(rename or {}))
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise ValueError(
            f"The files lack {' and '.join(missing)} after renaming; they have {df.columns}."
        )
    return df


def _get_source_schema(
    df: DataFrame, rename: Mapping[str, str] | None, target_cols: Sequence[str]
) -> StructType:
    """Return the schema of the source columns that map to `target_cols` after renaming."""
    return StructType(
        [
            field
            for field in df.schema
            if (rename or {}).get(field.name, field.name) in target_cols
        ]
    )
