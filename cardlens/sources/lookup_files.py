"""Load releases of the category lookup: JSON objects that map each code to its description."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode_outer,
    from_json,
    map_keys,
    size,
    when,
)

from cardlens.functions.columns import evaluate_once
from cardlens.sources.datasets import Datasets
from cardlens.sources.whole_files import read_whole_files
from cardlens.storage.store import Store

# Matches a single JSON object whose values are all strings. Spark's parser alone is too lenient: it coerces
# other values to strings and ignores trailing content.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_ENTRY_PATTERN = f"{_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}{_STRING_PATTERN}{_WHITESPACE_PATTERN}"
LOOKUP_PATTERN = rf"^{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}(?:{_ENTRY_PATTERN}(?:,{_WHITESPACE_PATTERN}{_ENTRY_PATTERN})*+)?\}}{_WHITESPACE_PATTERN}\z"


def parse_lookup_files(files_df: DataFrame) -> DataFrame:
    """Parse rows of `file_path` and `content` into `file_path`, `mcc`, `description` and `error`.

    Validation is per file. A valid file produces one row per entry. A rejected file produces a single row
    with the error `malformed` or `repeated_code`; duplicate codes would cause join fan-out.
    """
    entries = when(
        col("content").rlike(LOOKUP_PATTERN), from_json("content", "map<string,string>")
    )
    codes = map_keys("entries")
    error = when(col("entries").isNull(), "malformed").when(
        size(array_distinct(codes)) < size(codes), "repeated_code"
    )
    valid_entries = when(col("error").isNull(), col("entries"))
    return (
        files_df.select("file_path", evaluate_once(entries).alias("entries"))
        .withColumn("error", error)
        .select(
            "file_path",
            explode_outer(valid_entries).alias("mcc", "description"),
            "error",
        )
        .filter(col("mcc").isNotNull() | col("error").isNotNull())
    )


def store_lookup_files(files_df: DataFrame, store: Store) -> DataFrame:
    """Write the `categories` and `refused_files` tables and return their union."""
    parsed_df = parse_lookup_files(files_df)
    with store.commit() as commit:
        commit.replace(
            "categories", parsed_df.filter(col("error").isNull()).drop("error")
        )
        commit.replace(
            "refused_files",
            parsed_df.filter(col("error").isNotNull()).select("file_path", "error"),
        )
    return store.read("categories").unionByName(
        store.read("refused_files"), allowMissingColumns=True
    )


def load_lookup_folder(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Load the JSON lookup files under a directory, rejecting files that are malformed or have duplicate codes."""
    return store_lookup_files(read_whole_files(spark, folder), Store(spark, output))


def run_load_mcc(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the lookup releases in `mcc_files`, rejecting files that are malformed or have duplicate codes."""
    return store_lookup_files(
        Datasets(spark, data_dir).raw("mcc_files"), Store(spark, output)
    )
