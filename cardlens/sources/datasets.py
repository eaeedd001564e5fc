"""Read datasets from folders and stores, either raw or in the typed, deduplicated form that most jobs use."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cardlens.functions.money import parse_money
from cardlens.operators.batches import deduplicate_locally
from cardlens.operators.ranks import last_per_key
from cardlens.session import shuffle_partitions
from cardlens.sources.schemas import (
    DELIVERY_ORDER,
    MONEY_COLUMNS,
    PROFILE_COLUMNS,
    SCHEMAS,
)
from cardlens.storage.files import Location
from cardlens.storage.store import Store

BATCH_BYTES_PER_PARTITION = 64 * 2**20

# The table name that loaders and other jobs use for each dataset, and the keys used to keep only the latest delivery.
STORED_TABLE_NAMES = dict(
    user_data="users",
    card_data="cards",
    transactions_data="transactions",
    mcc_codes="categories",
)
DEDUP_KEYS = {"transactions_data": ["transaction_id"], "mcc_codes": ["mcc"]}


def cast_money_columns(df: DataFrame) -> DataFrame:
    """Parse every money column present in the DataFrame as a decimal."""
    return df.withColumns(
        {name: parse_money(name) for name in MONEY_COLUMNS if name in df.columns}
    )


def deduplicate_records(raw: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one typed row per key, assuming that rows with the same key are exact duplicates.

    Pass the required columns so that only those are read and shuffled. Grouping by all of them, rather than
    by the key alone, keeps this a hash aggregate and allows predicate pushdown. Money columns are the exception,
    because every filter on them that was pushed down would parse the string again.
    """
    selected_columns = [key, *columns] if columns else raw.columns
    money_aggs = [
        F.max(parse_money(name)).alias(name)
        for name in selected_columns
        if name in MONEY_COLUMNS
    ]
    if not money_aggs:
        return raw.select(*selected_columns).distinct()
    return (
        raw.groupBy(*[name for name in selected_columns if name not in MONEY_COLUMNS])
        .agg(*money_aggs)
        .select(*selected_columns)
    )


def get_unambiguous_users(raw: DataFrame) -> DataFrame:
    """Return one typed profile per non-null id, dropping ids with conflicting rows."""
    profile = struct(*PROFILE_COLUMNS)
    bounds = (
        raw.dropna(subset="id")
        .groupBy("id")
        .agg(F.min(profile).alias("low"), F.max(profile).alias("high"))
    )
    return cast_money_columns(
        bounds.filter(col("low") == col("high")).select("id", "low.*")
    )


class Datasets:
    """Reader for datasets in comma-separated sources. Each dataset is read from the first source that contains it.

    A source is a folder with one Parquet file or folder `<dataset>.parquet` per dataset, a store written by loaders or
    other jobs, or a single stored table given as `<dataset>=<store>/<table>`. A stored table may lack columns; a job
    that needs a missing column fails. If it holds several deliveries of a transaction or MCC, the latest is used.
    """

    def __init__(
        self, spark: SparkSession, sources: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self.sources = [source.rstrip("/") for source in sources.split(",")]
        self.files_per_batch = files_per_batch

    def raw(self, name: str) -> DataFrame:
        """Read a raw dataset with its declared schema."""
        folder, table = self._locate(name)
        if table is None:
            return self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            )
        df, _ = self._stored(name, folder, table)
        return df.select(
            *[df[column].cast(SCHEMAS[name][column].dataType) for column in df.columns]
        )

    def typed(self, name: str) -> DataFrame:
        """Read a dataset with money columns as decimals and duplicates kept, for jobs unaffected by duplicates."""
        return cast_money_columns(self.raw(name))

    def stream(self, name: str, at_once: bool = False) -> DataFrame:
        """Read a dataset as a file stream.

        Each micro-batch takes up to `files_per_batch` files if that is set, otherwise all available files if
        `at_once` is true. By default, its size limit scales with the number of shuffle partitions.
        """
        folder, table = self._locate(name)
        if table is not None:
            raise ValueError(
                f"A stream follows the files of {name}.parquet; it cannot follow a table in {folder}."
            )
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif not at_once:
            reader = reader.option(
                "maxBytesPerTrigger",
                BATCH_BYTES_PER_PARTITION * shuffle_partitions(self.spark),
            )
        # The file stream source rejects a single-file path, but accepts a glob that matches a file or a folder.
        folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
        return reader.parquet(f"{folder}/{name}[.]parquet")

    def transactions(self, *columns: str) -> DataFrame:
        """Return deduplicated transactions with `transaction_id` and the given columns (all columns by default)."""
        folder, table = self._locate("transactions_data")
        if table is not None:
            df, is_distinct = self._stored("transactions_data", folder, table)
            if is_distinct:
                return df.select("transaction_id", *columns) if columns else df
        return deduplicate_records(
            self.raw("transactions_data"), "transaction_id", *columns
        )

    def arriving(self, *columns: str) -> DataFrame:
        """Stream deduplicated transactions, emitting each one when it first arrives."""
        df = self.stream("transactions_data").select("transaction_id", *columns)
        return cast_money_columns(
            deduplicate_locally(df, "transaction_id").dropDuplicates(["transaction_id"])
        )

    def visits(self) -> DataFrame:
        """Return the distinct non-null (`client_id`, `merchant_id`) pairs in the transactions."""
        return (
            self.raw("transactions_data")
            .select("client_id", "merchant_id")
            .dropna()
            .distinct()
        )

    def cards(self, *columns: str) -> DataFrame:
        """Return deduplicated cards with `card_id` and the given columns (all columns by default)."""
        return deduplicate_records(self.raw("card_data"), "card_id", *columns)

    def card_ids(self) -> DataFrame:
        """Return the distinct `card_id` values."""
        return self.raw("card_data").select("card_id").distinct()

    def users(self) -> DataFrame:
        """Return the typed profile of every id that has exactly one distinct profile."""
        return get_unambiguous_users(self.raw("user_data"))

    def user_ids(self) -> DataFrame:
        """Return the distinct non-null `id` values, including ids with conflicting rows."""
        return self.raw("user_data").select("id").dropna().distinct()

    def user_updates(self, *columns: str) -> DataFrame:
        """Return deduplicated updates with `update_id`, `changed_at`, `deleted`, `id` and the given profile columns."""
        return deduplicate_records(
            self.raw("user_updates"),
            "update_id",
            "changed_at",
            "deleted",
            "id",
            *columns,
        )

    def categories(self) -> DataFrame:
        """Return the lookup table of `mcc` and `description`."""
        return self.raw("mcc_codes")

    def _locate(self, name: str) -> tuple[str, str | None]:
        """Return the folder that contains a dataset, and the table name if that folder is a store."""
        for source in self.sources:
            dataset, _, path = source.partition("=")
            if path and dataset in SCHEMAS:
                if dataset == name:
                    return tuple(path.rsplit("/", 1))
            elif Location(self.spark, f"{source}/{name}.parquet").exists():
                return source, None
            elif (
                tables := {name, STORED_TABLE_NAMES.get(name)}
                & Store(self.spark, source).tables.keys()
            ):
                return source, min(tables)
        raise FileNotFoundError(
            f"There is no dataset {name} in {' or '.join(self.sources)}."
        )

    def _stored(self, name: str, folder: str, table: str) -> tuple[DataFrame, bool]:
        """Return the dataset's columns from a stored table, and whether the rows are known to be deduplicated."""
        store = Store(self.spark, folder)
        key = DEDUP_KEYS.get(name)
        df, is_distinct = store.read(table), store.tables[table].key == key
        order_columns = [column for column in DELIVERY_ORDER if column in df.columns]
        if key and order_columns and not is_distinct:
            df, is_distinct = last_per_key(df, key, order_columns), True
        return (
            df.select(
                *[column for column in SCHEMAS[name].names if column in df.columns]
            ),
            is_distinct,
        )
