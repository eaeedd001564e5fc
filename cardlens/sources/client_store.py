"""Store transactions either partitioned or bucketed by client.

One partition folder per client suits exporting each client's history. For lookups, a bounded number of hash
buckets sorted by client is better: it produces a few large files regardless of the number of clients, and a
query still reads only the requested clients' buckets and, within those, only their row groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from cardlens.functions.activity import activity_aggs
from cardlens.session import estimate_input_bytes, preferring
from cardlens.sources.datasets import Datasets
from cardlens.sources.schemas import PAYMENT_COLUMNS
from cardlens.storage.files import Location
from cardlens.storage.keyed_folders import (
    has_manifest,
    read_partitioned_by_key,
    write_partitioned_by_key,
)
from cardlens.storage.store import Store

TABLE = "transactions"
KEY = ["transaction_id"]
BUCKET = "client_bucket"

MIN_BUCKETS, MAX_BUCKETS = 31, 30_011
BUCKET_BYTES = 4 * 2**30


def write_partitioned_by_client(
    transactions: DataFrame, store: Store, replace: bool = False
) -> None:
    """Write one Parquet partition `client_id=<id>` per client. A large client is split across several tasks."""
    _check_overwrite_allowed(store, replace)
    with store.commit(progress={"buckets": None}) as commit:
        if store.at().mounted_path():
            write_partitioned_by_key(
                transactions,
                "client_id",
                KEY,
                commit.folder_for(TABLE, transactions.schema, KEY),
            )
        else:
            commit.replace(
                TABLE, transactions.hint("rebalance", "client_id"), ["client_id"], KEY
            )


def write_bucketed_by_client(
    transactions: DataFrame,
    store: Store,
    buckets: int | None = None,
    replace: bool = False,
) -> None:
    """Write the transactions hash-bucketed by client. A large bucket is split across several tasks."""
    _check_overwrite_allowed(store, replace)
    # Default to an odd bucket count so that ids assigned in even increments still fill all buckets.
    buckets = (
        buckets
        or max(
            MIN_BUCKETS,
            min(estimate_input_bytes(transactions) // BUCKET_BYTES, MAX_BUCKETS),
        )
        | 1
    )
    bucketed = transactions.withColumn(BUCKET, pmod("client_id", lit(buckets))).hint(
        "rebalance", BUCKET
    )
    with store.commit(progress={"buckets": buckets}) as commit:
        commit.replace(
            TABLE, bucketed.sortWithinPartitions(BUCKET, "client_id"), [BUCKET], KEY
        )


def read_clients(
    store: Store, client_ids: Sequence[int] | None = None, columns: Sequence[str] = ()
) -> DataFrame:
    """Read the stored transactions of the given clients, or of all clients, from either layout.

    If `columns` is given, only those columns and `client_id` are read.
    """
    selected_columns = list(dict.fromkeys(["client_id", *columns]))
    if TABLE in store and has_manifest(store.spark, folder := store.folder_of(TABLE)):
        schema = StructType.fromJson(store.tables[TABLE].schema)
        read_schema = (
            StructType([schema[name] for name in selected_columns])
            if columns
            else schema
        )
        return read_partitioned_by_key(
            store.spark, folder, read_schema, "client_id", client_ids
        )
    # Limit partition discovery parallelism; Spark would otherwise start one listing task per client folder.
    listing_tasks = str(store.spark.sparkContext.defaultParallelism)
    with preferring(
        store.spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
    ):
        df = store.read(TABLE)
    if client_ids is not None:
        df = df.filter(col("client_id").isin(list(client_ids)))
        if buckets := store.progress["buckets"]:
            df = df.filter(
                col(BUCKET).isin({client_id % buckets for client_id in client_ids})
            )
    return df.select(*selected_columns) if columns else df.drop(BUCKET)


def _check_overwrite_allowed(store: Store, replace: bool) -> None:
    if not replace and Location(store.spark, store.path).names():
        raise FileExistsError(f"{store.path} exists; ask for it to be replaced.")


def run_write_transactions(
    spark: SparkSession, data: str, *, output: str | None = None, replace: bool = False
) -> DataFrame:
    """Write transactions partitioned by client and return a per-client summary of the written data."""
    store = Store(spark, output)
    write_partitioned_by_client(Datasets(spark, data).transactions(), store, replace)
    return (
        read_clients(store, columns=["ts", "amount"])
        .groupBy("client_id")
        .agg(*activity_aggs())
    )


def run_read_selected_clients(
    spark: SparkSession,
    data: str,
    *,
    client_ids: Sequence[int] = (0, 1, 10, -1),
    output: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Read the given clients' transactions from a store organized by client, populating it on first use."""
    store = Store(spark, output)
    if TABLE not in store:
        write_bucketed_by_client(
            Datasets(spark, data).transactions(*PAYMENT_COLUMNS), store, buckets
        )
    return read_clients(store, client_ids).select("transaction_id", *PAYMENT_COLUMNS)
