"""Store users, cards and transactions co-bucketed by client, so that joins on the client need no shuffle.

Spark reads each bucket in a single task, which a very large client would overload. These skewed clients are therefore
stored in a separate partition in all three tables. `apply_by_client_size` runs a transformation over a bucketed scan
for regular clients, and over a non-bucketed scan of those partitions for large clients.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cardlens.operators.skew import heavy_keys
from cardlens.session import estimate_input_bytes
from cardlens.sources.datasets import Datasets
from cardlens.storage.buckets import read_bucketed, write_bucketed
from cardlens.storage.store import Store

IS_LARGE_COLUMN = "large_client"
BUCKETS = "client_tables.buckets"

# The client id column and the primary key of each table.
TABLE_KEYS = {
    "users": ("id", "id"),
    "cards": ("client_id", "card_id"),
    "transactions": ("client_id", "transaction_id"),
}

BUCKET_BYTES = 2**30
MIN_BUCKETS, MAX_BUCKETS = 8, 2**16


def store_client_tables(
    datasets: Datasets, store: Store, buckets: int | None = None
) -> None:
    """Overwrite the typed `users`, `cards` and `transactions` tables in one commit.

    By default, `buckets` is derived from the estimated size of the transactions.
    """
    tables = {
        "users": datasets.users(),
        "cards": datasets.cards(),
        "transactions": datasets.transactions(),
    }
    estimated_buckets = estimate_input_bytes(tables["transactions"]) // BUCKET_BYTES
    buckets = buckets or min(
        max(MIN_BUCKETS, 2 ** estimated_buckets.bit_length()), MAX_BUCKETS
    )
    transaction_keys = datasets.raw("transactions_data").select(
        *TABLE_KEYS["transactions"]
    )
    large_clients = heavy_keys(
        transaction_keys.union(datasets.raw("card_data").select(*TABLE_KEYS["cards"])),
        ["client_id"],
        ["transaction_id"],
    )
    with store.commit(progress={BUCKETS: buckets}) as commit:
        for name, (client_key, primary_key) in TABLE_KEYS.items():
            df = (
                large_clients.attach(tables[name], [client_key])
                if large_clients
                else tables[name].withColumn("_parts", lit(None))
            )
            df = df.withColumn(IS_LARGE_COLUMN, col("_parts").isNotNull()).drop(
                "_parts"
            )
            folder = commit.folder_for(name, df.schema, [primary_key]).qualified()
            write_bucketed(df, folder, client_key, buckets, [IS_LARGE_COLUMN])


def read_client_table(store: Store, name: str) -> DataFrame:
    """Read a full table with its bucketing metadata, so that joins and aggregations by client need no shuffle."""
    schema = StructType.fromJson(store.tables[name].schema)
    folder = store.folder_of(name).qualified()
    buckets = store.progress[BUCKETS]
    return read_bucketed(
        store.spark, folder, schema, TABLE_KEYS[name][0], buckets, [IS_LARGE_COLUMN]
    )


def apply_by_client_size(
    store: Store, transform: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform(users, cards, transactions)` to regular and large clients separately, and union the results."""
    regular_dfs = [
        read_client_table(store, name)
        .filter(~col(IS_LARGE_COLUMN))
        .drop(IS_LARGE_COLUMN)
        for name in TABLE_KEYS
    ]
    large_dfs = [
        store.read(name).filter(col(IS_LARGE_COLUMN)).drop(IS_LARGE_COLUMN)
        for name in TABLE_KEYS
    ]
    return transform(*regular_dfs).unionByName(transform(*large_dfs))
