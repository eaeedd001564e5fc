"""Write streams to stored tables with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardlens.session import is_local, preferring
from cardlens.storage.scratch import discard, materialize
from cardlens.storage.store import Commit, Store

# Writes one batch's rows as part of a commit.
Sink = Callable[[DataFrame, Commit], None]

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Without Hadoop's native library, the default manager starts several shell commands for every file that it renames.
LOCAL_MODE_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def store_once(
    store: Store, name: str, sink: Sink, rows: DataFrame, batch: int
) -> None:
    """Write a batch to the sink idempotently. Its id is committed with the data, so a replay is not written twice."""
    last_batch_key = f"{name}.last_batch"
    if batch <= store.progress.get(last_batch_key, -1):
        # The batch is already committed, but Spark only saves the streaming state if the rows are evaluated.
        rows.write.format("noop").mode("append").save()
        return
    with store.commit(progress={last_batch_key: batch}) as commit:
        sink(rows, commit)


def get_checkpoint_path(store: Store, name: str) -> str:
    """Return the checkpoint directory that holds the named stream's offsets and state."""
    return store.at("_streams", name).path


@contextmanager
def running(
    writer: DataStreamWriter, store: Store, name: str
) -> Iterator[StreamingQuery]:
    """Start or resume a streaming query from its checkpoint in the store, and stop it on exit."""
    spark = store.spark
    # Every shuffle partition gets its own state store, so more than one per core is wasteful in local mode.
    local_config = LOCAL_MODE_CONFIG | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with preferring(
        spark,
        STATE_STORE_CONFIG | local_config if is_local(spark) else STATE_STORE_CONFIG,
    ):
        query = writer.option(
            "checkpointLocation", get_checkpoint_path(store, name)
        ).start()
        try:
            yield query
        finally:
            query.stop()


def process_available_batches(
    stream: DataFrame, store: Store, name: str, sink: Sink
) -> None:
    """Pass each batch's new or updated rows to the sink until all available files are processed."""
    writer = stream.writeStream.foreachBatch(
        lambda rows, batch: store_once(store, name, sink, rows, batch)
    )
    with running(
        writer.outputMode("update").trigger(availableNow=True), store, name
    ) as query:
        query.awaitTermination()


def merge_batches(stream: DataFrame, store: Store, table: str, sink: Sink) -> DataFrame:
    """Run `process_available_batches` and return the sink's table, which is empty until the first file arrives."""
    process_available_batches(stream, store, table, sink)
    if table not in store:
        with store.commit() as commit:
            sink(store.spark.createDataFrame([], stream.schema).limit(0), commit)
    return store.read(table)


def filter_to_batch_range(stored: DataFrame, batch: DataFrame, name: str) -> DataFrame:
    """Filter stored rows to the batch's min/max of a column. Ids increase over time, so scans skip most older data."""
    return stored.filter(
        col(name).between(*batch.agg(F.min(name), F.max(name)).first())
    )


def insert_if_absent(
    commit: Commit, table: str, rows: DataFrame, key_cols: Sequence[str]
) -> None:
    """Append rows whose key is not in the table, scanning only the batch's range of the first key column."""
    if table not in commit.tables:
        commit.append(table, rows)
        return
    stored = commit.read(table)
    incoming = materialize(rows, stored.sparkSession)
    commit.append(
        table,
        incoming.join(
            filter_to_batch_range(stored, incoming, key_cols[0]),
            list(key_cols),
            "left_anti",
        ),
    )
    discard(incoming)
