"""Ingest per-client files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardlens.operators.ranks import last_per_key
from cardlens.sources.client_files import (
    parse_lines,
    parse_and_materialize,
    get_rejected_records,
)
from cardlens.sources.datasets import Datasets
from cardlens.sources.schemas import DELIVERY_ORDER, PAYMENT_COLUMNS
from cardlens.sources.whole_files import list_empty_files, stream_whole_files
from cardlens.storage.layout import collect_partition_ids
from cardlens.storage.scratch import discard, materialize
from cardlens.storage.store import Commit, Store
from cardlens.streaming.sinks import filter_to_batch_range, merge_batches

KEY = ["transaction_id"]


def ingest_client_files(files: DataFrame, store: Store) -> DataFrame:
    """Upsert a stream of files into `transactions`, and append rejected files and invalid records to `quarantine`.

    Each file is parsed once, and both tables are updated in one commit. The most recently delivered valid record per
    transaction is kept, with ties broken by greatest path, then last line. Stored rows carry this ordering, so no
    streaming state is needed. The table is partitioned by commit number (`stored_in`), so a batch adds one partition
    and rewrites only those that contain a redelivered record.
    """

    def merge_batch(batch: DataFrame, commit: Commit) -> None:
        lines = parse_and_materialize(batch)
        valid_records = lines.filter("is_good").select(
            *KEY, *PAYMENT_COLUMNS, *DELIVERY_ORDER
        )
        valid_records = valid_records.withColumn("stored_in", lit(commit.number))
        existing_records = valid_records.limit(0)
        partition_ids = []
        if "transactions" in store:
            stored = filter_to_batch_range(
                store.read("transactions"), valid_records, "transaction_id"
            )
            existing_records = materialize(
                stored.join(valid_records.select(*KEY).distinct(), KEY, "left_semi")
            )
            partition_ids = collect_partition_ids(existing_records, col("stored_in"))
        latest_records = last_per_key(
            valid_records.union(existing_records), KEY, DELIVERY_ORDER
        )
        commit.merge(
            "transactions", latest_records, KEY, col("stored_in"), partition_ids
        )
        commit.append("quarantine", get_rejected_records(lines))
        discard(lines, existing_records)

    return merge_batches(files, store, "transactions", merge_batch).drop(
        "delivered_at", "line", "stored_in"
    )


def run_stream_client_files(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None
) -> DataFrame:
    """Ingest the files in `client_files` as they arrive, keeping the latest delivery of each transaction."""
    return ingest_client_files(
        Datasets(spark, data, files_per_batch).stream("client_files"),
        Store(spark, output),
    )


def stream_client_folder(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Ingest new per-client CSV files under a folder, keeping the latest delivery of each record."""
    store = Store(spark, output)
    transactions = ingest_client_files(stream_whole_files(spark, folder), store)
    quarantined_paths = store.read("quarantine").select("file_path").distinct()
    new_empty_files = materialize(
        list_empty_files(spark, folder).join(
            quarantined_paths, "file_path", "left_anti"
        )
    )
    if not new_empty_files.isEmpty():
        with store.commit() as commit:
            commit.append(
                "quarantine", get_rejected_records(parse_lines(new_empty_files))
            )
    return transactions
