"""A directory of plain Parquet tables, with a small commit log that lets an interrupted job resume.

    <store>/<table>/                    current table data, readable by any Parquet reader
    <store>/_commits/<number>.json      commit marker: job progress and the committed staging directory
    <store>/_data/draft-<name>/         staging directory: new data that has not been moved into place yet
    <store>/_data/replaced-by-<number>/ directories superseded by that commit

A job stages its data, writes the commit marker, and then renames the staged directories into place. If it fails before
writing the marker, nothing has changed; if it fails afterwards, the next writer completes the renames. A store supports
one writer at a time. It never deletes data; `unused_folders` lists the directories that can be cleaned up.
"""

import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when
from pyspark.sql.types import StructType

from cardlens.functions.columns import null_safe_join_condition
from cardlens.session import preferring
from cardlens.storage.files import Location
from cardlens.storage.scratch import new_scratch_path

TOMBSTONE_COLUMN = "_removed"

# Partition columns for tables written by merge and append.
PART, BATCH = "store_part", "store_batch"

MAX_CONCURRENT_MOVES = 16


@dataclass(frozen=True)
class TableSpec:
    """Table metadata: the `schema`, the unique `key`, and whether writes overwrite the `whole` table."""

    schema: dict
    key: list[str]
    whole: bool


class Store:
    """A collection of tables at `path`, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or new_scratch_path(spark, "store")).rstrip("/")
        self.number = self._latest_number()
        metadata = (
            json.loads(self._marker(self.number).read_text()) if self.number else {}
        )
        self.progress: dict[str, Any] = metadata.get("progress", {})
        self.tables = {
            name: TableSpec(**spec) for name, spec in metadata.get("tables", {}).items()
        }
        self._draft: str | None = metadata.get("draft")

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def at(self, *segments: str) -> Location:
        """Return the location of a file or directory relative to the store root."""
        return Location(self.spark, "/".join([self.path, *segments]))

    def read(
        self, table: str, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. The DataFrame stays valid until that data is rewritten."""
        if table not in self:
            raise FileNotFoundError(f"{self.path} holds no table named {table}.")
        return self._scan(table, self.tables[table], self._draft, partition_ids)

    def publish(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite one table in its own commit and read it back."""
        with self.commit() as commit:
            commit.replace(table, df, partition_by, key)
        return self.read(table)

    @contextmanager
    def commit(self, progress: Mapping[str, Any] | None = None) -> Iterator["Commit"]:
        """Stage writes and commit them atomically, along with the `progress` entries, if the block exits normally."""
        self._move_into_place()
        commit = Commit(self, progress or {})
        yield commit
        table_specs = {name: asdict(spec) for name, spec in commit.tables.items()}
        self._marker(commit.number).create_text(
            json.dumps(
                {
                    "progress": commit.progress,
                    "tables": table_specs,
                    "draft": commit.draft,
                }
            )
        )
        self.number, self.progress = commit.number, commit.progress
        self.tables, self._draft = commit.tables, commit.draft
        self._move_into_place()

    def folder_of(self, table: str) -> Location:
        """Return the directory of a full-overwrite table, which may still be staged if its writer was interrupted."""
        return (
            staged_dir
            if (staged_dir := self.at(self._draft, table)).exists()
            else self.at(table)
        )

    def copies_of(self, table: str) -> list[str]:
        """List every directory with data for the table, whether current, superseded or left by an interrupted run."""
        locations = [
            *[self.at("_data", name, table) for name in self.at("_data").names()],
            self.at(table),
        ]
        return [location.path for location in locations if location.exists()]

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned directories, which can be deleted while no job is using the store."""
        stale_dirs = [
            f"_data/{name}"
            for name in self.at("_data").names()
            if f"_data/{name}" != self._draft
        ]
        return [
            self.at(stale_dir, table).path
            for stale_dir in stale_dirs
            for table in self.at(stale_dir).names()
        ]

    def _marker(self, version: int) -> Location:
        return self.at("_commits", f"{version:08d}.json")

    def _latest_number(self) -> int:
        """Find the latest commit number by exponential search. Numbers are contiguous, so no listing is needed."""
        low, high = 0, 1
        while self._marker(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._marker(mid).exists() else (low, mid)
        return low

    def _partitions(self, *segments: str) -> list[str]:
        return [name for name in self.at(*segments).names() if "=" in name]

    def _waiting(self, table: str, spec: TableSpec, staging_dir: str) -> list[str]:
        """List the table's staged directories that have not been moved into place yet."""
        if spec.whole:
            return [table] if self.at(staging_dir, table).exists() else []
        return [
            f"{table}/{partition}" for partition in self._partitions(staging_dir, table)
        ]

    def _move_into_place(self) -> None:
        def promote_staged_dir(relative_path: str) -> None:
            if (target := self.at(relative_path)).exists():
                target.move_to(
                    self.at("_data", f"replaced-by-{self.number:08d}", relative_path)
                )
            self.at(self._draft, relative_path).move_to(target)

        pending_dirs = [
            path
            for table, spec in self.tables.items()
            for path in self._waiting(table, spec, self._draft)
        ]
        with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(promote_staged_dir, pending_dirs))

    def _scan(
        self,
        table: str,
        spec: TableSpec,
        staging_dir: str,
        partition_ids: Collection[int] | None,
    ) -> DataFrame:
        """Scan the table's Parquet files. Directories not yet moved into place are read from `staging_dir`."""
        schema = StructType.fromJson(spec.schema)

        def read_parquet(*segments: str) -> DataFrame:
            read_schema = (
                schema
                if spec.whole
                else StructType(list(schema)).add(BATCH, "long").add(PART, "long")
            )
            # A parallel listing job is not worth the startup overhead for a few hundred directories.
            with preferring(
                self.spark,
                {"spark.sql.sources.parallelPartitionDiscovery.threshold": "512"},
            ):
                return self.spark.read.schema(read_schema).parquet(
                    self.at(*segments).path
                )

        pending_dirs = self._waiting(table, spec, staging_dir)
        df = read_parquet(staging_dir, table) if pending_dirs else read_parquet(table)
        if pending_dirs and not spec.whole and self.at(table).exists():
            rewritten_ids = [
                int(path.rpartition("=")[2])
                for path in pending_dirs
                if f"/{PART}=" in path
            ]
            df = df.unionByName(
                read_parquet(table).filter(~_partition_filter(rewritten_ids))
            )
        return (
            df if partition_ids is None else df.filter(_partition_filter(partition_ids))
        ).select(*schema.names)


class Commit:
    """The staged writes of one `Store.commit` block. Write a table at most once per commit, always in the same mode."""

    def __init__(self, store: Store, progress: Mapping[str, Any]):
        self._store = store
        self.number = store.number + 1
        self.draft = f"_data/draft-{uuid4().hex}"
        self.tables = dict(store.tables)
        self.progress = {**store.progress, **progress}

    def read(
        self, table: str, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table including this commit's staged writes. The result is only valid within the commit block."""
        return self._store._scan(table, self.tables[table], self.draft, partition_ids)

    def folder_for(
        self,
        table: str,
        schema: StructType,
        key: Sequence[str] = (),
        whole: bool = True,
    ) -> Location:
        """Register a table and return the staging location for its new data."""
        if table not in self._store and self._store.at(table).exists():
            raise FileExistsError(
                f"{self._store.at(table).path} exists, but not as a table of this store."
            )
        if not whole and table in self.tables and self.tables[table].whole:
            raise ValueError(
                f"Another job replaces the table {table} as a whole. Use a store of its own for this one."
            )
        self.tables[table] = TableSpec(schema.jsonValue(), [*key], whole)
        return self._store.at(self.draft, table)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `df`. If `key` is given, readers assume it is unique; this is not enforced."""
        df.write.partitionBy(*partition_by).parquet(
            self.folder_for(table, df.schema, key).path
        )

    def split(
        self,
        df: DataFrame,
        table_expr: Column,
        cols_by_table: Mapping[str, Sequence[str]],
        key: Sequence[str] = (),
    ) -> None:
        """Overwrite several tables in one pass, routing rows by `table_expr` and projecting each table's columns."""
        tables_by_col = {
            col: [table for table, cols in cols_by_table.items() if col in cols]
            for col in df.columns
        }
        projections = [
            when(F.col(PART).isin(tables), F.col(col)).alias(col)
            for col, tables in tables_by_col.items()
            if tables
        ]
        combined_dir = f"{self.draft}/{'+'.join(cols_by_table)}+"
        # Keep a file writer open for each table to avoid a sort.
        with preferring(
            df.sparkSession,
            {"spark.sql.maxConcurrentOutputFileWriters": str(len(cols_by_table) + 1)},
        ):
            routed_df = df.withColumn(PART, table_expr).select(PART, *projections)
            routed_df.write.partitionBy(PART).parquet(self._store.at(combined_dir).path)
        for table, cols in cols_by_table.items():
            if (
                partition_dir := self._store.at(combined_dir, f"{PART}={table}")
            ).exists():
                partition_dir.move_to(
                    self.folder_for(table, df.select(*cols).schema, key)
                )
            else:
                self.replace(table, df.select(*cols).limit(0), key=key)

    def append(
        self, table: str, df: DataFrame, partition_expr: Column | None = None
    ) -> None:
        """Append `df` as a new `BATCH` partition, optionally subpartitioned by the integer `partition_expr`."""
        batch_dir = f"{self.folder_for(table, df.schema, whole=False).path}/{BATCH}={self.number}"
        if partition_expr is None:
            df.write.parquet(batch_dir)
        else:
            _write_partitions(df, partition_expr, batch_dir)

    def merge(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        partition_expr: Column,
        partition_ids: Collection[int],
    ) -> None:
        """Upsert rows by `key`, and delete the keys of rows whose `TOMBSTONE_COLUMN` is true.

        Keys must be unique in `df`. The table is partitioned by the integer `partition_expr`. `partition_ids` must list
        every existing partition that contains or will contain one of the keys. Only those are read and rewritten.
        """
        merged_df = (
            df.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in df.columns
            else df
        )
        if table in self.tables:
            target_df = self.read(table, partition_ids)
            merged_df = target_df.join(
                df, null_safe_join_condition(target_df, df, key), "left_anti"
            ).unionByName(merged_df)
        output_dir = self.folder_for(table, merged_df.schema, key, whole=False).path
        _write_partitions(merged_df, partition_expr, output_dir)
        declared = {f"{PART}={partition_id}" for partition_id in partition_ids}
        existing = set(self._store._partitions(table))
        written = set(self._store._partitions(self.draft, table))
        if undeclared := (written & existing) - declared:
            raise ValueError(
                f"Rows of {table} belong to {', '.join(sorted(undeclared))}, which were not named."
            )
        for empty_partition in (declared & existing) - written:
            self._store.at(self.draft, table, empty_partition).create_folder()
        if not written and existing <= declared:
            # External readers need at least one file to infer the schema of an empty table.
            merged_df.limit(0).write.mode("append").parquet(
                f"{output_dir}/{min(existing, default=f'{PART}=0')}"
            )


def _write_partitions(df: DataFrame, partition_expr: Column, path: str) -> None:
    df.withColumn(PART, partition_expr).hint("rebalance", PART).write.partitionBy(
        PART
    ).parquet(path)


def _partition_filter(partition_ids: Collection[int]) -> Column:
    """Build the partition filter as one SQL expression; `isin` would send thousands of IDs to the JVM one by one."""
    return (
        expr(f"{PART} IN ({', '.join(f'{n:d}L' for n in partition_ids)})")
        if partition_ids
        else lit(False)
    )
