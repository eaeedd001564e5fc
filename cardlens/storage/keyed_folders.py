"""Parquet tables partitioned by a high-cardinality integer key, on a mounted file system.

    <table>/<key>=<value>/part-<number>.parquet    Hive-style partitions, readable by any Parquet reader
    <table>/_files/                                manifest of the data files, in JSON Lines

With `partitionBy`, the driver renames every partition directory on commit and lists them all again on read. Here Spark
repartitions and sorts the rows, tasks write directly to the final directories, and the manifest is itself a table.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cardlens.operators.batches import iter_chunks
from cardlens.operators.skew import heavy_keys
from cardlens.session import choose_num_partitions
from cardlens.storage.files import Location

FILE_LIST, FILE = "_files", "_file"
ROW_GROUP_ROWS = 250_000
BATCH_ROWS = 10_000


def write_partitioned_by_key(
    df: DataFrame, key: str, salt_cols: Sequence[str], table_dir: Location
) -> None:
    """Write a new table partitioned by `key`. Hot keys are split across several files by a hash of `salt_cols`.

    File names and contents are deterministic across task retries, and each file is written atomically.
    """
    root = table_dir.mounted_path()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for relative_path, slices in groupby(
            _split_batches_by_file(batches), itemgetter(0)
        ):
            yield _write_file(
                Path(root, relative_path), (batch for _, batch in slices), key
            )

    table_dir.create_folder()
    num_partitions = choose_num_partitions(df)
    salt = lit(0)
    if hot_keys := heavy_keys(df, [key], salt_cols):
        df = hot_keys.attach(df, [key])
        salt = coalesce(pmod(xxhash64(*salt_cols), "_parts"), salt)
    partition_value = coalesce(
        col(key).cast("string"), lit("__HIVE_DEFAULT_PARTITION__")
    )
    file_path = concat(
        lit(f"{key}="),
        partition_value,
        lit("/part-"),
        salt.cast("string"),
        lit(".parquet"),
    )
    sorted_df = (
        df.withColumn(FILE, file_path)
        .drop("_parts")
        .repartition(num_partitions, FILE)
        .sortWithinPartitions(FILE)
    )
    sorted_df.mapInArrow(write_batches, sorted_df.select(key, FILE).schema).write.json(
        f"{table_dir.path}/{FILE_LIST}"
    )


def has_manifest(spark: SparkSession, table_dir: Location) -> bool:
    """Return whether the table is on a mounted file system and has a manifest, as `read_partitioned_by_key` needs."""
    return (
        table_dir.mounted_path() is not None
        and Location(spark, f"{table_dir.path}/{FILE_LIST}").exists()
    )


def read_partitioned_by_key(
    spark: SparkSession,
    table_dir: Location,
    schema: StructType,
    key: str,
    key_values: Sequence[int] | None = None,
) -> DataFrame:
    """Read the columns in `schema`, which must include `key`, from all partitions or only those in `key_values`."""
    root, schema = table_dir.mounted_path(), schema.toNullable()
    data_cols = [name for name in schema.names if name != key]

    def scan_files(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in manifest_batches:
            for key_value, relative_path in zip(
                entries[key], entries[FILE].to_pylist()
            ):
                with pa.OSFile(f"{root}/{relative_path}") as file:
                    for batch in pq.ParquetFile(file).iter_batches(
                        BATCH_ROWS, columns=data_cols, use_threads=False
                    ):
                        yield batch.append_column(
                            key, pa.repeat(key_value, batch.num_rows)
                        )

    def read_batches(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(scan_files(manifest_batches), BATCH_ROWS):
            yield from chunk.select(schema.names).combine_chunks().to_batches()

    manifest_df = spark.read.schema(StructType([schema[key]]).add(FILE, "string")).json(
        f"{table_dir.path}/{FILE_LIST}/*.json*"
    )
    if key_values is not None:
        manifest_df = manifest_df.filter(col(key).isin(list(key_values)))
    return manifest_df.repartition(choose_num_partitions(manifest_df), FILE).mapInArrow(
        read_batches, schema
    )


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield a (relative path, batch slice) pair for each run of consecutive rows with the same output file."""
    for batch in batches:
        runs = pc.run_end_encode(batch[FILE])
        run_ends = runs.run_ends.to_pylist()
        for relative_path, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield relative_path, batch.slice(start, end - start)


def _write_file(
    path: Path, batches: Iterator[pa.RecordBatch], key: str
) -> pa.RecordBatch:
    """Write a Parquet file one row group at a time and return its manifest entry."""
    # Don't create ancestors: a stale task attempt must fail rather than recreate a table directory that was moved.
    path.parent.mkdir(exist_ok=True)
    first_batch = next(batches)
    temp_path = path.with_name(f".{uuid4().hex}.draft")
    data_cols = [name for name in first_batch.schema.names if name not in (key, FILE)]
    with (
        pa.output_stream(str(temp_path), compression=None, buffer_size=2**16) as file,
        pq.ParquetWriter(
            file, first_batch.select(data_cols).schema, store_schema=False
        ) as writer,
    ):
        for row_group in iter_chunks(chain([first_batch], batches), ROW_GROUP_ROWS):
            writer.write_table(row_group.select(data_cols))
    temp_path.replace(path)
    return first_batch.select([key, FILE]).slice(0, 1)
