"""Helpers for building small test inputs and comparing results with SQL definitions."""

import math
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardlens.definitions import prepend_shared_views
from cardlens.sources.schemas import SCHEMAS
from cardlens.storage.files import Location
from cardlens.storage.scratch import get_scratch_root

DUCKDB_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}

# Physical operators that compare every pair of rows or evaluate row-at-a-time Python UDFs.
FORBIDDEN_PLAN_NODES = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as `id bigint, name string`."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def tuples(rows: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(zip(*[column.to_pylist() for column in rows.toArrow().columns]))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so that rounding errors cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_values, [
            f"{value:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def append_rows(data_dir: Path, dataset: str, rows: list[dict] | pa.Table) -> None:
    """Append rows to a dataset as a new Parquet file. Columns missing from a row are null."""
    dataset_dir = data_dir / f"{dataset}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[dataset]))
    )
    pq.write_table(
        table, dataset_dir / f"part-{len(list(dataset_dir.iterdir())):04d}.parquet"
    )


def make_datasets(data_dir: Path, **datasets: list[dict] | pa.Table) -> str:
    """Write all datasets to a directory and return its path. Unspecified datasets are empty."""
    for name in SCHEMAS:
        append_rows(data_dir, name, datasets.get(name, []))
    return str(data_dir)


def read_dataset(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_parquet_rows(path: Path, *columns: str) -> list[tuple]:
    """Read a Parquet directory independently of Spark and return sorted rows without partition columns."""
    table = pq.read_table(path, columns=list(columns) or None, partitioning=None)
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def list_scratch_dirs(spark: SparkSession) -> set[str]:
    """Return the names of the intermediate tables currently in the shared scratch directory."""
    return set(Location(spark, f"{get_scratch_root(spark)}/cardlens").names())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each dataset in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_duckdb(data_dir: str, query: str) -> list[tuple]:
    """Run a query against the datasets and shared views, returning rows in the same order as `tuples`."""
    return sort_rows(
        connect_duckdb(data_dir).sql(prepend_shared_views(query)).fetchall()
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return {
            execution.executionId(): execution
            for execution in map(executions.apply, range(executions.size()))
        }

    plans = []
    last_id = max(get_executions(), default=-1)
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution_id, execution in get_executions().items()
        if execution_id > last_id
    ]


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write record count of each stage in the block."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    counts = []
    sc.addJobTag(job_tag)
    try:
        yield counts
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    counts += [
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    ]


class Stop(Exception):
    """Raised to simulate a process crash."""


def fail_at_commit(
    commit_number: int, committed: bool = False
) -> AbstractContextManager:
    """Simulate a crash once a store commit has written its rows, just before or just after it becomes visible."""
    original_create_text = Location.create_text

    def create_text_or_fail(location: Location, text: str) -> None:
        should_fail = int(Path(location.path).stem) == commit_number
        if committed or not should_fail:
            original_create_text(location, text)
        if should_fail:
            raise Stop

    return patch.object(Location, "create_text", create_text_or_fail)


@contextmanager
def unreadable(rows: DataFrame) -> Iterator[None]:
    """Temporarily corrupt the files containing the rows, so that any job that reads them fails."""
    uris = tuples(rows.selectExpr("input_file_name()").distinct())
    original_contents = {
        file: file.read_bytes()
        for file in (Path(uri.removeprefix("file://")) for (uri,) in uris)
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding errors."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the query's DuckDB result on the datasets in `data_dir`."""
    expected = connect_duckdb(data_dir).sql(query)
    spark_types = [
        DUCKDB_TYPES.get(dtype, dtype)
        for dtype in (str(dtype).lower() for dtype in expected.types)
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"got {actual_df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(tuples(actual_df), expected.fetchall())


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
