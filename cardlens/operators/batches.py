"""Helpers for the NumPy steps that run inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """A partition's rows in tables of `size` rows, and a smaller last one, which bounds a task's memory."""
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        while count >= size:
            table = pa.Table.from_batches(waiting)
            yield table.slice(0, size)
            waiting = table.slice(size).to_batches()
            count = count - size
    if count:
        yield pa.Table.from_batches(waiting)


def flat(lists: pa.ChunkedArray) -> np.ndarray:
    """The elements of all lists, one after another."""
    return pc.list_flatten(lists).to_numpy()


def parent_row_indices(lists: pa.ChunkedArray) -> np.ndarray:
    """For every element of `flat(lists)`, the number of the row that it came from."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    height, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(height + 1, dtype=np.int32) * width, matrix.ravel()
    )


def deduplicate_locally(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null key in each run of rows, without a shuffle.

    Deduplication on a stream has no such partial step, and would send every copy of a row to one task.
    """

    def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return rows.mapInArrow(thin_out, rows.schema)
