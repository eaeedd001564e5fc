"""Linear algebra on DataFrames of short vectors: Gram matrices and projection by a small matrix.

A vector is an array of `values` plus, if sparse, an array of their indices (`slots`). The row count is
unbounded. The width is bounded, so a width-by-width summary is small enough to solve on the driver.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cardlens.functions.columns import ColumnOrName, column
from cardlens.operators.batches import (
    matrix_to_list_array,
    iter_chunks,
    flat,
    parent_row_indices,
)

# The number of possible four-digit codes.
MAX_WIDTH = 10_000

CELLS_PER_CHUNK = 4_000_000


class Vocabulary:
    """Maps the values of a small lookup column, in ascending order, to vector indices."""

    def __init__(self, lookup: DataFrame, name: str):
        self.name = name
        self.values: list[str] = sorted(
            row[0] for row in lookup.select(name).limit(MAX_WIDTH + 1).collect()
        )
        if len(self.values) > MAX_WIDTH:
            raise ValueError(
                f"Vectors have at most {MAX_WIDTH} slots, but {name} has more values."
            )

    def __len__(self) -> int:
        return len(self.values)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the column with its index (`slot`), dropping rows with out-of-vocabulary values."""
        mapping = pa.table(
            {
                self.name: pa.array(self.values, pa.string()),
                "slot": np.arange(len(self), dtype=np.int32),
            }
        )
        return df.join(
            broadcast(df.sparkSession.createDataFrame(mapping)), self.name
        ).drop(self.name)

    def decode(self, slot: ColumnOrName) -> Column:
        """Map a vector index back to its vocabulary value."""
        return get(lit(np.array(self.values, dtype=str)), column(slot))


def build_sparse_vectors(
    entries: DataFrame, keys: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Build one sparse vector per key. Each `slot` must appear at most once per key."""
    sorted_entries = sort_array(
        collect_list(struct("slot", column(value).cast("double").alias("value")))
    )
    grouped = entries.groupBy(*keys).agg(sorted_entries.alias("cells"))
    return grouped.select(
        *keys, col("cells.slot").alias("slots"), col("cells.value").alias("values")
    )


def dense_values(width: int) -> Column:
    """Convert a sparse vector with ascending `slots` to a dense array of length `width`."""

    def zeros(count: Column) -> Column:
        return array_repeat(lit(0.0), count)

    def left_pad_value(slot: Column, i: Column) -> Column:
        gap_start = coalesce(get("slots", i - 1) + 1, lit(0))
        return array_append(zeros(slot - gap_start), get("values", i))

    return F.slice(
        concat(flatten(transform("slots", left_pad_value)), zeros(lit(width))), 1, width
    )


def dot(weights: np.ndarray) -> Column:
    """Compute the dot product of a sparse vector with dense `weights`."""
    dense = lit(weights)
    terms = zip_with("slots", "values", lambda slot, value: value * get(dense, slot))
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def as_matrix(vectors: pa.Table, width: int) -> np.ndarray:
    """Convert sparse or dense vectors to a matrix with one row per vector."""
    if "slots" not in vectors.column_names:
        return flat(vectors["values"]).reshape(vectors.num_rows, width)
    matrix = np.zeros((vectors.num_rows, width))
    matrix[parent_row_indices(vectors["slots"]), flat(vectors["slots"])] = flat(
        vectors["values"]
    )
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. All-zero rows are unchanged."""
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def iter_matrix_chunks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield a partition in chunks of bounded size, each paired with its vectors as a matrix."""
    for chunk in iter_chunks(batches, CELLS_PER_CHUNK // max(width, 1)):
        yield chunk, as_matrix(chunk, width)


def product_sums(vectors: DataFrame, width: int) -> DataFrame:
    """Return the non-zero Gram matrix entries (sums of `v[i] * v[j]`) as rows of `i`, `j` and `total`.

    Each vector is augmented with a 1 at index `width`, which also yields the column sums and the vector count.
    Each task computes a partial Gram matrix locally, so pairs of entries are never exploded or shuffled.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width + 1, width + 1))
        for _, matrix in iter_matrix_chunks(batches, width):
            augmented = np.column_stack([matrix, np.ones(len(matrix))])
            gram += augmented.T @ augmented
        i, j = np.nonzero(gram)
        yield pa.record_batch(
            {"i": i.astype(np.int32), "j": j.astype(np.int32), "total": gram[i, j]}
        )

    partial_sums = vectors.select(*_vector_columns(vectors)).mapInArrow(
        compute_partial_gram, "i int, j int, total double"
    )
    return partial_sums.groupBy("i", "j").agg(F.sum("total").alias("total"))


class Moments:
    """The `count`, column `sums` and Gram matrix (`products`) of a DataFrame of vectors, computed in one pass."""

    def __init__(self, vectors: DataFrame, width: int):
        entries = product_sums(vectors, width).toArrow()
        gram = np.zeros((width + 1, width + 1))
        gram[entries["i"].to_numpy(), entries["j"].to_numpy()] = entries[
            "total"
        ].to_numpy()
        self.count = int(gram[-1, -1])
        self.sums = gram[-1, :-1]
        self.products = gram[:-1, :-1]

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    @property
    def covariance(self) -> np.ndarray:
        """The sample covariance matrix."""
        return (self.products - np.outer(self.sums, self.mean)) / max(self.count - 1, 1)


def principal_axes(
    covariance: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top eigenvalues and their eigenvectors as columns, each with its largest-magnitude entry positive."""
    variances, axes = np.linalg.eigh(covariance)
    variances = variances[::-1][:num_components]
    axes = axes[:, ::-1][:, :num_components]
    signs = np.where(axes.max(axis=0, initial=0) >= -axes.min(axis=0, initial=0), 1, -1)
    return np.maximum(variances, 0), axes * signs


def inverse_sqrt(matrix: np.ndarray) -> np.ndarray:
    """Return a matrix `R` such that `R @ R.T` is the inverse of a symmetric, positive definite matrix.

    Uses an eigendecomposition because, with some OpenBLAS builds, `numpy.linalg.inv` deadlocks in a
    process that has forked, which includes any process that starts Spark.
    """
    scale = 1 / np.sqrt(np.diag(matrix))
    eigenvalues, eigenvectors = np.linalg.eigh(matrix * np.outer(scale, scale))
    return scale[:, None] * eigenvectors / np.sqrt(eigenvalues)


def inverse(matrix: np.ndarray) -> np.ndarray:
    """Invert a symmetric, positive definite matrix."""
    root = inverse_sqrt(matrix)
    return root @ root.T


def project(
    vectors: DataFrame,
    matrix: np.ndarray,
    offset: np.ndarray | float = 0.0,
    unit: bool = False,
) -> DataFrame:
    """Replace each vector `v` with the dense `v @ matrix + offset`, L2-normalized if `unit`, keeping other columns."""
    passthrough_fields = [
        field for field in vectors.schema if field.name not in ("slots", "values")
    ]
    passthrough_cols = [field.name for field in passthrough_fields]

    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, rows in iter_matrix_chunks(batches, len(matrix)):
            projected = rows @ matrix + offset
            values = matrix_to_list_array(
                normalize_rows(projected) if unit else projected
            )
            yield from chunk.select(passthrough_cols).append_column(
                "values", values
            ).to_batches()

    return vectors.mapInArrow(
        project_partition,
        StructType(passthrough_fields).add("values", ArrayType(DoubleType())),
    )


def _vector_columns(vectors: DataFrame) -> list[str]:
    return [name for name in ("slots", "values") if name in vectors.columns]
