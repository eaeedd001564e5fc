"""Change point detection for shifts in the mean, implemented as a table function over many series.

The cost of a segmentation is the sum of squared deviations from each segment's mean, plus a penalty per change point.
The exact minimum is found by dynamic programming, pruning segment starts that can no longer be optimal (PELT;
Killick, Fearnhead and Eckley, 2012).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udtf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructType


def squared_error(
    positions: np.ndarray, values: np.ndarray, bounds: np.ndarray
) -> float:
    """Return the sum of squared errors of the segments between `bounds`, for a series that is 0 outside `positions`."""
    segment_ids = np.searchsorted(bounds, positions, "right") - 1
    lengths = np.diff(bounds)
    means = np.bincount(segment_ids, values, len(lengths)) / lengths
    zero_counts = lengths - np.bincount(segment_ids, minlength=len(lengths))
    return float(
        np.sum((values - means[segment_ids]) ** 2) + np.sum(zero_counts * means**2)
    )


def optimal_segmentation(
    positions: np.ndarray, values: np.ndarray, min_length: int, penalty_factor: float
) -> tuple[float, list[int]]:
    """Return the minimum cost of a series and its change points (the start of every segment after the first).

    The series is sparse: it has `values` at the ascending `positions`, which start at 0, and zeros elsewhere. The
    penalty per change point is `penalty_factor * log(length) * variance`. A constant series has cost 0 and no
    change points.
    """
    length = int(positions[-1]) + 1
    if np.all(values == (values[0] if len(values) == length else 0)):
        return 0.0, []
    unsegmented_cost = squared_error(positions, values, np.array([0, length]))
    if length < 2 * min_length:
        return unsegmented_cost, []
    penalty = penalty_factor * math.log(length) * unsegmented_cost / length
    bounds = np.r_[0, _candidate_change_points(positions, min_length), length]
    mean = values.sum() / length
    prefix_counts = np.searchsorted(positions, bounds)
    prefix_sums = np.r_[0, np.cumsum(values - mean)][prefix_counts] - mean * (
        bounds - prefix_counts
    )
    backpointers = _optimal_segment_starts(bounds, prefix_sums, min_length, penalty)
    path = [len(bounds) - 1]
    while path[-1]:
        path.append(backpointers[path[-1]])
    best_bounds = bounds[path[::-1]]
    return (
        squared_error(positions, values, best_bounds)
        + penalty * (len(best_bounds) - 2),
        best_bounds[1:-1].tolist(),
    )


def detect_change_points(
    series_df: DataFrame, min_length: int, penalty_factor: float = 2.0
) -> DataFrame:
    """Run `optimal_segmentation` per `key` and return the `first` position, `length`, `cost` and change points (`cuts`).

    `series_df` must have one non-null `value` per `key` and integer `place`; missing positions are treated as 0.
    Each key's series is loaded into a single task, so aggregate to a calendar unit first.
    """
    if min_length < 1 or penalty_factor < 0:
        raise ValueError(
            "Segments need a length of at least 1, and the penalty cannot be negative."
        )
    schema = (
        StructType()
        .add("key", series_df.schema["key"].dataType)
        .add("first", "long")
        .add("length", "long")
    )
    schema = schema.add("cost", "double").add("cuts", ArrayType(LongType()))
    arrow_schema = to_arrow_schema(schema)

    @arrow_udtf(returnType=schema)
    class ChangePointUDTF:
        def __init__(self) -> None:
            self.batches: list[pa.RecordBatch] = []

        def eval(self, batch: pa.RecordBatch) -> Iterator[pa.Table]:
            self.batches.append(batch)
            return iter(())

        def terminate(self) -> Iterator[pa.Table]:
            if not self.batches:
                return
            table = pa.Table.from_batches(self.batches)
            positions = table["place"].to_numpy()
            first, last = positions[[0, -1]].tolist()
            cost, offsets = optimal_segmentation(
                positions - first, table["value"].to_numpy(), min_length, penalty_factor
            )
            columns = [
                table["key"][:1],
                [first],
                [last - first + 1],
                [cost],
                [[first + offset for offset in offsets]],
            ]
            yield pa.table(columns, schema=arrow_schema)

    typed_df = series_df.select(
        "key", col("place").cast("bigint"), col("value").cast("double")
    )
    return ChangePointUDTF(typed_df.asTable().partitionBy("key").orderBy("place"))


def _candidate_change_points(positions: np.ndarray, min_length: int) -> np.ndarray:
    """Return the positions with room for a segment on both sides, excluding those deep inside a run of zeros.

    Within such a run the cost is concave in the change point's position, so some optimal segmentation has its change
    points at the ends of the run or within two minimum lengths of them. Long gaps therefore add nothing to the search.
    """
    candidates = np.arange(min_length, positions[-1] + 2 - min_length)
    next_idx = np.searchsorted(positions, candidates)
    return candidates[
        np.minimum(
            candidates - positions[next_idx - 1] - 1, positions[next_idx] - candidates
        )
        <= 2 * min_length
    ]


def _optimal_segment_starts(
    bounds: np.ndarray, prefix_sums: np.ndarray, min_length: int, penalty: float
) -> np.ndarray:
    """For each bound, return the index of the bound that starts the last segment of the optimal segmentation up to it.

    Bounds less than `min_length` apart cannot depend on each other, so they are solved in one batch. Costs omit the
    sum of squared values, which is the same for all segmentations.
    """
    min_costs = np.zeros(len(bounds))
    backpointers = np.zeros(len(bounds), np.int64)
    starts, n_solved = np.array([0]), 1
    while n_solved < len(bounds):
        ends = np.arange(
            n_solved, np.searchsorted(bounds, bounds[n_solved] + min_length)
        )
        lengths = bounds[ends, None] - bounds[starts]
        costs = (
            min_costs[starts]
            - (prefix_sums[ends, None] - prefix_sums[starts]) ** 2 / lengths
        )
        costs[lengths < min_length] = np.inf
        min_costs[ends], backpointers[ends] = (
            costs.min(axis=1) + penalty,
            starts[costs.argmin(axis=1)],
        )
        # Prune starts that are no cheaper than a change point at this batch's first bound; they stay so in later batches.
        is_pruned = (lengths[0] >= min_length) & (costs[0] >= min_costs[n_solved])
        starts = np.concatenate([starts[~is_pruned], ends])
        n_solved = ends[-1] + 1
    return backpointers
