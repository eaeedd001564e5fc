"""Partition stored tables so that a small update reads and rewrites only a few partitions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    get,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from cardlens.functions.columns import ColumnOrName, column
from cardlens.session import estimate_input_bytes

TARGET_PARTITION_BYTES = 2**30

# Together with the number of time periods, this bounds the partition count and the result of `collect_partition_ids`.
MAX_PARTITIONS = 20_000


def estimate_partition_count(df: DataFrame, num_periods: int = 1) -> int:
    """Estimate the number of partitions per time period for data that spans `num_periods` periods."""
    return (
        min(estimate_input_bytes(df) // TARGET_PARTITION_BYTES, MAX_PARTITIONS)
        // num_periods
        + 1
    )


def compute_range_bounds(df: DataFrame, key: str, num_partitions: int) -> list[int]:
    """Return the key boundaries that split the rows into range partitions of roughly equal size."""
    if num_partitions == 1:
        return []
    quantiles = lit(np.arange(1, num_partitions) / num_partitions)
    return sorted(
        set(
            df.agg(percentile_approx(key, quantiles, 10 * num_partitions)).first()[0]
            or []
        )
    )


def range_partition_id(key: ColumnOrName, bounds: Sequence[int]) -> Column:
    """Return the range partition ID: the number of ascending `bounds` <= `key`, found by binary search."""
    if not bounds:
        return lit(0)
    bounds_array = lit(np.array(bounds, np.int64))
    steps = lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def advance_index(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= column(key), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance_index)


@dataclass(frozen=True)
class HashPartitioner:
    """Hash-partitions rows on the `key` column into `count` partitions per time period."""

    key: str
    count: int

    def part(self, period: Column | int = 0) -> Column:
        return lit(period).cast("bigint") * self.count + pmod(
            xxhash64(self.key), lit(self.count)
        )


def collect_partition_ids(df: DataFrame, partition_expr: Column) -> list[int]:
    """Collect the distinct partition IDs of `df` to the driver."""
    return [
        partition_id
        for (partition_id,) in df.select(partition_expr).distinct().collect()
    ]
