"""Skew detection and salted joins for heavy keys, which have too many rows for one task.

Adaptive query execution only splits a skewed join if both sides come directly from a shuffle, which is not the
case when one side has just been deduplicated or aggregated. These joins don't rely on it. The sample used to
detect heavy keys only determines how rows are distributed across tasks; it never affects results.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cardlens.functions.columns import ColumnOrName
from cardlens.session import (
    estimate_input_bytes,
    choose_num_partitions,
    shuffle_partitions,
)
from cardlens.storage.scratch import materialize

# Keys with more rows than this setting are split. If unset, a key must also exceed the average partition size.
TASK_ROWS_SETTING = "spark.cardlens.taskRows"
DEFAULT_TASK_ROWS = 250_000

# Heavy keys are split into fewer than twice this many salt buckets in total, which bounds their broadcast tables.
MAX_PARTS = 32_768

SAMPLES_PER_PART = 64

# Assumed row size. Sampling is skipped if the input fits in one task at this many bytes per row.
BYTES_PER_ROW = 64

# Many-to-many joins divide the per-task row limit by this factor, because each row has many matches.
PAIRING_COST = 250


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key that a task should process."""
    return int(spark.conf.get(TASK_ROWS_SETTING, None) or DEFAULT_TASK_ROWS)


@dataclass(frozen=True)
class HeavyKeys:
    """A small table of heavy keys (`_key`) and their bucket counts (`_parts`), plus the target rows per bucket."""

    table: DataFrame
    part_rows: int

    def attach(
        self, rows: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Broadcast-join the heavy key table to `rows`, avoiding a shuffle. `_parts` is null for other keys."""
        return rows.join(broadcast(self.table), struct(*keys) == col("_key"), how).drop(
            "_key"
        )


class SkewSample:
    """A deterministic sample of `SAMPLES_PER_PART` rows per task's worth of input. `id_cols` identifies a row.

    Sampling is a hash filter, so Spark pushes it down to the scan, below any deduplication. If `kept` is given,
    those columns of the sample are materialized, so the input is read once however often the sample is queried.
    """

    def __init__(
        self,
        rows: DataFrame,
        id_cols: Sequence[str],
        row_cost: int = 1,
        kept: Sequence[ColumnOrName] = (),
    ):
        setting = rows.sparkSession.conf.get(TASK_ROWS_SETTING, None)
        self._task_rows = max(2, task_rows(rows.sparkSession) // row_cost)
        self._stride = max(1, self._task_rows // SAMPLES_PER_PART)
        self._must_outweigh_average = setting is None and row_cost == 1
        self._rows: DataFrame | None = None
        if estimate_input_bytes(rows) >= self._task_rows * BYTES_PER_ROW:
            self._rows = rows.withColumn("_draw", xxhash64(*id_cols)).filter(
                col("_draw") % self._stride == 0
            )
            if kept:
                self._rows = materialize(self._rows.select("_draw", *kept))

    def thinned(self, part_rows: int) -> DataFrame:
        """Return the sample, downsampled further if `part_rows` is large enough for a lower rate to suffice."""
        return self._rows.filter(
            col("_draw") % (self._stride * max(1, part_rows // self._task_rows)) == 0
        )

    def heavy_keys(self, keys: Sequence[str]) -> HeavyKeys | None:
        """Return the keys that exceed the per-task row limit, or None if there are none."""
        if self._rows is None:
            return None
        spark = self._rows.sparkSession
        # The first row of the result is the rollup's grand total.
        top_keys_df = (
            self._rows.select(
                struct(*keys)
                .cast(self._rows.select(*keys).schema.toNullable())
                .alias("_key")
            )
            .rollup("_key")
            .agg((count("*") * self._stride).alias("_rows"))
            .filter(col("_rows") > self._task_rows)
            .orderBy(col("_key").isNotNull(), desc("_rows"))
            .limit(MAX_PARTS)
        )
        top_keys = top_keys_df.toArrow()
        row_counts = top_keys["_rows"].to_numpy()
        # Splitting a key that is smaller than an average partition would not shorten the stage.
        avg_partition_rows = (
            row_counts[:1].sum() / shuffle_partitions(spark)
            if self._must_outweigh_average
            else 0
        )
        row_counts = row_counts[1:][row_counts[1:] > avg_partition_rows]
        if not len(row_counts):
            return None
        part_rows = max(self._task_rows // 2, int(row_counts.sum()) // MAX_PARTS + 1)
        heavy_df = spark.createDataFrame(
            top_keys.slice(1, len(row_counts)), top_keys_df.schema
        )
        return HeavyKeys(
            heavy_df.select("_key", ceil(col("_rows") / part_rows).alias("_parts")),
            part_rows,
        )


def heavy_keys(
    rows: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> HeavyKeys | None:
    """Detect heavy keys using a one-off sample."""
    return SkewSample(rows, id_cols).heavy_keys(keys)


class SpreadRows:
    """Rows prepared for salted joins on `keys`: heavy keys are salted here and replicated on the other side."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        id_cols: Sequence[str],
        sample: SkewSample | None = None,
    ):
        self._keys = list(keys)
        self._heavy = (sample or SkewSample(rows, id_cols)).heavy_keys(keys)
        self._join_keys = [*keys, "_salt"] if self._heavy else self._keys
        self._rows = self._salted(rows, id_cols)
        self.partitions: int | None = None

    @property
    def has_heavy_keys(self) -> bool:
        return self._heavy is not None

    def spread_alike(self, rows: DataFrame, id_cols: Sequence[str]) -> "SpreadRows":
        """Salt another DataFrame that has the same heavy keys, without sampling it."""
        salted = copy(self)
        salted._rows, salted.partitions = self._salted(rows, id_cols), None
        return salted

    def join(
        self, lookup_df: DataFrame, how: str = "inner", merge: bool = False
    ) -> DataFrame:
        """Inner, left, semi or anti join a table with few rows per key. `merge` prevents it from being broadcast."""
        lookup_df = self._repeated(lookup_df)
        if merge or self.partitions:
            lookup_df = lookup_df.hint("merge")
        return self._rows.join(lookup_df, self._join_keys, how).drop("_salt")

    def pair_with(self, other: DataFrame) -> DataFrame:
        """Run a many-to-many inner join. Rows fan out, so it uses all cores however small the inputs are."""
        num_partitions = choose_num_partitions(self._rows)
        rows, other = (
            side.repartition(num_partitions, *self._join_keys)
            for side in (self._rows, self._repeated(other))
        )
        return rows.join(other, self._join_keys).drop("_salt")

    @contextmanager
    def kept_in_place(self) -> Iterator["SpreadRows"]:
        """Yield a cached copy, partitioned and sorted by join key, so repeated joins only shuffle the other side."""
        cached = copy(self)
        cached.partitions = choose_num_partitions(self._rows)
        cached._rows = self._rows.repartition(cached.partitions, *self._join_keys)
        cached._rows = cached._rows.sortWithinPartitions(*self._join_keys).persist()
        try:
            yield cached
        finally:
            cached._rows.unpersist()

    def _salted(self, rows: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        if not self._heavy:
            return rows
        salt = coalesce(pmod(xxhash64(*id_cols), "_parts"), lit(0))
        return (
            self._heavy.attach(rows, self._keys)
            .withColumn("_salt", salt)
            .drop("_parts")
        )

    def _repeated(self, df: DataFrame) -> DataFrame:
        if not self._heavy:
            return df
        salts = sequence(lit(0), coalesce("_parts", lit(1)) - 1)
        return (
            self._heavy.attach(df, self._keys)
            .withColumn("_salt", explode(salts))
            .drop("_parts")
        )


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table of any size that has few rows per key."""
    return SpreadRows(rows, keys, id_cols).join(lookup_df, how)


def skew_lookup_join(
    rows: DataFrame, lookups: Mapping[str, DataFrame], id_cols: Sequence[str]
) -> DataFrame:
    """Left-join several lookup tables, each on its own join key, sharing one skew sample."""
    sample = SkewSample(rows, id_cols, kept=list(lookups))
    for key, lookup_df in lookups.items():
        rows = SpreadRows(rows, [key], id_cols, sample).join(lookup_df, "left")
    return rows


def skew_many_to_many_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Join two DataFrames that may both have many rows per key, splitting heavy keys across tasks."""
    return SpreadRows(
        rows, keys, id_cols, SkewSample(rows, id_cols, PAIRING_COST)
    ).pair_with(other)
