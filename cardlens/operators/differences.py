"""Diff two large, mostly identical tables without shuffling the rows they have in common.

Each row is assigned a position: its integer key if there is one, otherwise a hash. The digest of a position range is
its row count and the sums of two row hashes, with one table counted as positive and the other as negative. Sums are
independent of row order and partitioning, and are partially aggregated before the shuffle. Starting from the full
range, each scan splits only the ranges with a non-zero digest. Only rows in the final differing ranges are shuffled
and compared by value.

There are no false positives. A difference is missed only if 128 bits of hash cancel out, which is negligible by
chance but possible with adversarial input; `by_digests=False` compares all rows by value.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    length,
    lit,
    ltrim,
    map_entries,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, MapType, StructType

from cardlens.storage.scratch import discard, materialize_with_metrics

# A scan splits a range into at most 2**FANOUT_BITS subranges, and is skipped if it would yield fewer than four.
FANOUT_BITS = 12

# Maximum number of ranges per level, which bounds the size of the broadcast table of differing ranges.
MAX_RANGES = 2**21

# Ranges are not split below this many rows, counted across both tables.
LEAF_ROWS = 16


@dataclass(frozen=True)
class DiffRanges:
    """Differing ranges of 2**`shift` positions each, holding `rows` rows in total between `low` and `high`.

    Positions within a range differ only in their lowest `spread` bits.
    """

    table: DataFrame
    shift: int
    count: int
    rows: int | None
    low: int | None
    high: int | None
    spread: int | None

    def select(self, rows: DataFrame, position: Column) -> DataFrame:
        """Filter `rows` to these ranges. The outer bounds are pushed down so that the scan can skip row groups."""
        if not self.count:
            return rows.limit(0)
        prefiltered = rows.filter(
            position.between(self.low, self.high) | position.isNull()
        )
        in_range = _range_id(position, self.shift) == col("range")
        return prefiltered.join(
            broadcast(self.table.select("range")), in_range, "left_semi"
        )

    def finer_shift(self) -> int | None:
        """Return the shift for the next level, or None if another scan is not worth the cost."""
        if not self.count:
            return None
        fanout = min(
            2**FANOUT_BITS,
            MAX_RANGES // self.count,
            self.rows // (self.count * LEAF_ROWS),
            2**self.spread,
        )
        return self.spread - (fanout.bit_length() - 1) if fanout >= 4 else None


def diff_rows(
    old: DataFrame, new: DataFrame, key: str | None = None, by_digests: bool = True
) -> DataFrame:
    """Return each distinct row that occurs more often in one table, with that `side` and its `surplus` count.

    Equivalent to `exceptAll` in both directions, with duplicates counted instead of repeated. Comparison is null-safe
    and columns are matched by name. `key` does not affect the result and need not be unique; an integer column by
    which the files are roughly sorted performs best.
    """
    if sorted(old.dtypes) != sorted(new.dtypes):
        raise ValueError(
            f"The tables differ in their columns: {sorted(set(old.dtypes) ^ set(new.dtypes))}"
        )
    if {"side", "surplus"} & {name.lower() for name in old.columns}:
        raise ValueError(
            "Rename the columns side and surplus first; the result needs these names."
        )
    aliases = [f"value{i}" for i in range(len(old.columns))]
    aligned_df = new.toDF(*[aliases[old.columns.index(name)] for name in new.columns])
    signed_df = (
        old.toDF(*aliases)
        .withColumn("sign", lit(-1))
        .unionByName(aligned_df.withColumn("sign", lit(1)))
    )
    if by_digests:
        hash_inputs = [
            _normalize_for_hash(col(name), field.dataType)
            for name, field in zip(aliases, old.schema)
        ]
        if key is None:
            position = xxhash64(*hash_inputs)
        elif isinstance(old.schema[key].dataType, IntegralType):
            position = col(aliases[old.columns.index(key)]).cast("bigint")
        else:
            position = xxhash64(hash_inputs[old.columns.index(key)])
        signed_df = find_differing_ranges(signed_df, position, hash_inputs).select(
            signed_df, position
        )
    return (
        signed_df.groupBy(*aliases)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
        .select(*aliases, when(col("sign") > 0, "new").otherwise("old"), F.abs("sign"))
        .toDF(*old.columns, "side", "surplus")
    )


def find_differing_ranges(
    signed_df: DataFrame, position: Column, hash_inputs: list[Column]
) -> DiffRanges:
    """Narrow down the differing ranges of rows with a `sign` column until another scan is not worth the cost."""
    ranges = _compare_range_digests(signed_df, position, hash_inputs, 63)
    while (shift := ranges.finer_shift()) is not None:
        coarser = ranges
        ranges = _compare_range_digests(
            ranges.select(signed_df, position), position, hash_inputs, shift
        )
        discard(coarser.table)
    return ranges


def _range_id(position: Column, shift: int) -> Column:
    return shiftright(coalesce(position, lit(0)), shift)


def _compare_range_digests(
    signed_df: DataFrame, position: Column, hash_inputs: list[Column], shift: int
) -> DiffRanges:
    hashed_df = signed_df.select(
        "sign",
        _range_id(position, 0).alias("position"),
        *[xxhash64(lit(seed), *hash_inputs).alias(f"hash{seed}") for seed in (1, 2)],
    )
    # Sum the hashes in 22-bit chunks so that even a trillion rows cannot overflow a sum.
    chunks = [
        shiftright(f"hash{seed}", offset).bitwiseAND(2**22 - 1)
        for seed in (1, 2)
        for offset in (0, 22, 44)
    ]
    imbalance = greatest(
        *[F.abs(F.sum(col("sign") * chunk)) for chunk in (lit(1), *chunks)]
    )
    digests = hashed_df.groupBy(shiftright("position", shift).alias("range")).agg(
        imbalance.alias("imbalance"),
        F.count("*").alias("rows"),
        F.min("position").alias("low"),
        F.max("position").alias("high"),
    )
    ranges_df, metrics = materialize_with_metrics(
        digests.filter(col("imbalance") > 0),
        count=F.count("*"),
        rows=F.sum("rows"),
        low=F.min("low"),
        high=F.max("high"),
        spread=length(
            ltrim(F.bin(F.max(col("low").bitwiseXOR(col("high")))), lit("0"))
        ),
    )
    return DiffRanges(ranges_df, shift, **metrics)


def _normalize_for_hash(value: Column, kind: DataType) -> Column:
    """Sort map entries and add explicit null flags and collection sizes, both of which Spark's hashes ignore."""
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        entries = transform(
            map_entries(value), lambda entry: _normalize_for_hash(entry, entry_type)
        )
        return struct(value.isNull(), size(value), sort_array(entries))
    if isinstance(kind, ArrayType):
        elements = transform(
            value, lambda element: _normalize_for_hash(element, kind.elementType)
        )
        return struct(value.isNull(), size(value), elements)
    if isinstance(kind, StructType):
        return struct(
            value.isNull(),
            *[_normalize_for_hash(value[field.name], field.dataType) for field in kind],
        )
    return struct(value.isNull(), value)
