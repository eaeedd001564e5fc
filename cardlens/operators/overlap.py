"""Exact set similarity join that avoids comparing all pairs of sets that share a frequent item.

Items are ordered by ascending frequency. Two sets with enough overlap must have their rarest common item in both
prefixes (prefix filtering; Xiao et al., 2008), so only prefix items assign a set to a candidate group. Oversized
groups are split repeatedly by the next common item. Within each group, cheap upper bounds on the overlap prune most
pairs, and the remaining candidates are verified exactly.
"""

from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    size,
    when,
    xxhash64,
)

from cardlens.operators.sequences import with_window_measures, total_sum, running_sum
from cardlens.operators.skew import (
    SpreadRows,
    look_up,
    skew_lookup_join,
    skew_many_to_many_join,
)
from cardlens.storage.scratch import materialize, materialize_with_metrics

# Groups with more sets than this are split, unless splitting costs more than comparing all their pairs.
LARGE_GROUP_THRESHOLD = 500

# Assigning a set to another group costs about as much as checking this many pairs.
REGROUPING_COST = 100

# Sets up to this size are intersected as arrays. Larger ones use an item-level join, which scales to any size.
ARRAY_ITEMS = 2000

# The 64-bit words of a set's fingerprint. Each item flips one bit, so the Hamming distance between two fingerprints
# is a lower bound on the size of the sets' symmetric difference.
FINGERPRINT_COLUMNS = [f"word{i}" for i in range(8)]


def find_similar_sets(
    memberships: DataFrame,
    min_shared: int,
    min_jaccard: Fraction,
    crowded_group: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return `a`, `b`, `n_shared` and `jaccard` for all pairs of sets that meet both thresholds, with `a` < `b`.

    `memberships` must have two columns, set id and item, with no nulls or duplicate rows.
    """
    min_shared = max(1, min_shared)
    memberships = materialize(memberships.toDF("set", "item"))
    ranked = materialize(_rank_items(memberships).filter(col("size") >= min_shared))
    items_by_set = SpreadRows(ranked, ["set"], ["item"])

    def is_similar(overlap: Column) -> Column:
        return _meets_thresholds(
            overlap, col("size_a") + col("size_b") - overlap, min_shared, min_jaccard
        )

    groups = _candidate_groups(
        ranked, items_by_set, min_shared, min_jaccard, crowded_group
    )
    groups = materialize(
        look_up(groups, _fingerprints(ranked), ["set"], ["group"], "inner")
    )
    a, b = (
        groups.toDF(
            *[name if name == "group" else f"{name}_{side}" for name in groups.columns]
        )
        for side in "ab"
    )
    hamming_distance = reduce(
        add,
        [
            bit_count(col(f"{word}_a").bitwiseXOR(col(f"{word}_b")))
            for word in FINGERPRINT_COLUMNS
        ],
    )
    smaller_first = (col("size_a") < col("size_b")) | (
        (col("size_a") == col("size_b")) & (col("set_a") < col("set_b"))
    )
    candidates = materialize(
        skew_many_to_many_join(a, b, ["group"], ["set_a"])
        .filter(smaller_first & is_similar(least("at_most_a", "at_most_b")))
        .filter(
            is_similar(shiftright(col("size_a") + col("size_b") - hamming_distance, 1))
        )
        .select(col("set_a").alias("set"), "set_b", "size_a", "size_b")
        .distinct()
    )
    n_shared = col("n_shared")
    return (
        _count_shared_items(candidates, ranked, items_by_set)
        .filter(is_similar(n_shared))
        .select(
            least("set", "set_b").alias("a"),
            greatest("set", "set_b").alias("b"),
            n_shared,
            (n_shared / (col("size_a") + col("size_b") - n_shared)).alias("jaccard"),
        )
    )


def _count_shared_items(
    candidates: DataFrame, ranked: DataFrame, items_by_set: SpreadRows
) -> DataFrame:
    """Add the intersection size `n_shared` to candidate pairs, where `set_b` is at least as large as `set`."""
    item_arrays = (
        ranked.filter(col("size") <= ARRAY_ITEMS)
        .groupBy("set")
        .agg(collect_list("item"))
    )
    lookups = {
        "set": item_arrays.toDF("set", "items_a"),
        "set_b": item_arrays.toDF("set_b", "items_b"),
    }
    small_pairs = skew_lookup_join(
        candidates.filter(col("size_b") <= ARRAY_ITEMS), lookups, list(lookups)
    )
    overlaps = small_pairs.select(
        *candidates.columns, size(array_intersect("items_a", "items_b")).cast("bigint")
    )
    large_pairs = candidates.filter(col("size_b") > ARRAY_ITEMS)
    if not large_pairs.isEmpty():
        shared_items = items_by_set.join(large_pairs).join(
            ranked.withColumnRenamed("set", "set_b"), ["set_b", "item"], "left_semi"
        )
        overlaps = overlaps.union(shared_items.groupBy(*candidates.columns).count())
    return overlaps.toDF(*candidates.columns, "n_shared")


def _meets_thresholds(
    overlap: Column, union_size: Column, min_shared: int, min_jaccard: Fraction
) -> Column:
    return (overlap >= min_shared) & (
        overlap * min_jaccard.denominator >= union_size * min_jaccard.numerator
    )


def _rank_items(memberships: DataFrame) -> DataFrame:
    """Add the set's `size` and `left`, the number of its items from this one onward in ascending frequency order."""
    item_counts = memberships.groupBy("item").agg(count("*").alias("holders"))
    with_counts = look_up(memberships, item_counts, ["item"], ["set"], "inner")
    one = lit(1)
    ranked = with_window_measures(
        with_counts,
        ["set"],
        [-col("holders"), "item"],
        left=running_sum(one),
        size=total_sum(one),
    )
    return ranked.drop("holders")


def _fingerprints(ranked: DataFrame) -> DataFrame:
    hashed = ranked.withColumn(
        "bit", pmod(F.hash("item"), lit(64 * len(FINGERPRINT_COLUMNS)))
    )
    bit_mask = expr("shiftleft(1L, bit % 64)")
    words = [
        when(shiftright("bit", 6) == i, bit_mask).otherwise(0)
        for i in range(len(FINGERPRINT_COLUMNS))
    ]
    return hashed.groupBy("set", "size").agg(
        *[bit_xor(word).alias(name) for name, word in zip(FINGERPRINT_COLUMNS, words)]
    )


def _candidate_groups(
    ranked: DataFrame,
    items_by_set: SpreadRows,
    min_shared: int,
    min_jaccard: Fraction,
    crowded_group: int,
) -> DataFrame:
    """Return rows of `group`, `set` and `at_most` such that every qualifying pair shares at least one group.

    A group represents a pair's rarest common items, and `at_most` is an upper bound on the set's overlap given those
    items. A qualifying pair has at least `min_shared` common items, so groups can be split to that depth.
    """

    def assign_groups(items: DataFrame, group: Column, depth: int) -> DataFrame:
        max_overlap = col("left") + depth
        can_qualify = _meets_thresholds(
            max_overlap, col("size"), min_shared, min_jaccard
        )
        return items.filter(can_qualify).select(
            group.alias("group"), "set", max_overlap.alias("at_most")
        )

    final_groups = []
    pending_groups = assign_groups(ranked, xxhash64("item"), 0)
    for depth in range(1, min_shared):
        n_sets = count("*")
        n_regrouped = F.sum(col("at_most") - min_shared + 1)
        should_split = (n_sets > crowded_group) & (
            n_sets > REGROUPING_COST * n_regrouped / n_sets
        )
        oversized = (
            pending_groups.groupBy("group")
            .agg(should_split.alias("divide"))
            .filter("divide")
            .select("group")
        )
        oversized, metrics = materialize_with_metrics(oversized, groups=count("*"))
        if not metrics["groups"]:
            break
        sets_by_group = SpreadRows(pending_groups, ["group"], ["set"])
        final_groups.append(sets_by_group.join(oversized, "left_anti"))
        suffix_items = items_by_set.join(
            sets_by_group.join(oversized, "left_semi")
        ).filter(col("left") + depth <= col("at_most"))
        pending_groups = materialize(
            assign_groups(suffix_items, xxhash64("group", "item"), depth)
        )
    return reduce(DataFrame.unionByName, final_groups, pending_groups)
