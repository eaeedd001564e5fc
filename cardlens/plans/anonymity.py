"""Shareable user profiles that are k-anonymous with respect to gender, age and home location."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct, when

from cardlens.functions.geo import has_valid_coordinates
from cardlens.operators.skew import look_up
from cardlens.plans.enrichment import FINANCE_COLUMNS
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import discard, materialize
from cardlens.storage.store import Store

# Bucket widths per level: (years of age, degrees of latitude and longitude). Each width divides the next level's.
GENERALIZATION_LEVELS = {1: (5, 1), 2: (10, 5), 3: (20, 30)}
QUASI_IDENTIFIERS = ("level", "gender", "age_from", "lat_from", "lon_from")


def generalize_profiles(users: DataFrame, min_group: int) -> DataFrame:
    """Return each user's `id`, finance columns, `QUASI_IDENTIFIERS` and `group_size` at the finest k-anonymous level.

    Each level groups the users not released at a finer one. Users in no group of at least `min_group` get nulls.
    Levels are computed from the counts of the finest cells, of which a group has at most 3,600.
    """
    home_coords = [
        when(has_valid_coordinates(), col(name)) for name in ("latitude", "longitude")
    ]
    finest_cell = _generalized_struct(
        1, col("gender"), col("current_age"), *home_coords
    )
    bucketed = users.select("id", *FINANCE_COLUMNS, finest_cell.alias("cell"))
    cells = bucketed.groupBy("cell").count().withColumn("release", lit(None))
    for level in GENERALIZATION_LEVELS:
        group = _generalized_struct(
            level, *[col("cell")[name] for name in QUASI_IDENTIFIERS[1:]]
        )
        is_unassigned = col("release").isNull()
        group_size = F.sum(when(is_unassigned, col("count"))).over(
            Window.partitionBy(group)
        )
        release = when(
            is_unassigned & (group_size >= min_group),
            group.withField("group_size", group_size),
        )
        cells = cells.withColumn("release", release.otherwise(col("release")))
    return look_up(bucketed, cells, ["cell"], ["id"]).select(
        "id", "release.*", *FINANCE_COLUMNS
    )


def run_release_anonymous_profiles(
    spark: SparkSession, data: str, *, output: str | None = None, min_group: int = 5
) -> DataFrame:
    """Write anonymized profiles in which at least `min_group` users share each gender, age range and home area.

    Share only the `shared_profiles` folder. The returned table, `release_log`, links ids to the released groups.
    """
    store = Store(spark, output)
    users = materialize(generalize_profiles(Datasets(spark, data).users(), min_group))
    anonymized = users.dropna(subset="level").select(
        *QUASI_IDENTIFIERS, *FINANCE_COLUMNS
    )
    with store.commit() as commit:
        # Partition and sort by the released values only, so that file layout and row order do not leak ids.
        rebalanced = anonymized.hint(
            "rebalance", *anonymized.columns
        ).sortWithinPartitions(*anonymized.columns)
        commit.replace("shared_profiles", rebalanced)
        if (
            not commit.read("shared_profiles")
            .groupBy(*QUASI_IDENTIFIERS)
            .count()
            .filter(col("count") < min_group)
            .isEmpty()
        ):
            raise RuntimeError(
                "A group in the shared copy is too small; nothing was committed."
            )
        commit.replace("release_log", users.drop(*FINANCE_COLUMNS))
    discard(users)
    return store.read("release_log")


def _generalized_struct(
    level: int, gender: Column, age: Column, latitude: Column, longitude: Column
) -> Column:
    years, degrees = GENERALIZATION_LEVELS[level]
    coord_buckets = [
        (floor(coord / degrees) * degrees).cast("int")
        for coord in (latitude, longitude)
    ]
    values = [lit(level), gender, floor(age / years) * years, *coord_buckets]
    return struct(
        *[value.alias(name) for name, value in zip(QUASI_IDENTIFIERS, values)]
    )
