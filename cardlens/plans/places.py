"""Geospatial reports on users' home locations."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct, when

from cardlens.functions.activity import merge_volume_aggs, volume
from cardlens.functions.columns import or_zero
from cardlens.functions.geo import (
    CELL_COLUMNS,
    grid_cell_columns,
    has_valid_coordinates,
)
from cardlens.functions.money import total
from cardlens.operators.ranks import exact_quantiles
from cardlens.operators.spatial import (
    density_clusters,
    nearest_neighbors,
    pairs_within_radius,
)
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import materialize


def home_locations(users: DataFrame) -> DataFrame:
    """Materialize `id`, `latitude` and `longitude` for users with valid coordinates."""
    return materialize(
        users.filter(has_valid_coordinates()).select("id", "latitude", "longitude")
    )


def run_nearby_users(
    spark: SparkSession, data: str, *, radius_km: float = 10.0
) -> DataFrame:
    """Find all pairs of users who live within a given radius of each other."""
    return pairs_within_radius(home_locations(Datasets(spark, data).users()), radius_km)


def run_nearest_users(spark: SparkSession, data: str, *, k: int = 5) -> DataFrame:
    """Find each user's k nearest neighbors by home location, with no distance limit."""
    return nearest_neighbors(home_locations(Datasets(spark, data).users()), k)


def run_user_density_clusters(
    spark: SparkSession, data: str, *, radius_km: float = 3.0, min_neighbors: int = 4
) -> DataFrame:
    """Cluster users' home locations by density and identify outliers."""
    return density_clusters(
        home_locations(Datasets(spark, data).users()), radius_km, min_neighbors
    )


def regional_spend(
    users: DataFrame, transactions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute user count, median income, net spending and most frequent known MCC per one-degree home grid cell."""
    residents = users.filter(has_valid_coordinates()).select(
        col("id").alias("client_id"), *grid_cell_columns(), "yearly_income"
    )
    residents = materialize(residents)
    mcc_sort_key = when(col("listed").isNotNull(), struct(-col("n_tx"), "listed"))
    spending = (
        transactions.join(
            categories.select("mcc", col("mcc").alias("listed")), "mcc", "left"
        )
        .groupBy("client_id", "listed")
        .agg(*volume())
        .join(residents, "client_id")
        .groupBy(*CELL_COLUMNS, "listed")
        .agg(*merge_volume_aggs())
        .groupBy(*CELL_COLUMNS)
        .agg(
            total("net_amount").alias("net_amount"),
            min_by("listed", mcc_sort_key).alias("top_mcc"),
        )
    )
    return (
        residents.groupBy(*CELL_COLUMNS)
        .agg(count("*").alias("n_users"))
        .join(
            exact_quantiles(
                residents, CELL_COLUMNS, "yearly_income", median_income=Fraction(1, 2)
            ),
            CELL_COLUMNS,
            "left",
        )
        .join(spending, CELL_COLUMNS, "left")
        .select(
            *CELL_COLUMNS, "n_users", "median_income", or_zero("net_amount"), "top_mcc"
        )
    )


def run_regional_spend(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate users, income and spending by the one-degree grid cell of the home location."""
    datasets = Datasets(spark, data)
    transactions = datasets.transactions("client_id", "amount", "mcc")
    return regional_spend(datasets.users(), transactions, datasets.categories())
