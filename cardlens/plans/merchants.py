"""Merchant profiles and fraud signals derived from transactions, since the datasets contain only merchant IDs."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log,
    min_by,
    struct,
    when,
)

from cardlens.functions.activity import merge_volume_aggs, volume
from cardlens.functions.columns import safe_divide
from cardlens.functions.dates import timedelta_to_micros, micros_between
from cardlens.functions.geo import (
    AXES,
    chord_distance_km,
    cartesian_to_lat_lon,
    distance_km,
    has_valid_coordinates,
    position,
)
from cardlens.operators.ranks import exact_quantiles
from cardlens.operators.sequences import with_window_measures, previous, running_sum
from cardlens.operators.skew import look_up
from cardlens.plans.enrichment import filter_known_categories
from cardlens.sources.datasets import Datasets
from cardlens.storage.scratch import materialize, materialize_with_metrics

MIN_LOCAL_CLIENTS = 3
LOCAL_RADIUS_KM = 50.0


def infer_merchant_locations(visits: DataFrame, users: DataFrame) -> DataFrame:
    """Infer `latitude` and `longitude` of local merchants from distinct client-merchant pairs.

    A merchant's centre is the median of its clients' home locations along each Cartesian axis, which is robust to
    distant visitors and avoids longitude wraparound. A merchant is local if most of its clients with a known home,
    and at least `MIN_LOCAL_CLIENTS`, live within `LOCAL_RADIUS_KM` of that centre. Its location is the centroid of
    those nearby homes.
    """
    homes = users.filter(has_valid_coordinates()).select(
        col("id").alias("client_id"), position().alias("home")
    )
    pairs = visits.select("merchant_id", "client_id")
    visitor_homes = materialize(
        look_up(pairs, homes, ["client_id"], ["merchant_id"], "inner")
    )
    by_axis = visitor_homes.select("merchant_id", "home.*").unpivot(
        "merchant_id", list(AXES), "axis", "km"
    )
    medians = exact_quantiles(by_axis, ["merchant_id", "axis"], "km", km=Fraction(1, 2))
    centre = struct(
        *[F.max(when(col("axis") == axis, col("km"))).alias(axis) for axis in AXES]
    )
    is_near = chord_distance_km(col("home"), col("centre")) <= LOCAL_RADIUS_KM
    centroid = struct(
        *[avg(when(is_near, col("home")[axis])).alias(axis) for axis in AXES]
    )
    return (
        look_up(
            visitor_homes,
            medians.groupBy("merchant_id").agg(centre.alias("centre")),
            ["merchant_id"],
            ["client_id"],
        )
        .groupBy("merchant_id")
        .agg(
            centroid.alias("place"),
            count_if(is_near).alias("near"),
            count("*").alias("all"),
        )
        .filter((col("near") >= MIN_LOCAL_CLIENTS) & (2 * col("near") > col("all")))
        .select("merchant_id", *cartesian_to_lat_lon(col("place")))
    )


def merchant_profiles(
    transactions: DataFrame, users: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute each merchant's client count, volume, most frequent known MCC (lowest on ties) and location, if local."""
    merchant_transactions = transactions.dropna(subset="merchant_id")
    visits = materialize(
        merchant_transactions.groupBy("merchant_id", "client_id").agg(*volume())
    )
    main_mccs = (
        filter_known_categories(merchant_transactions, categories)
        .groupBy("merchant_id", "mcc")
        .count()
        .groupBy("merchant_id")
        .agg(min_by("mcc", struct(-col("count"), "mcc")).alias("main_mcc"))
    )
    return (
        visits.groupBy("merchant_id")
        .agg(count("*").alias("n_clients"), *merge_volume_aggs())
        .join(main_mccs, "merchant_id", "left")
        .join(infer_merchant_locations(visits, users), "merchant_id", "left")
    )


def run_merchant_profiles(spark: SparkSession, data: str) -> DataFrame:
    """Build a merchant dimension table with transaction volume, main category and inferred location."""
    datasets = Datasets(spark, data)
    transactions = datasets.transactions("client_id", "merchant_id", "amount", "mcc")
    return merchant_profiles(transactions, datasets.users(), datasets.categories())


def find_far_from_home_purchases(
    transactions: DataFrame,
    users: DataFrame,
    merchant_locations: DataFrame,
    min_km: float,
) -> DataFrame:
    """Find purchases more than `min_km` from the client's home, using locations from `infer_merchant_locations`."""
    homes = users.filter(has_valid_coordinates()).select(
        col("id").alias("client_id"), position().alias("home")
    )
    merchant_positions = merchant_locations.select(
        "merchant_id", position().alias("shop")
    )
    local_purchases = look_up(
        transactions.filter(col("amount") > 0),
        merchant_positions,
        ["merchant_id"],
        ["transaction_id"],
        "inner",
    )
    return (
        look_up(local_purchases, homes, ["client_id"], ["transaction_id"], "inner")
        .select(
            *transactions.columns,
            distance_km(col("home"), col("shop")).alias("distance_km")
        )
        .filter(col("distance_km") > min_km)
    )


def run_far_from_home_purchases(
    spark: SparkSession, data: str, *, min_km: float = 500.0
) -> DataFrame:
    """Find purchases at local merchants far from the client's home, which may indicate travel or a stolen card."""
    datasets = Datasets(spark, data)
    users = materialize(datasets.users().select("id", "latitude", "longitude"))
    merchant_locations = materialize(infer_merchant_locations(datasets.visits(), users))
    return find_far_from_home_purchases(
        datasets.transactions("client_id", "merchant_id", "amount"),
        users,
        merchant_locations,
        min_km,
    )


def find_impossible_travel(
    transactions: DataFrame, merchant_locations: DataFrame, max_kmh: float
) -> DataFrame:
    """Find purchases at local merchants that are unreachable at `max_kmh` from the card's previous such purchase.

    Both locations come from `infer_merchant_locations`, so each gets an error tolerance of `LOCAL_RADIUS_KM`.
    Purchases with the same timestamp are ordered by transaction ID.
    """
    purchases = transactions.filter(col("amount") > 0).dropna(subset=["card_id", "ts"])
    merchant_positions = merchant_locations.select(
        "merchant_id", position().alias("shop")
    )
    local_purchases = look_up(
        purchases, merchant_positions, ["merchant_id"], ["transaction_id"], "inner"
    )
    card_positions = materialize(
        local_purchases.select("card_id", "transaction_id", "ts", "shop")
    )
    order_by = ["ts", "transaction_id"]
    purchase_pairs = with_window_measures(
        card_positions,
        ["card_id"],
        order_by,
        origin=previous(struct(*order_by, "shop")),
    )
    gap_hours = col("gap_us") / timedelta_to_micros(timedelta(hours=1))
    return purchase_pairs.select(
        "transaction_id",
        "card_id",
        col("origin.transaction_id").alias("previous_id"),
        micros_between("origin.ts", "ts").alias("gap_us"),
        distance_km(col("origin.shop"), col("shop")).alias("distance_km"),
    ).filter(col("distance_km") > 2 * LOCAL_RADIUS_KM + max_kmh * gap_hours)


def run_impossible_travel(
    spark: SparkSession, data: str, *, max_kmh: float = 900.0
) -> DataFrame:
    """Find signs of cloned cards: two purchases at local merchants too far apart for the time between them."""
    datasets = Datasets(spark, data)
    merchant_locations = materialize(
        infer_merchant_locations(datasets.visits(), datasets.users())
    )
    return find_impossible_travel(
        datasets.transactions("card_id", "merchant_id", "ts", "amount"),
        merchant_locations,
        max_kmh,
    )


def find_common_purchase_points(
    transactions: DataFrame,
    reviews: DataFrame,
    lookback: timedelta,
    min_cards: int,
    max_p_value: float,
) -> DataFrame:
    """Find merchants that unexpectedly many cards visited within `lookback` before their first confirmed fraud.

    Each visit adds one lookback period to a card's time at risk at a merchant, capped at the time from its first
    visit to one period after its last. `expected` allocates the total count across merchants in proportion to time
    at risk, which controls for merchant size and repeat customers. `p_value` is an upper bound on the Poisson tail
    probability of the observed count and determines `rank`. `by_chance` accounts for multiple testing: it is the
    number of tested merchants expected to look this extreme without any breach, so the evidence against a merchant
    is only strong if it is well below 1.
    """
    valid_transactions = transactions.dropna(subset=["card_id", "ts"])
    frauds = valid_transactions.join(
        reviews.filter("is_fraud"), "transaction_id", "left_semi"
    )
    first_frauds = frauds.groupBy("card_id").agg(F.min("ts").alias("defrauded_at"))
    is_exposed = (col("ts") < col("defrauded_at")) & (
        col("ts") >= col("defrauded_at") - lookback
    )
    periods_at_risk = least(
        count("*"),
        1 + micros_between(F.min("ts"), F.max("ts")) / timedelta_to_micros(lookback),
    )
    merchant_stats, metrics = materialize_with_metrics(
        look_up(
            valid_transactions.dropna(subset="merchant_id"),
            first_frauds,
            ["card_id"],
            ["transaction_id"],
        )
        .groupBy("merchant_id", "card_id")
        .agg(bool_or(is_exposed).alias("exposed"), periods_at_risk.alias("spans"))
        .groupBy("merchant_id")
        .agg(
            count("*").alias("n_cards"),
            count_if("exposed").alias("n_defrauded"),
            F.sum("spans").alias("spans"),
        ),
        rate=safe_divide(F.sum("n_defrauded"), F.sum("spans")),
        tested=count("*"),
    )
    observed = col("n_defrauded")
    expected = col("spans") * lit(metrics["rate"])
    lift = safe_divide(observed, expected)
    log_likelihood_ratio = observed * log(lift) - observed + expected
    measures = {
        "expected": expected,
        "lift": lift,
        "p_value": exp(-log_likelihood_ratio),
    }
    measures["by_chance"] = measures["p_value"] * metrics["tested"]
    is_suspect = (observed >= min_cards) & (lift > 1) & (col("p_value") <= max_p_value)
    suspects = merchant_stats.withColumns(measures).filter(is_suspect)
    return with_window_measures(
        suspects,
        [],
        [-F.round(log_likelihood_ratio, 6), "merchant_id"],
        rank=running_sum(lit(1)),
    ).drop("spans")


def run_common_purchase_points(
    spark: SparkSession,
    data: str,
    *,
    days: int = 60,
    min_cards: int = 3,
    max_p_value: float = 0.05
) -> DataFrame:
    """Find merchants where card details may have leaked: those that many cards visited before being defrauded."""
    datasets = Datasets(spark, data)
    transactions = datasets.transactions("card_id", "merchant_id", "ts")
    reviews = datasets.raw("fraud_reviews")
    return find_common_purchase_points(
        transactions, reviews, timedelta(days=days), min_cards, max_p_value
    )
