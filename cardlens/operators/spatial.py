"""Exact distance joins, nearest neighbour search and density clustering for geographic points.

Points are rows of `id`, `latitude` and `longitude`. Space is divided into a 3D grid, and an equi-join on the grid
cell compares each point only with those in the cells that its search radius overlaps.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    hypot,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from cardlens.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    chord_distance_km,
    distance_km,
    position,
)
from cardlens.operators.components import with_component_ids
from cardlens.operators.ranks import top_k_per_key
from cardlens.operators.sequences import SLICE_COLUMN, with_slices
from cardlens.operators.skew import look_up, skew_many_to_many_join
from cardlens.storage.scratch import materialize, materialize_with_metrics

POINT_COLUMNS = ["latitude", "longitude"]
CELL_COLUMNS = [f"cube_{axis}" for axis in AXES]

KM_PER_METRE = 1e-3
KM_PER_MILLIMETRE = 1e-6

# A neighbour search around one location costs about as much as sorting this many rows.
SEARCH_COST = 50

# In a cell with at least this many locations, only a few probes search for neighbours; see `density_clusters`.
DENSE_CELL_THRESHOLD = 16
PROBES_PER_CELL = 2

# Shifts and masks that move the bits of a 21-bit number to every third position.
_BIT_INTERLEAVE_MASKS = (
    (32, 0x001F00000000FFFF),
    (16, 0x001F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
)


def pairs_within_radius(points: DataFrame, radius_km: float) -> DataFrame:
    """Return all pairs `id_a` < `id_b` within `radius_km`, with their `distance_km` (0 if under a millimetre)."""
    positions = points.select("id", position().alias("position"))
    pairs = _radius_join(
        positions.toDF("id_a", "origin"),
        positions.toDF("id_b", "position"),
        "id_b",
        radius_km,
    )
    distance = when(col("distance_km") < KM_PER_MILLIMETRE, 0.0).otherwise(
        col("distance_km")
    )
    return pairs.filter(col("id_a") < col("id_b")).select(
        "id_a", "id_b", distance.alias("distance_km")
    )


def nearest_neighbors(points: DataFrame, k: int) -> DataFrame:
    """Return `id`, `rank`, `neighbor_id` and `distance_m` for each point's `k` nearest neighbours.

    Neighbours are ranked by whole metres, then id. Of the points at one location, only the first `k + 1` are
    candidates, and all share one search. The radius adapts to each location, so cost varies little with density.
    """
    candidates = materialize(
        _with_z_order(
            top_k_per_key(points, POINT_COLUMNS, ["id"], k + 1).withColumn(
                "position", position()
            )
        )
    )
    queries = (
        _with_search_radius(candidates, k)
        .filter(col("rank") == 1)
        .select(*POINT_COLUMNS, col("position").alias("origin"), "reach")
    )
    queries, metrics = materialize_with_metrics(
        queries.withColumn("side", F.pow(4.0, ceil(log(4.0, "reach")))),
        sides=collect_set("side"),
    )
    cell_sizes = lit(sorted(metrics["sides"])).cast("array<double>")
    replicated = candidates.select("id", "position", explode(cell_sizes).alias("side"))
    matches = _grid_distance_join(
        queries, replicated, "id", col("reach"), col("side"), grid=["side"]
    )
    matches = matches.select(
        *POINT_COLUMNS,
        "id",
        floor(col("distance_km") / KM_PER_METRE + 0.5).alias("distance_m"),
    )
    nearest = (
        top_k_per_key(matches, POINT_COLUMNS, ["distance_m", "id"], k + 1)
        .groupBy(*POINT_COLUMNS)
        .agg(sort_array(collect_list(struct("distance_m", "id"))).alias("closest"))
    )
    neighbors = F.slice(
        F.filter("closest", lambda neighbor: neighbor["id"] != col("id")), 1, k
    )
    return (
        look_up(points, nearest, POINT_COLUMNS, ["id"], "inner")
        .select("id", posexplode(neighbors).alias("index", "other"))
        .select(
            "id",
            (col("index") + 1).alias("rank"),
            col("other.id").alias("neighbor_id"),
            "other.distance_m",
        )
    )


def density_clusters(
    points: DataFrame, radius_km: float, min_neighbors: int
) -> DataFrame:
    """Return `id`, `role` and `cluster_id` (the cluster's smallest core id) using DBSCAN (Ester et al., 1996).

    Points at the same location are aggregated. Cells are small enough that all locations in a cell are within the
    radius of each other, so a dense cell contains only core points of one cluster. A few probes per dense cell
    therefore suffice for the neighbour search, which keeps the number of pairs linear. The remaining locations
    are only compared where two dense cells are near each other and the probes did not connect them.
    """
    chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    cell_size = lit(0.999 * chord_km / math.sqrt(3))
    locations = materialize(
        points.groupBy(*POINT_COLUMNS)
        .agg(F.min("id").alias("place"), count("*").alias("n"))
        .withColumn("position", position())
        .withColumns(_grid_cell(col("position"), cell_size))
    )
    dense_threshold = max(DENSE_CELL_THRESHOLD, min_neighbors + 1)
    is_probe = (col("rank") <= PROBES_PER_CELL) | (
        F.max("rank").over(Window.partitionBy(*CELL_COLUMNS)) < dense_threshold
    )
    probes = (
        top_k_per_key(locations, CELL_COLUMNS, ["place"], dense_threshold)
        .withColumn("is_scout", is_probe)
        .filter("is_scout")
    )
    queries = probes.select(
        col("place").alias("scout"), col("position").alias("origin")
    )
    neighbors = _radius_join(
        queries, locations.select("place", "position", "n"), "place", radius_km
    )
    neighbors = materialize(neighbors.select("scout", "place", "n"))

    non_core = (
        neighbors.groupBy("scout")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") <= min_neighbors)
        .select("scout")
    )
    non_core = materialize(non_core)
    edges = look_up(neighbors, non_core, ["scout"], ["place"], "left_anti").join(
        non_core.toDF("place"), "place", "left_anti"
    )
    cores = locations.join(non_core.toDF("place"), "place", "left_anti").withColumn(
        "cluster_id", col("place")
    )
    cores = materialize(
        with_component_ids(cores, "cluster_id", edges.select("scout", "place"))
    )
    unprobed = cores.join(probes, "place", "left_anti")
    if not unprobed.isEmpty():
        cores = with_component_ids(
            cores,
            "cluster_id",
            _find_missed_cluster_links(materialize(unprobed), radius_km),
        )

    borders = (
        look_up(neighbors, non_core, ["scout"], ["place"], "left_semi")
        .join(cores.select("place", "cluster_id"), "place")
        .groupBy(col("scout").alias("place"))
        .agg(F.min("cluster_id").alias("cluster_id"))
        .join(locations, "place")
    )
    roles = cores.select(*POINT_COLUMNS, lit("core").alias("role"), "cluster_id").union(
        borders.select(*POINT_COLUMNS, lit("border"), "cluster_id")
    )
    return (
        look_up(points, roles, POINT_COLUMNS, ["id"])
        .select("id", "role", "cluster_id")
        .fillna({"role": "noise"})
    )


def _grid_cell(point: Column, cell_size: Column) -> dict[str, Column]:
    return {
        name: floor(point[axis] / cell_size) for name, axis in zip(CELL_COLUMNS, AXES)
    }


def _radius_join(
    queries: DataFrame, candidates: DataFrame, id_col: str, radius_km: float
) -> DataFrame:
    radius = lit(max(float(radius_km), KM_PER_MILLIMETRE))
    return _grid_distance_join(queries, candidates, id_col, radius, 2 * radius)


def _grid_distance_join(
    queries: DataFrame,
    candidates: DataFrame,
    id_col: str,
    radius: Column,
    cell_size: Column,
    grid: Sequence[str] = (),
) -> DataFrame:
    """Join each query's `origin` to the candidates whose `position` is within `radius`, using the grid cell as key.

    With multiple cell sizes, the `grid` columns in both DataFrames identify which size a row uses.
    """
    origin = col("origin")
    padded_radius = radius + KM_PER_MILLIMETRE
    for name, axis in zip(CELL_COLUMNS, AXES):
        cell_range = sequence(
            floor((origin[axis] - padded_radius) / cell_size),
            floor((origin[axis] + padded_radius) / cell_size),
        )
        queries = queries.withColumn(name, explode(cell_range))
    return (
        skew_many_to_many_join(
            candidates.withColumns(_grid_cell(col("position"), cell_size)),
            queries,
            [*grid, *CELL_COLUMNS],
            [id_col],
        )
        .withColumn("distance_km", distance_km(origin, col("position")))
        .filter(col("distance_km") <= radius)
        .drop(*grid, *CELL_COLUMNS)
    )


def _with_z_order(points: DataFrame) -> DataFrame:
    """Add each point's index on a 3D Z-order curve (`step`) and the `octant` that contains it."""
    df = points.withColumns(
        {
            axis: floor((col("position")[axis] / EARTH_RADIUS_KM + 1) * (2**20 - 1))
            for axis in AXES
        }
    )
    for shift, mask in _BIT_INTERLEAVE_MASKS:
        df = df.withColumns(
            {a: col(a).bitwiseOR(shiftleft(a, shift)).bitwiseAND(mask) for a in AXES}
        )
    df = df.withColumn("step", col("x") * 4 + col("y") * 2 + col("z"))
    return df.withColumn("octant", shiftright("step", 60)).drop(*AXES)


def _with_search_radius(points: DataFrame, k: int) -> DataFrame:
    """Add `reach`, a search radius guaranteed to contain `k` other points, based on adjacent points in Z-order."""
    df = with_slices(points, ["octant"], ["step", "id"], SEARCH_COST)
    window = (
        Window.partitionBy("octant", SLICE_COLUMN)
        .orderBy("step", "id")
        .rowsBetween(-k, k)
    )
    chords = sort_array(
        transform(
            "around", lambda neighbor: chord_distance_km(col("position"), neighbor)
        )
    )
    half_angle = asin(least(get(chords, k) / (2 * EARTH_RADIUS_KM), lit(1.0)))
    # Falls back to half the circumference with fewer than `k` adjacent points. The 2 m padding covers rounding ties.
    radius = 2 * EARTH_RADIUS_KM * half_angle + 2 * KM_PER_METRE
    df = df.withColumn("around", collect_list("position").over(window))
    return df.select(*points.columns, radius.alias("reach"))


def _find_missed_cluster_links(locations: DataFrame, radius_km: float) -> DataFrame:
    """Find cluster pairs within `radius_km`, comparing only locations near the other cell's bounding box."""
    locations = locations.select(
        struct(*CELL_COLUMNS).alias("cube"), "place", "position", "cluster_id"
    )
    low, high = (
        struct(*[agg_fn(col("position")[a]).alias(a) for a in AXES])
        for agg_fn in (F.min, F.max)
    )
    bounding_boxes = locations.groupBy("cube", "cluster_id").agg(
        F.min("position").alias("position"), low.alias("low"), high.alias("high")
    )
    queries = bounding_boxes.select(
        "cube", col("cluster_id").alias("own_cluster"), col("position").alias("origin")
    )
    cell_pairs = (
        _radius_join(
            queries,
            bounding_boxes.withColumnRenamed("cube", "other_cube"),
            "other_cube",
            3 * radius_km,
        )
        .filter(col("own_cluster") != col("cluster_id"))
        .select("cube", "other_cube", "low", "high")
    )
    point = col("position")
    dx, dy, dz = (
        greatest(col("low")[a] - point[a], point[a] - col("high")[a], lit(0.0))
        for a in AXES
    )
    candidates = look_up(locations, cell_pairs, ["cube"], ["place"], "inner").filter(
        hypot(hypot(dx, dy), dz) <= radius_km
    )
    candidates = materialize(candidates.drop("low", "high"))
    swapped = candidates.select("other_cube", "cube", "position", "cluster_id").toDF(
        "cube", "other_cube", "origin", "other"
    )
    return (
        skew_many_to_many_join(
            candidates.filter(col("cube") < col("other_cube")),
            swapped,
            ["cube", "other_cube"],
            ["place"],
        )
        .filter(distance_km(col("origin"), point) <= radius_km)
        .select("cluster_id", "other")
        .distinct()
    )
