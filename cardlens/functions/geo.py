"""Geospatial expressions on a spherical Earth model.

Positions are Earth-centred Cartesian coordinates in kilometres. This avoids special cases at the antimeridian
and the poles, and the chord distance is a lower bound on the great-circle distance.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    degrees,
    floor,
    hypot,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0088
AXES = ("x", "y", "z")
CELL_COLUMNS = ["lat_cell", "lon_cell"]


def has_valid_coordinates() -> Column:
    """Check that `latitude` and `longitude` are both non-null and in range."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def grid_cell_columns() -> list[Column]:
    """Return `lat_cell` and `lon_cell`, the coordinates floored to whole degrees (towards south and west)."""
    return [
        floor("latitude").cast("int").alias("lat_cell"),
        floor("longitude").cast("int").alias("lon_cell"),
    ]


def position() -> Column:
    """Convert `latitude` and `longitude` to a struct of Cartesian x, y and z."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    xy_radius = cos(latitude) * EARTH_RADIUS_KM
    return struct(
        (xy_radius * cos(longitude)).alias("x"),
        (xy_radius * sin(longitude)).alias("y"),
        (sin(latitude) * EARTH_RADIUS_KM).alias("z"),
    )


def cartesian_to_lat_lon(point: Column) -> list[Column]:
    """Convert a Cartesian point to `latitude` and `longitude`. Points inside the Earth project to the surface."""
    latitude = atan2(point["z"], hypot(point["x"], point["y"]))
    return [
        degrees(latitude).alias("latitude"),
        degrees(atan2(point["y"], point["x"])).alias("longitude"),
    ]


def chord_distance_km(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two positions."""
    return _vector_norm([a[axis] - b[axis] for axis in AXES])


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two positions. Numerically stable for nearby and antipodal points."""
    sum_norm = _vector_norm([a[axis] + b[axis] for axis in AXES])
    return atan2(chord_distance_km(a, b), sum_norm) * (2 * EARTH_RADIUS_KM)


def _vector_norm(vector: list[Column]) -> Column:
    x, y, z = vector
    return sqrt(x * x + y * y + z * z)
