"""Geospatial distance and grid cell expressions.

The grid uses 3D Cartesian cells rather than degrees, avoiding the antimeridian discontinuity and polar distortion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def site() -> Column:
    """Return a (latitude, longitude) struct. Locations with identical coordinates share a site."""
    return struct("latitude", "longitude")


def distance_km(site_a: Column, site_b: Column) -> Column:
    """Compute the great-circle distance between two sites using the haversine formula."""

    def haversine(field: str) -> Column:
        return F.pow(sin(radians(site_b[field] - site_a[field]) / 2), 2)

    cos_lat_product = cos(radians(site_a["latitude"])) * cos(
        radians(site_b["latitude"])
    )
    haversine_sum = haversine("latitude") + cos_lat_product * haversine("longitude")
    return (
        2
        * EARTH_RADIUS_KM
        * asin(sqrt(greatest(least(haversine_sum, lit(1.0)), lit(0.0))))
    )


def point(site_col: Column) -> Column:
    """Convert a site to Earth-centred Cartesian coordinates in kilometres."""
    latitude = radians(site_col["latitude"])
    longitude = radians(site_col["longitude"])
    return struct(
        (EARTH_RADIUS_KM * cos(latitude) * cos(longitude)).alias("x"),
        (EARTH_RADIUS_KM * cos(latitude) * sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * sin(latitude)).alias("z"),
    )


def cell(point_col: Column, cell_size_km: Column | float) -> Column:
    """Return the index of the cubic grid cell, with edge length ``cell_size_km``, that contains a point."""
    return struct(*[floor(point_col[axis] / cell_size_km).alias(axis) for axis in AXES])
