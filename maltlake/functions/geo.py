"""Geospatial expressions for latitude and longitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are in range; false for NaN and infinities."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def is_origin(latitude: Column, longitude: Column) -> Column:
    """Check whether the point is (0, 0), the placeholder that data entry forms use for a missing location."""
    return (latitude == 0) & (longitude == 0)


def distance_m(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Return the great-circle (haversine) distance in metres, or null if any coordinate is null."""
    latitude_term = F.pow(F.sin(F.radians(latitude_b - latitude_a) / 2), 2)
    longitude_term = F.pow(F.sin(F.radians(longitude_b - longitude_a) / 2), 2)
    haversine = (
        latitude_term
        + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * longitude_term
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian_m(
    latitude: Column, longitude: Column
) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y and z in metres, which avoids special cases at the poles and the antimeridian."""
    axis_distance = EARTH_RADIUS_M * F.cos(F.radians(latitude))
    return (
        axis_distance * F.cos(F.radians(longitude)),
        axis_distance * F.sin(F.radians(longitude)),
        EARTH_RADIUS_M * F.sin(F.radians(latitude)),
    )
