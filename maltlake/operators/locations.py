"""Data quality checks on the coordinates in the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltlake.functions.columns import all_not_null, all_of
from maltlake.functions.geo import (
    to_cartesian_m,
    distance_m,
    is_valid_coordinate,
    is_origin,
)
from maltlake.functions.numbers import nan_to_null
from maltlake.model import LOCATION_FIELDS
from maltlake.operators.joins import TILE_ROWS, null_safe_join, tiled_join
from maltlake.operators.ranking import compute_group_medians
from maltlake.storage.scratch import materialize

_POINT_COLUMNS = ("latitude", "longitude")
_AXES = ("x", "y", "z")


def find_implausible_points(
    fact: DataFrame, max_km: float = 50, min_points: int = 5
) -> DataFrame:
    """Return the distinct points that are ``out_of_range``, ``zero``, or ``far`` from their city's median point.

    The median is computed per batch, and only for cities with at least ``min_points`` valid points in that batch.
    """
    city_keys = ("batch", *LOCATION_FIELDS)
    latitude, longitude = map(F.col, _POINT_COLUMNS)
    points = materialize(
        fact.filter(all_not_null(map(nan_to_null, _POINT_COLUMNS)))
        .select("id", *city_keys, *_POINT_COLUMNS)
        .distinct()
    )

    is_valid = is_valid_coordinate(latitude, longitude) & ~is_origin(
        latitude, longitude
    )
    has_location = all_of(F.col(column) != "" for column in LOCATION_FIELDS)
    medians = compute_group_medians(
        points.filter(is_valid & has_location), city_keys, _POINT_COLUMNS, min_points
    )
    centres = medians.select(*city_keys, F.struct(*_POINT_COLUMNS).alias("centre"))

    distance_km = (
        distance_m(
            latitude, longitude, F.col("centre.latitude"), F.col("centre.longitude")
        )
        / 1000
    )
    with_distance = null_safe_join(points, centres, city_keys, "left").withColumn(
        "distance_km", F.when(is_valid, distance_km)
    )
    problem = (
        F.when(~is_valid_coordinate(latitude, longitude), "out_of_range")
        .when(~is_valid, "zero")
        .otherwise("far")
    )
    flagged = with_distance.filter(~is_valid | (F.col("distance_km") > max_km))
    return flagged.select(
        "batch",
        "id",
        *LOCATION_FIELDS,
        *_POINT_COLUMNS,
        problem.alias("problem"),
        "distance_km",
    )


def find_nearby_id_pairs(
    fact: DataFrame, radius_m: float = 50, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the id pairs in each batch that have points within ``radius_m``, with their minimum distance.

    Uses a 3D Cartesian grid, whose cells are the same size everywhere, unlike latitude/longitude cells. Each point
    is indexed in its own cell and probes the cells its search area overlaps: at most eight, three or four on average.
    """
    latitude, longitude = map(F.col, _POINT_COLUMNS)
    valid_rows = fact.filter(
        F.col("id").isNotNull()
        & is_valid_coordinate(latitude, longitude)
        & ~is_origin(latitude, longitude)
    )
    distinct_points = valid_rows.select("batch", "id", *_POINT_COLUMNS).distinct()
    points = distinct_points.withColumns(
        dict(zip(_AXES, to_cartesian_m(latitude, longitude), strict=True))
    )

    padded_radius = radius_m + 0.001
    cell_size = 4 * padded_radius
    indexed = points.withColumns(
        {axis: F.floor(F.col(axis) / cell_size) for axis in _AXES}
    )
    probes = points
    for axis in _AXES:
        cells = F.sequence(
            F.floor((F.col(axis) - padded_radius) / cell_size),
            F.floor((F.col(axis) + padded_radius) / cell_size),
        )
        probes = probes.withColumn(axis, F.explode(cells))

    def prepare_join_side(df: DataFrame, suffix: str) -> DataFrame:
        suffixed_columns = (
            F.col(column).alias(f"{column}_{suffix}")
            for column in ("batch", "id", *_POINT_COLUMNS)
        )
        return df.select(F.xxhash64("batch", *_AXES).alias("cube"), *suffixed_columns)

    distance = distance_m(
        *(F.col(f"{column}_{suffix}") for suffix in "ab" for column in _POINT_COLUMNS)
    )
    condition = (
        (F.col("id_a") < F.col("id_b"))
        & (F.col("batch_a") == F.col("batch_b"))
        & (distance <= radius_m)
    )
    pairs = tiled_join(
        prepare_join_side(probes, "a"),
        prepare_join_side(indexed, "b"),
        "cube",
        condition,
        tile_rows,
    )
    return pairs.groupBy(F.col("batch_a").alias("batch"), "id_a", "id_b").agg(
        F.min(distance).alias("distance_m")
    )
