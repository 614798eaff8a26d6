"""Distances on a spherical Earth and a 3D grid index for proximity searches.

Positions are indexed in three dimensions because cubic cells, unlike longitude/latitude cells,
have a uniform size and need no special handling at the poles or the antimeridian.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_position(longitude: Column, latitude: Column) -> Column:
    """Check whether both coordinates, in degrees, are within their valid ranges."""
    return (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)


def make_point(longitude: Column, latitude: Column) -> Column:
    """Build a point struct with `lon` and `lat` in radians and non-negative `x`, `y` and `z` in km.

    Equivalent coordinates, such as those at a pole or on the antimeridian, are normalised to the same struct.
    """
    lon = F.radians(
        F.when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )
    lat = F.radians(latitude)
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    coords = (
        ((value + 1) * EARTH_RADIUS_KM).alias(axis)
        for axis, value in zip(AXES, unit_vector, strict=True)
    )
    return F.struct(lon.alias("lon"), lat.alias("lat"), *coords)


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two `make_point` structs, using the haversine formula."""
    sin_half_dlat = F.sin((b["lat"] - a["lat"]) / 2)
    sin_half_dlon = F.sin((b["lon"] - a["lon"]) / 2)
    haversine = sin_half_dlat**2 + F.cos(a["lat"]) * F.cos(b["lat"]) * sin_half_dlon**2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def euclidean_km(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two `make_point` structs."""
    return _euclidean_norm(a[axis] - b[axis] for axis in AXES)


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def get_grid_cell(position: Column, cell_size: Column | float) -> Column:
    """Return the cell containing `position` in a cubic grid with edge length `cell_size`."""
    return F.struct(*(F.floor(position[axis] / cell_size).alias(axis) for axis in AXES))


def get_nearby_grid_cells(
    position: Column, radius: Column | float, cell_size: Column | float
) -> Column:
    """Return an array of the cells that may contain points within `radius`: at most 27 if `cell_size >= radius`."""
    xs, ys, zs = (
        F.sequence(
            F.floor((position[axis] - radius) / cell_size),
            F.floor((position[axis] + radius) / cell_size),
        )
        for axis in AXES
    )

    def get_cells_along_z(x: Column, y: Column) -> Column:
        return F.transform(
            zs, lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z"))
        )

    return F.flatten(
        F.transform(
            xs, lambda x: F.flatten(F.transform(ys, lambda y: get_cells_along_z(x, y)))
        )
    )


def bounding_box(position: Column) -> Column:
    """Aggregate positions into an axis-aligned bounding box with corners `low` and `high`."""
    low, high = (
        F.struct(*(agg_func(position[axis]).alias(axis) for axis in AXES))
        for agg_func in (F.min, F.max)
    )
    return F.struct(low.alias("low"), high.alias("high"))


def min_distance_to_box(position: Column, box: Column) -> Column:
    """Return the Euclidean distance from `position` to the nearest point of the bounding box."""
    low, high = box["low"], box["high"]
    return _euclidean_norm(
        F.greatest(low[axis] - position[axis], position[axis] - high[axis], F.lit(0.0))
        for axis in AXES
    )


def max_distance_to_box(position: Column, box: Column) -> Column:
    """Return the Euclidean distance from `position` to the farthest point of the bounding box."""
    low, high = box["low"], box["high"]
    return _euclidean_norm(
        F.greatest(position[axis] - low[axis], high[axis] - position[axis])
        for axis in AXES
    )


def _euclidean_norm(components: Iterable[Column]) -> Column:
    x, y, z = components
    return F.sqrt(x**2 + y**2 + z**2)
