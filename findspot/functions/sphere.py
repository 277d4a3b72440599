"""Represent locations as unit vectors, avoiding special cases at the poles and the antimeridian.

The chord length between two unit vectors increases with their great-circle distance, so distance
checks need only a few multiplications per pair, and a single 3D grid covers the whole globe.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from findspot.functions.geo import EARTH_RADIUS_KM

AXES = ("x", "y", "z")

Vector = Sequence[Column]


def vector(prefix: str = "") -> list[Column]:
    """Return the columns ``<prefix>x``, ``<prefix>y`` and ``<prefix>z``."""
    return [F.col(prefix + axis) for axis in AXES]


def unit_vector(lat: Column, lon: Column, prefix: str = "") -> dict[str, Column]:
    """Return the three components of a point's unit vector, keyed by column name."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    components = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return {
        prefix + axis: component
        for axis, component in zip(AXES, components, strict=True)
    }


def lat_lon_to_vector(lat: float, lon: float) -> tuple[float, float, float]:
    """Convert a latitude and longitude in degrees to a unit vector."""
    lat_rad = math.radians(lat)
    lon_rad = math.radians(lon)
    return (
        math.cos(lat_rad) * math.cos(lon_rad),
        math.cos(lat_rad) * math.sin(lon_rad),
        math.sin(lat_rad),
    )


def vector_to_lat_lon(x: float, y: float, z: float) -> tuple[float, float]:
    """Convert a vector to a latitude and longitude in degrees."""
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def km_to_chord(km: Column) -> Column:
    """Convert a great-circle distance to a chord length on the unit sphere.

    Distances of half the circumference or more map to a value larger than any possible chord.
    """
    half_angle = km / (2 * EARTH_RADIUS_KM)
    return F.when(half_angle >= math.pi / 2, 2.1).otherwise(2 * F.sin(half_angle))


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(chord / 2), F.lit(math.pi / 2))


def _squared_norm(components: Vector) -> Column:
    return reduce(add, (component * component for component in components))


def squared_distance(left: Vector, right: Vector) -> Column:
    """Return the squared Euclidean distance between two vectors of the same dimension."""
    return _squared_norm([a - b for a, b in zip(left, right, strict=True)])


def min_squared_distance(
    low: Vector, high: Vector, other_low: Vector, other_high: Vector
) -> Column:
    """Return the minimum squared distance between two cuboids. Either may be a single point."""
    axis_bounds = zip(low, high, other_low, other_high, strict=True)
    return _squared_norm(
        [F.greatest(a - d, c - b, F.lit(0.0)) for a, b, c, d in axis_bounds]
    )


def max_squared_distance(point: Vector, low: Vector, high: Vector) -> Column:
    """Return the squared distance from a point to the farthest corner of a cuboid."""
    return _squared_norm(
        [F.greatest(p - a, b - p) for p, a, b in zip(point, low, high, strict=True)]
    )


def bounding_cuboid() -> list[Column]:
    """Return the aggregates ``low_x`` to ``high_z``: the axis-aligned bounding cuboid of a group's ``x, y, z``."""
    lower_bounds = [F.min(axis).alias(f"low_{axis}") for axis in AXES]
    return lower_bounds + [F.max(axis).alias(f"high_{axis}") for axis in AXES]
