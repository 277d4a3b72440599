"""Points, bounding boxes and distances on a spherical Earth. Coordinates are in degrees and bounds are inclusive."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from findspot.functions.numbers import DECIMAL_PATTERN, is_finite, is_full_match

EARTH_RADIUS_KM = 6371.0088

# Pads pre-filter bounds so that rounding errors never exclude a point before the exact check.
MARGIN_DEGREES = 1e-5

_POINT_PATTERN = rf" *{DECIMAL_PATTERN} *, *{DECIMAL_PATTERN} *"

Place = str | Mapping[str, float] | tuple[float, float]


def is_valid_lat_lon(lat: Column, lon: Column) -> Column:
    """Check whether both coordinates are in range. NaN is out of range, and nulls propagate."""
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def has_valid_point() -> Column:
    """Check whether the ``lat`` and ``lon`` columns contain valid coordinates."""
    return is_valid_lat_lon(F.col("lat"), F.col("lon"))


def make_point(lat: Column, lon: Column) -> Column:
    """Build a ``{lat, lon}`` struct. Adding zero normalizes -0.0 to 0.0, so equal points have one representation."""
    return F.struct((lat + 0.0).alias("lat"), (lon + 0.0).alias("lon"))


def valid_point_or_null(point: Column) -> Column:
    """Return the ``{lat, lon}`` struct if both coordinates are present and in range, otherwise null."""
    return F.when(is_valid_lat_lon(point["lat"], point["lon"]), point)


def parse_point(text: Column) -> Column:
    """Parse ``"lat,lon"`` text, with optional spaces, into a ``{lat, lon}`` struct. Return null if invalid."""
    lat, lon = (
        F.substring_index(text, ",", side).try_cast("double") for side in (1, -1)
    )
    return valid_point_or_null(
        F.when(is_full_match(text, _POINT_PATTERN), make_point(lat, lon))
    )


def parse_coordinates(location: Place) -> tuple[float, float]:
    """Parse and validate coordinates from ``"lat,lon"`` text, a ``{"lat": ..., "lon": ...}`` mapping or a pair."""
    if isinstance(location, str):
        if not re.fullmatch(_POINT_PATTERN, location):
            raise ValueError(f"{location!r} is not 'lat,lon' text")
        values = location.split(",")
    elif isinstance(location, Mapping):
        values = location["lat"], location["lon"]
    else:
        values = location
    lat, lon = map(float, values)
    if not (-90 <= lat <= 90 and -180 <= lon <= 180):
        raise ValueError(f"{location!r} lies outside lat -90..90, lon -180..180")
    return lat, lon


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance with the haversine formula. Return null if any coordinate is null."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    a = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlon
        * sin_half_dlon
    )
    # Rounding can push the haversine of antipodal points above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(F.sqrt(a)), F.lit(math.pi / 2))


def is_valid_radius(radius_km: Column) -> Column:
    """Check whether a search radius is finite and non-negative."""
    return is_finite(radius_km) & (radius_km >= 0)


def validate_radius(radius_km: float) -> float:
    """Return the radius as a float, raising ``ValueError`` unless it is finite and non-negative."""
    if not 0 <= radius_km < math.inf:
        raise ValueError(f"the radius must be finite and not negative, not {radius_km}")
    return float(radius_km)


def in_bounding_box(
    lat: Column,
    lon: Column,
    *,
    west: Column,
    east: Column,
    south: Column,
    north: Column,
) -> Column:
    """Check whether a box contains a point, assuming both are valid. ``west > east`` crosses the antimeridian."""
    in_lon_range = F.when(west <= east, lon.between(west, east)).otherwise(
        (lon >= west) | (lon <= east)
    )
    return lat.between(south, north) & in_lon_range


def circle_bounds(lat: Column, lon: Column, radius_km: Column) -> dict[str, Column]:
    """Return a circle's bounding box as ``west``, ``east``, ``south`` and ``north`` columns."""
    radius_degrees = F.degrees(radius_km / EARTH_RADIUS_KM) + MARGIN_DEGREES
    contains_pole = F.abs(lat) + radius_degrees + MARGIN_DEGREES >= 90
    half_width = F.degrees(
        F.asin(F.sin(F.radians(radius_degrees)) / F.cos(F.radians(lat)))
    )

    def wrap_longitude(degrees: Column) -> Column:
        return F.pmod(degrees + 180, 360) - 180

    return {
        "west": F.when(contains_pole, -180.0).otherwise(
            wrap_longitude(lon - half_width)
        ),
        "east": F.when(contains_pole, 180.0).otherwise(
            wrap_longitude(lon + half_width)
        ),
        "south": F.greatest(lat - radius_degrees, F.lit(-90.0)),
        "north": F.least(lat + radius_degrees, F.lit(90.0)),
    }


@dataclass(frozen=True, kw_only=True)
class BoundingBox:
    """A validated geographic bounding box. It crosses the antimeridian when ``west > east``."""

    west: float
    east: float
    south: float
    north: float

    def __post_init__(self) -> None:
        parse_coordinates((self.north, self.west))
        parse_coordinates((self.south, self.east))
        if self.north < self.south:
            raise ValueError(
                f"the top of the box ({self.north}) is below its bottom ({self.south})"
            )

    @classmethod
    def from_corners(cls, top_left: Place, bottom_right: Place) -> BoundingBox:
        """Build a box from two corners, each in any format accepted by :func:`parse_coordinates`."""
        (north, west), (south, east) = parse_coordinates(top_left), parse_coordinates(
            bottom_right
        )
        return cls(west=west, east=east, south=south, north=north)

    def holds(self, lat: Column, lon: Column) -> Column:
        """Check whether the box contains a point, using plain comparisons to allow Parquet predicate pushdown."""
        if self.west <= self.east:
            in_lon_range = lon.between(self.west, self.east)
        else:
            in_lon_range = lon.between(self.west, 180.0) | lon.between(
                -180.0, self.east
            )
        return lat.between(self.south, self.north) & in_lon_range


# The eight world regions: 1-4 north and 5-8 south of the equator, each row from west to east.
WORLD_REGIONS = {
    1
    + 4 * row
    + column: BoundingBox(west=west, east=west + 90.0, south=south, north=south + 90.0)
    for row, south in enumerate((0.0, -90.0))
    for column, west in enumerate((-180.0, -90.0, 0.0, 90.0))
}


def world_region(lat: Column, lon: Column) -> Column:
    """Return a point's world region, or null if invalid. Boundary points belong to the northern or eastern region."""
    lon_band = F.when(lon < -90, 1).when(lon < 0, 2).when(lon < 90, 3).otherwise(4)
    return F.when(
        is_valid_lat_lon(lat, lon), lon_band + F.when(lat < 0, 4).otherwise(0)
    )
