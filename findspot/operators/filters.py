"""Filter predicates for catalogue entries. Null and NaN values never match."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findspot.functions import geo
from findspot.functions.numbers import is_finite

# Default year range for reports. Values outside it are most likely data entry errors.
FIRST_YEAR = 1700
LAST_YEAR = 2050


def in_years(first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> Column:
    """Check that ``year`` is within an inclusive range."""
    return F.col("year").between(first_year, last_year)


def has_class() -> Column:
    """Check that ``recclass`` is neither null nor empty."""
    return F.col("recclass").isNotNull() & (F.col("recclass") != "")


def has_mass() -> Column:
    """Check that ``mass`` is finite and positive."""
    return is_finite(F.col("mass")) & (F.col("mass") > 0)


def distance_from(center: geo.Place) -> Column:
    """Compute the great-circle distance in kilometres from ``center`` to the ``lat`` and ``lon`` columns."""
    lat, lon = geo.parse_coordinates(center)
    return geo.distance_km(F.lit(lat), F.lit(lon), F.col("lat"), F.col("lon"))


def in_circle(center: geo.Place, km: float) -> Column:
    """Check that ``lat`` and ``lon`` are at most ``km`` from ``center``.

    The distance predicate cannot be pushed down to the scan, so a latitude range filter is added as well.
    """
    lat, _ = geo.parse_coordinates(center)
    lat_delta = (
        math.degrees(geo.validate_radius(km) / geo.EARTH_RADIUS_KM) + geo.MARGIN_DEGREES
    )
    return (
        F.col("lat").between(lat - lat_delta, lat + lat_delta)
        & geo.has_valid_point()
        & (distance_from(center) <= km)
    )


def search(
    entries: DataFrame,
    *,
    years: tuple[int | None, int | None] = (None, None),
    box: geo.BoundingBox | None = None,
    circle: tuple[geo.Place, float] | None = None,
) -> DataFrame:
    """Return the entries that match all given filters, or every entry if no filter is given."""
    first_year, last_year = years
    if first_year is not None:
        entries = entries.filter(F.col("year") >= first_year)
    if last_year is not None:
        entries = entries.filter(F.col("year") <= last_year)
    if box is not None:
        entries = entries.filter(box.holds(F.col("lat"), F.col("lon")))
    if circle is not None:
        entries = entries.filter(in_circle(*circle))
    return entries
