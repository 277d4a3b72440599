"""Data quality checks and normalization for the stored catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findspot.functions import geo
from findspot.functions.numbers import finite_or_null
from findspot.operators.columns import with_columns_no_pushdown
from findspot.operators.filters import has_class, in_years


def normalize_locations(df: DataFrame, source: str = "location") -> DataFrame:
    """Set ``lat``, ``lon`` and ``geo_valid`` from a ``"lat,lon"`` string or a ``{lat, lon}`` struct.

    ``source`` may be a nested field such as ``pin.location``. An invalid point yields null
    coordinates and ``geo_valid = false``.
    """
    source_col = F.col(source)
    if df.select(source_col).dtypes[0][1] == "string":
        point = geo.parse_point(source_col)
    else:
        point = geo.valid_point_or_null(
            geo.make_point(source_col["lat"], source_col["lon"])
        )
    columns = {
        "lat": F.col("_point.lat"),
        "lon": F.col("_point.lon"),
        "geo_valid": F.col("_point").isNotNull(),
    }
    return (
        with_columns_no_pushdown(df, _point=point).withColumns(columns).drop("_point")
    )


def location_points(entries: DataFrame) -> DataFrame:
    """Return ``entry_id, lat, lon`` for entries whose location string parses to a valid point."""
    return (
        normalize_locations(entries)
        .filter("geo_valid")
        .select("entry_id", "lat", "lon")
    )


def location_mismatches(entries: DataFrame, tolerance_km: float = 1.0) -> DataFrame:
    """Return entries whose location string and coordinate columns do not match.

    ``problem`` is ``text_only`` or ``columns_only`` if only one is valid, and ``swapped`` or ``apart``
    if they are more than ``tolerance_km`` from each other.
    """
    lat = F.col("lat")
    lon = F.col("lon")
    text_point = F.col("text")
    distance_km = F.col("distance_km")
    has_valid_coords = F.coalesce(geo.has_valid_point(), F.lit(False))
    parsed_df = with_columns_no_pushdown(
        entries, text=geo.parse_point(F.col("location"))
    )
    mismatched_df = parsed_df.filter(
        ~(text_point["lat"].eqNullSafe(lat) & text_point["lon"].eqNullSafe(lon))
    )
    distance_expr = F.when(
        has_valid_coords,
        geo.distance_km(lat, lon, text_point["lat"], text_point["lon"]),
    )
    problem = (
        F.when(text_point.isNotNull() & ~has_valid_coords, "text_only")
        .when(text_point.isNull() & has_valid_coords, "columns_only")
        .when(
            (distance_km > tolerance_km)
            & (text_point["lat"] == lon)
            & (text_point["lon"] == lat),
            "swapped",
        )
        .when(distance_km > tolerance_km, "apart")
    )
    audit_df = mismatched_df.withColumn("distance_km", distance_expr).select(
        "entry_id", problem.alias("problem"), "distance_km"
    )
    return audit_df.filter(F.col("problem").isNotNull())


def count_violations(entries: DataFrame) -> DataFrame:
    """Return ``rule, checked, violations`` for each data quality rule the jobs rely on.

    The seven row-level rules are evaluated in a single pass. The eighth, ``id_repeated``, shuffles
    only the ids and counts every entry beyond the first for each id.
    """
    point_missing = F.col("lat").isNull() | F.col("lon").isNull()
    rules = {
        "mass_missing": finite_or_null(F.col("mass")).isNull(),
        "class_missing": ~has_class(),
        "year_missing": F.col("year").isNull(),
        "year_range": ~in_years(),
        "point_missing": point_missing,
        "point_range": ~point_missing & ~geo.has_valid_point(),
        "location_unreadable": F.col("location").isNotNull()
        & F.col("text_point").isNull(),
    }

    def build_result(rule: str, violations: Column) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"),
            F.count("*").alias("checked"),
            violations.alias("violations"),
        )

    parsed_df = with_columns_no_pushdown(
        entries, text_point=geo.parse_point(F.col("location"))
    )
    row_checks_df = parsed_df.agg(
        F.array(
            *(
                build_result(rule, F.count_if(violated))
                for rule, violated in rules.items()
            )
        ).alias("all")
    )
    duplicate_check_df = entries.agg(
        build_result("id_repeated", F.count("id") - F.count_distinct("id")).alias("one")
    )
    return row_checks_df.select(F.inline("all")).unionByName(
        duplicate_check_df.select("one.*")
    )
