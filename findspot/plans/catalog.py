"""Queries that preview, filter and audit the stored catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findspot.functions.geo import BoundingBox
from findspot.jobs import reports, searches
from findspot.operators import quality, views
from findspot.operators.filters import FIRST_YEAR, LAST_YEAR, distance_from, search
from findspot.plans import sql_parts as sql
from findspot.schemas import RECORD_FIELDS
from findspot.sources.tables import read_table, table_path

_WITH_TEXT_POINT = f"(SELECT *, {sql.parse_point('location')} AS p FROM specimens)"


def preview_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location captions for the first 400 entries."""
    return views.preview(read_table(spark, data_dir, "specimens"))


PREVIEW_LOCATIONS_SQL = """
    SELECT row_number() OVER (ORDER BY entry_id)::INT AS position, entry_id,
           'location: ' || coalesce(location, 'null') AS caption
    FROM specimens ORDER BY entry_id LIMIT 400
"""


def records_as_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each entry to a string map and read each of its ten fields, defaulting to ``''``."""
    return views.read_fields(
        views.with_document(read_table(spark, data_dir, "specimens"))
    )


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the catalogue as the temporary view ``entries`` and select all its records with Spark SQL."""
    return searches.query_catalog(spark, table_path(data_dir, "specimens")).select(
        "entry_id", *RECORD_FIELDS
    )


SQL_VIEW_SQL = f"SELECT entry_id, {sql.FIELDS} FROM specimens"


_CLASS_SUMMARY = """
    WITH classes AS (
        SELECT recclass, count(*) AS n, count_if(fall = 'Fell') AS fell, min(year) AS first_year, max(year) AS last_year
        FROM entries GROUP BY recclass
    )
    SELECT class_id, count(*) AS types, coalesce(sum(n), 0) AS n, coalesce(sum(fell), 0) AS fell,
           min(first_year) AS first_year, max(last_year) AS last_year
    FROM (SELECT DISTINCT type, class_id FROM dictionary) LEFT JOIN classes ON recclass = type
    GROUP BY class_id
"""


def run_catalog_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join catalogue and dictionary in SQL to get type, entry and observed fall counts and year range per class id."""
    catalog_path = table_path(data_dir, "specimens")
    dictionary_path = table_path(data_dir, "class_lines")
    return searches.query_catalog(spark, catalog_path, _CLASS_SUMMARY, dictionary_path)


RUN_CATALOG_SQL_SQL = f"""
    SELECT class_id, count(DISTINCT d.recclass) AS types, count(entry_id) AS n, count(*) FILTER (fall = 'Fell') AS fell,
           min(year) AS first_year, max(year) AS last_year
    FROM (SELECT DISTINCT recclass, class_id FROM {sql.DICTIONARY}) AS d LEFT JOIN specimens USING (recclass)
    GROUP BY class_id
"""


def scan_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries from 1800 to 2000, with the filter pushed down to the scan."""
    return search(read_table(spark, data_dir, "specimens"), years=(1800, 2000)).select(
        "entry_id", *RECORD_FIELDS
    )


SCAN_YEAR_RANGE_SQL = (
    f"SELECT entry_id, {sql.FIELDS} FROM specimens WHERE year BETWEEN 1800 AND 2000"
)


def filter_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries between 90 degrees west and 90 degrees east."""
    box = BoundingBox.from_corners(top_left="90.0, -90.0", bottom_right="-90.0, 90.0")
    return search(read_table(spark, data_dir, "specimens"), box=box).select(
        "entry_id", "id", "name", "lat", "lon"
    )


FILTER_BOUNDING_BOX_SQL = "SELECT entry_id, id, name, lat, lon FROM specimens WHERE abs(lat) <= 90 AND abs(lon) <= 90"


def filter_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries within 1000 km of the North Pole, with their distance rounded to the nearest metre."""
    pole = {"lat": 90, "lon": 30}
    nearby_df = search(read_table(spark, data_dir, "specimens"), circle=(pole, 1000))
    return nearby_df.select(
        "entry_id",
        "id",
        "lat",
        "lon",
        F.round(distance_from(pole), 3).alias("distance_km"),
    )


FILTER_DISTANCE_SQL = f"""
    SELECT entry_id, id, lat, lon, round(away, 3) AS distance_km
    FROM (SELECT *, radians(90 - lat) * 6371.0088 AS away FROM {sql.POINTS}) WHERE away <= 1000
"""


def filter_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries in the default year range within a Bering Sea bounding box that crosses the antimeridian."""
    box = BoundingBox.from_corners(
        top_left={"lat": 72, "lon": 170}, bottom_right={"lat": 50, "lon": -170}
    )
    matches_df = search(
        read_table(spark, data_dir, "specimens"), years=(FIRST_YEAR, LAST_YEAR), box=box
    )
    return matches_df.select("entry_id", "id", "year", "lat", "lon")


FILTER_COMBINED_SQL = f"""
    SELECT entry_id, id, year, lat, lon FROM specimens
    WHERE {sql.IN_YEARS} AND lat BETWEEN 50 AND 72 AND abs(lon) BETWEEN 170 AND 180
"""


def normalize_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each entry's location string into numeric coordinates and a ``geo_valid`` flag."""
    normalized_df = quality.normalize_locations(
        read_table(spark, data_dir, "specimens")
    )
    return normalized_df.select("entry_id", "lat", "lon", "geo_valid")


NORMALIZE_LOCATIONS_SQL = (
    f"SELECT entry_id, p.lat, p.lon, p IS NOT NULL AS geo_valid FROM {_WITH_TEXT_POINT}"
)


def audit_location_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose location string and coordinate columns do not match, since jobs may read either."""
    return quality.location_mismatches(read_table(spark, data_dir, "specimens"))


AUDIT_LOCATION_MISMATCH_SQL = f"""
    SELECT entry_id,
           CASE WHEN c IS NULL THEN 'text_only' WHEN p IS NULL THEN 'columns_only'
                WHEN p.lat = c.lon AND p.lon = c.lat THEN 'swapped' ELSE 'apart' END AS problem,
           CASE WHEN c IS NOT NULL AND p IS NOT NULL THEN {sql.great_circle_km("c", "p")} END AS distance_km
    FROM (SELECT *, {sql.make_point("lat", "lon")} AS c FROM {_WITH_TEXT_POINT})
    WHERE (c IS NULL) <> (p IS NULL) OR distance_km > 1
"""


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalogue's schema and count violations of each data quality rule the jobs rely on."""
    return reports.validate_catalog(spark, table_path(data_dir, "specimens"))


VALIDATE_CATALOG_SQL = f"""
    SELECT rule, checked, violations FROM (
        UNPIVOT (
            SELECT count(*) AS checked,
                   count(*) FILTER (mass IS NULL OR NOT isfinite(mass)) AS mass_missing,
                   count(*) FILTER (coalesce(recclass, '') = '') AS class_missing,
                   count(*) - count(year) AS year_missing,
                   count(*) FILTER (NOT {sql.IN_YEARS}) AS year_range,
                   count(*) - count(lat + lon) AS point_missing,
                   count(lat + lon) FILTER (NOT ({sql.HAS_POINT})) AS point_range,
                   count(location) - count(p) AS location_unreadable,
                   count(*) - count(DISTINCT id) AS id_repeated
            FROM {_WITH_TEXT_POINT}
        ) ON COLUMNS(* EXCLUDE (checked)) INTO NAME rule VALUE violations
    )
"""
