"""Spatial queries over the catalogue: bounding box joins, radius searches and self-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from findspot.jobs import searches
from findspot.operators import boxes, proximity
from findspot.operators import strewn_fields as fields
from findspot.operators.filters import in_years
from findspot.operators.searches import validate_searches, year_facets
from findspot.plans import sql_parts as sql
from findspot.sources.scratch import scratch_path
from findspot.sources.tables import read_table, table_path

_SEARCHES = f"""(
    SELECT *, (top_left IS NULL AND bottom_right IS NULL OR coalesce(tl.lat >= br.lat, false))
              AND (center IS NULL AND distance_km IS NULL OR {sql.VALID_REQUEST}) AS valid
    FROM (SELECT *, {sql.parse_point("top_left")} AS tl, {sql.parse_point("bottom_right")} AS br FROM saved_searches)
)"""

_SEARCH_HITS = f"""(
    SELECT search_id, year FROM {_SEARCHES}, (SELECT year, {sql.make_point("lat", "lon")} AS p FROM specimens)
    WHERE valid AND (year_gte IS NULL OR year >= year_gte) AND (year_lte IS NULL OR year <= year_lte)
      AND (tl IS NULL OR p.lat BETWEEN br.lat AND tl.lat AND CASE WHEN tl.lon <= br.lon
           THEN p.lon BETWEEN tl.lon AND br.lon ELSE p.lon >= tl.lon OR p.lon <= br.lon END)
      AND CASE WHEN center IS NULL THEN true
               WHEN valid AND p IS NOT NULL THEN {sql.great_circle_km("p", "center")} <= distance_km END
)"""


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved year, bounding box and radius searches and count the hits for each."""
    catalog_path = table_path(data_dir, "specimens")
    searches_path = table_path(data_dir, "saved_searches")
    return searches.run_saved_searches(
        spark, catalog_path, searches_path, report=scratch_path(spark, "searches")
    )


RUN_SAVED_SEARCHES_SQL = f"""
    SELECT search_id, valid, CASE WHEN valid THEN coalesce(n, 0) END AS hits
    FROM {_SEARCHES} LEFT JOIN (SELECT search_id, count(*) AS n FROM {_SEARCH_HITS} GROUP BY ALL) USING (search_id)
"""


def search_year_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits per year for each saved search."""
    validated_searches = validate_searches(
        read_table(spark, data_dir, "saved_searches")
    )
    return year_facets(read_table(spark, data_dir, "specimens"), validated_searches)


SEARCH_YEAR_FACETS_SQL = (
    f"SELECT *, count(*) AS n FROM {_SEARCH_HITS} WHERE year IS NOT NULL GROUP BY ALL"
)


def join_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join entries to the eight world regions, treating boundaries as inclusive."""
    joined = boxes.join_boxes(
        read_table(spark, data_dir, "specimens"), boxes.world_region_boxes(spark)
    )
    return joined.selectExpr("entry_id", "int(region_id) AS region")


JOIN_REGIONS_SQL = f"SELECT entry_id, region FROM specimens JOIN {sql.WORLD_REGIONS} ON {sql.IN_WORLD_REGION}"


def join_region_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each entry to every map region whose bounding box contains it."""
    catalog_path = table_path(data_dir, "specimens")
    regions_path = table_path(data_dir, "region_boxes")
    return searches.match_regions(
        spark, catalog_path, regions_path, report=scratch_path(spark, "regions")
    )


JOIN_REGION_BOXES_SQL = f"SELECT entry_id, region_id, id FROM {sql.ENTRIES_IN_BOXES}"


def count_by_region_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and distinct specimens in each map region, including empty regions."""
    return boxes.count_by_box(
        read_table(spark, data_dir, "specimens"),
        read_table(spark, data_dir, "region_boxes"),
    )


COUNT_BY_REGION_BOX_SQL = f"""
    SELECT region_id, count(id) AS n, count(DISTINCT id) AS distinct_ids
    FROM region_boxes LEFT JOIN {sql.ENTRIES_IN_BOXES} USING (region_id) GROUP BY region_id
"""


def top_classes_per_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent classes in each map region for the years 1700 to 2050."""
    entries_in_year_range = read_table(spark, data_dir, "specimens").filter(in_years())
    return boxes.top_classes_per_box(
        entries_in_year_range, read_table(spark, data_dir, "region_boxes")
    )


TOP_CLASSES_PER_BOX_SQL = f"""
    SELECT region_id, row_number() OVER (PARTITION BY region_id ORDER BY n DESC, recclass)::INT AS position,
           recclass, n, n / sum(n) OVER (PARTITION BY region_id) AS share
    FROM (
        SELECT region_id, recclass, count(*) AS n FROM {sql.ENTRIES_IN_BOXES}
        WHERE {sql.IN_YEARS} AND {sql.HAS_CLASS} GROUP BY ALL
    )
    QUALIFY position <= 3
"""


def radius_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries matching each radius search."""
    requests = read_table(spark, data_dir, "radius_searches")
    return proximity.count_within(read_table(spark, data_dir, "specimens"), requests)


RADIUS_SEARCH_COUNTS_SQL = f"""
    SELECT request_id, {sql.VALID_REQUEST} AS valid, CASE WHEN valid THEN coalesce(n, 0) END AS hits
    FROM radius_searches
    LEFT JOIN (SELECT request_id, count(*) AS n FROM {sql.ENTRIES_IN_CIRCLES} GROUP BY ALL) USING (request_id)
"""


def nearest_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest hits for each radius search."""
    requests = read_table(spark, data_dir, "radius_searches")
    return proximity.nearest_within(read_table(spark, data_dir, "specimens"), requests)


NEAREST_SPECIMENS_SQL = f"""
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(away, 3), entry_id)::INT AS position,
           entry_id, round(away, 3) AS away_km
    FROM {sql.ENTRIES_IN_CIRCLES} QUALIFY position <= 10
"""


def neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure local density by counting the other points and their entries within 1 km of each coordinate."""
    return proximity.neighbor_counts(read_table(spark, data_dir, "specimens"))


NEIGHBOR_COUNTS_SQL = f"""
    WITH places AS (SELECT lat, lon, count(*) AS n FROM {sql.POINTS} GROUP BY ALL)
    SELECT a.lat, a.lon, a.n, count(*) - 1 AS near_points, (sum(b.n) - a.n)::BIGINT AS near_entries
    FROM places AS a JOIN places AS b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE {sql.great_circle_km("a", "b")} <= 1 GROUP BY a.lat, a.lon, a.n
"""


def strewn_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify strewn fields as connected components, linking entries of the same class at most 5 km apart."""
    return fields.strewn_fields(read_table(spark, data_dir, "specimens"))


STREWN_FIELDS_SQL = f"""
    WITH RECURSIVE finds AS (FROM {sql.POINTS} WHERE {sql.HAS_CLASS}),
    links AS MATERIALIZED (
        SELECT a.entry_id, b.entry_id AS other
        FROM finds AS a JOIN finds AS b ON a.recclass = b.recclass AND b.lat BETWEEN a.lat - 0.05 AND a.lat + 0.05
        WHERE {sql.great_circle_km("a", "b")} <= 5
    ),
    reached(entry_id, origin) AS (
        SELECT entry_id, entry_id FROM links GROUP BY entry_id HAVING min(other) = entry_id
        UNION SELECT other, origin FROM reached JOIN links USING (entry_id)
    )
    SELECT *, count(*) OVER (PARTITION BY field_id) AS field_size
    FROM (SELECT entry_id, min(origin) AS field_id FROM reached GROUP BY entry_id)
"""
