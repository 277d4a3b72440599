"""Queries that compute exact and approximate aggregates over the whole catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from findspot.jobs import reports
from findspot.operators import counts, sketches
from findspot.operators.filters import in_years
from findspot.operators.quality import location_points
from findspot.plans import sql_parts as sql
from findspot.sources.tables import read_table, table_path


def year_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total and yearly entry counts and class name character frequencies for the years 1700 to 2050."""
    return reports.year_class_report(spark, table_path(data_dir, "specimens"))


YEAR_CLASS_REPORT_SQL = f"""
    WITH dated AS (SELECT year, coalesce(recclass, '') AS recclass FROM specimens WHERE {sql.IN_YEARS})
    SELECT 'total' AS section, '' AS token, count(*) AS n FROM dated
    UNION ALL SELECT 'year', year::VARCHAR, count(*) FROM dated GROUP BY year
    UNION ALL SELECT 'class_character', substring(recclass, i, 1) AS token, count(*)
              FROM (SELECT *, unnest(generate_series(1, greatest(length(recclass), 1))) AS i FROM dated) GROUP BY token
"""


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in the catalogue."""
    return counts.count_by(read_table(spark, data_dir, "specimens"))


COUNT_ROWS_SQL = "SELECT count(*) AS n FROM specimens"


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per year from 1700 to 2050."""
    return counts.count_by_year(read_table(spark, data_dir, "specimens"))


COUNT_BY_YEAR_SQL = (
    f"SELECT year, count(*) AS n FROM specimens WHERE {sql.IN_YEARS} GROUP BY year"
)


def count_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per full class name for the years 1700 to 2050."""
    return counts.count_by_class(
        read_table(spark, data_dir, "specimens").filter(in_years())
    )


COUNT_BY_CLASS_SQL = f"""
    SELECT coalesce(recclass, '') AS recclass, count(*) AS n FROM specimens WHERE {sql.IN_YEARS} GROUP BY ALL
"""


def count_class_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count character occurrences in class names across all years, to help detect homoglyphs and padding."""
    return counts.count_tokens(read_table(spark, data_dir, "specimens"), "recclass")


COUNT_CLASS_CHARACTERS_SQL = """
    SELECT coalesce(substring(recclass, i, 1), '') AS token, count(*) AS n
    FROM (SELECT recclass, unnest(generate_series(1, greatest(length(recclass), 1))) AS i FROM specimens) GROUP BY ALL
"""


def count_by_coordinate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per exact coordinate parsed from the location string, regardless of formatting."""
    return counts.count_by(
        location_points(read_table(spark, data_dir, "specimens")), "lat", "lon"
    )


COUNT_BY_COORDINATE_SQL = f"""
    SELECT p.lat, p.lon, count(*) AS n
    FROM (SELECT {sql.parse_point("location")} AS p FROM specimens) WHERE p IS NOT NULL GROUP BY ALL
"""


def count_by_world_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries in each of the eight world regions, using both shared and exclusive boundaries."""
    return counts.count_by_world_region(read_table(spark, data_dir, "specimens"))


COUNT_BY_WORLD_REGION_SQL = f"""
    SELECT region, count(id) AS n_shared, count(*) FILTER ({sql.HOME_REGION} = region) AS n_exclusive
    FROM {sql.WORLD_REGIONS} LEFT JOIN specimens ON {sql.IN_WORLD_REGION} GROUP BY region
"""


def count_by_grid_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per cell of the 10, 1 and 0.25 degree grids, for density maps."""
    return counts.count_by_grid_cell(read_table(spark, data_dir, "specimens"))


COUNT_BY_GRID_CELL_SQL = f"""
    SELECT size AS cell_degrees, least(floor(lat / size) * size, 90 - size) AS south,
           least(floor(lon / size) * size, 180 - size) AS west, count(*) AS n
    FROM (SELECT *, unnest([10, 1, 0.25])::DOUBLE AS size FROM {sql.POINTS}) GROUP BY ALL
"""


def region_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and observed falls by world region and decade, with subtotals."""
    return counts.region_decade_totals(read_table(spark, data_dir, "specimens"))


REGION_DECADE_TOTALS_SQL = f"""
    SELECT coalesce(home, 0) AS region, coalesce(tens, 0) AS decade, count(*) AS n,
           count(*) FILTER (fall = 'Fell') AS fell
    FROM (SELECT {sql.HOME_REGION} AS home, year // 10 * 10 AS tens, fall FROM {sql.POINTS} WHERE {sql.IN_YEARS})
    GROUP BY CUBE (home, tens)
"""


def approx_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct coordinate counts per year from 1700 to 2050, with the overall estimate as year 0."""
    return sketches.distinct_points_per_year(
        read_table(spark, data_dir, "specimens").filter(in_years())
    )


def approx_frequent_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent coordinates, such as placeholders and camp sites, using a 0.5% support threshold."""
    return sketches.frequent_points(read_table(spark, data_dir, "specimens"))


def approx_mass_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of mass for each class."""
    return sketches.mass_quantiles(read_table(spark, data_dir, "specimens"))
