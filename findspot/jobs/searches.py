"""Query a stored catalogue: ad hoc filters, SQL, batch searches, bounding box joins and proximity searches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findspot.functions.geo import BoundingBox, Place
from findspot.operators import proximity
from findspot.operators.boxes import faulty_boxes, join_boxes
from findspot.operators.dictionary import parse_dictionary
from findspot.operators.filters import search
from findspot.operators.searches import validate_searches, count_hits
from findspot.operators.strewn_fields import strewn_fields
from findspot.schemas import RADIUS_SEARCH, REGION_BOX, SAVED_SEARCH
from findspot.sources.store import Store
from findspot.sources.tables import read_catalog, run_sql
from findspot.sources.text import read_lines

log = logging.getLogger(__name__)


def search_catalog(
    spark: SparkSession,
    catalog: str,
    first_year: int | None = None,
    last_year: int | None = None,
    top_left: Place | None = None,
    bottom_right: Place | None = None,
    center: Place | None = None,
    distance_km: float | None = None,
) -> DataFrame:
    """Filter entries by year range, bounding box and radius. Each filter is optional."""
    if (top_left is None) != (bottom_right is None) or (center is None) != (
        distance_km is None
    ):
        raise ValueError(
            "a box needs both corners, and a circle both its centre and its distance"
        )
    return search(
        read_catalog(spark, catalog),
        years=(first_year, last_year),
        box=(
            None
            if top_left is None
            else BoundingBox.from_corners(top_left, bottom_right)
        ),
        circle=None if center is None else (center, distance_km),
    )


def query_catalog(
    spark: SparkSession,
    catalog: str,
    statement: str = "SELECT * FROM entries",
    dictionary: str | None = None,
) -> DataFrame:
    """Run a SQL statement with the catalogue registered as the table ``entries``.

    Given a file of ``type,id`` lines, the statement may also use the table ``dictionary`` of ``type, class_id``.
    """
    tables = {"entries": read_catalog(spark, catalog)}
    if dictionary is not None:
        classes = parse_dictionary(read_lines(spark, dictionary))
        tables["dictionary"] = classes.selectExpr("recclass AS type", "class_id")
    return run_sql(spark, statement, **tables)


def run_saved_searches(
    spark: SparkSession, catalog: str, searches: str, report: str
) -> DataFrame:
    """Count the hits of each saved search.

    Invalid searches and their validation errors are written to ``invalid_searches`` in the ``report`` store.
    """
    validated_df = validate_searches(spark.read.schema(SAVED_SEARCH).parquet(searches))
    invalid_df = validated_df.filter(F.col("problem").isNotNull()).select(
        *SAVED_SEARCH.names, "problem"
    )
    if (
        num_invalid := Store(spark, report)
        .write("invalid_searches", invalid_df)
        .count()
    ):
        log.warning(
            "%d searches are invalid; their problems are listed in %s",
            num_invalid,
            report,
        )
    return count_hits(read_catalog(spark, catalog), validated_df)


def match_regions(
    spark: SparkSession, catalog: str, regions: str, report: str
) -> DataFrame:
    """Join each entry to every region whose bounding box contains it.

    Invalid boxes and their validation errors are written to ``faulty_boxes`` in the ``report`` store.
    """
    boxes = spark.read.schema(REGION_BOX).parquet(regions)
    if (
        num_invalid := Store(spark, report)
        .write("faulty_boxes", faulty_boxes(boxes))
        .count()
    ):
        log.warning(
            "%d boxes are faulty; their problems are listed in %s", num_invalid, report
        )
    return join_boxes(read_catalog(spark, catalog), boxes).select(
        "entry_id", "region_id", "id"
    )


def count_around(spark: SparkSession, catalog: str, requests: str) -> DataFrame:
    """Count the matching entries for each radius search in a Parquet table."""
    return proximity.count_within(
        read_catalog(spark, catalog), spark.read.schema(RADIUS_SEARCH).parquet(requests)
    )


def find_nearest(
    spark: SparkSession, catalog: str, requests: str, count: int = 10
) -> DataFrame:
    """Return the nearest matching entries for each radius search in a Parquet table."""
    radius_searches = spark.read.schema(RADIUS_SEARCH).parquet(requests)
    return proximity.nearest_within(
        read_catalog(spark, catalog), radius_searches, count
    )


def measure_density(spark: SparkSession, catalog: str, km: float = 1.0) -> DataFrame:
    """Count the neighbouring points and entries within ``km`` of each coordinate in the catalogue."""
    return proximity.neighbor_counts(read_catalog(spark, catalog), km)


def find_strewn_fields(
    spark: SparkSession, catalog: str, link_km: float = 5.0
) -> DataFrame:
    """Cluster nearby finds of the same class into strewn fields."""
    return strewn_fields(read_catalog(spark, catalog), link_km)
