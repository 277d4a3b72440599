"""Run a table of searches as one batch. Each can filter by year range, bounding box and radius."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findspot.functions import geo, sphere
from findspot.operators.boxes import BOUND_COLUMNS, join_boxes
from findspot.operators.columns import with_columns_no_pushdown
from findspot.operators.counts import count_by
from findspot.operators.joins import lookup_join

# Years are bucketed by century to form a join key. Centuries outside this range are clamped to it.
_FIRST_CENTURY, _LAST_CENTURY = 15, 21


def validate_searches(searches: DataFrame) -> DataFrame:
    """Parse each search's bounding box corners and add its validation error, if any, as ``problem``."""
    top_left, bottom_right, center, radius_km = map(
        F.col, ("top_left", "bottom_right", "center", "distance_km")
    )
    parsed_df = with_columns_no_pushdown(
        searches,
        north_west=geo.parse_point(top_left),
        south_east=geo.parse_point(bottom_right),
    )
    north_west = F.col("north_west")
    south_east = F.col("south_east")
    problem = (
        F.when(top_left.isNull() != bottom_right.isNull(), "box_half_given")
        .when(
            top_left.isNotNull() & (north_west.isNull() | south_east.isNull()),
            "corner_unusable",
        )
        .when(north_west["lat"] < south_east["lat"], "top_below_bottom")
        .when(center.isNull() != radius_km.isNull(), "circle_half_given")
        .when(
            center.isNotNull() & geo.valid_point_or_null(center).isNull(),
            "center_unusable",
        )
        .when(~geo.is_valid_radius(radius_km), "distance_unusable")
    )
    return parsed_df.withColumn("problem", problem)


def _year_matches() -> Column:
    year, min_year, max_year = map(F.col, ("year", "year_gte", "year_lte"))
    return (min_year.isNull() | (year >= min_year)) & (
        max_year.isNull() | (year <= max_year)
    )


def _spatial_matches(entries: DataFrame, searches: DataFrame) -> DataFrame:
    """Join on each search's box, falling back to its circle's bounds, then filter by year and radius."""
    lat = F.col("center.lat")
    lon = F.col("center.lon")
    radius_km = F.col("distance_km")
    box_cols = dict(
        zip(
            BOUND_COLUMNS,
            ("north_west.lon", "south_east.lon", "south_east.lat", "north_west.lat"),
            strict=True,
        )
    )
    bounds = {
        side: F.coalesce(box_cols[side], fallback)
        for side, fallback in geo.circle_bounds(lat, lon, radius_km).items()
    }
    circle = {
        **sphere.unit_vector(lat, lon, "center_"),
        "reach": sphere.km_to_chord(radius_km),
    }
    areas_df = with_columns_no_pushdown(searches, **bounds, **circle).select(
        "search_id", "year_gte", "year_lte", *bounds, *circle
    )

    points_df = entries.withColumns(sphere.unit_vector(F.col("lat"), F.col("lon")))
    max_chord = F.col("reach")
    in_circle = (
        sphere.squared_distance(sphere.vector(), sphere.vector("center_"))
        <= max_chord * max_chord
    )
    matches_df = join_boxes(points_df, areas_df).filter(
        _year_matches() & (max_chord.isNull() | in_circle)
    )
    return matches_df.select("search_id", "year", F.lit(1).alias("n"))


def _year_only_matches(entries: DataFrame, searches: DataFrame) -> DataFrame:
    """Join non-spatial searches to pre-aggregated yearly counts, since each could match every entry."""

    def to_century(year_col: str, default: int) -> Column:
        century = F.coalesce(F.floor(F.col(year_col) / 100), F.lit(default))
        return F.least(F.greatest(century, F.lit(_FIRST_CENTURY)), F.lit(_LAST_CENTURY))

    centuries = F.sequence(
        to_century("year_gte", _FIRST_CENTURY), to_century("year_lte", _LAST_CENTURY)
    )
    ranges_df = searches.select(
        "search_id", "year_gte", "year_lte", F.explode(centuries).alias("century")
    )
    year_counts_df = count_by(entries, "year").withColumn(
        "century", to_century("year", _FIRST_CENTURY)
    )
    candidates_df = lookup_join(
        year_counts_df, ranges_df, ["century"], spread_by=["year"]
    )
    return candidates_df.filter(_year_matches()).select("search_id", "year", "n")


def _count_matches(
    entries: DataFrame, validated_searches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    valid_df = validated_searches.filter(F.col("problem").isNull())
    has_spatial_filter = F.col("top_left").isNotNull() | F.col("center").isNotNull()
    spatial_matches_df = _spatial_matches(entries, valid_df.filter(has_spatial_filter))
    year_matches_df = _year_only_matches(entries, valid_df.filter(~has_spatial_filter))
    return count_by(spatial_matches_df.unionByName(year_matches_df), *keys, weight="n")


def count_hits(entries: DataFrame, validated_searches: DataFrame) -> DataFrame:
    """Return ``search_id, valid, hits`` per row of :func:`validate_searches`. Invalid searches have null hits."""
    is_valid = F.col("problem").isNull()
    counts_df = validated_searches.join(
        _count_matches(entries, validated_searches, ["search_id"]), "search_id", "left"
    )
    return counts_df.select(
        "search_id",
        is_valid.alias("valid"),
        F.when(is_valid, F.zeroifnull("n")).alias("hits"),
    )


def year_facets(entries: DataFrame, validated_searches: DataFrame) -> DataFrame:
    """Count hits per non-null year for the output of :func:`validate_searches`, as ``search_id, year, n``."""
    return _count_matches(
        entries.filter(F.col("year").isNotNull()),
        validated_searches,
        ["search_id", "year"],
    )
