"""Entry counts by year, class and location. Each uses a single scan with map-side partial aggregation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findspot.functions.geo import WORLD_REGIONS, has_valid_point, world_region
from findspot.operators.filters import FIRST_YEAR, LAST_YEAR, in_years
from findspot.operators.lines import split_fields
from findspot.operators.views import null_to_empty
from findspot.sources.local import create_small_dataframe


def count_by(
    df: DataFrame, *keys: Column | str, weight: str | None = None
) -> DataFrame:
    """Count rows as ``n`` per key, or overall without keys. If ``weight`` is given, sum that column instead."""
    total = F.zeroifnull(F.sum(weight)) if weight else F.count("*")
    return df.groupBy(*keys).agg(total.alias("n"))


def count_by_year(
    entries: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Count entries per year within the given range."""
    return count_by(entries.filter(in_years(first_year, last_year)), "year")


def count_by_class(entries: DataFrame) -> DataFrame:
    """Count entries per exact class name, treating a null class as ``''``."""
    return count_by(entries, null_to_empty("recclass").alias("recclass"))


def count_tokens(
    df: DataFrame, text_col: str, separator: str = "", weight: str | None = None
) -> DataFrame:
    """Count occurrences of each ``token`` in a text column. Without a separator, tokens are characters.

    A null or empty value is one ``''`` token. Values are pre-aggregated so each is split only once.
    """
    value_counts = count_by(df, null_to_empty(text_col).alias("text"), weight=weight)
    tokens = (
        split_fields(F.col("text"), separator) if separator else F.split("text", "")
    )
    return count_by(
        value_counts.withColumn("token", F.explode(tokens)), "token", weight="n"
    )


def count_by_world_region(entries: DataFrame) -> DataFrame:
    """Count entries in each of the eight world regions, including empty regions.

    A point on a border counts for every region it touches in ``n_shared``, and only for the region
    north or east of it in ``n_exclusive``.
    """
    lat, lon = F.col("lat"), F.col("lon")
    region_aggs = [
        F.struct(
            F.lit(region_id).alias("region"),
            F.count_if(box.holds(lat, lon)).alias("n_shared"),
            F.count_if(F.col("home") == region_id).alias("n_exclusive"),
        )
        for region_id, box in WORLD_REGIONS.items()
    ]
    points = entries.filter(has_valid_point()).withColumn(
        "home", world_region(lat, lon)
    )
    return points.agg(F.array(*region_aggs).alias("regions")).select(
        F.inline("regions")
    )


def count_by_grid_cell(
    entries: DataFrame, sizes: Sequence[float] = (10.0, 1.0, 0.25)
) -> DataFrame:
    """Count entries per non-empty cell of square grids aligned to (0, 0).

    A point on a grid line belongs to the cell north or east of it, if there is one. Entries are
    counted once on the finest grid and rolled up to the coarser grids, so every size must be an
    integer multiple of the smallest.
    """
    min_size = min(sizes)
    if min_size <= 0 or not all(
        math.isclose(size / min_size, round(size / min_size)) for size in sizes
    ):
        raise ValueError(
            f"cell sizes must be positive multiples of the smallest one: {sizes}"
        )

    def grid_index(axis: str, max_degrees: float) -> Column:
        return F.least(
            F.floor(F.col(axis) / min_size),
            F.lit(math.ceil(max_degrees / min_size) - 1),
        ).alias(axis)

    def build_cell(size: float) -> Column:
        south, west = (
            F.floor(F.col(axis) / round(size / min_size)) * size
            for axis in ("lat", "lon")
        )
        return F.struct(
            F.lit(size).alias("cell_degrees"), south.alias("south"), west.alias("west")
        )

    base_counts = count_by(
        entries.filter(has_valid_point()), grid_index("lat", 90), grid_index("lon", 180)
    )
    cells = base_counts.select(
        F.inline(F.array(*(build_cell(float(size)) for size in sorted(set(sizes))))),
        "n",
    )
    return count_by(cells, "cell_degrees", "south", "west", weight="n")


def region_decade_totals(
    entries: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Count entries and observed falls per world region and decade. A 0 in either key marks a subtotal.

    Subtotals are rolled up from the detail counts, so each entry is counted only once.
    """
    region = world_region(F.col("lat"), F.col("lon")).alias("region")
    decade = (F.col("year") - F.pmod("year", 10)).alias("decade")
    detail_counts = (
        entries.filter(in_years(first_year, last_year) & has_valid_point())
        .groupBy(region, decade)
        .agg(F.count("*").alias("n"), F.count_if(F.col("fall") == "Fell").alias("fell"))
    )
    exploded = detail_counts.withColumn(
        "region", F.explode(F.array("region", F.lit(0)))
    )
    exploded = exploded.withColumn("decade", F.explode(F.array("decade", F.lit(0))))
    zero_total = create_small_dataframe(
        entries.sparkSession, [(0, 0, 0, 0)], exploded.schema
    )
    grouped = exploded.unionByName(zero_total).groupBy("region", "decade")
    return grouped.agg(F.sum("n").alias("n"), F.sum("fell").alias("fell"))
