"""Spatial join of entries to bounding boxes.

To avoid a nested loop join, each box is exploded into the coarse grid cells it overlaps, and points
are joined to boxes on the cell. Each point belongs to exactly one cell, so the join produces no
duplicate pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from findspot.functions import geo
from findspot.operators.counts import count_by
from findspot.operators.filters import has_class
from findspot.operators.joins import lookup_join
from findspot.schemas import REGION_BOX
from findspot.sources.local import create_small_dataframe

CELL_DEGREES = 5.0
BOUND_COLUMNS = ("west", "east", "south", "north")


def world_region_boxes(spark: SparkSession) -> DataFrame:
    """Return the bounding boxes of the eight world regions."""
    rows = [
        (region_id, box.west, box.east, box.south, box.north)
        for region_id, box in geo.WORLD_REGIONS.items()
    ]
    return create_small_dataframe(spark, rows, REGION_BOX)


def _box_validation_error() -> Column:
    west, east, south, north = map(F.col, BOUND_COLUMNS)
    return (
        F.when(
            west.isNull() | east.isNull() | south.isNull() | north.isNull(),
            "bound_missing",
        )
        .when(
            ~(geo.is_valid_lat_lon(south, west) & geo.is_valid_lat_lon(north, east)),
            "bound_out_of_range",
        )
        .when(south > north, "south_above_north")
    )


def faulty_boxes(boxes: DataFrame) -> DataFrame:
    """Return the boxes with invalid bounds, with the reason in ``problem``."""
    return boxes.withColumn("problem", _box_validation_error()).filter(
        F.col("problem").isNotNull()
    )


def join_boxes(
    entries: DataFrame, boxes: DataFrame, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Join each entry to every box that contains its point. Invalid boxes and points are dropped.

    ``boxes`` must have the four bound columns and may have others. Use a smaller ``cell_degrees``
    for large numbers of small boxes.
    """

    def grid_index(col_name: str) -> Column:
        return F.floor(F.col(col_name) / cell_degrees).cast("int")

    min_index, max_index = (
        F.lit(math.floor(lon / cell_degrees)) for lon in (-180, 180)
    )
    grid_columns = F.when(
        F.col("west") <= F.col("east"),
        F.sequence(grid_index("west"), grid_index("east")),
    ).otherwise(
        F.array_union(
            F.sequence(grid_index("west"), max_index),
            F.sequence(min_index, grid_index("east")),
        )
    )
    box_cells = (
        boxes.filter(_box_validation_error().isNull())
        .withColumn(
            "_row", F.explode(F.sequence(grid_index("south"), grid_index("north")))
        )
        .withColumn("_column", F.explode(grid_columns))
    )
    points = entries.filter(geo.has_valid_point()).withColumns(
        {"_row": grid_index("lat"), "_column": grid_index("lon")}
    )
    candidates = lookup_join(
        points, box_cells, ["_row", "_column"], spread_by=["entry_id"]
    )
    in_box = geo.in_bounding_box(
        F.col("lat"), F.col("lon"), **{bound: F.col(bound) for bound in BOUND_COLUMNS}
    )
    return candidates.filter(in_box).drop("_row", "_column")


def count_by_box(entries: DataFrame, boxes: DataFrame) -> DataFrame:
    """Count entries (``n``) and ``distinct_ids`` per box. Empty and invalid boxes get 0."""
    grouped = join_boxes(entries, boxes).groupBy("region_id")
    counts = grouped.agg(
        F.count("*").alias("n"), F.count_distinct("id").alias("distinct_ids")
    )
    return (
        boxes.select("region_id")
        .join(counts, "region_id", "left")
        .fillna(0, ["n", "distinct_ids"])
    )


def top_classes_per_box(
    entries: DataFrame, boxes: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the most frequent classes in each box, with their ``share`` of its classified entries."""
    pairs = join_boxes(entries.filter(has_class()), boxes)
    counts = count_by(pairs, "region_id", "recclass")
    # Add a subtotal row per box, marked by a null class. It ranks first, so it survives the top-N filter.
    counts = counts.withColumn("recclass", F.explode(F.array("recclass", F.lit(None))))
    counts = counts.groupBy("region_id", "recclass").agg(F.sum("n").alias("n"))
    box_window = Window.partitionBy("region_id")
    rank = F.row_number().over(
        box_window.orderBy(F.desc("n"), F.asc_nulls_first("recclass"))
    )
    top_ranked = counts.withColumn("rank", rank).filter(F.col("rank") <= top_n + 1)
    shares = top_ranked.withColumn(
        "share", F.col("n") / F.max("n").over(box_window)
    ).filter("rank > 1")
    return shares.select(
        "region_id", (F.col("rank") - 1).alias("position"), "recclass", "n", "share"
    )
