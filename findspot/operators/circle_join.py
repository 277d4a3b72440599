"""Spatial radius join that finds the points inside many circles without a cross join.

A circle has ``center_x, center_y, center_z`` and a chord radius ``reach``; a point has ``x, y, z``
and a weight ``n``. Both may have other columns. They are joined on a grid of cubic cells:

1. Each circle uses the finest grid whose cells are at least as wide as its diameter, and probes the
   cells it overlaps, eight at most. Each point is assigned to one cell in each grid in use.
2. In a non-skewed cell, an equi-join tests each probe against each member point.
3. A skewed cell, with too many candidate pairs, is subdivided. A subcell fully inside a circle
   matches as one row, a subcell outside is dropped, and a subcell on the boundary returns to step 2.

The result is exact and the number of pairs per join key is bounded. In dense areas, the cost scales
with the number of points on a circle's boundary rather than the number inside it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findspot.functions import sphere
from findspot.functions.geo import EARTH_RADIUS_KM
from findspot.operators.columns import union_all
from findspot.operators.joins import Lookup, lookup_join
from findspot.sources.scratch import materialize

MAX_PAIRS_PER_CELL = 4_000_000

# Cell sizes in Earth radii, from 4 km to more than the Earth's diameter.
_EDGES = tuple(4.0**power / EARTH_RADIUS_KM for power in range(1, 9))

# A skewed cell is split into subcells of about this many points, or into single points.
_PART_POINTS = 128
_MAX_DIVISIONS = 8

# Floating-point tolerance: lengths below this (a few micrometres) are on the order of rounding error.
_TINY = 1e-12


@dataclass(frozen=True)
class BulkMatches:
    """Matches for subcells of skewed cells that are fully contained in a circle.

    ``parts`` pairs a circle with a contained ``cell``, its point count ``points`` and its total weight
    ``n``. ``members`` lists the points of each such ``cell``.
    """

    parts: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class Matches:
    """Circle-point matches. Each appears exactly once, as a row of ``pairs`` or in a bulk match in ``covers``."""

    pairs: DataFrame
    covers: list[BulkMatches]


def grid_cell_size(reach: Column) -> Column:
    """Return the smallest cell size that fits a circle of radius ``reach``."""
    return F.coalesce(
        *(F.when(reach <= cell_size / 2, cell_size) for cell_size in _EDGES)
    )


def cube_indexes(position: sphere.Vector, cell_size: Column) -> list[Column]:
    """Return the three grid indexes of the cell containing ``position``."""
    return [F.floor(coord / cell_size) for coord in position]


def explode_nearby_cubes(
    df: DataFrame,
    position: sphere.Vector,
    reach: Column,
    cell_size: Column,
    grid: Column,
) -> DataFrame:
    """Explode each row into one row per grid ``cell`` within ``reach`` of ``position``.

    ``cell`` is a hash of ``grid`` and the cell's indexes. Hash collisions only add candidates that
    the distance filter rejects.
    """
    lows, highs = (
        cube_indexes([coord + offset for coord in position], cell_size)
        for offset in (-reach, reach)
    )
    index_cols = [f"_cube_{axis}" for axis in sphere.AXES]
    for index_col, low, high in zip(index_cols, lows, highs, strict=True):
        df = df.withColumn(index_col, F.explode(F.sequence(low, high)))
    return df.withColumn("cell", F.xxhash64(grid, *index_cols)).drop(*index_cols)


def build_probes(circles: DataFrame) -> DataFrame:
    """Return one row per circle and ``cell`` that it may overlap."""
    reach, cell_size = F.col("reach"), F.col("edge")
    with_cell_size = circles.withColumn("edge", grid_cell_size(reach))
    return explode_nearby_cubes(
        with_cell_size,
        sphere.vector("center_"),
        reach + _TINY,
        cell_size,
        grid=cell_size,
    ).drop("edge")


def build_cell_members(points: DataFrame, cell_sizes: Sequence[Column]) -> DataFrame:
    """Return one row per point and grid, with the grid's cell size (``edge``) and the point's ``cell``."""
    cell_size = F.col("edge")
    exploded = points.withColumn(
        "edge", F.explode(F.array(*cell_sizes).cast("array<double>"))
    )
    return exploded.withColumn(
        "cell", F.xxhash64(cell_size, *cube_indexes(sphere.vector(), cell_size))
    )


def _join_by_cell(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Force a sort-merge join on ``cell``.

    The optimiser's size estimate ignores the per-cell explode, so it would broadcast a large side.
    """
    return probes.join(members.hint("merge"), "cell")


def _find_skewed_cells(
    probes: DataFrame, cells: DataFrame, max_pairs: int
) -> DataFrame:
    """Return ``cell, points, edge`` for cells with more than ``max_pairs`` candidate pairs."""
    cell_counts = _join_by_cell(probes.groupBy("cell").count(), cells)
    return materialize(
        cell_counts.filter(F.col("count") > max_pairs / F.col("points")).drop("count"),
        "crowded",
    )


def _subdivide_cells(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cells based on their ``points`` and ``edge``, returning the reassigned members and the subcells."""
    position = sphere.vector()
    divisions = F.least(
        F.ceil(F.sqrt(F.col("points") / _PART_POINTS)), F.lit(_MAX_DIVISIONS)
    )
    subgrid_key = F.xxhash64(
        "parent", *cube_indexes(position, F.col("edge") / divisions)
    )
    split_by_point = (F.col("points") <= 2 * _PART_POINTS) | (F.col("edge") < _TINY)
    subcell_key = F.when(split_by_point, F.xxhash64("parent", *position)).otherwise(
        subgrid_key
    )
    reassigned = (
        members.withColumnRenamed("cell", "parent")
        .withColumn("cell", subcell_key)
        .drop("points", "edge")
    )
    reassigned = materialize(reassigned, "members")

    subcells = reassigned.groupBy("parent", "cell")
    subcells = subcells.agg(
        F.count("*").alias("points"), F.sum("n").alias("n"), *sphere.bounding_cuboid()
    )
    widths = (
        high - low
        for low, high in zip(sphere.vector("low_"), sphere.vector("high_"), strict=True)
    )
    return reassigned.drop("parent"), materialize(
        subcells.withColumn("edge", F.greatest(*widths)), "parts"
    )


def _within_radius(squared_chord_col: str) -> Column:
    return F.col(squared_chord_col) <= F.col("reach") * F.col("reach")


def _join_intersecting_subcells(probes: DataFrame, subcells: DataFrame) -> DataFrame:
    """Join each probe to the subcells of its cell that intersect its circle."""
    center = sphere.vector("center_")
    low = sphere.vector("low_")
    high = sphere.vector("high_")
    # The join fans out, so even a few probes are worth spreading across all shuffle partitions.
    num_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parent_probes = probes.repartition(
        num_partitions, *probes.columns
    ).withColumnRenamed("cell", "parent")
    return (
        lookup_join(
            parent_probes, subcells, ["parent"], spread_by=parent_probes.columns
        )
        .withColumn("near", sphere.min_squared_distance(center, center, low, high))
        .withColumn("far", sphere.max_squared_distance(center, low, high))
        .withColumn("whole", _within_radius("far"))
        .filter(_within_radius("near"))
    )


def match_probes(
    probes: DataFrame,
    members: DataFrame,
    *,
    narrow: Callable[[DataFrame], DataFrame] | None = None,
    max_pairs: int = MAX_PAIRS_PER_CELL,
) -> Matches:
    """Match probes to the members of their cell within ``reach``. Pairs include the ``squared`` chord distance.

    ``narrow`` is an optional callback that prunes the subdivision of skewed cells when only some matches
    are needed. It receives the circles joined to their intersecting subcells, with the minimum and
    maximum squared distances (``near``, ``far``) and a full containment flag (``whole``). It may drop
    rows, or clear ``whole`` to further subdivide a subcell that has multiple distinct positions.
    """
    cells = members.groupBy("cell").agg(
        F.count("*").alias("points"), F.max("edge").alias("edge")
    )
    members = members.drop("edge")
    non_skewed_probes = []
    non_skewed_members = []
    bulk_matches = []
    while not (skewed_cells := _find_skewed_cells(probes, cells, max_pairs)).isEmpty():
        skew_lookup = Lookup(skewed_cells, ["cell"])
        non_skewed_probes.append(
            skew_lookup.join(probes, "anti", spread_by=probes.columns)
        )
        non_skewed_members.append(
            skew_lookup.join(members, "anti", spread_by=members.columns)
        )

        members, subcells = _subdivide_cells(
            skew_lookup.join(members, "inner", spread_by=members.columns)
        )
        intersections = _join_intersecting_subcells(
            skew_lookup.join(probes, "semi", spread_by=probes.columns), subcells
        )
        if narrow:
            intersections = materialize(narrow(intersections), "narrowed")
        bulk_matches.append(
            BulkMatches(
                intersections.filter("whole").select(
                    *probes.columns, "points", "n", "near"
                ),
                members,
            )
        )
        partial_overlaps = intersections.filter(~F.col("whole") & (F.col("edge") > 0))
        probes = materialize(partial_overlaps.select(*probes.columns), "probes")
        cells = subcells.select("cell", "points", "edge")

    candidates = _join_by_cell(
        union_all([probes, *non_skewed_probes]),
        union_all([members, *non_skewed_members]),
    )
    with_distance = candidates.withColumn(
        "squared", sphere.squared_distance(sphere.vector("center_"), sphere.vector())
    )
    return Matches(with_distance.filter(_within_radius("squared")), bulk_matches)
