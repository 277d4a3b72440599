"""Group entries into strewn fields using single-linkage clustering within each class.

Enumerating all links would be quadratic in a dense field. Instead, entries are bucketed into grid cubes
small enough that all same-class entries in a cube are linked, and the graph is built over those cubes:

1. Aggregate each non-empty cube into one row holding its first entry and the bounding cuboid of its entries.
2. Pair each cube with its bounded number of neighbours. Those rows resolve most pairs: accept if the first
   entries are within the link distance, reject if the cuboids are not. Only the rest need point-level checks.
3. Compute the connected components of the linked cubes. Each component is a field.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findspot.functions import geo, sphere
from findspot.operators.circle_join import (
    MAX_PAIRS_PER_CELL,
    cube_indexes,
    match_probes,
    explode_nearby_cubes,
)
from findspot.operators.columns import union_all
from findspot.operators.components import connected_components
from findspot.operators.counts import count_by
from findspot.operators.filters import has_class
from findspot.operators.joins import Lookup
from findspot.sources.scratch import materialize

_INDEXES = ("cube_x", "cube_y", "cube_z")
_CUBE_KEY = ("recclass", *_INDEXES)

# A cube's diagonal is just under the link distance, so linked entries are at most two cubes apart per axis.
_EDGE_PER_LINK = 0.999 / math.sqrt(3)
_CUBES_PER_LINK = 2

# Widths in cubes. Blocks are the join key for the neighbour search; tiles are the partition key for links.
_CUBES_PER_BLOCK = 16
_CUBES_PER_TILE = 256


def _neighboring_cubes(cubes_df: DataFrame, max_chord: Column) -> DataFrame:
    """Return candidate cube pairs, with ``surely`` set if their first entries are within the link distance."""
    indexes = sphere.vector("cube_")
    block_size = F.lit(_CUBES_PER_BLOCK)
    left_df = explode_nearby_cubes(
        cubes_df, indexes, F.lit(_CUBES_PER_LINK), block_size, grid=F.col("recclass")
    )
    right_df = cubes_df.select(
        F.xxhash64("recclass", *cube_indexes(indexes, block_size)).alias("cell"),
        *(F.col(name).alias(f"other_{name}") for name in cubes_df.columns),
    )
    min_sq_distance = sphere.min_squared_distance(
        *map(sphere.vector, ("low_", "high_", "other_low_", "other_high_"))
    )
    same_class = F.col("recclass") == F.col("other_recclass")
    pairs_df = left_df.join(right_df, "cell").filter(
        (F.col("node") < F.col("other_node"))
        & same_class
        & (min_sq_distance <= max_chord**2)
    )
    return pairs_df.select(
        F.col("node").alias("a"),
        F.col("other_node").alias("b"),
        F.xxhash64("recclass", *cube_indexes(indexes, F.lit(_CUBES_PER_TILE))).alias(
            "tile"
        ),
        (
            sphere.squared_distance(sphere.vector(), sphere.vector("other_"))
            <= max_chord**2
        ).alias("surely"),
        F.xxhash64(*_CUBE_KEY).alias("cube"),
        F.xxhash64(*(f"other_{name}" for name in _CUBE_KEY)).alias("other_cube"),
        *sphere.vector("other_low_"),
        *sphere.vector("other_high_"),
    )


def _verify_candidate_pairs(
    candidates_df: DataFrame, entries_df: DataFrame, max_chord: Column, max_pairs: int
) -> DataFrame:
    """Return the cube pairs where a point in one cube is within ``max_chord`` of a point in the other."""
    pair_lookup = Lookup(candidates_df, ["cube"])
    cube_keys_df = candidates_df.select(
        F.explode(F.array("cube", "other_cube")).alias("cube")
    ).distinct()
    entries_df = entries_df.withColumn("cube", F.xxhash64(*_CUBE_KEY))
    entries_df = Lookup(cube_keys_df, ["cube"], no_larger_than=pair_lookup).join(
        entries_df, "semi", spread_by=["entry_id"]
    )
    points_df = materialize(count_by(entries_df, "cube", *sphere.AXES), "points")

    point = sphere.vector()
    min_sq_distance = sphere.min_squared_distance(
        point, point, sphere.vector("other_low_"), sphere.vector("other_high_")
    )
    nearby_points_df = pair_lookup.join(points_df, spread_by=sphere.AXES).filter(
        min_sq_distance <= max_chord**2
    )
    center_cols = [F.col(axis).alias(f"center_{axis}") for axis in sphere.AXES]
    probes_df = nearby_points_df.select(
        "a",
        "b",
        "tile",
        *center_cols,
        max_chord.alias("reach"),
        F.col("other_cube").alias("cell"),
    )
    members_df = points_df.select(
        *point,
        "n",
        F.col("cube").alias("cell"),
        (max_chord * _EDGE_PER_LINK).alias("edge"),
    )
    matches = match_probes(probes_df, members_df, max_pairs=max_pairs)
    matched_dfs = [matches.pairs, *(cover.parts for cover in matches.covers)]
    return union_all(df.select("a", "b", "tile") for df in matched_dfs).distinct()


def _build_field_lookup(cubes_df: DataFrame, components_df: DataFrame) -> Lookup:
    """Build a lookup of ``field_id`` and ``field_size`` by cube, excluding single-entry fields."""
    field_aggs = F.min("node").alias("field_id"), F.sum("n").alias("field_size")
    membership_df = cubes_df.select(*_CUBE_KEY, "node", "n").join(
        components_df, "node", "left"
    )
    membership_df = materialize(
        membership_df.filter("component IS NOT NULL OR n > 1"), "components"
    )
    membership_df = membership_df.withColumn(
        "component", F.coalesce("component", "node")
    )
    size_reference = Lookup(membership_df, _CUBE_KEY)
    fields_df = materialize(
        membership_df.groupBy("component").agg(*field_aggs), "fields"
    )
    cube_fields_df = Lookup(
        fields_df, ["component"], no_larger_than=size_reference
    ).join(membership_df, spread_by=["node"])
    return Lookup(
        cube_fields_df.select(*_CUBE_KEY, "field_id", "field_size"),
        _CUBE_KEY,
        no_larger_than=size_reference,
    )


def strewn_fields(
    entries: DataFrame, link_km: float = 5.0, max_pairs: int = MAX_PAIRS_PER_CELL
) -> DataFrame:
    """Return ``entry_id, field_id, field_size`` for each entry with a class and a valid point.

    Two entries of the same class are linked if they are at most ``link_km`` apart. ``field_id`` is the
    lowest ``entry_id`` in the field, and an entry without links forms a field of size one.
    """
    if geo.validate_radius(link_km) == 0:
        raise ValueError("link_km must be above zero")
    max_chord = sphere.km_to_chord(F.lit(link_km))
    indexed_df = (
        entries.filter(has_class() & geo.has_valid_point())
        .withColumns(sphere.unit_vector(F.col("lat"), F.col("lon")))
        .withColumns(
            dict(
                zip(
                    _INDEXES,
                    cube_indexes(sphere.vector(), max_chord * _EDGE_PER_LINK),
                    strict=True,
                )
            )
        )
    )
    indexed_df = materialize(
        indexed_df.select("entry_id", *_CUBE_KEY, *sphere.AXES), "finds"
    )
    first_point = [F.min_by(axis, "entry_id").alias(axis) for axis in sphere.AXES]
    cubes_df = indexed_df.groupBy(*_CUBE_KEY).agg(
        F.min("entry_id").alias("node"),
        F.count("*").alias("n"),
        *first_point,
        *sphere.bounding_cuboid(),
    )
    cubes_df = materialize(cubes_df, "cubes")

    neighbors_df = materialize(_neighboring_cubes(cubes_df, max_chord), "neighbors")
    verified_df = _verify_candidate_pairs(
        neighbors_df.filter(~F.col("surely")), indexed_df, max_chord, max_pairs
    )
    edges_df = (
        neighbors_df.filter("surely").select("a", "b", "tile").unionByName(verified_df)
    )
    field_lookup = _build_field_lookup(
        cubes_df, connected_components(edges_df.repartition("tile"))
    )
    assigned_df = field_lookup.join(indexed_df, "left", spread_by=["entry_id"])
    return assigned_df.select(
        "entry_id", F.coalesce("field_id", "entry_id").alias("field_id"), "field_size"
    ).fillna(1)
