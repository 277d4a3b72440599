"""Batch proximity queries: radius counts, nearest neighbours, local density and alerts.

Entries are aggregated by coordinate before the spatial join, because placeholder coordinates and
camp sites skew a large share of a catalogue onto a few points.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from findspot.functions import geo, sphere
from findspot.operators.circle_join import (
    MAX_PAIRS_PER_CELL,
    Matches,
    build_cell_members,
    build_probes,
    grid_cell_size,
    match_probes,
)
from findspot.operators.columns import union_all
from findspot.operators.counts import count_by
from findspot.operators.joins import broadcast_limit, lookup_join, salted_join
from findspot.sources.scratch import materialize

# Ranking a pair costs several times as much as counting it.
_MAX_RANKED_PAIRS = MAX_PAIRS_PER_CELL // 8

# Upper bound on the size of one 64-bit bitmap word stored as a row of a broadcast hash table.
_BYTES_PER_WORD = 128


def _is_valid_request() -> Column:
    has_valid_center = geo.is_valid_lat_lon(F.col("center.lat"), F.col("center.lon"))
    return F.coalesce(
        has_valid_center & geo.is_valid_radius(F.col("distance_km")), F.lit(False)
    )


def _word_and_bit(words: int) -> tuple[Column, Column]:
    """Return the word index and bit mask of ``cell`` in a bitmap of ``words`` 64-bit words."""
    return F.pmod(F.shiftright("cell", 6), F.lit(words)), F.expr(
        "shiftleft(1L, int(cell & 63))"
    )


@dataclass(frozen=True)
class Circles:
    """A reusable spatial index over the valid rows of a ``request_id, center, distance_km`` table.

    ``probed`` is a bitmap of the probed cells, stored as ``word, bits`` rows. It has at most ``words`` rows,
    so it fits the broadcast limit regardless of the number of circles. A bit collision is a false positive
    that only causes a cell's members to be shuffled unnecessarily.
    """

    probes: DataFrame
    edges: Sequence[float]
    probed: DataFrame
    words: int

    @classmethod
    def from_requests(cls, requests: DataFrame) -> Circles:
        """Build grid probes for the valid requests and record which cell sizes and cells they use."""
        center = sphere.unit_vector(F.col("center.lat"), F.col("center.lon"), "center_")
        circle_cols = {**center, "reach": sphere.km_to_chord(F.col("distance_km"))}
        circles = (
            requests.filter(_is_valid_request())
            .withColumns(circle_cols)
            .select("request_id", *circle_cols)
        )
        cell_sizes = sorted(
            size
            for (size,) in circles.select(grid_cell_size(F.col("reach")))
            .distinct()
            .collect()
        )
        probes = build_probes(circles)
        words = max(1, broadcast_limit(requests.sparkSession) // _BYTES_PER_WORD)
        word_index, bit_mask = _word_and_bit(words)
        bitmap = probes.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
        return cls(probes, cell_sizes, materialize(bitmap, "probed"), words)

    def members(self, points: DataFrame) -> DataFrame:
        """Assign points to the same grids as the requests, keeping only cells set in the ``probed`` bitmap."""
        members = build_cell_members(points, [F.lit(size) for size in self.edges])
        word_index, bit_mask = _word_and_bit(self.words)
        is_probed = (F.col("word") == word_index) & (
            F.col("bits").bitwiseAND(bit_mask) != 0
        )
        return members.join(F.broadcast(self.probed), is_probed, "semi")


def _materialize_unit_vectors(df: DataFrame) -> DataFrame:
    return materialize(
        df.withColumns(sphere.unit_vector(F.col("lat"), F.col("lon"))), "points"
    )


def _distinct_points(entries: DataFrame) -> DataFrame:
    return _materialize_unit_vectors(
        count_by(entries.filter(geo.has_valid_point()), "lat", "lon")
    )


def _partial_counts(matches: Matches, keys: Sequence[str]) -> DataFrame:
    """Return partial ``points`` and ``n`` counts that sum to each circle's totals."""
    pair_counts = matches.pairs.withColumn("points", F.lit(1))
    return union_all(
        df.select(*keys, "points", "n")
        for df in [pair_counts, *(c.parts for c in matches.covers)]
    )


def count_within(
    entries: DataFrame, requests: DataFrame, max_pairs: int = MAX_PAIRS_PER_CELL
) -> DataFrame:
    """Count entries within each request's radius as ``request_id, valid, hits``. Invalid requests have null hits."""
    circles = Circles.from_requests(requests)
    matches = match_probes(
        circles.probes, circles.members(_distinct_points(entries)), max_pairs=max_pairs
    )
    counts = _partial_counts(matches, ["request_id"]).drop("points")
    defaults = requests.select("request_id", F.when(_is_valid_request(), 0).alias("n"))
    hits = F.sum("n")
    return (
        counts.unionByName(defaults)
        .groupBy("request_id")
        .agg(hits.isNotNull().alias("valid"), hits.alias("hits"))
    )


def neighbor_counts(
    entries: DataFrame, km: float = 1.0, max_pairs: int = MAX_PAIRS_PER_CELL
) -> DataFrame:
    """Count the entries ``n`` at each distinct coordinate, and the other points and entries within ``km``."""
    chord_radius = sphere.km_to_chord(F.lit(geo.validate_radius(km)))
    points = _distinct_points(entries)
    center = [F.col(axis).alias(f"center_{axis}") for axis in sphere.AXES]
    circles = points.select(
        "lat", "lon", F.col("n").alias("own"), *center, chord_radius.alias("reach")
    )
    members = build_cell_members(
        points.drop("lat", "lon"), [grid_cell_size(chord_radius)]
    )
    counts = _partial_counts(
        match_probes(build_probes(circles), members, max_pairs=max_pairs),
        ["lat", "lon", "own"],
    )
    # Every circle contains its own centre, so subtract the self-match.
    neighbor_aggs = (F.sum("points") - 1).alias("near_points"), (
        F.sum("n") - F.col("own")
    ).alias("near_entries")
    return (
        counts.groupBy("lat", "lon", "own")
        .agg(*neighbor_aggs)
        .withColumnRenamed("own", "n")
    )


def _squared_chord_to_metres(squared_chord: str) -> Column:
    return F.floor(sphere.chord_to_km(F.sqrt(squared_chord)) * 1000 + 0.5)


def _top_n_per_group(
    df: DataFrame, limit: int, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number as ``position``.

    Spark also applies small limits before the shuffle. Larger limits are first applied to salted
    subgroups, so a large group is never shuffled to a single task in either case.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("position", position).filter(
            F.col("position") <= limit
        )

    conf = df.sparkSession.conf
    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = rank_and_limit(
            df,
            *partition_by,
            F.pmod(
                F.xxhash64(*order_by), int(conf.get("spark.sql.shuffle.partitions"))
            ),
        )
    return rank_and_limit(df, *partition_by)


def nearest_within(
    entries: DataFrame,
    requests: DataFrame,
    k: int = 10,
    max_pairs: int = _MAX_RANKED_PAIRS,
) -> DataFrame:
    """Find the ``k`` nearest entries in each valid request's circle, ranked by rounded metres, then ``entry_id``."""

    def prune_parts(parts: DataFrame) -> DataFrame:
        """Prune parts that cannot contain a top-k entry, and mark the rest for subdivision unless all distances tie."""
        request_window = Window.partitionBy("request_id")
        has_k_points = F.sum("points").over(request_window.orderBy("far")) >= k
        bounded_df = parts.withColumn(
            "bound",
            F.min(F.when(has_k_points, _squared_chord_to_metres("far"))).over(
                request_window
            ),
        )
        pruned_df = bounded_df.filter(
            F.col("bound").isNull()
            | (_squared_chord_to_metres("near") <= F.col("bound"))
        )
        return pruned_df.withColumn(
            "whole",
            F.col("whole")
            & (_squared_chord_to_metres("near") == _squared_chord_to_metres("far")),
        )

    # Distance ties are broken by entry_id, so only the k lowest IDs in a tie can be among the nearest.
    valid_df = entries.filter(geo.has_valid_point()).select(
        "entry_id", "lat", "lon", F.lit(1).alias("n")
    )
    points = _materialize_unit_vectors(
        _top_n_per_group(valid_df, k, ["lat", "lon"], ["entry_id"]).drop("position")
    )
    circles = Circles.from_requests(requests)
    matches = match_probes(
        circles.probes, circles.members(points), narrow=prune_parts, max_pairs=max_pairs
    )

    candidates = [
        matches.pairs.select(
            "request_id",
            "entry_id",
            _squared_chord_to_metres("squared").alias("metres"),
        )
    ]
    for cover in matches.covers:
        lowest_ids = _top_n_per_group(cover.members, k, ["cell"], ["entry_id"]).select(
            "cell", "entry_id"
        )
        tied_df = lookup_join(
            cover.parts, lowest_ids, ["cell"], spread_by=["request_id"]
        )
        candidates.append(
            tied_df.select(
                "request_id",
                "entry_id",
                _squared_chord_to_metres("near").alias("metres"),
            )
        )
    nearest_df = _top_n_per_group(
        union_all(candidates), k, ["request_id"], ["metres", "entry_id"]
    )
    return nearest_df.select(
        "request_id", "position", "entry_id", (F.col("metres") / 1000).alias("away_km")
    )


def count_covering_requests(
    entries: DataFrame, circles: Circles, max_pairs: int = MAX_PAIRS_PER_CELL
) -> DataFrame:
    """Return the number of covering ``requests`` and the ``first_request_id`` for each entry inside any circle."""
    matches = match_probes(
        circles.probes, circles.members(_distinct_points(entries)), max_pairs=max_pairs
    )
    agg_exprs = F.sum("requests").alias("requests"), F.min("first_request_id").alias(
        "first_request_id"
    )
    request_cols = F.lit(1).alias("requests"), F.col("request_id").alias(
        "first_request_id"
    )

    counts = [matches.pairs.select("lat", "lon", *request_cols)]
    for cover in matches.covers:
        per_cell = materialize(
            cover.parts.select("cell", *request_cols).groupBy("cell").agg(*agg_exprs),
            "covered",
        )
        counts.append(
            lookup_join(
                cover.members, per_cell, ["cell"], spread_by=["lat", "lon"]
            ).select(counts[0].columns)
        )
    # There can be as many covered points as entries, so they are not broadcast.
    per_point = union_all(counts).groupBy("lat", "lon").agg(*agg_exprs)
    matched_df = salted_join(
        entries.filter(geo.has_valid_point()),
        per_point,
        ["lat", "lon"],
        spread_by=["entry_id"],
    )
    return matched_df.select("entry_id", "requests", "first_request_id")
