"""Cluster a stored catalogue.

Unless a job specifies otherwise, distance is Euclidean on raw degrees and does not wrap at the antimeridian.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findspot.functions.geo import Place, parse_coordinates, has_valid_point
from findspot.operators import kmeans
from findspot.operators.columns import union_all
from findspot.operators.counts import count_by
from findspot.operators.features import SEED
from findspot.operators.filters import has_mass, in_years
from findspot.operators.quality import location_points
from findspot.sources import files
from findspot.sources.scratch import cached
from findspot.sources.store import Store
from findspot.sources.tables import read_catalog

LAT_LON = ("lat", "lon")
CLUSTERS = 3
ITERATIONS = 10


@dataclass(frozen=True)
class ClusterReport:
    """Counts of entries read and clustered, the total ``cost``, and the resulting ``clusters``."""

    entries_read: int
    clustered: int
    cost: float
    clusters: DataFrame


@dataclass(frozen=True)
class CostsByK:
    """The total cost for each ``k``, and the ``clusters`` of all fitted models."""

    costs: dict[int, float]
    clusters: DataFrame


@dataclass(frozen=True)
class AssignmentReport:
    """The number of assigned entries, the total ``cost``, and the cluster assignments in ``members``."""

    assigned: int
    cost: float
    members: DataFrame


def cluster_locations(
    spark: SparkSession,
    catalog: str,
    target: str,
    k: int = CLUSTERS,
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> ClusterReport:
    """Cluster a catalogue's parsed location strings, and report each cluster's centre, size and cost.

    Writes ``clusters``, ``members`` (each point with its cluster) and ``coordinate_counts`` to the store at
    ``target``. The model is fitted on those counts, so duplicate points become a single weighted row.
    """
    entries = read_catalog(spark, catalog)
    with Store(spark, target).commit("cluster") as commit, cached(
        location_points(entries)
    ) as points:
        with cached(
            commit.write("coordinate_counts", count_by(points, *LAT_LON))
        ) as coordinate_counts:
            model = kmeans.fit(coordinate_counts, LAT_LON, [k], iterations, seed)[k]
        if len(model.centers):
            members = kmeans.assign_clusters(points, LAT_LON, model.centers).drop(
                "squared_distance"
            )
        else:
            members = points.withColumn("cluster", F.lit(0))
        commit.write("members", members)
        clusters = commit.write("clusters", model.to_frame(spark, LAT_LON))
    return ClusterReport(
        entries.count(), int(model.n.sum()), float(model.cost.sum()), clusters
    )


def cluster_from_centers(
    spark: SparkSession,
    catalog: str,
    progress: str,
    centers: Sequence[Place],
    rounds: int = ITERATIONS,
) -> DataFrame:
    """Run a fixed number of k-means iterations from the given initial centres, for a reproducible fit.

    The centres are checkpointed to the ``progress`` directory after each iteration. If checkpoints
    already exist, the job resumes from the latest one.
    """
    initial = [list(parse_coordinates(center)) for center in centers]

    def get_checkpoint_path(iteration: int) -> str:
        return f"{progress}/round-{iteration:06d}.json"

    completed = min(len(files.glob(spark, f"{progress}/round-*.json")), rounds)
    state = (
        files.read_json(spark, get_checkpoint_path(completed))
        if completed
        else {"start": initial, "centers": initial}
    )
    if state["start"] != initial:
        raise ValueError(
            f"{progress} belongs to a fit that started from {state['start']}"
        )

    current_centers = kmeans.validate_centers(state["centers"], LAT_LON)
    with cached(
        read_catalog(spark, catalog).filter(has_valid_point()).select(*LAT_LON)
    ) as points:
        for iteration in range(completed + 1, rounds + 1):
            current_centers = kmeans.measure(points, LAT_LON, [current_centers])[
                0
            ].means()
            files.write_json(
                spark,
                get_checkpoint_path(iteration),
                {"start": initial, "centers": current_centers.tolist()},
            )
        return kmeans.measure(points, LAT_LON, [current_centers])[0].to_frame(
            spark, LAT_LON
        )


def choose_k(
    spark: SparkSession,
    catalog: str,
    fewest: int = 2,
    most: int = 8,
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> CostsByK:
    """Cluster the coordinates for a range of ``k`` and report the costs, for use with the elbow method."""
    with kmeans.distinct_points(
        read_catalog(spark, catalog).filter(has_valid_point()), *LAT_LON
    ) as points:
        models = kmeans.fit(points, LAT_LON, range(fewest, most + 1), iterations, seed)
    cluster_dfs = (
        model.to_frame(spark, LAT_LON).select(F.lit(k).alias("k"), "*")
        for k, model in models.items()
    )
    return CostsByK(
        {k: float(model.cost.sum()) for k, model in models.items()},
        union_all(cluster_dfs),
    )


def cluster_mass_and_year(
    spark: SparkSession,
    catalog: str,
    k: int = CLUSTERS,
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster entries by log10 mass and year, standardizing both features so they have equal weight."""
    valid_entries = read_catalog(spark, catalog).filter(has_mass() & in_years())
    features = F.log10("mass").alias("log_mass"), F.col("year").cast("double").alias(
        "year"
    )
    with kmeans.distinct_points(valid_entries, *features) as points:
        model = kmeans.fit_standardized(
            points, ("log_mass", "year"), k, iterations, seed
        )
    return model.to_frame(spark, ("log_mass", "year"))


def assign_to_centers(
    spark: SparkSession, catalog: str, centers: Sequence[Place]
) -> AssignmentReport:
    """Assign each entry with valid coordinates to the nearest of the given centres, and report the total cost."""
    points = read_catalog(spark, catalog).filter(has_valid_point())
    assignments = kmeans.assign_clusters(
        points, LAT_LON, [parse_coordinates(center) for center in centers]
    )
    assigned_count, cost = kmeans.total_cost(assignments).first()
    return AssignmentReport(
        assigned_count,
        cost,
        assignments.select("entry_id", "cluster", "squared_distance"),
    )
