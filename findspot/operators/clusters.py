"""Cluster summaries computed from the output of :func:`findspot.operators.kmeans.assign_clusters`."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from findspot.functions.sphere import squared_distance
from findspot.operators.counts import count_by
from findspot.operators.joins import lookup_join
from findspot.operators.ordering import number_rows_by_key
from findspot.operators.views import null_to_empty
from findspot.sources.scratch import materialize


def list_members(assignments: DataFrame) -> DataFrame:
    """Return ``cluster, position, lat, lon`` for every member, numbered in coordinate order.

    A cluster can contain most of a catalogue, so members are returned as rows rather than one array.
    """
    members = assignments.select("cluster", "lat", "lon", "entry_id")
    numbered = number_rows_by_key(
        members, "cluster", ["lat", "lon", "entry_id"], "position"
    )
    return numbered.select("cluster", "position", "lat", "lon")


def class_distribution(assignments: DataFrame) -> DataFrame:
    """Compute each class's ``share`` of each cluster and its ``lift`` (cluster share / overall share)."""
    counts = materialize(
        count_by(assignments, "cluster", null_to_empty("recclass").alias("recclass")),
        "mix",
    )
    cluster_sizes = counts.groupBy("cluster").agg(F.sum("n").alias("cluster_size"))
    share = F.col("n") / F.col("cluster_size")
    # Window partitions stay small: each class has at most one row per cluster.
    overall_share = (
        F.sum("n").over(Window.partitionBy("recclass"))
        / counts.agg(F.sum("n")).scalar()
    )
    with_sizes = lookup_join(counts, cluster_sizes, ["cluster"], spread_by=["recclass"])
    return with_sizes.select(
        "cluster",
        "recclass",
        "n",
        share.alias("share"),
        (share / overall_share).alias("lift"),
    )


def silhouette_scores(assignments: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute each cluster's size ``n`` and mean ``silhouette``, using squared Euclidean distance.

    The mean squared distance from a point to a cluster equals its squared distance to the centroid
    plus the cluster's variance, so two passes give the exact value without pairwise distances.
    """
    features = [F.col(name) for name in feature_cols]
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        reduce(add, map(F.var_pop, features)),
    )
    null_double = F.lit(None).cast("double")
    intra_distances = [null_double]
    inter_distances = [null_double, null_double]
    for cluster, size, centroid, variance in cluster_stats.collect():
        mean_distance = (
            squared_distance(features, [F.lit(value) for value in centroid]) + variance
        )
        inter_distances.append(F.when(F.col("cluster") != cluster, mean_distance))
        if size > 1:
            intra_distances.append(
                F.when(F.col("cluster") == cluster, mean_distance * (size / (size - 1)))
            )
    distances = assignments.select(
        "cluster",
        F.coalesce(*intra_distances).alias("a"),
        F.least(*inter_distances).alias("b"),
    )
    silhouette = F.zeroifnull(
        F.try_divide(F.col("b") - F.col("a"), F.greatest("a", "b"))
    )
    return distances.groupBy("cluster").agg(
        F.count("*").alias("n"), F.avg(silhouette).alias("silhouette")
    )
