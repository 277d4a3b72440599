"""K-means implemented with DataFrame aggregations.

MLlib's estimator does not support custom initial centres, spherical clustering, or fitting multiple
models in one pass, and these jobs need all three. Each iteration assigns points with a generated
expression and collects one row of sums per cluster to the driver.

Points are rows with numeric feature columns. An optional ``weight`` column gives each row's frequency
weight. The fitting functions scan their points once per iteration, so callers should cache them.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from findspot.functions import sphere
from findspot.functions.literals import array_literal
from findspot.operators.columns import row_weight
from findspot.operators.counts import count_by
from findspot.operators.joins import fits_broadcast, salted_join
from findspot.operators.seeding import sample_initial_centers, squared_distances_sql
from findspot.sources.local import create_small_dataframe
from findspot.sources.scratch import IterationCheckpoint, cached, materialize

# A fit has converged once another iteration would lower its cost by less than this fraction.
_TOLERANCE = 1e-4

# Number of initialisations per k. After the trial rounds, each iteration prunes the higher-cost half.
_STARTS = 16
_TRIAL_ROUNDS = 2

# A sum of unit vectors whose norm per point is below this threshold is treated as zero.
_NO_DIRECTION = 1e-12


@dataclass(frozen=True)
class Clusters:
    """Cluster centres, with each cluster's point count ``n``, per-feature ``sums`` and ``cost``."""

    centers: np.ndarray
    n: np.ndarray
    sums: np.ndarray
    cost: np.ndarray

    def means(self) -> np.ndarray:
        """Compute the centres for the next iteration. Empty clusters keep their current centre."""
        return np.divide(
            self.sums,
            self.n[:, None],
            out=self.centers.copy(),
            where=self.n[:, None] > 0,
        )

    def cost_at_means(self) -> float:
        """Compute the total cost with centres moved to their cluster means and assignments held fixed."""
        return float(
            self.cost.sum()
            - self.n @ np.square(self.means() - self.centers).sum(axis=1)
        )

    def is_settled(self) -> bool:
        """Return whether the fit has converged: the cost reduction from updating the centres is within tolerance."""
        return self.cost_at_means() >= (1 - _TOLERANCE) * self.cost.sum()

    def to_frame(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return a DataFrame of ``cluster``, a ``center_<feature>`` column per feature, ``n`` and ``cost``."""
        center_ddl = "".join(f"center_{name} double, " for name in features)
        rows = zip(range(len(self.n)), *self.centers.T, self.n, self.cost, strict=True)
        return create_small_dataframe(
            spark, rows, f"cluster int, {center_ddl}n bigint, cost double"
        )


def distinct_points(
    df: DataFrame, *columns: Column | str
) -> AbstractContextManager[DataFrame]:
    """Deduplicate rows into weighted points and cache them for the duration of a ``with`` block.

    The points are also materialized, so losing an executor does not repeat the shuffle.
    """
    return cached(materialize(count_by(df, *columns), "points"))


def validate_centers(centers: ArrayLike, features: Sequence[str]) -> np.ndarray:
    """Check that there is at least one centre, with a finite value for each feature."""
    matrix = np.array(centers, dtype=float)
    if (
        matrix.ndim != 2
        or matrix.shape[1] != len(features)
        or not matrix.size
        or not np.isfinite(matrix).all()
    ):
        raise ValueError(
            f"centres must be one or more finite points of {tuple(features)}"
        )
    return matrix


def _with_nearest_center(
    points: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Assign each point to the nearest of the ``k`` centres in ``_centers``."""
    distances_df = points.selectExpr(
        "*", f"{squared_distances_sql(features, k)} AS _distances"
    )
    return distances_df.selectExpr(
        "* EXCEPT (_distances)",
        "int(array_position(_distances, array_min(_distances)) - 1) AS cluster",
        "array_min(_distances) AS squared_distance",
    )


def assign_clusters(
    points: DataFrame, features: Sequence[str], centers: ArrayLike
) -> DataFrame:
    """Add the nearest centre's index as ``cluster``, and its ``squared_distance``. Ties go to the lowest index."""
    matrix = validate_centers(centers, features)
    with_centers = points.withColumn(
        "_centers", array_literal(matrix.tolist(), "array<array<double>>")
    )
    return _with_nearest_center(with_centers, features, len(matrix)).drop("_centers")


def total_cost(assigned_df: DataFrame) -> DataFrame:
    """Return one row with the point count ``n`` and the sum of squared distances as ``cost``."""
    return assigned_df.agg(
        F.count("*").alias("n"), F.zeroifnull(F.sum("squared_distance")).alias("cost")
    )


def measure(
    points: DataFrame,
    features: Sequence[str],
    models: Sequence[np.ndarray],
    weight: str | None = None,
) -> list[Clusters]:
    """Compute cluster statistics for several sets of centres in a single pass over the points."""
    k = max(map(len, models))
    # Pad smaller models by repeating their centres. Ties go to the lowest index, so padding is never selected.
    padded = [np.resize(centers, (k, len(features))).tolist() for centers in models]
    model_cols = F.posexplode(
        array_literal(padded, "array<array<array<double>>>")
    ).alias("model", "_centers")
    assigned_df = _with_nearest_center(
        points.select(*features, row_weight(weight).alias("n"), model_cols), features, k
    )
    sums = F.expr(
        "array({})".format(", ".join(f"sum(n * `{name}`)" for name in features))
    )
    stats_df = assigned_df.groupBy("model", "cluster").agg(
        F.sum("n"), sums, F.expr("sum(n * squared_distance)")
    )

    results = [
        Clusters(c, np.zeros(len(c), np.int64), np.zeros_like(c), np.zeros(len(c)))
        for c in models
    ]
    for model, cluster, n, feature_sums, cost in stats_df.collect():
        result = results[model]
        result.n[cluster], result.sums[cluster], result.cost[cluster] = (
            n,
            feature_sums,
            cost,
        )
    return results


def fit(
    points: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    iterations: int,
    seed: int,
) -> dict[int, Clusters]:
    """Fit one model per ``k`` to distinct points with weights ``n``, sharing each pass across models.

    Each initial centre draw and each iteration is an aggregation over all points. Centres are sorted
    by their features in ascending order. A model has fewer than ``k`` only if there are fewer than ``k`` points.
    """
    if min(k_values) < 1 or iterations < 0:
        raise ValueError("k must be at least 1 and iterations at least 0")
    initial_centers = sample_initial_centers(
        points, features, max(k_values), _STARTS, seed
    )
    active = {
        k: [centers[:k] for centers in initial_centers]
        for k in k_values
        if initial_centers
    }
    empty_matrix = np.zeros((0, len(features)))
    fitted = dict.fromkeys(
        k_values,
        Clusters(empty_matrix, np.zeros(0, np.int64), empty_matrix, np.zeros(0)),
    )
    for iteration in range(iterations + 1):
        if not active:
            break
        models = [
            centers[np.lexsort(centers.T[::-1])]
            for candidates in active.values()
            for centers in candidates
        ]
        model_stats = iter(measure(points, features, models, weight="n"))
        for k in list(active):
            candidates = sorted(
                (next(model_stats) for _ in active.pop(k)), key=Clusters.cost_at_means
            )
            fitted[k] = min(candidates, key=lambda clusters: clusters.cost.sum())
            candidates = (
                candidates
                if iteration < _TRIAL_ROUNDS
                else candidates[: (len(candidates) + 1) // 2]
            )
            if not all(clusters.is_settled() for clusters in candidates):
                active[k] = [clusters.means() for clusters in candidates]
    return fitted


def fit_standardized(
    points: DataFrame, features: Sequence[str], k: int, iterations: int, seed: int
) -> Clusters:
    """Run :func:`fit` on features scaled to zero mean and unit variance, so that units do not matter.

    Centres are returned in the original units and costs in the scaled ones. Constant features are ignored.
    """

    def weighted_mean(value: Column) -> Column:
        return F.zeroifnull(F.sum(value * F.col("n")) / F.sum("n"))

    def feature_mean(name: str) -> Column:
        return F.when(F.min(name) == F.max(name), F.min(name)).otherwise(
            weighted_mean(F.col(name))
        )

    mean = np.array(points.agg(*map(feature_mean, features)).first(), dtype=float)
    centered = [
        F.col(name) - float(value) for name, value in zip(features, mean, strict=True)
    ]
    stddev = np.sqrt(
        points.agg(*(weighted_mean(col * col) for col in centered)).first()
    )
    scaled = [
        col / (float(value) or 1.0) for col, value in zip(centered, stddev, strict=True)
    ]
    fitted = fit(
        points.withColumns(dict(zip(features, scaled, strict=True))),
        features,
        [k],
        iterations,
        seed,
    )[k]
    sums = fitted.sums * stddev + np.outer(fitted.n, mean)
    return Clusters(fitted.centers * stddev + mean, fitted.n, sums, fitted.cost)


def fit_on_sphere(
    points: DataFrame, start: Sequence[tuple[float, float]], iterations: int
) -> DataFrame:
    """Cluster ``lat, lon`` by great-circle distance and return ``cluster, center_lat, center_lon, n, mean_km``.

    Each centre is updated to the direction of its points' summed unit vectors, or left unchanged if the sum is zero.
    """
    centers = validate_centers(start, ("lat", "lon")).tolist()
    vectors = points.withColumns(sphere.unit_vector(F.col("lat"), F.col("lon")))
    with cached(vectors.select(*sphere.AXES)) as vectors:
        for _ in range(iterations):
            [clusters] = measure(
                vectors,
                sphere.AXES,
                [np.array([sphere.lat_lon_to_vector(*center) for center in centers])],
            )
            centers = [
                (
                    sphere.vector_to_lat_lon(*vector_sum)
                    if np.linalg.norm(vector_sum) > _NO_DIRECTION * n
                    else center
                )
                for center, vector_sum, n in zip(
                    centers, clusters.sums, clusters.n, strict=True
                )
            ]
        assigned_df = assign_clusters(
            vectors,
            sphere.AXES,
            [sphere.lat_lon_to_vector(*center) for center in centers],
        )
        distance_km = sphere.chord_to_km(F.sqrt("squared_distance"))
        stats_df = assigned_df.groupBy("cluster").agg(F.count("*"), F.avg(distance_km))
        stats_by_cluster = {cluster: values for cluster, *values in stats_df.collect()}
    rows = [
        (cluster, *center, *stats_by_cluster.get(cluster, (0, None)))
        for cluster, center in enumerate(centers)
    ]
    schema = (
        "cluster int, center_lat double, center_lon double, n bigint, mean_km double"
    )
    return create_small_dataframe(points.sparkSession, rows, schema)


def fit_per_group(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    start: ArrayLike,
    iterations: int,
) -> DataFrame:
    """Fit one model per non-null ``key`` and return the key, ``cluster``, its centre and ``n``.

    Points have weights ``n``. All models start from the same centres and iterate together. The centres are
    checkpointed to a table and joined to the points in each iteration, so no group has to fit in a single task.
    The table's size is constant, so it is measured once to choose between a broadcast and a shuffle join.
    """
    matrix = validate_centers(start, features)
    weight = F.col("n")
    sizes = [
        F.zeroifnull(F.sum(F.when(F.col("cluster") == cluster, weight)))
        for cluster in range(len(matrix))
    ]

    def get_center_coord(cluster: int, axis: int) -> Column:
        return F.first(F.col("_centers")[cluster][axis])

    def mean(cluster: int, axis: int) -> Column:
        weighted_sum = F.sum(
            F.when(F.col("cluster") == cluster, weight * F.col(features[axis]))
        )
        return F.coalesce(
            F.try_divide(weighted_sum, sizes[cluster]), get_center_coord(cluster, axis)
        )

    def summarize(cluster: int) -> Column:
        center = (
            get_center_coord(cluster, axis).alias(f"center_{name}")
            for axis, name in enumerate(features)
        )
        return F.struct(
            F.lit(cluster).alias("cluster"), *center, sizes[cluster].alias("n")
        )

    means = F.array(
        *(
            F.array(*(mean(c, axis) for axis in range(len(features))))
            for c in range(len(matrix))
        )
    )
    centers = (
        points.select(key)
        .distinct()
        .withColumn("_centers", array_literal(matrix.tolist(), "array<array<double>>"))
    )
    checkpoint = IterationCheckpoint("centers")
    centers = checkpoint.replace(centers)
    can_broadcast = fits_broadcast(centers)

    def assign_and_group(centers: DataFrame) -> GroupedData:
        if can_broadcast:
            joined_df = points.join(F.broadcast(centers), key)
        else:
            joined_df = salted_join(points, centers, [key], spread_by=features)
        return _with_nearest_center(joined_df, features, len(matrix)).groupBy(key)

    for _ in range(iterations):
        centers = checkpoint.replace(
            assign_and_group(centers).agg(means.alias("_centers"))
        )
    summary_df = assign_and_group(centers).agg(
        F.array(*map(summarize, range(len(matrix)))).alias("clusters")
    )
    return materialize(summary_df.select(key, F.inline("clusters")), "clusters")
