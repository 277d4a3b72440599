"""Queries that fit, apply and evaluate k-means models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from findspot.functions.geo import has_valid_point
from findspot.jobs import clustering
from findspot.jobs.clustering import ITERATIONS, LAT_LON
from findspot.operators import clusters, kmeans
from findspot.operators.filters import has_class
from findspot.plans import sql_parts as sql
from findspot.sources.scratch import scratch_path
from findspot.sources.tables import read_table, table_path

# Fixed centroids of the reference model: North America, North Africa and Antarctica.
STANDING_CENTERS = ((40.0, -100.0), (20.0, 30.0), (-70.0, 130.0))

# Initial centroids for reproducible fits: Siberia, Australia and Antarctica.
STARTING_CENTERS = ((70.0, 160.0), (-25.0, 135.0), (-75.0, 140.0))

_SQUARED_DEGREES = "pow(p.lat - c.lat, 2) + pow(p.lon - c.lon, 2)"


def _centers_sql(centers: tuple[tuple[float, float], ...]) -> str:
    rows = ", ".join(
        f"({cluster}, {lat}::DOUBLE, {lon}::DOUBLE)"
        for cluster, (lat, lon) in enumerate(centers)
    )
    return f"(VALUES {rows}) AS c(cluster, lat, lon)"


def _kmeans_iterations_sql(
    points: str, models: str, distance: str, mean_lat: str, mean_lon: str
) -> str:
    """Build CTEs for ten k-means iterations, ending in centroids (``c10``) and assignments (``a10``) per ``model``."""

    def build_assignment_cte(iteration: int) -> str:
        return f"""a{iteration} AS MATERIALIZED (
            SELECT p.*, cluster, {distance} AS distance FROM points AS p JOIN c{iteration} AS c USING (model)
            QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY distance, cluster) = 1
        )"""

    def build_update_cte(iteration: int) -> str:
        return f"""c{iteration + 1} AS MATERIALIZED (
            SELECT model, cluster, coalesce(north, lat) AS lat, coalesce(east, lon) AS lon FROM c{iteration}
            LEFT JOIN (SELECT model, cluster, {mean_lat} AS north, {mean_lon} AS east FROM a{iteration} GROUP BY ALL)
            USING (model, cluster)
        )"""

    iteration_ctes = ", ".join(
        f"{build_assignment_cte(i)}, {build_update_cte(i)}" for i in range(10)
    )
    initial_cte = f"c0 AS (FROM ({models}), {_centers_sql(STARTING_CENTERS)})"
    return f"WITH points AS ({points}), {initial_cte}, {iteration_ctes}, {build_assignment_cte(10)}"


_ASSIGNED = f"""(
    SELECT p.*, cluster, {_SQUARED_DEGREES} AS squared_distance FROM {sql.POINTS} AS p, {_centers_sql(STANDING_CENTERS)}
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY squared_distance, cluster) = 1
)"""


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens").filter(has_valid_point())


def _assign_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans.assign_clusters(
        _read_points(spark, data_dir), LAT_LON, STANDING_CENTERS
    )


def cluster_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the parsed locations with k=3 and write the cluster members and the counts per coordinate."""
    target_path = scratch_path(spark, "clusters")
    return clustering.cluster_locations(
        spark, table_path(data_dir, "specimens"), target_path
    ).clusters


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations for each k from 2 to 8, so that k can be chosen by comparing costs."""
    return clustering.choose_k(spark, table_path(data_dir, "specimens")).clusters


def kmeans_mass_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entries by mass and year with k=3."""
    return clustering.cluster_mass_and_year(spark, table_path(data_dir, "specimens"))


def kmeans_from_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten resumable k-means iterations from the initial centroids."""
    catalog_path = table_path(data_dir, "specimens")
    return clustering.cluster_from_centers(
        spark, catalog_path, scratch_path(spark, "centers"), STARTING_CENTERS
    )


_PLANE_ROUNDS = _kmeans_iterations_sql(
    points=f"SELECT *, 0 AS model FROM {sql.POINTS}",
    models="SELECT 0 AS model",
    distance=_SQUARED_DEGREES,
    mean_lat="avg(lat)",
    mean_lon="avg(lon)",
)
KMEANS_FROM_CENTERS_SQL = f"""
    {_PLANE_ROUNDS}
    SELECT cluster, c10.lat AS center_lat, c10.lon AS center_lon, count(id) AS n, coalesce(sum(distance), 0) AS cost
    FROM c10 LEFT JOIN a10 USING (cluster) GROUP BY ALL
"""


def kmeans_on_sphere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten k-means iterations using great-circle distance, so clusters can span the antimeridian and the poles."""
    return kmeans.fit_on_sphere(
        _read_points(spark, data_dir), STARTING_CENTERS, ITERATIONS
    )


_SPHERE_ROUNDS = _kmeans_iterations_sql(
    points=f"""SELECT *, 0 AS model, cos(radians(lat)) * cos(radians(lon)) AS x,
                      cos(radians(lat)) * sin(radians(lon)) AS y, sin(radians(lat)) AS z FROM {sql.POINTS}""",
    models="SELECT 0 AS model",
    distance=sql.great_circle_km("p", "c"),
    mean_lat="degrees(atan2(sum(z), sqrt(pow(sum(x), 2) + pow(sum(y), 2))))",
    mean_lon="degrees(atan2(sum(y), sum(x)))",
)
KMEANS_ON_SPHERE_SQL = f"""
    {_SPHERE_ROUNDS}
    SELECT cluster, c10.lat AS center_lat, c10.lon AS center_lon, count(id) AS n, avg(distance) AS mean_km
    FROM c10 LEFT JOIN a10 USING (cluster) GROUP BY ALL
"""


def kmeans_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate location model with k=3 for each class, starting from the initial centroids."""
    with kmeans.distinct_points(
        _read_points(spark, data_dir).filter(has_class()), "recclass", *LAT_LON
    ) as points:
        return kmeans.fit_per_group(
            points, "recclass", LAT_LON, STARTING_CENTERS, ITERATIONS
        )


_CLASS_ROUNDS = _kmeans_iterations_sql(
    points=f"SELECT *, recclass AS model FROM {sql.POINTS} WHERE {sql.HAS_CLASS}",
    models="SELECT DISTINCT model FROM points",
    distance=_SQUARED_DEGREES,
    mean_lat="avg(lat)",
    mean_lon="avg(lon)",
)
KMEANS_PER_CLASS_SQL = f"""
    {_CLASS_ROUNDS}
    SELECT model AS recclass, cluster, c10.lat AS center_lat, c10.lon AS center_lon, count(id) AS n
    FROM c10 LEFT JOIN a10 USING (model, cluster) GROUP BY ALL
"""


def assign_to_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's nearest reference centroid and the squared distance to it."""
    return clustering.assign_to_centers(
        spark, table_path(data_dir, "specimens"), STANDING_CENTERS
    ).members


ASSIGN_TO_CENTERS_SQL = f"SELECT entry_id, cluster, squared_distance FROM {_ASSIGNED}"


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point count and the within-cluster sum of squared distances for the reference model."""
    return kmeans.total_cost(_assign_points(spark, data_dir))


KMEANS_COST_SQL = (
    f"SELECT count(*) AS n, coalesce(sum(squared_distance), 0) AS cost FROM {_ASSIGNED}"
)


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the member coordinates of each reference cluster in sorted order."""
    return clusters.list_members(_assign_points(spark, data_dir))


CLUSTER_MEMBERS_SQL = f"""
    SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY lat, lon) AS position, lat, lon FROM {_ASSIGNED}
"""


def cluster_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and lift of each class within each reference cluster."""
    return clusters.class_distribution(_assign_points(spark, data_dir))


CLUSTER_CLASS_MIX_SQL = f"""
    SELECT *, n / sum(n) OVER (PARTITION BY cluster) AS share,
           share / (sum(n) OVER (PARTITION BY recclass) / sum(n) OVER ()) AS lift
    FROM (SELECT cluster, coalesce(recclass, '') AS recclass, count(*) AS n FROM {_ASSIGNED} GROUP BY ALL)
"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score over all points in each reference cluster."""
    return clusters.silhouette_scores(_assign_points(spark, data_dir), LAT_LON)


CLUSTER_SILHOUETTE_SQL = f"""
    WITH assigned AS MATERIALIZED (SELECT entry_id, cluster, lat, lon FROM {_ASSIGNED}),
    means AS (
        SELECT p.entry_id, p.cluster, c.cluster AS other,
               avg({_SQUARED_DEGREES}) FILTER (p.entry_id <> c.entry_id) AS mean
        FROM assigned AS p, assigned AS c GROUP BY ALL
    ),
    sides AS (
        SELECT entry_id, cluster, min(mean) FILTER (other = cluster) AS a, min(mean) FILTER (other <> cluster) AS b
        FROM means GROUP BY ALL
    )
    SELECT cluster, count(*) AS n, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
    FROM sides GROUP BY cluster
"""
