"""Tests for seeded k-means fits against NumPy and MLlib baselines, and edge cases of all k-means jobs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans

from findspot.functions.geo import has_valid_point
from findspot.jobs import clustering
from findspot.jobs.clustering import LAT_LON
from findspot.operators import clusters, kmeans
from findspot.operators.features import with_vector
from findspot.operators.filters import has_mass, in_years
from findspot.operators.quality import location_points
from findspot.plans import clustering as queries
from findspot.sources.store import Store
from findspot.sources.tables import read_table, table_path
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    collect_rows,
    write_parquet,
)


def at(*coordinates: tuple[float, float]) -> list[dict]:
    return [
        {"lat": lat, "lon": lon, "location": f"{lat},{lon}"} for lat, lon in coordinates
    ]


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.square(points[:, None, :] - centers).sum(axis=2)


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost across multiple randomly initialized runs of standard k-means."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(20):
        centers = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(15):
            labels = squared_distances(points, centers).argmin(axis=1)
            centers = np.array(
                [
                    points[labels == cluster].mean(axis=0)
                    for cluster in np.unique(labels)
                ]
            )
        costs.append(squared_distances(points, centers).min(axis=1).sum())
    return min(costs)


def assert_good_fit(
    rows: list[tuple], points: np.ndarray, scale: np.ndarray | float = 1.0
) -> None:
    """Validate a fit given as ``cluster, *center, n, cost`` rows.

    Clusters must be numbered in center order, counts and costs must match the points,
    and the total cost must be at most 10% above the NumPy baseline.
    """
    summary = np.array(sorted(rows))
    centers = summary[:, 1:-2]
    assert summary[:, 0].tolist() == list(
        range(len(summary))
    ) and centers.tolist() == sorted(centers.tolist())
    distances = squared_distances(points / scale, centers / scale)
    assert summary[:, -2].tolist() == np.bincount(distances.argmin(axis=1)).tolist()
    assert summary[:, -1] == pytest.approx(
        np.bincount(distances.argmin(axis=1), distances.min(axis=1))
    )
    assert summary[:, -1].sum() <= 1.1 * best_kmeans_cost(points / scale, len(summary))


def test_cluster_locations_matches_mllib_quality_and_writes_results(
    spark, medium_dir, tmp_path
):
    points_df = location_points(read_table(spark, medium_dir, "specimens"))
    report = clustering.cluster_locations(
        spark, table_path(medium_dir, "specimens"), str(tmp_path)
    )
    cluster_rows = collect_rows(report.clusters)
    assert_good_fit(cluster_rows, np.array(collect_rows(points_df.select(*LAT_LON))))
    mllib_model = KMeans(k=3, maxIter=10, seed=1).fit(with_vector(points_df, LAT_LON))
    assert (
        sum(cost for *_, cost in cluster_rows)
        <= 1.001 * mllib_model.summary.trainingCost
    )

    store = Store(spark, str(tmp_path))
    assert_rows_equal(
        store.read("members").groupBy("cluster").count(),
        [(cluster, n) for cluster, *_, n, _ in cluster_rows],
    )
    assert_rows_equal(
        store.read("coordinate_counts"),
        collect_rows(points_df.groupBy(*LAT_LON).count()),
    )


def test_jobs_report_counts_and_costs(spark, tmp_path):
    catalog_path = write_parquet(
        tmp_path / "c.parquet", [*at((0, 0), (0, 2), (0, 10)), {}]
    )
    cluster_report = clustering.cluster_locations(
        spark, catalog_path, f"{tmp_path}/store", k=2
    )
    assert (
        cluster_report.entries_read,
        cluster_report.clustered,
        cluster_report.cost,
    ) == (4, 3, 2.0)
    assert clustering.choose_k(spark, catalog_path, 1, 4).costs == {
        1: 56.0,
        2: 2.0,
        3: 0.0,
        4: 0.0,
    }
    assignment_report = clustering.assign_to_centers(
        spark, catalog_path, ["0,0", "0,7"]
    )
    assert (assignment_report.assigned, assignment_report.cost) == (3, 13.0)


def test_zero_iterations_returns_input_points_as_centers(spark, tmp_path):
    points = [
        tuple(point)
        for point in np.random.default_rng(0).uniform(-50, 50, (300, 2)).tolist()
    ]
    report = clustering.choose_k(
        spark, write_parquet(tmp_path / "c.parquet", at(*points)), 3, 3, iterations=0
    )
    assert (
        len(
            set(collect_rows(report.clusters.select("center_lat", "center_lon")))
            & set(points)
        )
        == 3
    )


def test_choose_k_produces_good_fit_for_each_k(spark, small_dir):
    points = np.array(
        collect_rows(
            read_table(spark, small_dir, "specimens")
            .filter(has_valid_point())
            .select(*LAT_LON)
        )
    )
    cluster_rows = collect_rows(queries.kmeans_choose_k(spark, small_dir))
    assert len(cluster_rows) == sum(range(2, 9))
    for k in range(2, 9):
        assert_good_fit([row[1:] for row in cluster_rows if row[0] == k], points)


def test_mass_and_year_are_clustered_in_scaled_units(spark, odd_dir):
    valid_df = read_table(spark, odd_dir, "specimens").filter(has_mass() & in_years())
    points = np.array(collect_rows(valid_df.selectExpr("log10(mass)", "year")))
    assert_good_fit(
        collect_rows(queries.kmeans_mass_year(spark, odd_dir)),
        points,
        points.std(axis=0),
    )


def test_constant_feature_is_ignored(spark, tmp_path):
    catalog_path = write_parquet(
        tmp_path / "c.parquet",
        [{"mass": 0.3, "year": year} for year in [1900] * 6 + [2000]],
    )
    expected = [(0, np.log10(0.3), 1900.0, 6, 0.0), (1, np.log10(0.3), 2000.0, 1, 0.0)]
    assert_rows_equal(clustering.cluster_mass_and_year(spark, catalog_path), expected)


def test_outliers_form_separate_clusters(spark, tmp_path):
    inliers = np.random.default_rng(1).normal(0, 0.01, (20_000, 2)).tolist()
    catalog_path = write_parquet(
        tmp_path / "c.parquet", at(*inliers, (-80, 170), (80, -170))
    )
    clusters_df = clustering.choose_k(spark, catalog_path, 3, 3).clusters
    assert_rows_equal(clusters_df.select("cluster", "n"), [(0, 1), (1, 20_000), (2, 1)])


@pytest.mark.parametrize(
    "query",
    [queries.cluster_locations, queries.kmeans_choose_k, queries.kmeans_mass_year],
)
def test_empty_input_returns_no_clusters(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_fit_resumes_from_last_completed_iteration(
    spark, small_dir, tmp_path, monkeypatch
):
    def fit(checkpoint_dir: str, iterations: int, start=queries.STARTING_CENTERS):
        catalog_path = table_path(small_dir, "specimens")
        return clustering.cluster_from_centers(
            spark, catalog_path, f"{tmp_path}/{checkpoint_dir}", start, iterations
        )

    expected = collect_rows(fit("unbroken", 4))
    fit("stopped", 3)
    measure_calls = []
    original_measure = kmeans.measure
    monkeypatch.setattr(
        kmeans,
        "measure",
        lambda *args: measure_calls.append(1) or original_measure(*args),
    )
    assert_rows_equal(fit("stopped", 4), expected)
    assert len(measure_calls) == 2
    with pytest.raises(ValueError, match="belongs to a fit"):
        fit("stopped", 4, start=["0,0"])


def test_spherical_fit_clusters_across_antimeridian(spark):
    points_df = create_dataframe(spark, at((0, 179), (0, -179)))
    [(_, lat, lon, n, mean_km), empty_cluster] = sorted(
        collect_rows(kmeans.fit_on_sphere(points_df, [(10, 170), (5, 0)], 2))
    )
    assert (lat, abs(lon), n, mean_km) == pytest.approx((0, 180, 2, 111.195), abs=1e-3)
    assert empty_cluster == (1, 5.0, 0.0, 0, None)


def test_antipodal_points_leave_center_unchanged(spark):
    clusters_df = kmeans.fit_on_sphere(
        create_dataframe(spark, at((0, 0), (0, 180))), [(10, 20)], 1
    )
    assert_rows_equal(clusters_df.drop("mean_km"), [(0, 10.0, 20.0, 2)])


def test_ties_resolve_to_lowest_cluster_id_with_many_centers(spark):
    centers = [(0, lon) for lon in range(-150, 150)]
    assigned_df = kmeans.assign_clusters(
        create_dataframe(spark, at((0, 0.5), (1, 170))), LAT_LON, centers
    )
    assert_rows_equal(
        assigned_df.select("cluster", "squared_distance"), [(150, 0.25), (299, 442.0)]
    )


@pytest.mark.parametrize("centers", [[], [(1, 2, 3)], [(np.nan, 0)]])
def test_rejects_invalid_centers(centers):
    with pytest.raises(ValueError):
        kmeans.validate_centers(centers, LAT_LON)


def test_silhouette_is_zero_for_singleton_or_single_cluster(spark):
    points_df = create_dataframe(spark, at((0, 0), (0, 0), (50, 50)))
    two_clusters_df, one_cluster_df = (
        kmeans.assign_clusters(points_df, LAT_LON, centers)
        for centers in ([(0, 0), (50, 50)], [(0, 0)])
    )
    assert_rows_equal(
        clusters.silhouette_scores(two_clusters_df, LAT_LON), [(0, 2, 1.0), (1, 1, 0.0)]
    )
    assert_rows_equal(
        clusters.silhouette_scores(one_cluster_df, LAT_LON), [(0, 3, 0.0)]
    )
