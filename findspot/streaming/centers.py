"""Streaming k-means over entry locations, with exponential decay of older batches."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from findspot.functions.geo import has_valid_point
from findspot.jobs.clustering import CLUSTERS, ITERATIONS, LAT_LON
from findspot.operators import kmeans
from findspot.operators.features import SEED
from findspot.sources.local import create_small_dataframe
from findspot.sources.store import Commit, Store
from findspot.streaming.runner import start_stream

CENTERS = "centers"
CENTERS_SCHEMA = (
    "cluster int, center_lat double, center_lon double, weight double, n bigint"
)


class Center(NamedTuple):
    """A cluster center with the decayed ``weight`` and cumulative count ``n`` of its assigned points."""

    cluster: int
    lat: float
    lon: float
    weight: float = 0.0
    n: int = 0

    def after_batch(
        self, n: int, lat_sum: float, lon_sum: float, decay: float
    ) -> Center:
        """Return the weighted mean of ``n`` new points and this center, whose weight is scaled by ``decay``."""
        decayed_weight = decay * self.weight
        if n == 0:
            return self._replace(weight=decayed_weight)
        weight = decayed_weight + n
        lat = (decayed_weight * self.lat + lat_sum) / weight
        lon = (decayed_weight * self.lon + lon_sum) / weight
        return Center(self.cluster, lat, lon, weight, self.n + n)


def _fit_additional_centers(
    points: DataFrame, centers: list[Center], count: int, seed: int
) -> list[Center]:
    """Fit up to ``count`` new centers, excluding points that coincide with an existing center."""
    for center in centers:
        points = points.filter(
            (F.col("lat") != center.lat) | (F.col("lon") != center.lon)
        )
    with kmeans.distinct_points(points, *LAT_LON) as distinct:
        coordinates = kmeans.fit(distinct, LAT_LON, [count], ITERATIONS, seed)[
            count
        ].centers
    return [
        Center(cluster, lat, lon)
        for cluster, (lat, lon) in enumerate(coordinates, start=len(centers))
    ]


def update_centers(
    entries: DataFrame,
    target: str,
    k: int = CLUSTERS,
    decay: float = 0.5,
    seed: int = SEED,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``k`` location clusters in the ``centers`` table of the ``target`` store.

    Centers are initialized from the first points to arrive, then updated with one k-means iteration per batch.
    A ``decay`` of 1 weights all points equally, and 0 uses only the latest batch.
    """
    if not 0 <= decay <= 1:
        raise ValueError(f"decay must lie in 0..1, not {decay}")
    store = Store(entries.sparkSession, target)

    def write_batch(points: DataFrame, commit: Commit) -> None:
        centers = sorted(
            Center(*row) for row in store.read(CENTERS, CENTERS_SCHEMA).collect()
        )
        if len(centers) < k:
            centers += _fit_additional_centers(points, centers, k - len(centers), seed)
        if not centers:
            return
        coordinates = kmeans.validate_centers(
            [(center.lat, center.lon) for center in centers], LAT_LON
        )
        [stats] = kmeans.measure(points, LAT_LON, [coordinates])
        updated = [
            center.after_batch(stats.n[i], *stats.sums[i], decay)
            for i, center in enumerate(centers)
        ]
        commit.write(
            CENTERS, create_small_dataframe(store.spark, updated, CENTERS_SCHEMA)
        )

    return start_stream(
        entries.filter(has_valid_point()).select(*LAT_LON), store, write_batch, interval
    )
