"""Compare the distance operators with brute-force results, using default settings and forced cell skew handling."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from findspot.functions import sphere
from findspot.operators import circle_join, proximity
from findspot.operators.circle_join import MAX_PAIRS_PER_CELL
from findspot.operators.joins import BROADCAST_LIMIT_SETTING
from findspot.operators.strewn_fields import strewn_fields
from findspot.schemas import RADIUS_SEARCH
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    haversine_km,
    get_physical_plan,
)

RNG = random.Random(3)


def random_points_near(
    lat: float, lon: float, stddev_degrees: float, num_points: int
) -> list[tuple[float, float]]:
    points = [
        (RNG.gauss(lat, stddev_degrees), RNG.gauss(lon, stddev_degrees))
        for _ in range(num_points)
    ]
    return [(lat, (lon + 180) % 360 - 180) for lat, lon in points]


POINTS = [
    *random_points_near(20, 30, 0.008, 250),
    *random_points_near(20.07, 30.03, 0.008, 60),
    *random_points_near(60, 180, 0.06, 120),
    *random_points_near(-40, -70, 1e-7, 40),
    *[(RNG.uniform(89.98, 90), RNG.uniform(-180, 180)) for _ in range(50)],
    *[(-90.0, float(lon)) for lon in range(-180, 180, 12)],
    *[(5 + step * 0.044, 5.0) for step in range(60) if step != 40],
    *[(0.0, 0.0)] * 100,
]
RNG.shuffle(POINTS)
ENTRIES = dict(enumerate(POINTS, start=1))
REQUESTS = dict(
    enumerate(
        [
            (point, RNG.choice([0.01, 0.3, 1, 2, 9, 3000]))
            for point in RNG.sample(POINTS, 120)
        ],
        start=1,
    )
) | {
    200: ((20.3, 30.3), 60),
    201: ((-89.99, 0), 5),
    202: ((0, 0), 0),
    203: ((45, 45), 1),
    204: ((1, 1), 21000),
}
EXPECTED_MATCHES = {
    request_id: [
        (km, entry_id)
        for entry_id, point in ENTRIES.items()
        if (km := haversine_km(center, point)) <= radius
    ]
    for request_id, (center, radius) in REQUESTS.items()
}


@pytest.fixture(params=["ordinary", "crowded"])
def max_pairs(request, monkeypatch) -> int:
    if request.param == "ordinary":
        return MAX_PAIRS_PER_CELL
    monkeypatch.setattr(circle_join, "_PART_POINTS", 8)
    return 40


@pytest.fixture(scope="module")
def entries(spark):
    rows = [
        {"lat": lat, "lon": lon, "recclass": "AB"[entry_id % 7 == 0]}
        for entry_id, (lat, lon) in ENTRIES.items()
    ]
    return create_dataframe(spark, rows)


@pytest.fixture(scope="module")
def requests(spark):
    rows = [
        {
            "request_id": request_id,
            "center": {"lat": lat, "lon": lon},
            "distance_km": km,
        }
        for request_id, ((lat, lon), km) in REQUESTS.items()
    ]
    return create_dataframe(spark, rows, RADIUS_SEARCH)


def test_radius_counts_match_brute_force(entries, requests, max_pairs):
    expected = [
        (request_id, True, len(matches))
        for request_id, matches in EXPECTED_MATCHES.items()
    ]
    assert_rows_equal(proximity.count_within(entries, requests, max_pairs), expected)


def test_nearest_entries_match_brute_force(entries, requests, max_pairs):
    expected = [
        (request_id, position, entry_id, km)
        for request_id, matches in EXPECTED_MATCHES.items()
        for position, (km, entry_id) in enumerate(
            sorted((round(km, 3), entry_id) for km, entry_id in matches)[:10], start=1
        )
    ]
    assert_rows_equal(
        proximity.nearest_within(entries, requests, max_pairs=max_pairs), expected
    )


def test_covering_request_counts_match_brute_force(entries, requests, max_pairs):
    requests_by_entry: dict[int, list[int]] = {}
    for request_id, matches in EXPECTED_MATCHES.items():
        for _, entry_id in matches:
            requests_by_entry.setdefault(entry_id, []).append(request_id)
    actual_df = proximity.count_covering_requests(
        entries, proximity.Circles.from_requests(requests), max_pairs
    )
    assert_rows_equal(
        actual_df,
        [
            (entry_id, len(request_ids), min(request_ids))
            for entry_id, request_ids in requests_by_entry.items()
        ],
    )


def test_neighbor_counts_match_brute_force(entries, max_pairs):
    counts = Counter(POINTS)
    expected = []
    for point, n in counts.items():
        neighbor_counts = [
            m
            for other, m in counts.items()
            if other != point and haversine_km(point, other) <= 1
        ]
        expected.append((*point, n, len(neighbor_counts), sum(neighbor_counts)))
    assert_rows_equal(proximity.neighbor_counts(entries, max_pairs=max_pairs), expected)


def test_strewn_fields_match_brute_force(entries, max_pairs):
    expected, unvisited = [], set(ENTRIES)
    while unvisited:
        component = [unvisited.pop()]
        for entry_id in component:
            same_class = (
                other for other in unvisited if (other % 7 == 0) == (entry_id % 7 == 0)
            )
            neighbors = {
                other
                for other in same_class
                if haversine_km(ENTRIES[entry_id], ENTRIES[other]) <= 5
            }
            unvisited -= neighbors
            component += neighbors
        expected += [
            (entry_id, min(component), len(component)) for entry_id in component
        ]
    assert_rows_equal(strewn_fields(entries, max_pairs=max_pairs), expected)


def test_strewn_field_can_span_entire_equator(spark):
    count = math.ceil(40_030 / 4.9)
    equator_df = create_dataframe(
        spark,
        [
            {"recclass": "A", "lat": 0.0, "lon": -180 + 360 * step / count}
            for step in range(count)
        ],
    )
    assert_rows_equal(
        strewn_fields(equator_df).groupBy("field_id", "field_size").count(),
        [(1, count, count)],
    )


SITES = dict(
    enumerate(((lat, lon) for lat in range(-20, 20) for lon in range(25)), start=1)
)
SPECIMEN_LOCATIONS = {
    3 * site + step: (lat + step / 1000, lon)
    for site, (lat, lon) in SITES.items()
    for step in range(3)
}


@pytest.fixture
def sites(spark):
    """Yield three specimens and one radius search per site, with the broadcast limit sized for one row per site."""
    specimen_rows = [
        {"entry_id": entry_id, "lat": lat, "lon": lon}
        for entry_id, (lat, lon) in SPECIMEN_LOCATIONS.items()
    ]
    request_rows = [
        {"center": {"lat": lat, "lon": lon}, "distance_km": 1.9}
        for lat, lon in SITES.values()
    ]
    spark.conf.set(BROADCAST_LIMIT_SETTING, str(128 * len(SITES)))
    yield create_dataframe(spark, specimen_rows), create_dataframe(
        spark, request_rows, RADIUS_SEARCH
    )
    spark.conf.unset(BROADCAST_LIMIT_SETTING)


def get_broadcast_row_counts(executed_df) -> list[float]:
    return [
        float(count)
        for count in re.findall(
            r"BroadcastQueryStage.*rowCount=([\d.E+]+)", get_physical_plan(executed_df)
        )
    ]


def test_alerts_do_not_broadcast_circles_or_covered_points(sites):
    specimens_df, requests_df = sites
    alerts_df = proximity.count_covering_requests(
        specimens_df, proximity.Circles.from_requests(requests_df)
    )
    assert_rows_equal(
        alerts_df, [(entry_id, 1, entry_id // 3) for entry_id in SPECIMEN_LOCATIONS]
    )
    assert max(get_broadcast_row_counts(alerts_df)) <= len(SITES)


def test_radius_counts_do_not_broadcast_circles_or_their_cells(sites):
    counts_df = proximity.count_within(*sites)
    assert_rows_equal(counts_df, [(site, True, 3) for site in SITES])
    assert max(get_broadcast_row_counts(counts_df)) <= len(SITES)


def test_distant_points_are_prefiltered_when_cells_exceed_broadcast_limit(spark, sites):
    specimens_df, requests_df = sites
    spark.conf.set(BROADCAST_LIMIT_SETTING, str(64 * len(SITES)))
    distant_df = specimens_df.withColumns(
        sphere.unit_vector(specimens_df.lat, specimens_df.lon + 90)
    )
    assert (
        proximity.Circles.from_requests(requests_df).members(distant_df).count()
        < len(SPECIMEN_LOCATIONS) / 4
    )
