"""Check that sketch estimates stay within their error bounds relative to exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from findspot.operators import sketches
from findspot.plans import counts as queries
from findspot.plans import sql_parts as sql
from tests.support import collect_rows, run_duckdb


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_points_are_within_five_percent(spark, data_dir):
    exact_sql = f"""SELECT coalesce(year, 0), count(*), count(DISTINCT (lat, lon)) FROM {sql.POINTS}
                WHERE {sql.IN_YEARS} GROUP BY ROLLUP (year) ORDER BY 1"""
    exact_rows = collect_rows(run_duckdb(data_dir, exact_sql))
    expected = [
        (year, n, pytest.approx(distinct_count, rel=0.05, abs=3))
        for year, n, distinct_count in exact_rows
    ]
    assert (
        sorted(collect_rows(queries.approx_distinct_points(spark, data_dir)))
        == expected
    )


def test_approx_frequent_points_include_all_heavy_hitters(spark, data_dir):
    exact_rows = collect_rows(
        run_duckdb(
            data_dir, f"SELECT lat, lon, count(*) FROM {sql.POINTS} GROUP BY ALL"
        )
    )
    exact_counts = {(lat, lon): n for lat, lon, n in exact_rows}
    total = sum(exact_counts.values())
    approx_counts = {
        (lat, lon): n
        for lat, lon, n in collect_rows(queries.approx_frequent_points(spark, data_dir))
    }
    assert {point for point, n in exact_counts.items() if n >= 0.005 * total} <= set(
        approx_counts
    )
    assert all(
        exact_counts[point] >= 0.004 * total
        and abs(n - exact_counts[point]) <= 0.001 * total
        for point, n in approx_counts.items()
    )


def test_frequent_points_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    lat_expr = """CASE WHEN id % 200 = 0 THEN 1D WHEN id % 260 = 1 THEN 2D WHEN id % 3 = 0 THEN 0D
                  ELSE 3 + id / 1e6 END AS lat"""
    frequent_rows = sorted(
        collect_rows(
            sketches.frequent_points(
                spark.range(300_000).selectExpr(lat_expr, "0D AS lon")
            )
        )
    )
    assert [lat for lat, _, _ in frequent_rows] == [0.0, 1.0]
    assert frequent_rows[1][2] == pytest.approx(1500, abs=300)


def test_approx_quantiles_are_observed_masses_within_rank_error(spark, data_dir):
    exact_sql = f"SELECT coalesce(recclass, ''), list(mass ORDER BY mass) FROM specimens WHERE {sql.HAS_MASS} GROUP BY 1"
    masses_by_class = dict(collect_rows(run_duckdb(data_dir, exact_sql)))
    approx_rows = collect_rows(queries.approx_mass_quantiles(spark, data_dir))
    assert {recclass: n for recclass, n, *_ in approx_rows} == {
        recclass: len(masses) for recclass, masses in masses_by_class.items()
    }
    for recclass, n, *estimates in approx_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(masses_by_class[recclass], estimate) + 1
            max_rank = bisect_right(masses_by_class[recclass], estimate)
            assert max(min_rank, math.floor((quantile - 0.005) * n)) <= min(
                max_rank, math.ceil((quantile + 0.005) * n)
            )
