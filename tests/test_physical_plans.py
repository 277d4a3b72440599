"""Check that physical plans include the optimizations needed for large inputs."""

from __future__ import annotations

import re

import pytest

from findspot.operators.proximity import nearest_within
from findspot.plans import catalog, classes, counts, spatial
from findspot.sources.tables import read_table
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (
            counts.count_by_year,
            "GreaterThanOrEqual(year,1700), LessThanOrEqual(year,2050)",
        ),
        (
            counts.year_class_report,
            "GreaterThanOrEqual(year,1700), LessThanOrEqual(year,2050)",
        ),
        (
            catalog.scan_year_range,
            "GreaterThanOrEqual(year,1800), LessThanOrEqual(year,2000)",
        ),
        (
            catalog.filter_bounding_box,
            "GreaterThanOrEqual(lon,-90.0), LessThanOrEqual(lon,90.0)",
        ),
        (catalog.filter_combined, "Or(And(GreaterThanOrEqual(lon,170.0)"),
        (catalog.filter_distance, "GreaterThanOrEqual(lat,81.00"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, small_dir, query, pushed):
    assert (
        pushed
        in re.search("PushedFilters: .*", get_physical_plan(query(spark, small_dir)))[0]
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (counts.count_by_year, "year:int"),
        (counts.count_by_coordinate, "location:string"),
        (catalog.normalize_locations, "entry_id:bigint,location:string"),
        (spatial.count_by_region_box, "id:bigint,lat:double,lon:double"),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, query, columns):
    assert f"ReadSchema: struct<{columns}>" in get_physical_plan(
        query(spark, small_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        spatial.join_region_boxes,
        spatial.search_year_facets,
        spatial.radius_search_counts,
        classes.unlisted_classes,
    ],
)
def test_queries_use_equi_joins_and_no_python_udfs(spark, small_dir, query):
    assert not re.search(
        "NestedLoop|Cartesian|Python", get_physical_plan(query(spark, small_dir))
    )


def test_location_text_is_parsed_once(spark, small_dir):
    plan = get_physical_plan(counts.count_by_coordinate(spark, small_dir))
    assert not [
        condition
        for condition in re.findall("Condition : .*", plan)
        if "RLIKE" in condition
    ]


def test_nearest_entries_are_limited_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        spatial.nearest_specimens(spark, small_dir)
    )


def test_limit_too_large_for_pushdown_is_applied_per_salt_bucket_first(
    spark, small_dir
):
    entries_df, requests_df = (
        read_table(spark, small_dir, table)
        for table in ("specimens", "radius_searches")
    )
    nearest_df = nearest_within(entries_df, requests_df, 1001)
    assert "pmod(xxhash64(metres" in get_physical_plan(nearest_df)
    assert_rows_equal(
        nearest_df.filter("position <= 10"),
        collect_rows(spatial.nearest_specimens(spark, small_dir)),
    )


def test_year_report_scans_catalog_once(spark, small_dir):
    report_df = counts.year_class_report(spark, small_dir)
    report_df.collect()
    assert (
        get_physical_plan(report_df)
        .split("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )
