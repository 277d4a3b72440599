"""Tests for searching and formatting catalog entries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from findspot.jobs import searches
from findspot.operators import counts, quality
from findspot.plans.catalog import records_as_maps
from findspot.schemas import RECORD, RECORD_FIELDS, conform_to_schema
from findspot.sources.store import Store
from findspot.sources.tables import read_table, table_path
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    haversine_km,
    collect_rows,
    write_parquet,
)


@pytest.fixture(scope="module")
def catalog(tmp_path_factory) -> str:
    rows = [
        (1699, 60, 175),
        (1700, 60, -175),
        (2050, 60, 0),
        (2051, 60, 181),
        (None, None, None),
    ]
    entries = [{"year": year, "lat": lat, "lon": lon} for year, lat, lon in rows]
    return write_parquet(tmp_path_factory.mktemp("catalog") / "c.parquet", entries)


@pytest.mark.parametrize(
    ("conditions", "expected"),
    [
        ({}, [1, 2, 3, 4, 5]),
        ({"first_year": 1700, "last_year": 2050}, [2, 3]),
        ({"top_left": "70,170", "bottom_right": {"lat": 60, "lon": -170}}, [1, 2]),
        ({"top_left": "70,170", "bottom_right": "60,-170", "first_year": 1700}, [2]),
        (
            {
                "center": "60,180",
                "distance_km": haversine_km((60, 180), (60, 175)) + 1e-6,
            },
            [1, 2],
        ),
        (
            {
                "center": "60,180",
                "distance_km": haversine_km((60, 180), (60, 175)) - 1e-6,
            },
            [],
        ),
        ({"center": (60, 0), "distance_km": 0}, [3]),
    ],
)
def test_search_catalog_applies_optional_filters(spark, catalog, conditions, expected):
    assert (
        sorted(
            row.entry_id
            for row in searches.search_catalog(spark, catalog, **conditions).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "conditions",
    [{"top_left": "1,1"}, {"distance_km": 1}, {"center": "1,1", "distance_km": -1}],
)
def test_search_catalog_rejects_incomplete_or_invalid_filters(
    spark, catalog, conditions
):
    with pytest.raises(ValueError):
        searches.search_catalog(spark, catalog, **conditions)


def test_invalid_searches_and_boxes_are_reported_with_reasons(
    spark, catalog, odd_dir, tmp_path
):
    hits_df = searches.run_saved_searches(
        spark, catalog, table_path(odd_dir, "saved_searches"), str(tmp_path)
    )
    invalid_df = Store(spark, str(tmp_path)).read("invalid_searches")
    assert_rows_equal(
        invalid_df.select("search_id"),
        collect_rows(hits_df.filter("NOT valid").select("search_id")),
    )
    assert invalid_df.select("problem").distinct().count() == 6

    searches.match_regions(
        spark, catalog, table_path(odd_dir, "region_boxes"), str(tmp_path)
    )
    expected = [(11, "south_above_north"), (12, "bound_missing")]
    expected += [(region_id, "bound_out_of_range") for region_id in (13, 14, 15)]
    assert_rows_equal(
        Store(spark, str(tmp_path)).read("faulty_boxes").select("region_id", "problem"),
        expected,
    )


def test_records_as_maps_casts_all_values_to_strings(spark, odd_dir):
    expected_strings = {
        "nan": "NaN",
        "inf": "Infinity",
        "-inf": "-Infinity",
        "0.0004": "4.0E-4",
    }
    expected_strings |= {"23000000.0": "2.3E7", "2e+23": "2.0E23", "None": ""}
    expected = [
        (
            row.entry_id,
            field,
            row[field] is not None,
            expected_strings.get(str(row[field]), str(row[field])),
        )
        for row in read_table(spark, odd_dir, "specimens").collect()
        for field in RECORD_FIELDS
    ]
    assert_rows_equal(records_as_maps(spark, odd_dir), expected)


def test_normalize_locations_handles_nested_struct(spark):
    points_df = create_dataframe(
        spark, [{"lat": 1, "lon": 2}, {"lat": 1}, {"lat": 91, "lon": 2}]
    )
    nested_df = points_df.select(
        F.struct(F.struct("lat", "lon").alias("location")).alias("pin")
    )
    normalized_df = quality.normalize_locations(nested_df, "pin.location").drop("pin")
    assert_rows_equal(
        normalized_df, [(1.0, 2.0, True), (None, None, False), (None, None, False)]
    )


def test_count_tokens_splits_by_character_or_separator(spark):
    classes_df = create_dataframe(
        spark, [{"recclass": name} for name in ["KK.5", "KK.5", "😀", "", None]]
    )
    assert_rows_equal(
        counts.count_tokens(classes_df, "recclass"),
        [("K", 4), (".", 2), ("5", 2), ("😀", 1), ("", 2)],
    )
    assert_rows_equal(
        counts.count_tokens(classes_df, "recclass", "."),
        [("KK", 2), ("5", 2), ("😀", 1), ("", 2)],
    )


def test_conform_to_schema_casts_reorders_adds_and_drops_columns(spark):
    conformed_df = conform_to_schema(
        spark.sql("SELECT '7' AS id, 'x' AS note, 3 AS mass"), RECORD
    )
    assert conformed_df.schema.simpleString() == RECORD.simpleString()
    assert_rows_equal(conformed_df.select("name", "mass", "id"), [(None, 3.0, 7)])
