"""Tests for queries on small inputs against hand-computed results. The malformed documents are synthetic test data."""

from __future__ import annotations

import math
from datetime import UTC, datetime

import pytest

from findspot.operators.counts import count_by_year
from findspot.plans import run_query
from findspot.sources.tables import DATA_FOLDER_TABLES, table_path
from tests.support import assert_rows_equal, create_dataframe, write_parquet

KM_PER_DEGREE = 6371.0088 * math.pi / 180


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given specimens and other tables to a data folder and runs a query on it."""

    def run_with_tables(query_name: str, specimens=(), **tables):
        for table, rows in {"specimens": specimens, **tables}.items():
            write_parquet(
                table_path(str(tmp_path), table), rows, DATA_FOLDER_TABLES[table]
            )
        return run_query(spark, query_name, str(tmp_path))

    return run_with_tables


def make_rows(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def make_delivery_rows(*lines: str) -> list[dict]:
    return [{"line": line} for line in lines]


def make_dump_rows(*bodies: str) -> list[dict]:
    return [
        {"doc_key": f"d{index}", "source_index": "old", "body": body}
        for index, body in enumerate(bodies)
    ] * 2


BOUNDING_BOXES = make_rows(
    "west east south north",
    (0, 10, 0, 10),
    (170, -170, -5, 5),
    (20, 30, 20, 30),
    (0, 10, 10, 0),
)


def test_count_by_year_does_not_treat_column_n_as_weight(spark):
    entries = create_dataframe(spark, [{"year": 1990}] * 2).selectExpr("*", "50 AS n")
    assert_rows_equal(count_by_year(entries), [(1990, 2)])


def test_count_by_grid_cell(run):
    result = run(
        "count_by_grid_cell",
        make_rows(
            "lat lon", (0, 0), (0.3, 0), (-0.1, 10), (90, 180), (91, 0), (None, 0)
        ),
    )
    assert_rows_equal(
        result,
        [
            *[(10.0, 0.0, 0.0, 2), (10.0, -10.0, 10.0, 1), (10.0, 80.0, 170.0, 1)],
            *[(1.0, 0.0, 0.0, 2), (1.0, -1.0, 10.0, 1), (1.0, 89.0, 179.0, 1)],
            *[
                (0.25, 0.0, 0.0, 1),
                (0.25, 0.25, 0.0, 1),
                (0.25, -0.25, 10.0, 1),
                (0.25, 89.75, 179.75, 1),
            ],
        ],
    )


def test_count_by_world_region(run):
    result = run(
        "count_by_world_region",
        make_rows("lat lon", (0, 0), (90, 180), (-1, -180), (5, -90), (0, 181)),
    )
    assert_rows_equal(
        result,
        [
            (1, 1, 0),
            (2, 2, 1),
            (3, 1, 1),
            (4, 1, 1),
            (5, 1, 1),
            (6, 1, 0),
            (7, 1, 0),
            (8, 0, 0),
        ],
    )


def test_count_by_region_box(run):
    specimens = make_rows(
        "id lat lon", (1, 0, 0), (1, 10, 10), (2, 5, 5), (3, 0, 180), (4, 0, -170)
    )
    specimens += make_rows("id lat lon", (5, 0, 100), (6, None, 5))
    assert_rows_equal(
        run("count_by_region_box", specimens, region_boxes=BOUNDING_BOXES),
        [(1, 3, 2), (2, 2, 2), (3, 0, 0), (4, 0, 0)],
    )


def test_region_decade_totals(run):
    specimens = make_rows(
        "year fall lat lon",
        (1999, "Fell", 0, 0),
        (1990, "fell", -1, -1),
        (2000, "Fell", 1, 1),
        (1699, "Fell", 1, 1),
    )
    details = [(3, 1990, 1, 1), (6, 1990, 1, 0), (3, 2000, 1, 1)]
    subtotals = [
        (3, 0, 2, 2),
        (6, 0, 1, 0),
        (0, 1990, 2, 1),
        (0, 2000, 1, 1),
        (0, 0, 3, 2),
    ]
    assert_rows_equal(run("region_decade_totals", specimens), details + subtotals)


def test_top_classes_per_box(run):
    specimens = [
        {"recclass": name, "year": 1900, "lat": 1, "lon": 1}
        for name in ["z", "z", "b", "a", "C", "", None]
    ]
    specimens += make_rows(
        "recclass year lat lon", ("b", 2051, 1, 1), ("q", 1700, 0, 175)
    )
    expected = [
        (1, 1, "z", 2, 0.4),
        (1, 2, "C", 1, 0.2),
        (1, 3, "a", 1, 0.2),
        (2, 1, "q", 1, 1.0),
    ]
    assert_rows_equal(
        run("top_classes_per_box", specimens, region_boxes=BOUNDING_BOXES), expected
    )


def test_search_year_facets(run):
    specimens = make_rows(
        "year lat lon",
        (1900, 0, 0),
        (1900, 0, 1),
        (1950, 0, 179),
        (2000, None, None),
        (None, 0, 0),
    )
    searches = [
        {},
        {"year_gte": 1950},
        {"top_left": "1, 170", "bottom_right": "-1,0"},
        {"center": {"lat": 0, "lon": 0}, "distance_km": 111, "year_lte": 1900},
        {"top_left": "1,170"},
    ]
    non_spatial_facets = [
        (1, 1900, 2),
        (1, 1950, 1),
        (1, 2000, 1),
        (2, 1950, 1),
        (2, 2000, 1),
    ]
    spatial_facets = [(3, 1900, 1), (3, 1950, 1), (4, 1900, 1)]
    assert_rows_equal(
        run("search_year_facets", specimens, saved_searches=searches),
        non_spatial_facets + spatial_facets,
    )


def test_unlisted_classes(run):
    specimens = [
        {"recclass": name} for name in ["L5", " l5", " l5", "é", "H4", "", None, "L5"]
    ]
    result = run(
        "unlisted_classes",
        specimens,
        class_lines=make_delivery_rows("L5,7", "L5, 3 ", "É,9", "H4,x"),
    )
    assert_rows_equal(
        result,
        [
            (" l5", 2, 0.25, 3),
            ("é", 1, 0.125, None),
            ("H4", 1, 0.125, None),
            ("", 2, 0.25, None),
        ],
    )


def test_class_mass_profile(run):
    specimens = [
        {"recclass": "A", "mass": mass} for mass in [1, 1, 4, 10, 0, -3, math.inf, None]
    ] + [{"recclass": "B"}]
    assert_rows_equal(
        run(
            "class_mass_profile",
            specimens,
            class_lines=make_delivery_rows("A,5", "A,2", "B,3", "C,4"),
        ),
        [
            ("A", 2, 8, 4, 16.0, 2.5, 10.0),
            ("B", 3, 1, 0, None, None, None),
            ("C", 4, 0, 0, None, None, None),
        ],
    )


def test_run_catalog_sql(run):
    specimens = make_rows(
        "recclass fall year",
        ("A", "Fell", 900),
        ("A", "Found", None),
        ("B", "Fell", 2100),
    )
    specimens += make_rows("recclass fall year", ("a", "Fell", 5))
    result = run(
        "run_catalog_sql",
        specimens,
        class_lines=make_delivery_rows("A,1", "A,1", "B,1", "B, 2,x", "C,3", "type,id"),
    )
    assert_rows_equal(
        result,
        [(1, 2, 3, 2, 900, 2100), (2, 1, 1, 1, 2100, 2100), (3, 1, 0, 0, None, None)],
    )


def test_index_class_labels(run):
    specimens = make_rows(
        "recclass year",
        ("b", 1700),
        ("B", 2050),
        ("b", 1900),
        (None, 1900),
        ("A", 1699),
        ("C", None),
    )
    assert_rows_equal(
        run("index_class_labels", specimens), [("", 0), ("B", 1), ("b", 2)]
    )


def test_cluster_class_mix(run):
    points = (
        ("A", 40, -100),
        ("A", 30, -35),
        (None, 41, -99),
        ("A", -70, 130),
        ("A", 99, 0),
    )
    expected = [
        (0, "A", 2, 2 / 3, 8 / 9),
        (0, "", 1, 1 / 3, 4 / 3),
        (2, "A", 1, 1.0, 4 / 3),
    ]
    assert_rows_equal(
        run("cluster_class_mix", make_rows("recclass lat lon", *points)), expected
    )


def test_audit_location_mismatch(run):
    specimens = make_rows(
        "lat lon location",
        *[
            (0, 0, "0.001, 0"),
            (None, 0, "1,1"),
            (1, 1, "here"),
            (0, 90, "90,0"),
            (0, 0, "0,2"),
            (95, 0, "95,0"),
        ],
    )
    distance_mismatches = [
        (4, "swapped", 90 * KM_PER_DEGREE),
        (5, "apart", 2 * KM_PER_DEGREE),
    ]
    assert_rows_equal(
        run("audit_location_mismatch", specimens),
        [(2, "text_only", None), (3, "columns_only", None), *distance_mismatches],
    )


def test_validate_catalog(run):
    overrides = [
        *[
            {"mass": None},
            {"mass": math.nan},
            {"mass": -1},
            {"recclass": ""},
            {"recclass": " "},
            {"year": None},
        ],
        *[
            {"year": 1699},
            {"year": 2051},
            {"year": 2050},
            {"lat": None, "lon": 999},
            {"lat": math.nan},
            {"lon": 181},
        ],
        *[
            {"location": "91,0"},
            {"location": "1,2,3"},
            {"location": ""},
            {"location": None},
            {"id": 0},
            {"id": 0},
        ],
    ]
    valid_row = {
        "mass": 1,
        "recclass": "A",
        "year": 1900,
        "lat": 0,
        "lon": 0,
        "location": "0, 0",
    }
    result = run(
        "validate_catalog",
        [valid_row | {"id": key} | override for key, override in enumerate(overrides)],
    )
    violations = {
        "mass_missing": 2,
        "class_missing": 1,
        "year_missing": 1,
        "year_range": 2,
    }
    violations |= {
        "point_missing": 1,
        "point_range": 2,
        "location_unreadable": 3,
        "id_repeated": 2,
    }
    assert_rows_equal(result, [(rule, 18, count) for rule, count in violations.items()])


def test_document_field_census(run):
    bodies = (
        '{"year": "1900", "massFF": 1.5, "pin": {}}',
        '{"year": 1, "year": 2, "Year": null}',
        '{"year": 3}',
    )
    assert_rows_equal(
        run(
            "document_field_census", specimen_docs=make_dump_rows(*bodies, "[]", "{")
        ).drop("source_index"),
        [
            *[
                ("year", "string", True, 1),
                ("year", "number", True, 2),
                ("Year", "null", False, 1),
            ],
            *[
                ("massFF", "number", False, 1),
                ("pin", "object", False, 1),
                ("", "unreadable", False, 2),
            ],
        ],
    )


def test_normalize_document_points(run):
    cases = {
        '{"location": " 1.5, -2e1"}': ("location", 1.5, -20.0, True),
        '{"location": null, "pin": {"location": {"lat": "3", "lon": 4}}}': (
            "pin.location",
            3.0,
            4.0,
            True,
        ),
        '{"location": {"lat": 3}, "pin": {"location": "1,1"}}': (
            "location",
            None,
            None,
            False,
        ),
        '{"location": "91,0"}': ("location", None, None, False),
        '{"lat": 1, "lon": 1}': (None, None, None, False),
        '{"location": "1,1"': (None, None, None, False),
    }
    expected = [(f"d{index}", *point) for index, point in enumerate(cases.values())]
    assert_rows_equal(
        run("normalize_document_points", specimen_docs=make_dump_rows(*cases)), expected
    )


def test_compact_repeated_ids(run):
    earlier, later = (datetime(2024, 1, day, tzinfo=UTC) for day in (1, 2))
    specimens = make_rows(
        "id mass reported_at",
        (1, 5, later),
        (1, None, later),
        (1, 5, earlier),
        (1, 7, None),
        (2, 9, None),
    )
    result = run("compact_repeated_ids", specimens).select(
        "entry_id", "id", "mass", "copies", "versions"
    )
    assert_rows_equal(result, [(2, 1, None, 4, 3), (5, 2, 9.0, 1, 1)])


def test_maintain_catalog_store(run):
    result = run(
        "maintain_catalog_store",
        [{"id": key % 7, "name": f" é{key}"} for key in range(200)],
    )
    file_counts = result.select(
        "id", "name", "files_before", "files_after", "files_left"
    )
    assert_rows_equal(
        file_counts, [(key % 7, f" é{key}", 8, 1, 1) for key in range(200)]
    )


def test_kmeans_per_class(run):
    points = (
        ("A", 60, 150),
        ("A", 60, 150),
        ("A", 66, 153),
        ("A", -80, 0),
        ("a", 0, 0),
        ("", 0, 0),
    )
    assert_rows_equal(
        run("kmeans_per_class", make_rows("recclass lat lon", *points)),
        [
            *[
                ("A", 0, 62.0, 151.0, 3),
                ("A", 1, -25.0, 135.0, 0),
                ("A", 2, -80.0, 0.0, 1),
            ],
            *[
                ("a", 0, 70.0, 160.0, 0),
                ("a", 1, 0.0, 0.0, 1),
                ("a", 2, -75.0, 140.0, 0),
            ],
        ],
    )


def test_nb_confusion_matrix(run):
    """The priors for A and B are 3/5 and 2/5. "Found" has likelihoods 1/4 and 2/3, so it is classified as B."""
    train_rows = [(0, "A", "Fell"), (6, "A", "Fell"), (11, "B", "Found")]
    test_rows = [
        (7, "A", "Fell"),
        (-1, "A", "Found"),
        (8, "B", "Found"),
        (19, "B", "never seen"),
        (9, "C", "Fell"),
    ]
    assert_rows_equal(
        run(
            "nb_confusion_matrix",
            make_rows("id recclass fall", *train_rows, *test_rows),
        ),
        [
            ("A", "A", 1, 0.4),
            ("A", "B", 1, 0.4),
            ("B", "B", 1, 0.4),
            ("B", "A", 1, 0.4),
            ("C", "A", 1, 0.4),
        ],
    )


def test_nb_region_from_attributes(run):
    """Each class predicts its training region. An unseen class produces a tie, which resolves to the lower region."""
    train_rows = [(0, "A", 1, -100), (5, "B", -1, 100)]
    test_rows = [
        (6, "A", 1, -100),
        (7, "B", -1, 100),
        (8, "C", -1, 100),
        (9, "B", 0, 0),
    ]
    result = run(
        "nb_region_from_attributes",
        make_rows("id recclass lat lon", *train_rows, *test_rows),
    )
    empty_regions = [(region, 0, 0, 0, None, None) for region in (2, 4, 5, 6, 7)]
    assert_rows_equal(
        result,
        [
            (1, 1, 2, 1, 0.5, 1.0),
            (3, 1, 0, 0, None, 0.0),
            (8, 2, 2, 1, 0.5, 0.5),
            *empty_regions,
        ],
    )


def test_region_test_predictions(run):
    test_lines = make_delivery_rows(
        *(f"{region}.0, -3" for region in range(1, 10)), "label,value"
    )
    lowest_region = (
        run("region_classifier", labeled_lines=test_lines)
        .filter("trained")
        .orderBy("region")
        .first()
        .region
    )
    expected = [
        (region, float(region), -3.0, lowest_region, region == lowest_region)
        for region in range(1, 10)
    ]
    assert_rows_equal(
        run("region_test_predictions", labeled_lines=test_lines), expected
    )
