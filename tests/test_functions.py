"""Tests for the column functions. The malformed numbers and points are synthetic test data."""

from __future__ import annotations

import math
import random
import struct
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from findspot.functions import geo, numbers, sphere
from findspot.sources.local import create_small_dataframe
from tests.support import haversine_km, collect_rows

coordinates = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


def apply_column_function(spark, function, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


def test_parse_decimal_is_strict(spark):
    cases = {" 1.5 ": 1.5, "+1.e2": 100.0, "-.5": -0.5, "007": 7.0, "1E-3": 0.001}
    cases |= dict.fromkeys(
        [
            None,
            "",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x1p3",
            "1,5",
            "\t1",
            "1\n",
            ".",
            "٣",
        ]
    )
    assert apply_column_function(spark, numbers.parse_decimal, cases) == list(
        cases.values()
    )


def test_parse_integer_is_strict(spark):
    cases = {"+3": 3, "-04": -4, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(
        [str(2**63), " 1", "1.0", "1e3", ""]
    )
    assert apply_column_function(spark, numbers.parse_integer, cases) == list(
        cases.values()
    )


def test_doubles_are_formatted_with_decimal_point_and_plain_exponent(spark):
    cases = {
        21.0: "21.0",
        0.001: "0.001",
        4e-4: "4.0E-4",
        2.3e7: "2.3E7",
        2e23: "2.0E23",
        -2e23: "-2.0E23",
        None: None,
    }
    assert apply_column_function(spark, numbers.shortest_text, cases, "double") == list(
        cases.values()
    )


def test_formatted_doubles_round_trip_with_fewest_digits(spark):
    rng = random.Random(1)
    values = [
        value
        for (value,) in struct.iter_unpack("d", rng.randbytes(80_000))
        if math.isfinite(value)
    ]
    significands = [rng.randint(1, 10 ** rng.randint(1, 15)) for _ in range(10_000)]
    values += [
        float(f"{significand}e{rng.randint(-30, 30)}") for significand in significands
    ]
    for value, text in zip(
        values,
        apply_column_function(spark, numbers.shortest_text, values, "double"),
        strict=True,
    ):
        assert float(text) == value
        actual_digits, expected_digits = (
            len(Decimal(formatted).normalize().as_tuple().digits)
            for formatted in (text, repr(value))
        )
        assert actual_digits == expected_digits


def test_parse_point_ignores_spaces_and_normalizes_negative_zero(spark):
    assert (
        apply_column_function(
            spark, geo.parse_point, ["1.5,2.5", "1.5, 2.5", " 1.50 ,2.5 "]
        )
        == [{"lat": 1.5, "lon": 2.5}] * 3
    )
    assert (
        apply_column_function(
            spark,
            geo.parse_point,
            [None, "", "1.5", "NaN,0", "91,0", "0,-180.1", "1,2,3"],
        )
        == [None] * 7
    )
    assert (
        repr(apply_column_function(spark, geo.parse_point, ["-0,-0.0"]))
        == "[{'lat': 0.0, 'lon': 0.0}]"
    )


def test_bounding_box_accepts_string_dict_or_tuple_corners():
    box = geo.BoundingBox(west=-10, east=20.5, south=-3, north=4)
    assert geo.BoundingBox.from_corners("4, -10", "-3,20.5") == box
    assert geo.BoundingBox.from_corners({"lat": 4, "lon": -10}, (-3, 20.5)) == box


@pytest.mark.parametrize(
    "corners",
    [
        ("35,0", "40,-70"),
        ("-180,90", "-190,0"),
        ("10,0", "0,181"),
        ("top", "bottom"),
        ((math.nan, 0), (0, 0)),
    ],
)
def test_bounding_box_rejects_invalid_corners(corners):
    with pytest.raises(ValueError):
        geo.BoundingBox.from_corners(*corners)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(pairs=st.lists(st.tuples(coordinates, coordinates), min_size=20, max_size=60))
def test_distances_match_haversine_and_circle_lies_within_bounds(spark, pairs):
    df = create_small_dataframe(
        spark,
        [(*start, *end) for start, end in pairs],
        "a double, b double, c double, d double",
    )
    lat1, lon1, lat2, lon2 = map(F.col, "abcd")
    km = geo.distance_km(lat1, lon1, lat2, lon2)
    unit_vectors = (
        list(sphere.unit_vector(*point).values())
        for point in ((lat1, lon1), (lat2, lon2))
    )
    km_from_chord = sphere.chord_to_km(F.sqrt(sphere.squared_distance(*unit_vectors)))
    results = collect_rows(
        df.select(
            km,
            km_from_chord,
            geo.in_bounding_box(lat2, lon2, **geo.circle_bounds(lat1, lon1, km)),
        )
    )
    for pair, (direct, via_chord, in_bounds) in zip(pairs, results, strict=True):
        assert [direct, via_chord] == pytest.approx([haversine_km(*pair)] * 2, abs=1e-3)
        assert in_bounds
