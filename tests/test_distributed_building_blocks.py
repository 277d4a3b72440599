"""Tests for salted joins, row numbering, medians and connected components, forced to run on multiple partitions."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from findspot.operators.components import connected_components
from findspot.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    salted_join,
)
from findspot.operators.ordering import exact_medians, number_rows, number_rows_by_key
from findspot.sources.local import create_small_dataframe
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture(autouse=True)
def small_partitions_stay_apart(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and a few have a null key."""
    return spark.range(2000).selectExpr(
        "CASE WHEN id < 1000 THEN 0 WHEN id > 1100 THEN id % 50 END AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_small_dataframe(
        spark,
        [(0, "a"), (0, "b"), (7, "c"), (99, "d"), (None, "e")],
        "key bigint, value string",
    )
    joined_df = salted_join(
        skewed, lookup_df, ["key"], how, spread_by=["id"], rows_per_salt=30
    )
    assert_rows_equal(joined_df, collect_rows(skewed.join(lookup_df, "key", how)))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    joined_df = salted_join(
        skewed, spark.range(1).toDF("key"), ["key"], spread_by=["id"], rows_per_salt=30
    )
    assert (
        max(Counter(collect_rows(joined_df.select(F.spark_partition_id()))).values())
        < 500
    )


def test_strings_and_arrays_count_toward_broadcast_limit(spark):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    try:
        expressions = [
            "id",
            "repeat('x', 200)",
            "array(named_struct('text', repeat('x', 200)))",
        ]
        assert [
            fits_broadcast(spark.range(10).selectExpr(f"{expr} AS v"))
            for expr in expressions
        ] == [True, False, False]
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(500).selectExpr("string(id) AS text")
    expected = [
        (text, number)
        for number, text in enumerate(sorted(map(str, range(500))), start=5)
    ]
    assert_rows_equal(number_rows(df, ["text"], "number", start=5), expected)


def test_large_group_is_numbered_across_partitions(skewed):
    non_null_df = skewed.filter("key IS NOT NULL")
    expected = non_null_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id)"
    )
    assert_rows_equal(
        number_rows_by_key(non_null_df, "key", ["id"], "position"),
        collect_rows(expected),
    )


def test_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {
        key: [float(rng.randint(1, 12)) for _ in range(key)] for key in range(1, 30)
    }
    groups |= {
        100: list(map(float, range(1000))),
        101: [1.0] * 500 + [9.0] * 500,
        102: list(map(float, range(777))),
    }
    histogram = [
        (key, value, n)
        for key, values in groups.items()
        for value, n in Counter(values).items()
    ]
    medians = exact_medians(
        create_small_dataframe(spark, histogram, "key int, value double, n bigint"),
        "key",
        "value",
    )
    assert_rows_equal(
        medians, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_connected_components_handles_long_chains_and_large_stars_across_partitions(
    spark,
):
    chain = range(-1500, 1500)
    star = range(2000, 2600)
    pair = [5000, 2**63 - 1]
    edges = (
        [(node, node + 1) for node in chain[:-1]]
        + [(star[7], node) for node in star]
        + [tuple(pair)] * 2
    )
    edges_df = create_small_dataframe(spark, edges, "a bigint, b bigint").repartition(
        4, "a", "b"
    )
    nodes_by_component: dict[int, list[int]] = {}
    for node, component in collect_rows(
        connected_components(edges_df, edges_per_task=1000)
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(chain),
        list(star),
        pair,
    ]
