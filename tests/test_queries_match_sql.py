"""Check that each query with reference SQL matches DuckDB's result for that SQL."""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from findspot.plans import named_queries
from tests.support import BROADCAST_SETTINGS, assert_matches_sql

QUERIES = {
    name: (query, statement)
    for name, query in named_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# One query for each operator fallback used when broadcasting is disabled.
QUERIES_WITH_NON_BROADCAST_PATH = [
    "upsert_deliveries",
    "compact_repeated_ids",
    "join_class_dictionary",
    "run_saved_searches",
    "strewn_fields",
    "stream_radius_alerts",
    "cluster_members",
    "nb_train_parameters",
    "kmeans_per_class",
    "nb_classify_unclassified",
    "nb_cross_validate_smoothing",
]


class QueryCase(NamedTuple):
    name: str
    folder: str
    broadcasts: bool = True


CASES = [
    QueryCase(name, folder)
    for name in QUERIES
    for folder in ("small_dir", "odd_dir", "empty_dir")
]
CASES += [
    QueryCase(name, "odd_dir", broadcasts=False)
    for name in QUERIES_WITH_NON_BROADCAST_PATH
]


def compare(spark: SparkSession, case: QueryCase, data_dir: str) -> None:
    session = spark.newSession()
    for conf_key in () if case.broadcasts else BROADCAST_SETTINGS:
        session.conf.set(conf_key, "-1")
    query, reference_sql = QUERIES[case.name]
    assert_matches_sql(query(session, data_dir), data_dir, reference_sql)


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[QueryCase, Future]]:
    """Run the selected cases in a thread pool, since a single small query uses only one core."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare, spark, case, request.getfixturevalue(case.folder))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids=lambda case: "-".join(map(str, case)))
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
