"""Predefined queries: functions of ``(spark, data_dir)`` that run a job with its default settings.

``data_dir`` contains the tables in :data:`findspot.sources.tables.DATA_FOLDER_TABLES`. Queries write
to scratch storage; call the job directly to persist its output. A ``<QUERY>_SQL`` constant next to a query
holds the equivalent DuckDB SQL, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from findspot.plans import (
    catalog,
    classes,
    classifiers,
    clustering,
    counts,
    documents,
    imports,
    spatial,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: query
        for module in (
            imports,
            documents,
            catalog,
            counts,
            spatial,
            classes,
            clustering,
            classifiers,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against the tables in ``data_dir``."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)
