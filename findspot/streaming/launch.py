"""Run a streaming job by name on an input directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from findspot.schemas import ENTRY, RADIUS_SEARCH
from findspot.sources.store import Store
from findspot.streaming import centers, deliveries, entries
from findspot.streaming.runner import (
    read_parquet_stream,
    read_text_stream,
    count_committed_batches,
)

_LINE_JOBS = {
    "import": deliveries.import_lines,
    "upsert": deliveries.upsert_lines,
    "classify": deliveries.classify_lines,
}
_ENTRY_JOBS = {
    "years": entries.count_years,
    "days": entries.count_days_by_region,
    "alerts": entries.raise_alerts,
    "centers": centers.update_centers,
}


def run_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    target: str,
    interval: str | None = None,
    model: str | None = None,
    requests: str | None = None,
) -> int:
    """Run a streaming job until it terminates and return the number of batches committed to its store.

    ``import``, ``upsert`` and ``classify`` read text deliveries; ``years``, ``days``, ``alerts`` and
    ``centers`` read Parquet files of entries. ``classify`` requires a saved ``model``, and ``alerts``
    requires a Parquet table of radius search ``requests``.
    """
    if (model is not None) != (name == "classify") or (requests is not None) != (
        name == "alerts"
    ):
        raise ValueError(
            "classify needs a model, alerts needs requests, and no other job takes either"
        )
    job_kwargs: dict[str, object] = {"interval": interval}
    if model is not None:
        job_kwargs["model"] = model
    if requests is not None:
        job_kwargs["requests"] = spark.read.schema(RADIUS_SEARCH).parquet(requests)

    if name in _LINE_JOBS:
        query = _LINE_JOBS[name](read_text_stream(spark, inbox), target, **job_kwargs)
    elif name in _ENTRY_JOBS:
        query = _ENTRY_JOBS[name](
            read_parquet_stream(spark, inbox, ENTRY), target, **job_kwargs
        )
    else:
        raise ValueError(
            f"there is no stream {name!r}; choose from {', '.join([*_LINE_JOBS, *_ENTRY_JOBS])}"
        )
    query.awaitTermination()
    return count_committed_batches(Store(spark, target))
