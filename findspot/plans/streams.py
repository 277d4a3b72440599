"""Queries that backfill a streaming job from a stored table and return its output table.

A backfill spans several micro-batches, and the job is stopped and restarted partway through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from findspot.jobs.classifiers import train_class_model
from findspot.plans import sql_parts as sql
from findspot.schemas import DELIVERED_RECORD, RECORD_FIELDS
from findspot.sources.scratch import scratch_path
from findspot.sources.store import Store
from findspot.sources.tables import read_table, table_path
from findspot.streaming import centers, deliveries, entries
from findspot.streaming.backfill import backfill

# Features available for a delivered line before its coordinates are validated.
_ARRIVAL_TERMS = ("nametype", "fall", "year")


def _run_backfill(
    job: Callable[..., StreamingQuery], df: DataFrame, **settings
) -> Store:
    """Backfill a job from ``df``, using its first column as the key, and return the output store."""
    spark = df.sparkSession
    input_dir = scratch_path(spark, "inbox")
    output_dir = scratch_path(spark, "stream")
    backfill(
        df,
        lambda stream: job(stream, output_dir, **settings),
        input_dir,
        key=df.columns[0],
    )
    return Store(spark, output_dir)


def _entries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens").select("entry_id", *columns)


def stream_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the deliveries as they arrive, storing each line exactly once."""
    store = _run_backfill(
        deliveries.import_lines, read_table(spark, data_dir, "specimen_lines")
    )
    return store.read(deliveries.RECORDS, DELIVERED_RECORD).select(
        "line_id", *RECORD_FIELDS
    )


STREAM_IMPORT_SQL = f"SELECT line_id, {sql.FIELDS} FROM {sql.VALID_LINES}"


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each specimen from out-of-order deliveries."""
    store = _run_backfill(
        deliveries.upsert_lines, read_table(spark, data_dir, "specimen_lines")
    )
    return store.read(deliveries.LATEST, deliveries.LATEST_SCHEMA).select(
        "line_id", *RECORD_FIELDS, "lines_seen"
    )


STREAM_UPSERT_SQL = f"""
    SELECT line_id, {sql.FIELDS}, count(*) OVER (PARTITION BY id) AS lines_seen FROM {sql.VALID_LINES}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, line_id DESC) = 1
"""


def stream_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class of each incoming line with a model trained on the stored catalogue."""
    model_path = scratch_path(spark, "model")
    train_class_model(
        spark, table_path(data_dir, "specimens"), model_path, _ARRIVAL_TERMS
    )
    store = _run_backfill(
        deliveries.classify_lines,
        read_table(spark, data_dir, "specimen_lines"),
        model=model_path,
    )
    return store.read(deliveries.PREDICTIONS, deliveries.PREDICTIONS_SCHEMA).select(
        "line_id", "predicted"
    )


_TRAINING = f"SELECT recclass AS label, {sql.terms(*_ARRIVAL_TERMS)} AS terms FROM specimens WHERE {sql.HAS_CLASS}"
_ARRIVING = (
    f"SELECT line_id, {sql.terms(*_ARRIVAL_TERMS)} AS terms FROM {sql.VALID_LINES}"
)
STREAM_CLASSIFY_SQL = (
    f"SELECT line_id, predicted FROM {sql.bayes_predictions(_TRAINING, _ARRIVING)}"
)


def stream_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of entries and distinct specimens per year."""
    store = _run_backfill(entries.count_years, _entries(spark, data_dir, "year", "id"))
    return store.read(entries.YEAR_COUNTS, entries.YEAR_COUNTS_SCHEMA)


STREAM_YEAR_COUNTS_SQL = f"""
    SELECT year, count(*) AS n, count(DISTINCT id) AS distinct_ids FROM specimens WHERE {sql.IN_YEARS} GROUP BY year
"""


def stream_daily_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running entry counts per report day and world region, including late-arriving reports."""
    store = _run_backfill(
        entries.count_days_by_region,
        _entries(spark, data_dir, "reported_at", "lat", "lon"),
    )
    return store.read(entries.DAILY_COUNTS, entries.DAILY_COUNTS_SCHEMA)


STREAM_DAILY_REGION_COUNTS_SQL = f"""
    SELECT make_timestamp(epoch_us(reported_at))::DATE AS report_day,
           CASE WHEN {sql.HAS_POINT} THEN {sql.HOME_REGION} ELSE 0 END AS region, count(*) AS n
    FROM specimens WHERE reported_at IS NOT NULL GROUP BY ALL
"""


def stream_radius_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming entry that matches a stored radius search."""
    requests_df = read_table(spark, data_dir, "radius_searches")
    store = _run_backfill(
        entries.raise_alerts,
        _entries(spark, data_dir, "lat", "lon"),
        requests=requests_df,
    )
    return store.read(entries.ALERTS, entries.ALERTS_SCHEMA)


STREAM_RADIUS_ALERTS_SQL = f"""
    SELECT entry_id, count(*) AS requests, min(request_id) AS first_request_id
    FROM {sql.ENTRIES_IN_CIRCLES} GROUP BY entry_id
"""


def stream_update_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update three location clusters from incoming entries, with a decay factor of 0.5 per batch."""
    store = _run_backfill(
        centers.update_centers, _entries(spark, data_dir, "lat", "lon")
    )
    return store.read(centers.CENTERS, centers.CENTERS_SCHEMA)
