"""Streaming jobs over catalogue entries: running counts and alerts.

Each function starts a query that writes to the ``target`` store. No watermark is set, because entries
can arrive months late and must still be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from findspot.functions.geo import has_valid_point, world_region
from findspot.operators.counts import count_by
from findspot.operators.filters import in_years
from findspot.operators.proximity import Circles, count_covering_requests
from findspot.sources.store import Commit, Store
from findspot.streaming.runner import start_stream

YEAR_COUNTS = "year_counts"
YEAR_COUNTS_SCHEMA = "year int, n bigint, distinct_ids bigint"
DAILY_COUNTS = "daily_counts"
DAILY_COUNTS_SCHEMA = "report_day date, region int, n bigint"
ALERTS = "alerts"
ALERTS_SCHEMA = "entry_id bigint, requests bigint, first_request_id bigint"

_SECONDS_PER_DAY = 86_400


def count_years(
    entries: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the entry count and exact distinct id count per year in ``year_counts``.

    The state holds one row per (year, id) pair with its first and last batch timestamps; a pair is new
    if the two are equal. Unlike ``dropDuplicates``, this aggregation combines duplicates before the
    shuffle, so a hot key does not overload a single task.
    """
    store = Store(entries.sparkSession, target)
    dated = entries.filter(in_years()).select(
        "year", "id", F.current_timestamp().alias("batch_time")
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    distinct_deltas = dated.groupBy("year", "id").agg(
        F.lit(0).alias("n"), is_new.cast("int").alias("distinct_ids")
    )
    deltas = distinct_deltas.drop("id").unionByName(
        dated.selectExpr("year", "1 AS n", "0 AS distinct_ids")
    )

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        by_year = batch.unionByName(
            store.read(YEAR_COUNTS, YEAR_COUNTS_SCHEMA)
        ).groupBy("year")
        commit.write(
            YEAR_COUNTS,
            by_year.agg(
                F.sum("n").alias("n"), F.sum("distinct_ids").alias("distinct_ids")
            ),
        )

    return start_stream(deltas, store, write_batch, interval)


def count_days_by_region(
    entries: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain entry counts per UTC report day and world region in ``daily_counts``; region 0 means no location."""
    store = Store(entries.sparkSession, target)
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds("reported_at") / _SECONDS_PER_DAY).cast("int")
    )
    region = F.zeroifnull(world_region(F.col("lat"), F.col("lon")))
    reports = entries.filter(F.col("reported_at").isNotNull())
    reports = reports.select(
        day.alias("report_day"), region.alias("region"), F.lit(1).alias("n")
    )

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        combined = batch.unionByName(store.read(DAILY_COUNTS, DAILY_COUNTS_SCHEMA))
        commit.write(
            DAILY_COUNTS, count_by(combined, "report_day", "region", weight="n")
        )

    return start_stream(reports, store, write_batch, interval)


def raise_alerts(
    entries: DataFrame, target: str, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append a row to ``alerts`` for each entry that matches any of the static radius search ``requests``."""
    circles = Circles.from_requests(requests)

    def write_batch(batch: DataFrame, commit: Commit) -> None:
        commit.write(ALERTS, count_covering_requests(batch, circles), "append")

    points = entries.filter(has_valid_point()).select("entry_id", "lat", "lon")
    return start_stream(
        points, Store(entries.sparkSession, target), write_batch, interval
    )
