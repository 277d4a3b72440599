"""Deduplicate entries and deliveries, keeping the latest record for each specimen.

The latest record is selected with an aggregation rather than a window function, so map-side partial
aggregation prevents a heavily duplicated id from causing skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findspot.schemas import RECORD_FIELDS

# Order by timestamp, treating nulls as oldest, and break ties by key.
ENTRY_ORDER = ("reported_at", "entry_id")
DELIVERY_ORDER = ("sent_at", "line_id")


def get_latest_per_id(
    df: DataFrame, order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the latest row per ``id`` according to ``order``, with optional aggregates over all of that id's rows."""
    output_cols = [name for name in df.columns if name not in totals]
    struct_cols = [
        *order,
        *(name for name in output_cols if name not in (*order, "id")),
    ]
    latest = F.max(F.struct(*struct_cols)).alias("newest")
    aggregated_df = df.groupBy("id").agg(
        latest, *(agg_expr.alias(name) for name, agg_expr in totals.items())
    )
    return aggregated_df.select(
        *(name if name == "id" else f"newest.{name}" for name in output_cols), *totals
    )


def newest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each id."""
    return get_latest_per_id(entries, ENTRY_ORDER)


def compact_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per id with all its columns, plus counts of ``copies`` and distinct ``versions``."""
    # groupBy normalizes -0.0 to 0.0, so read the double columns from the entry rather than the grouping key.
    double_cols = ("mass", "lat", "lon")
    extra_cols = [
        name for name in entries.columns if name not in (*RECORD_FIELDS, *ENTRY_ORDER)
    ]
    latest = F.max(F.struct(*ENTRY_ORDER, *double_cols, *extra_cols)).alias("last")
    versions_df = entries.groupBy(*RECORD_FIELDS).agg(
        latest, F.count("*").alias("copies")
    )
    versions_df = (
        versions_df.drop(*double_cols)
        .select("*", "last.*")
        .select(*entries.columns, "copies")
    )
    return get_latest_per_id(
        versions_df, ENTRY_ORDER, copies=F.sum("copies"), versions=F.count("*")
    )


def next_entry_id(entries: DataFrame) -> int | None:
    """Return ``max(entry_id) + 1``, or None if there are no entries."""
    return entries.agg(F.max("entry_id") + 1).first()[0]


def records_to_entries(records: DataFrame, first_entry_id: int) -> DataFrame:
    """Convert delivered records to entries by adding ``reported_at`` and a unique, non-consecutive ``entry_id``."""
    entry_id = F.monotonically_increasing_id() + first_entry_id
    return records.withColumns({"entry_id": entry_id, "reported_at": F.col("sent_at")})
