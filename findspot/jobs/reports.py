"""Reporting, validation and export jobs for a stored catalogue.

``catalog`` is a store written by the import jobs, or plain Parquet with the same columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from findspot.jobs.file_sets import iter_file_groups
from findspot.jobs.imports import import_pending_files
from findspot.operators.columns import union_all
from findspot.operators.counts import (
    count_by,
    count_by_world_region,
    count_by_year,
    count_tokens,
)
from findspot.operators.filters import FIRST_YEAR, LAST_YEAR, in_years
from findspot.operators.lines import get_valid_records, parse_records
from findspot.operators.quality import count_violations
from findspot.schemas import ENTRY, KEYED_RECORD, find_schema_mismatches
from findspot.sources.batches import BATCH_SIZE, read_batches, write_batches
from findspot.sources.scratch import IterationCheckpoint, materialize
from findspot.sources.store import Store
from findspot.sources.tables import ENTRIES, read_catalog, read_stored_schema
from findspot.sources.text import list_files, read_files

YEAR_COUNTS = "year_counts"
_YEAR_COUNTS_SCHEMA = "year int, n_before bigint, n_added bigint, n bigint"
_APPLIED_FILES = "applied_files"
_APPLIED_FILES_SCHEMA = StructType().add("source_file", "string")


def _union_sections(key_name: str, **sections: tuple[DataFrame, Column]) -> DataFrame:
    return union_all(
        counts.select(F.lit(section).alias("section"), key_col.alias(key_name), "n")
        for section, (counts, key_col) in sections.items()
    )


def year_class_report(
    spark: SparkSession,
    catalog: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Report on a range of years: the total, the entries per year and a histogram of class characters.

    The three sections of ``section, token, n`` come from one scan of two columns.
    """
    counts = count_by(
        read_catalog(spark, catalog).filter(in_years(first_year, last_year)),
        "year",
        "recclass",
    )
    return _union_sections(
        "token",
        total=(count_by(counts, weight="n"), F.lit("")),
        year=(count_by(counts, "year", weight="n"), F.format_string("%04d", "year")),
        class_character=(count_tokens(counts, "recclass", weight="n"), F.col("token")),
    )


def import_and_report(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Import deliveries, then store the catalogue's total and its counts per year and world region.

    Invalid lines are quarantined. Each file is loaded once, regardless of how the source path is written:
    a restart skips straight to the reports, and later runs load only new files.
    """
    store = Store(spark, target)
    import_pending_files(source, list_files(spark, source), store)

    entries = store.read(ENTRIES, ENTRY)
    report = _union_sections(
        "item",
        total=(count_by(entries), F.lit(0)),
        year=(count_by_year(entries), F.col("year")),
        region=(
            count_by_world_region(entries).withColumnRenamed("n_shared", "n"),
            F.col("region"),
        ),
    )
    return store.write("reports", report)


def start_year_counts(spark: SparkSession, catalog: str, target: str) -> DataFrame:
    """Store a catalogue's counts per year as the baseline for :func:`refresh_year_counts`."""
    store = Store(spark, target)
    counts = count_by_year(read_catalog(spark, catalog))
    with store.commit("start") as commit:
        commit.clear(_APPLIED_FILES, _APPLIED_FILES_SCHEMA)
        return commit.write(
            YEAR_COUNTS,
            counts.selectExpr("year", "n AS n_before", "0L AS n_added", "n"),
        )


def refresh_year_counts(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Incrementally update the stored counts per year from new deliveries, without rescanning the catalogue.

    File names are committed atomically with the counts, and files that were already applied are
    skipped. ``n_before`` and ``n_added`` describe the last refresh that found a new file.
    """
    store = Store(spark, target)
    with store.commit("refresh") as commit:
        stored_counts = store.read(YEAR_COUNTS, _YEAR_COUNTS_SCHEMA)
        applied_files = store.read(_APPLIED_FILES, _APPLIED_FILES_SCHEMA)
        new_files = materialize(
            list_files(spark, source).join(applied_files, "source_file", "anti"),
            "files",
        )
        if new_files.isEmpty():
            return stored_counts

        counts, checkpoint = stored_counts.selectExpr(
            "year", "n AS n_before", "0L AS n_added"
        ), IterationCheckpoint("counts")
        for file_names in iter_file_groups(new_files):
            new_counts = count_by_year(
                get_valid_records(parse_records(read_files(spark, source, file_names)))
            )
            by_year = counts.union(new_counts.selectExpr("year", "0L", "n")).groupBy(
                "year"
            )
            counts = checkpoint.replace(
                by_year.agg(
                    F.sum("n_before").alias("n_before"),
                    F.sum("n_added").alias("n_added"),
                )
            )
        commit.write(_APPLIED_FILES, new_files, "append")
        return commit.write(
            YEAR_COUNTS, counts.selectExpr("*", "n_before + n_added AS n")
        )


def validate_catalog(spark: SparkSession, catalog: str) -> DataFrame:
    """Validate a catalogue against the declared schema, then count the violations of each data quality rule."""
    mismatches = find_schema_mismatches(
        read_stored_schema(spark, catalog), KEYED_RECORD
    )
    if mismatches:
        raise ValueError(
            f"{catalog} does not have the declared schema: {'; '.join(mismatches)}"
        )
    return count_violations(read_catalog(spark, catalog))


def export_catalog(
    spark: SparkSession, catalog: str, target: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Export a catalogue to a new folder as JSON documents in batches, and return the export as read back."""
    write_batches(read_catalog(spark, catalog), target, batch_size)
    return read_batches(spark, target)
