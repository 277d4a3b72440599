"""Queries that ingest text data, write it to a store and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findspot.jobs import imports, reports
from findspot.jobs.maintenance import maintain_store
from findspot.operators.lines import with_named_fields, parse_records, split_fields
from findspot.operators.versions import newest_entries, next_entry_id
from findspot.plans import sql_parts as sql
from findspot.schemas import RECORD_FIELDS
from findspot.sources.scratch import scratch_path
from findspot.sources.store import Store
from findspot.sources.tables import ENTRIES, read_catalog, read_table, table_path
from findspot.sources.text import write_lines

_APPENDS = 8


def import_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the input lines from text files, quarantining invalid ones, and read the records back."""
    text_path = scratch_path(spark, "deliveries")
    catalog_path = scratch_path(spark, "catalog")
    write_lines(read_table(spark, data_dir, "specimen_lines"), text_path)
    imports.import_catalog(
        spark,
        text_path,
        catalog_path,
        mode="overwrite",
        on_error="quarantine",
        line_ending="\n",
    )
    return read_catalog(spark, catalog_path).select(*RECORD_FIELDS)


IMPORT_CATALOG_SQL = f"SELECT {sql.FIELDS} FROM {sql.VALID_LINES}"


def import_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the input lines and report the total record count and the counts per year and per world region."""
    return reports.import_and_report(
        spark, table_path(data_dir, "specimen_lines"), scratch_path(spark, "catalog")
    )


IMPORT_AND_REPORT_SQL = f"""
    WITH stored AS {sql.VALID_LINES}
    SELECT 'total' AS section, 0 AS item, count(*) AS n FROM stored
    UNION ALL SELECT 'year', year, count(*) FROM stored WHERE {sql.IN_YEARS} GROUP BY year
    UNION ALL SELECT 'region', region, count(id)
              FROM {sql.WORLD_REGIONS} LEFT JOIN stored ON {sql.IN_WORLD_REGION} GROUP BY region
"""


def import_strict_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import only files with no invalid lines and return a validation summary for each file."""
    source_path = table_path(data_dir, "specimen_lines")
    target_path = scratch_path(spark, "catalog")
    return imports.import_strict_files(spark, source_path, target_path).drop(
        "first_bad_line_number"
    )


IMPORT_STRICT_FILES_SQL = f"""
    SELECT source_file, count(*) AS line_count, count(reason) AS bad_lines,
           min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id,
           CASE WHEN count(reason) = 0 THEN count(*) ELSE 0 END AS stored_rows
    FROM {sql.PARSED_LINES} GROUP BY source_file
"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid input lines and return them with their rejection reasons."""
    source_path = table_path(data_dir, "specimen_lines")
    target_path = scratch_path(spark, "catalog")
    return imports.quarantine_bad_lines(spark, source_path, target_path).drop(
        "line_number"
    )


QUARANTINE_BAD_LINES_SQL = f"SELECT line_id, source_file, reason, line FROM {sql.PARSED_LINES} WHERE reason IS NOT NULL"


def append_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming records to a copy of the catalogue and count entries per id before and after."""
    store = Store(spark, scratch_path(spark, "catalog"))
    first_new_entry_id = next_entry_id(
        imports.copy_catalog(spark, table_path(data_dir, "specimens"), store.path)
    )
    imports.commit_lines(
        read_table(spark, data_dir, "specimen_lines"),
        store,
        "append",
        on_error="quarantine",
    )
    count_before = F.count_if(F.col("entry_id") < first_new_entry_id).alias(
        "entries_before"
    )
    return (
        read_catalog(spark, store.path)
        .groupBy("id")
        .agg(count_before, F.count("*").alias("entries_after"))
    )


APPEND_DELIVERIES_SQL = f"""
    SELECT id, count(entry_id) AS entries_before, count(*) AS entries_after
    FROM (SELECT id, entry_id FROM specimens UNION ALL SELECT id, NULL FROM {sql.VALID_LINES}) GROUP BY id
"""


def upsert_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest entry for each specimen, upsert incoming records by id and read the result back."""
    store = Store(spark, scratch_path(spark, "catalog"))
    store.write(ENTRIES, newest_entries(read_table(spark, data_dir, "specimens")))
    merged = imports.upsert_deliveries(
        spark, table_path(data_dir, "specimen_lines"), store.path
    )
    return merged.select(*RECORD_FIELDS, "action")


UPSERT_DELIVERIES_SQL = f"""
    WITH delivered AS {sql.VALID_LINES}
    SELECT {sql.FIELDS}, CASE WHEN id IN (SELECT id FROM specimens) THEN 'replaced' ELSE 'inserted' END AS action
    FROM delivered QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, line_id DESC) = 1
    UNION ALL
    SELECT {sql.FIELDS}, 'kept' FROM specimens WHERE id NOT IN (SELECT id FROM delivered)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC NULLS LAST, entry_id DESC) = 1
"""


def compact_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalogue to the latest entry per specimen, with the original entry and version counts."""
    compacted = imports.compact_catalog(
        spark, table_path(data_dir, "specimens"), scratch_path(spark, "catalog")
    )
    return compacted.drop("reported_at", "source_file")


COMPACT_REPEATED_IDS_SQL = f"""
    SELECT entry_id, {sql.FIELDS}, copies, versions
    FROM specimens
    JOIN (SELECT id, count(*) AS copies, count(DISTINCT ({sql.FIELDS})) AS versions FROM specimens GROUP BY id)
    USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY reported_at DESC NULLS LAST, entry_id DESC) = 1
"""


def refresh_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue's counts per year, then update them incrementally from incoming records."""
    counts_path = scratch_path(spark, "year-counts")
    reports.start_year_counts(spark, table_path(data_dir, "specimens"), counts_path)
    return reports.refresh_year_counts(
        spark, table_path(data_dir, "specimen_lines"), counts_path
    )


REFRESH_YEAR_COUNTS_SQL = f"""
    SELECT year, count(entry_id) AS n_before, count(*) - count(entry_id) AS n_added, count(*) AS n
    FROM (SELECT year, entry_id FROM specimens UNION ALL SELECT year, NULL FROM {sql.VALID_LINES})
    WHERE {sql.IN_YEARS} GROUP BY year
"""


def export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue as JSON documents in batches of 50, and read the export back."""
    return reports.export_catalog(
        spark, table_path(data_dir, "specimens"), scratch_path(spark, "export")
    )


def sink_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a plain Parquet catalogue into a new store and read all entries back."""
    target_path = scratch_path(spark, "catalog")
    imports.copy_catalog(spark, table_path(data_dir, "specimens"), target_path)
    return read_catalog(spark, target_path).select("entry_id", *RECORD_FIELDS)


SINK_TABLE_SQL = f"SELECT entry_id, {sql.FIELDS} FROM specimens"


def maintain_catalog_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue in eight appends, compact and expire its small files, and read it back with file counts."""
    store = Store(spark, scratch_path(spark, "catalog"))
    entries = read_table(spark, data_dir, "specimens")
    for bucket in range(_APPENDS):
        store.write(
            ENTRIES,
            entries.filter(F.pmod(F.xxhash64("entry_id"), _APPENDS) == bucket),
            "append",
        )
    report = maintain_store(spark, store.path, retention_hours=0)
    counts = {
        "files_before": report.files_before,
        "files_after": report.files_after,
        "files_left": report.files_left,
    }
    return read_catalog(spark, store.path).withColumns(
        {name: F.lit(n).cast("bigint") for name, n in counts.items()}
    )


def ingest_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an import, returning each input line's parseable fields and its rejection reason, if any."""
    return parse_records(read_table(spark, data_dir, "specimen_lines")).select(
        "line_id", *RECORD_FIELDS, "reason"
    )


INGEST_TYPED_SQL = f"SELECT line_id, {sql.FIELDS}, reason FROM {sql.PARSED_LINES}"


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each input line into fields with zero-based positions, for inspecting data with an unknown schema."""
    fields = F.posexplode(split_fields(F.col("line"))).alias("position", "value")
    return read_table(spark, data_dir, "specimen_lines").select("line_id", fields)


SCAN_DELIMITED_SQL = """
    SELECT line_id, (generate_subscripts(fields, 1) - 1)::INT AS position, unnest(fields) AS value
    FROM (SELECT line_id, string_split(line, ';') AS fields FROM specimen_lines)
"""


def scan_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the input lines into raw string columns, using column names supplied at runtime."""
    lines = read_table(spark, data_dir, "specimen_lines")
    return with_named_fields(lines, RECORD_FIELDS, separator=";").select(
        "line_id", *RECORD_FIELDS
    )


SCAN_NAMED_COLUMNS_SQL = """
    SELECT line_id, f[1] AS name, f[2] AS nametype, f[3] AS recclass, f[4] AS mass, f[5] AS fall, f[6] AS year,
           f[7] AS id, f[8] AS lat, f[9] AS lon, f[10] AS location
    FROM (SELECT line_id, string_split(line, ';') AS f FROM specimen_lines)
"""
