"""Load delivery files into a catalogue store.

A delivery is a headerless text file of ``name;nametype;recclass;mass;fall;date;id;lat;lon;location``
lines. ``source`` is any input supported by :func:`findspot.sources.text.read_lines`, and ``target`` is a
:class:`findspot.sources.store.Store`, which is created if it does not exist.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from findspot import schemas
from findspot.jobs.file_sets import FILES_PER_GROUP, iter_file_groups
from findspot.jobs.maintenance import clean_up_aborted_commits
from findspot.jobs.merging import ROWS_PER_FILE, merge_by_id
from findspot.operators.joins import lookup_join
from findspot.operators.lines import (
    bad_lines,
    fail_on_bad_lines,
    get_valid_records,
    parse_records,
)
from findspot.operators.versions import (
    DELIVERY_ORDER,
    records_to_entries,
    compact_entries,
    newest_entries,
    get_latest_per_id,
    next_entry_id,
)
from findspot.operators.views import preview
from findspot.sources.files import glob
from findspot.sources.store import Commit, ConcurrentWriteError, Store, commit_number
from findspot.sources.tables import ENTRIES, QUARANTINE, read_catalog, run_sql
from findspot.sources.text import list_files, read_files, read_lines

log = logging.getLogger(__name__)

FINISHED_FILES = "finished_files"
_FINISHED_FILES_SCHEMA = (
    StructType().add("source_file", "string").add("finished_in_run", "integer")
)


@dataclass(frozen=True)
class ImportReport:
    """Summary of one import: its schema, row counts and a preview of location captions."""

    schema: str
    stored: int
    rejected: int
    locations: list[str]


def _next_entry_id(commit: Commit) -> int:
    """Return the next ``entry_id``, caching it in the commit metadata so later calls scan only newer parts."""
    store = commit.store
    parts = commit.base.parts(ENTRIES)
    if not parts and glob(store.spark, f"{store.path}/{{*.parquet,*=*}}"):
        raise ValueError(
            f"{store.path} is plain Parquet, which new entries would hide; run copy_catalog first"
        )
    cached = commit.notes.get("next_entry_id", {"key": 1, "as_of": 0})
    next_id = cached["key"]
    if new_parts := [part for part in parts if commit_number(part) > cached["as_of"]]:
        next_id = max(
            next_id,
            next_entry_id(store.read_parts(new_parts, schemas.ENTRY)) or next_id,
        )
    commit.notes["next_entry_id"] = {"key": next_id, "as_of": commit.base.number}
    return next_id


def _begin_load(commit: Commit, mode: str) -> int:
    """Return the first ``entry_id`` for a load. In overwrite mode, also clear the table of finished files."""
    if mode != "overwrite":
        return _next_entry_id(commit)
    commit.clear(FINISHED_FILES, _FINISHED_FILES_SCHEMA)
    return 1


def write_with_quarantine(
    commit: Commit,
    parsed_df: DataFrame,
    table: str,
    schema: StructType,
    mode: str = "append",
) -> list[DataFrame]:
    """Write valid lines to ``table`` and invalid lines to quarantine in one pass. Return both as read back."""
    target_table = F.when(F.col("reason").isNull(), table).otherwise(QUARANTINE)
    return commit.write_apart(
        parsed_df,
        target_table,
        {table: schema, QUARANTINE: schemas.REJECTED_LINE},
        mode,
    )


def _write_entries(
    commit: Commit, parsed_df: DataFrame, first_entry_id: int, mode: str
) -> list[DataFrame]:
    return write_with_quarantine(
        commit,
        records_to_entries(parsed_df, first_entry_id),
        ENTRIES,
        schemas.IMPORTED_ENTRY,
        mode,
    )


def commit_lines(
    lines: DataFrame, store: Store, mode: str = "append", on_error: str = "fail"
) -> list[DataFrame]:
    """Commit lines as new entries in one pass, and return those entries and the rejected lines as read back."""
    if on_error not in ("fail", "quarantine"):
        raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")
    parsed_df = parse_records(lines)
    if on_error == "fail":
        parsed_df = fail_on_bad_lines(parsed_df)
    with store.commit("import") as commit:
        return _write_entries(commit, parsed_df, _begin_load(commit, mode), mode)


def import_catalog(
    spark: SparkSession,
    source: str,
    target: str,
    mode: str = "append",
    on_error: str = "fail",
    line_ending: str | None = None,
) -> ImportReport:
    """Load deliveries as typed entries, appending to the catalogue or overwriting it.

    An invalid line fails the whole import and nothing is committed, unless ``on_error`` is ``quarantine``.
    Entries are not deduplicated: an existing specimen gets another entry. The new entries are registered
    as the SQL view ``imported``.
    """
    entries, rejected = commit_lines(
        read_lines(spark, source, line_ending), Store(spark, target), mode, on_error
    )
    imported = run_sql(spark, "SELECT * FROM imported", imported=entries)
    locations = [row["caption"] for row in preview(imported).collect()]
    report = ImportReport(
        imported.schema.simpleString(), imported.count(), rejected.count(), locations
    )
    log.info(
        "Stored %d entries and rejected %d lines; schema %s",
        report.stored,
        report.rejected,
        report.schema,
    )
    log.debug("The first locations:\n%s", "\n".join(locations))
    return report


def import_strict_files(
    spark: SparkSession, source: str, target: str, mode: str = "append"
) -> DataFrame:
    """Load only fully valid files: a single invalid line rejects its whole file.

    Returns one row per file with ``line_count``, ``bad_lines`` and ``stored_rows``, plus
    ``first_bad_line_id`` and ``first_bad_line_number`` (the position within the file). Validation results
    are joined back to the lines, so a large file is never collected into a single task.
    """
    store = Store(spark, target)
    lines = read_lines(spark, source)
    bad_line_id = F.when(F.col("reason").isNotNull(), F.col("line_id"))
    file_stats = (
        parse_records(lines)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("line_count"),
            F.count(bad_line_id).alias("bad_lines"),
            F.min(bad_line_id).alias("first_bad_line_id"),
            F.min_by("line_number", bad_line_id).alias("first_bad_line_number"),
        )
    )
    with store.commit("import") as commit:
        file_stats = commit.write("file_verdicts", file_stats, mode)
        valid_files = file_stats.filter("bad_lines = 0").select("source_file")
        valid_lines = lookup_join(
            lines, valid_files, ["source_file"], "semi", spread_by=["line_id"]
        )
        entries = records_to_entries(
            get_valid_records(parse_records(valid_lines)), _begin_load(commit, mode)
        )
        entries = commit.write(
            ENTRIES, schemas.conform_to_schema(entries, schemas.IMPORTED_ENTRY), mode
        )
    stored_counts = entries.groupBy("source_file").agg(
        F.count("*").alias("stored_rows")
    )
    return file_stats.join(stored_counts, "source_file", "left").fillna(
        0, ["stored_rows"]
    )


def import_pending_files(
    source: str, files: DataFrame, store: Store, files_per_commit: int = FILES_PER_GROUP
) -> None:
    """Start a run that loads the source ``files`` not yet marked as finished in the store.

    Entries, rejected lines and finished file names are committed atomically per group of files, so an
    interruption loses only the current group. Its uncommitted output is not visible in any table.
    """
    with store.commit("run") as commit:
        run_id = commit.notes["run"] = commit.notes.get("run", 0) + 1
        finished_files = store.read(FINISHED_FILES, _FINISHED_FILES_SCHEMA)
        pending_files = commit.write(
            "pending_files", files.join(finished_files, "source_file", "anti")
        )
    for folder in clean_up_aborted_commits(store):
        log.warning(
            "%s was left unfinished by another application and can be deleted", folder
        )

    for file_names in iter_file_groups(pending_files, files_per_commit):
        with store.commit("import") as commit:
            if commit.notes["run"] != run_id:
                raise ConcurrentWriteError(
                    f"a later run has taken over the import into {store.path}"
                )
            parsed_df = parse_records(read_files(store.spark, source, file_names))
            _write_entries(commit, parsed_df, _next_entry_id(commit), "append")
            file_group = pending_files.filter(
                F.col("source_file").between(file_names[0], file_names[-1])
            )
            commit.write(
                FINISHED_FILES,
                file_group.withColumn("finished_in_run", F.lit(run_id)),
                "append",
            )


def resume_import(
    spark: SparkSession,
    source: str,
    target: str,
    files_per_commit: int = FILES_PER_GROUP,
) -> DataFrame:
    """Load each source file exactly once. Rerun the job to resume after an interruption.

    Returns one row per finished file with the run that loaded it, and its ``stored_rows``,
    ``distinct_ids`` and ``rejected_rows`` computed from the store.
    """
    store = Store(spark, target)
    import_pending_files(source, list_files(spark, source), store, files_per_commit)
    entries_by_file = store.read(ENTRIES, "source_file string, id bigint").groupBy(
        "source_file"
    )
    stored_counts = entries_by_file.agg(
        F.count("*").alias("stored_rows"), F.count_distinct("id").alias("distinct_ids")
    )
    rejected_by_file = store.read(QUARANTINE, "source_file string").groupBy(
        "source_file"
    )
    rejected_counts = rejected_by_file.agg(F.count("*").alias("rejected_rows"))
    finished_files = store.read(FINISHED_FILES, _FINISHED_FILES_SCHEMA)
    return (
        finished_files.join(stored_counts, "source_file", "left")
        .join(rejected_counts, "source_file", "left")
        .fillna(0)
    )


def upsert_deliveries(
    spark: SparkSession, source: str, target: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Upsert deliveries into the catalogue by id, so that corrections replace entries instead of duplicating them.

    The latest delivery of an id overwrites all ten fields of its latest entry, which keeps its ``entry_id``.
    Files with no incoming or duplicate ids are not rewritten. Invalid lines are quarantined, and valid ones
    are appended to ``merged_records`` as a change history. Returns the merged table, whose ``action`` column
    indicates whether an entry was ``inserted``, ``replaced`` or ``kept``.
    """
    parsed_df = parse_records(read_lines(spark, source))
    with Store(spark, target).commit("upsert") as commit:
        first_new_key = _next_entry_id(commit)
        records, _ = write_with_quarantine(
            commit, parsed_df, "merged_records", schemas.DELIVERED_RECORD
        )
        # Incoming rows get a higher entry_id than any stored row, which both identifies them and sorts them last.
        updates = records_to_entries(
            get_latest_per_id(records, DELIVERY_ORDER), first_new_key
        )
        min_key = F.min("entry_id")
        max_key = F.max("entry_id")
        action = (
            F.when(max_key < first_new_key, "kept")
            .when(min_key < first_new_key, "replaced")
            .otherwise("inserted")
        )
        rewritten_df, unchanged_df = merge_by_id(
            commit,
            ENTRIES,
            schemas.IMPORTED_ENTRY,
            schemas.conform_to_schema(updates, schemas.IMPORTED_ENTRY),
            order=["entry_id"],
            totals={"entry_id": min_key, "action": action},
            drop_repeats=newest_entries,
            rows_per_file=rows_per_file,
        )
    return unchanged_df.withColumn("action", F.lit("kept")).unionByName(rewritten_df)


def quarantine_bad_lines(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Validate deliveries without loading them, and quarantine each invalid line with its rejection reason."""
    return Store(spark, target).write(
        QUARANTINE, bad_lines(parse_records(read_lines(spark, source))), "append"
    )


def copy_catalog(spark: SparkSession, catalog: str, target: str) -> DataFrame:
    """Overwrite a store's entries with a catalogue, such as a plain Parquet folder, so imports can append to it."""
    with Store(spark, target).commit("copy") as commit:
        return commit.write(
            ENTRIES, read_catalog(spark, catalog, schemas.IMPORTED_ENTRY)
        )


def compact_catalog(spark: SparkSession, catalog: str, target: str) -> DataFrame:
    """Deduplicate a catalogue, keeping the latest entry per specimen. The target may be the catalogue itself."""
    with Store(spark, target).commit("compact") as commit:
        return commit.write(
            ENTRIES,
            compact_entries(read_catalog(spark, catalog, schemas.IMPORTED_ENTRY)),
        )
