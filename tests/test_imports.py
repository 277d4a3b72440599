"""Tests for the import jobs using real text files. The malformed lines are synthetic test data."""

from __future__ import annotations

import gzip
import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from findspot.jobs import imports, reports
from findspot.jobs.documents import import_documents
from findspot.jobs.maintenance import maintain_store
from findspot.operators.lines import with_named_fields, parse_records
from findspot.schemas import DOCUMENT, KEYED_RECORD, LINE, RECORD_FIELDS
from findspot.sources import text
from findspot.sources.store import Commit, Store
from findspot.sources.tables import QUARANTINE, read_catalog, table_path
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    make_delivery_line,
    collect_rows,
    write_parquet,
)


@pytest.fixture
def catalog(tmp_path) -> str:
    return str(tmp_path / "catalog")


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes text files to one folder, with mtimes a minute apart, and returns its path."""
    folder = tmp_path / "deliveries"
    folder.mkdir()

    def write_files(**files: list[str]) -> str:
        for name, lines in files.items():
            (folder / name).write_text(
                "".join(f"{line}\r\n" for line in lines), encoding="utf-8", newline=""
            )
            os.utime(folder / name, (60 * len(os.listdir(folder)),) * 2)
        return str(folder)

    return write_files


def fail_on_write(
    monkeypatch, table: str, error: type[BaseException] = ConnectionError
) -> None:
    def inject_failure(original_write):
        def write_and_fail(self, name, *args):
            result = original_write(self, name, *args)
            if name == table:
                raise error
            return result

        return write_and_fail

    for method in ("write", "replace_files"):
        monkeypatch.setattr(Commit, method, inject_failure(getattr(Commit, method)))


def test_import_casts_fields_and_preserves_raw_text(spark, deliver, catalog):
    line = make_delivery_line(
        name=' "Ünï',
        nametype="",
        mass=" 2e1 ",
        date="01/01/0860",
        id="+07",
        extra="ignored",
    )
    report = imports.import_catalog(spark, deliver(a=[line]), catalog)
    expected = (' "Ünï', "", "K5", 20.0, "Fell", 860, 7, 10.5, -20.25, "10.5,-20.25")
    assert_rows_equal(read_catalog(spark, catalog).select(*RECORD_FIELDS), [expected])
    assert (report.stored, report.rejected, report.locations) == (
        1,
        0,
        ["location: 10.5,-20.25"],
    )
    assert "mass:double" in report.schema
    assert spark.sql("SELECT id FROM imported").first().id == 7


def test_malformed_line_fails_import_without_writing_by_default(
    spark, deliver, catalog
):
    with pytest.raises(PySparkException, match="Bad year in"):
        imports.import_catalog(
            spark,
            deliver(a=[make_delivery_line(), make_delivery_line(date="1/1/1880")]),
            catalog,
        )
    assert not Store(spark, catalog).version().tables


def test_rejection_reason_is_first_failed_check(spark, deliver, catalog):
    reason_by_line = {
        "": "fields",
        make_delivery_line(location="", mass="x"): "fields",
        make_delivery_line(mass="NaN", id="x"): "mass",
        make_delivery_line(date="1/1/1880", id="x"): "year",
        make_delivery_line(id=" 1", lat=""): "id",
        make_delivery_line(lat="1,5", lon=""): "lat",
        make_delivery_line(lon=""): "lon",
    }
    report = imports.import_catalog(
        spark,
        deliver(a=[*reason_by_line, make_delivery_line(lat=999)]),
        catalog,
        on_error="quarantine",
    )
    assert (report.stored, report.rejected) == (1, len(reason_by_line))
    assert_rows_equal(
        Store(spark, catalog).read(QUARANTINE).select("line", "reason"),
        reason_by_line.items(),
    )


def test_append_duplicates_entries_with_new_keys_and_overwrite_replaces_them(
    spark, deliver, catalog
):
    source = deliver(a=[make_delivery_line(id=1)], b=[make_delivery_line(id=2)])
    for mode, expected_count in [("append", 2), ("append", 4), ("overwrite", 2)]:
        imports.import_catalog(spark, source, catalog, mode)
        entry_ids = collect_rows(read_catalog(spark, catalog).select("entry_id"))
        assert len(entry_ids) == len(set(entry_ids)) == expected_count


def test_import_requires_converting_plain_parquet_to_store(spark, deliver, catalog):
    source = deliver(a=[make_delivery_line(id=2)])
    create_dataframe(spark, [{"id": 1}]).write.parquet(catalog)
    with pytest.raises(ValueError, match="copy_catalog"):
        imports.import_catalog(spark, source, catalog)
    imports.copy_catalog(spark, catalog, catalog)
    imports.import_catalog(spark, source, catalog)
    assert_rows_equal(read_catalog(spark, catalog).select("id"), [(1,), (2,)])


def test_overwrite_resets_processed_file_tracking(spark, deliver, catalog):
    source = deliver(a=[make_delivery_line(id=1)], b=[make_delivery_line(id=2)])
    imports.resume_import(spark, f"{source}/a", catalog)
    imports.import_catalog(spark, f"{source}/b", catalog, "overwrite")
    imports.resume_import(spark, f"{source}/a", catalog)
    assert_rows_equal(read_catalog(spark, catalog).select("id"), [(1,), (2,)])


def test_strict_import_rejects_all_rows_of_invalid_file(spark, deliver, catalog):
    source = deliver(
        clean=[make_delivery_line(id=1)] * 2,
        failed=[make_delivery_line(id=2), "cut", ""],
    )
    file_results_df = imports.import_strict_files(spark, source, catalog)
    assert_rows_equal(
        file_results_df.select("line_count", "bad_lines", "stored_rows"),
        [(2, 0, 2), (3, 2, 0)],
    )
    assert_rows_equal(read_catalog(spark, catalog).select("id"), [(1,), (1,)])


@pytest.mark.usefixtures("tiny_splits")
def test_rejected_lines_have_per_file_line_numbers(spark, deliver, catalog):
    valid_line = make_delivery_line()
    source = deliver(
        a=[valid_line, "cut a"],
        b=[*[valid_line] * 57, "", valid_line, "cut b"],
        c=[valid_line],
    )
    file_results_df = imports.import_strict_files(spark, source, catalog)
    assert_rows_equal(
        file_results_df.select("line_count", "first_bad_line_number"),
        [(2, 2), (60, 58), (1, None)],
    )
    rejected_df = imports.quarantine_bad_lines(spark, source, catalog)
    assert_rows_equal(
        rejected_df.select("line", "line_number"),
        [("cut a", 2), ("", 58), ("cut b", 60)],
    )


def test_restart_cleans_up_partial_output_of_killed_import(
    spark, deliver, catalog, monkeypatch
):
    source = deliver(a=[make_delivery_line(id=1)], b=[make_delivery_line(id=2)])
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        fail_on_write(patch, imports.FINISHED_FILES, SystemExit)
        imports.resume_import(spark, source, catalog)
    [uncommitted_dir] = (name for name in os.listdir(catalog) if "-import-" in name)
    assert spark.read.parquet(f"{catalog}/{uncommitted_dir}/table=entries").count() == 2

    assert_rows_equal(
        imports.resume_import(spark, source, catalog).drop("source_file"),
        [(2, 1, 1, 0)] * 2,
    )
    assert uncommitted_dir not in os.listdir(catalog)


def test_read_files_reads_only_given_paths_without_listing_source(spark, deliver):
    source = deliver(**{"a [1]*": ["one"], "a 1": ["other"]})
    [name] = (
        name
        for (name,) in text.list_files(spark, source).collect()
        if name.endswith("*")
    )
    assert_rows_equal(
        text.read_files(spark, f"{source}/no such folder", [name]).select("line"),
        [("one",)],
    )


def test_upsert_compaction_and_maintenance_preserve_source_file_lineage(
    spark, deliver, catalog
):
    source = deliver(
        a=[make_delivery_line(id=1), make_delivery_line(id=2)],
        b=[make_delivery_line(id=3)],
    )
    imports.resume_import(spark, f"{source}/a", catalog)
    imports.upsert_deliveries(spark, f"{source}/b", catalog)
    imports.compact_catalog(spark, catalog, catalog)
    imports.copy_catalog(spark, catalog, catalog)
    maintain_store(spark, catalog, retention_hours=0)
    assert_rows_equal(
        imports.resume_import(spark, f"{source}/a", catalog).drop("source_file"),
        [(1, 2, 2, 0)],
    )


def test_interrupted_import_resumes_and_loads_each_file_exactly_once(
    spark, deliver, catalog, monkeypatch
):
    source = deliver(
        a=[make_delivery_line(id=1)] * 2,
        b=["cut"],
        c=[make_delivery_line(id=2), make_delivery_line(id=3, name="last")],
    )
    failing_line_col = F.when(
        F.col("line").startswith("last"), F.raise_error("connection lost")
    ).otherwise(F.col("line"))
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="connection lost"
    ):
        patch.setattr(
            imports,
            "parse_records",
            lambda lines_df: parse_records(
                lines_df.withColumn("line", failing_line_col)
            ),
        )
        imports.resume_import(spark, source, catalog, files_per_commit=2)
    assert_rows_equal(read_catalog(spark, catalog).select("id"), [(1,), (1,)])

    for _ in range(2):
        file_results_df = imports.resume_import(spark, source, catalog)
        actual_df = file_results_df.withColumn(
            "source_file", F.substring_index("source_file", "/", -1)
        )
        assert_rows_equal(
            actual_df, [("a", 1, 2, 1, 0), ("b", 1, 0, 0, 1), ("c", 2, 2, 2, 0)]
        )


def test_resume_does_not_reopen_processed_files(spark, deliver, catalog, tmp_path):
    source = deliver()
    gzip_path = tmp_path / "deliveries" / "a b%.gz"
    gzip_path.write_bytes(gzip.compress(make_delivery_line(id=1).encode()))
    imports.resume_import(spark, source, catalog)
    gzip_path.write_bytes(b"no longer readable")
    imports.resume_import(spark, deliver(b=[make_delivery_line(id=2)]), catalog)
    assert_rows_equal(read_catalog(spark, catalog).select("id"), [(1,), (2,)])


def test_upsert_is_atomic_and_idempotent_and_preserves_entry_ids(
    spark, deliver, catalog, tmp_path, monkeypatch
):
    existing_rows = [
        {"id": 1, "mass": 1.0},
        {"id": 1, "mass": 2.0},
        {"id": 2, "mass": 3.0},
    ]
    imports.copy_catalog(
        spark, write_parquet(tmp_path / "old.parquet", existing_rows), catalog
    )
    source = deliver(
        z=[make_delivery_line(id=2, mass=4)],
        a=[make_delivery_line(id=2, mass=5), make_delivery_line(id=3, mass=6), "cut"],
    )

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_on_write(patch, "entries")
        imports.upsert_deliveries(spark, source, catalog)
    assert_rows_equal(
        read_catalog(spark, catalog).select("mass"), [(1.0,), (2.0,), (3.0,)]
    )

    merged_df = imports.upsert_deliveries(spark, source, catalog)
    assert_rows_equal(
        merged_df.select("id", "mass", "action"),
        [(1, 2.0, "kept"), (2, 5.0, "replaced"), (3, 6.0, "inserted")],
    )
    entry_ids = dict(collect_rows(merged_df.select("id", "entry_id")))
    assert (entry_ids[1], entry_ids[2]) == (2, 3) and entry_ids[3] > 3
    assert Store(spark, catalog).read(QUARANTINE).count() == 1
    assert_rows_equal(
        imports.upsert_deliveries(spark, source, catalog).drop("action"),
        collect_rows(merged_df.drop("action")),
    )


def test_single_row_upsert_rewrites_only_affected_file(spark, deliver, catalog):
    deliver(a=[make_delivery_line(id=key) for key in range(100)])
    source = deliver(
        b=[make_delivery_line(id=42, mass=1)], c=[make_delivery_line(id=100)]
    )
    imports.upsert_deliveries(spark, f"{source}/a", catalog, rows_per_file=10)
    files_before = set(read_catalog(spark, catalog).inputFiles())
    merged_df = imports.upsert_deliveries(spark, f"{source}/b", catalog)
    assert_rows_equal(
        merged_df.groupBy("action", "mass").count(),
        [("kept", 21.5, 99), ("replaced", 1.0, 1)],
    )
    assert (
        len(files_before) >= 10
        and len(files_before - set(read_catalog(spark, catalog).inputFiles())) == 1
    )
    imports.import_catalog(spark, f"{source}/c", catalog)
    assert read_catalog(spark, catalog).select("entry_id").distinct().count() == 101


def test_reports_count_new_files_once_across_equivalent_source_paths(
    spark, deliver, catalog
):
    def import_and_get_total(source: str) -> int:
        return (
            reports.import_and_report(spark, source, catalog)
            .filter("section = 'total'")
            .first()
            .n
        )

    assert import_and_get_total(deliver(a=[make_delivery_line()])) == 1
    assert import_and_get_total(deliver(b=[make_delivery_line()])) == 2
    assert import_and_get_total(f"file://{deliver()}/../deliveries/") == 2


def test_upsert_assigns_unique_entry_ids_to_inserted_rows(spark, deliver, catalog):
    merged_df = imports.upsert_deliveries(
        spark, deliver(a=[make_delivery_line(id=key) for key in (1, 2, 2)]), catalog
    )
    assert len(set(collect_rows(merged_df.select("entry_id")))) == 2


def test_restart_after_committed_import_only_writes_reports(
    spark, deliver, catalog, monkeypatch
):
    source = deliver(a=[make_delivery_line(lat=0, lon=0), "cut"])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        fail_on_write(patch, "reports")
        reports.import_and_report(spark, source, catalog)
    report_df = reports.import_and_report(spark, source, catalog)
    assert_rows_equal(
        report_df.filter("n > 0"),
        [("total", 0, 1), ("year", 1880, 1), *(("region", r, 1) for r in (2, 3, 6, 7))],
    )


def test_year_count_refresh_applies_each_file_once(spark, deliver, catalog, tmp_path):
    baseline_path = write_parquet(
        tmp_path / "old.parquet", [{"year": 1880}, {"year": 1600}]
    )
    reports.start_year_counts(spark, baseline_path, catalog)
    source = deliver(a=[make_delivery_line(), make_delivery_line(mass="")])
    for _ in range(2):
        assert_rows_equal(
            reports.refresh_year_counts(spark, source, catalog), [(1880, 1, 1, 2)]
        )
    deliver(b=[make_delivery_line(date="01/01/1990")])
    assert_rows_equal(
        reports.refresh_year_counts(spark, source, catalog),
        [(1880, 2, 0, 2), (1990, 0, 1, 1)],
    )
    reports.start_year_counts(spark, baseline_path, catalog)
    assert_rows_equal(
        reports.refresh_year_counts(spark, source, catalog),
        [(1880, 1, 1, 2), (1990, 0, 1, 1)],
    )


def test_export_round_trips_with_at_most_one_partial_batch(spark, odd_dir, tmp_path):
    catalog = table_path(odd_dir, "specimens")
    exported_df = reports.export_catalog(
        spark, catalog, str(tmp_path / "export"), batch_size=7
    )
    original_df = read_catalog(spark, catalog).select(*KEYED_RECORD.names)
    assert sorted(map(repr, collect_rows(exported_df.drop("batch")))) == sorted(
        map(repr, collect_rows(original_df))
    )
    smallest_size, *other_sizes = sorted(
        Counter(collect_rows(exported_df.select("batch"))).values()
    )
    assert smallest_size <= 7 and set(other_sizes) == {7}


def test_document_import_allows_duplicate_keys_but_requires_strict_json(
    spark, catalog, tmp_path
):
    bodies = [
        '{"id": 4, "id": 4, "pin": {"a": 1, "a": 2}}',
        '{"id": 1,}',
        '{"mass": NaN}',
        '{"id": 01}',
        "{} {}",
    ]
    rows = [
        {"doc_key": body, "source_index": "old", "body": body} for body in bodies * 2
    ]
    original_conf = spark.conf.getAll
    report = import_documents(
        spark, write_parquet(tmp_path / "dump.parquet", rows, DOCUMENT), catalog
    )
    assert_rows_equal(report.documents.select("id", "bad_values"), [(4, 0)])
    assert (
        "mass:double,fall:string,year:int" in report.schema
        and spark.conf.getAll == original_conf
    )
    assert_rows_equal(
        Store(spark, catalog).read("unreadable_documents"),
        [(body, body) for body in bodies[1:]],
    )


def test_catalog_validation_fails_on_schema_drift(spark, tmp_path):
    drifted_df = (
        create_dataframe(spark, [{}])
        .withColumnRenamed("mass", "grams")
        .withColumn("year", F.lit("1990"))
    )
    drifted_df.write.parquet(f"{tmp_path}/c")
    with pytest.raises(
        ValueError,
        match="mass should be double but is missing; year should be int but is string",
    ):
        reports.validate_catalog(spark, f"{tmp_path}/c")


@pytest.mark.parametrize("separator", ["|", ".", "\\", "\t", "::", " ", "§"])
def test_splits_lines_into_named_fields_for_any_separator(spark, separator):
    lines_df = create_dataframe(
        spark,
        [
            {"line": separator.join(fields)}
            for fields in (["1", "", "3", "4"], ["1", ""], [""])
        ],
        LINE,
    )
    expected = [("1", "", "3"), ("1", "", None), ("", None, None)]
    assert_rows_equal(
        with_named_fields(lines_df, "a,b,c", separator).select("a", "b", "c"), expected
    )
