"""Tests for streaming crash recovery and out-of-order files. The truncated lines are synthetic test data."""

from __future__ import annotations

import os
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from findspot.functions.geo import has_valid_point
from findspot.jobs.classifiers import train_class_model
from findspot.jobs.maintenance import maintain_store
from findspot.plans.streams import stream_update_centers
from findspot.schemas import DELIVERY_LINE, ENTRY, RADIUS_SEARCH
from findspot.sources import files
from findspot.sources.store import Store
from findspot.sources.tables import QUARANTINE, read_table
from findspot.streaming import deliveries, entries
from findspot.streaming.backfill import backfill
from findspot.streaming.centers import CENTERS, update_centers
from findspot.streaming.runner import (
    read_parquet_stream,
    read_text_stream,
    count_committed_batches,
)
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    make_delivery_line,
    collect_rows,
    write_parquet,
)


class StreamHarness:
    """Run a streaming job from an input directory into a store, reading one file per micro-batch."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.schema = schema
        self.inbox = folder / "inbox"
        self.store = Store(spark, str(folder / "store"))
        self.inbox.mkdir()

    def add(self, *rows: dict) -> None:
        file_number = len(os.listdir(self.inbox)) + 1
        os.utime(
            write_parquet(self.inbox / f"{file_number}.parquet", rows, self.schema),
            (file_number, file_number),
        )

    def start(self, job, **settings):
        return job(
            read_parquet_stream(self.spark, str(self.inbox), self.schema, 1),
            self.store.path,
            **settings,
        )

    def run(self, job, **settings) -> None:
        self.start(job, **settings).awaitTermination()


def make_delivery_row(line: str, day: int = 1) -> dict:
    return {
        "source_file": "file",
        "sent_at": datetime(2024, 1, day, tzinfo=UTC),
        "line": line,
    }


@pytest.fixture(params=["before_commit", "after_commit"])
def run_until_crash(request, monkeypatch):
    """Provide a runner that crashes a job just before or just after its second micro-batch commits to the store."""
    original_write_json = files.write_json

    def write_json_with_failure(spark, path: str, value: dict) -> None:
        if value["notes"]["batches"] != 2 or request.param == "after_commit":
            original_write_json(spark, path, value)
        if value["notes"]["batches"] == 2:
            raise ConnectionError("lost")

    def run(harness: StreamHarness, job, **settings) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(files, "write_json", write_json_with_failure)
            harness.run(job, **settings)

    return run


def test_import_is_exactly_once_after_crash(spark, tmp_path, run_until_crash):
    harness = StreamHarness(spark, tmp_path, DELIVERY_LINE)
    for key in range(3):
        harness.add(
            make_delivery_row(make_delivery_line(id=key)),
            make_delivery_row(f"cut {key}"),
        )
    run_until_crash(harness, deliveries.import_lines)
    harness.run(deliveries.import_lines)
    assert_rows_equal(
        harness.store.read(deliveries.RECORDS).select("id"), [(0,), (1,), (2,)]
    )
    assert_rows_equal(
        harness.store.read(QUARANTINE).select("line"),
        [("cut 0",), ("cut 1",), ("cut 2",)],
    )


def test_distinct_id_state_is_recovered_after_crash(spark, tmp_path, run_until_crash):
    harness = StreamHarness(spark, tmp_path, ENTRY)
    harness.add({"year": 1990, "id": 1}, {"year": 1990, "id": 1})
    harness.add({"year": 1990, "id": 2}, {"year": 1991, "id": 1})
    harness.add(
        {"year": 1990, "id": 1}, {"year": 1990, "id": 2}, {"year": None, "id": 3}
    )
    run_until_crash(harness, entries.count_years)
    harness.run(entries.count_years)
    assert_rows_equal(
        harness.store.read(entries.YEAR_COUNTS), [(1990, 5, 2), (1991, 1, 1)]
    )


def test_upsert_counts_each_line_once_after_crash(spark, tmp_path, run_until_crash):
    harness = StreamHarness(spark, tmp_path, DELIVERY_LINE)
    harness.add(make_delivery_row(make_delivery_line(id=1, name="old"), day=1))
    harness.add(
        make_delivery_row(make_delivery_line(id=1, name="new"), day=2),
        make_delivery_row(make_delivery_line(id=2)),
        make_delivery_row("cut"),
    )
    run_until_crash(harness, deliveries.upsert_lines)
    harness.run(deliveries.upsert_lines)
    assert_rows_equal(
        harness.store.read(deliveries.LATEST).select("id", "name", "lines_seen"),
        [(1, "new", 2), (2, "Alpha", 1)],
    )
    assert harness.store.read(QUARANTINE).count() == 1


def test_classifier_predicts_each_line_once_after_crash(
    spark, tmp_path, run_until_crash
):
    training_rows = [
        {"recclass": "A", "fall": "Fell"},
        {"recclass": "B", "fall": "Found"},
    ]
    harness = StreamHarness(spark, tmp_path, DELIVERY_LINE)
    model_path = str(tmp_path / "model")
    train_class_model(
        spark,
        write_parquet(tmp_path / "c.parquet", training_rows),
        model_path,
        ["fall"],
    )
    for key, fall in enumerate(["Fell", "Found"]):
        harness.add(make_delivery_row(make_delivery_line(id=key, fall=fall)))
    run_until_crash(harness, deliveries.classify_lines, model=model_path)
    harness.run(deliveries.classify_lines, model=model_path)
    assert_rows_equal(
        harness.store.read(deliveries.PREDICTIONS).select("id", "predicted"),
        [(0, "A"), (1, "B")],
    )


def test_daily_counts_are_added_once_after_crash(spark, tmp_path, run_until_crash):
    harness = StreamHarness(spark, tmp_path, ENTRY)
    noon = datetime(2024, 1, 5, 12, tzinfo=UTC)
    harness.add({"reported_at": noon, "lat": 1, "lon": 1})
    harness.add({"reported_at": noon, "lat": 0, "lon": 0}, {"reported_at": noon})
    run_until_crash(harness, entries.count_days_by_region)
    harness.run(entries.count_days_by_region)
    assert_rows_equal(
        harness.store.read(entries.DAILY_COUNTS),
        [(noon.date(), 3, 2), (noon.date(), 0, 1)],
    )


def test_alerts_are_raised_once_after_crash(spark, tmp_path, run_until_crash):
    harness = StreamHarness(spark, tmp_path, ENTRY)
    requests_df = create_dataframe(
        spark,
        [{"center": {"lat": 0, "lon": 0}, "distance_km": km} for km in (1, 20)],
        RADIUS_SEARCH,
    )
    harness.add({"entry_id": 1, "lat": 0, "lon": 0})
    harness.add(
        {"entry_id": 2, "lat": 0, "lon": 0.1}, {"entry_id": 3, "lat": 0, "lon": 1}
    )
    run_until_crash(harness, entries.raise_alerts, requests=requests_df)
    harness.run(entries.raise_alerts, requests=requests_df)
    assert_rows_equal(harness.store.read(entries.ALERTS), [(1, 2, 1), (2, 1, 2)])


def test_centers_update_once_per_batch_after_crash(spark, tmp_path, run_until_crash):
    harness = StreamHarness(spark, tmp_path, ENTRY)
    harness.add({"lat": 0, "lon": 0}, {"lat": 0, "lon": 0})
    harness.add({"lat": 6, "lon": 0})
    run_until_crash(harness, update_centers, k=1)
    harness.run(update_centers, k=1)
    assert_rows_equal(harness.store.read(CENTERS), [(0, 3.0, 0.0, 2.0, 3)])


@pytest.mark.parametrize(
    ("job", "table", "size"),
    [
        (deliveries.import_lines, deliveries.RECORDS, 6),
        (deliveries.upsert_lines, deliveries.LATEST, 2),
        (deliveries.classify_lines, deliveries.PREDICTIONS, 6),
    ],
)
def test_line_ids_are_unique_and_independent_of_batch_size_and_input_dir(
    spark, tmp_path, job, table, size
):
    settings, results = {}, []
    if job is deliveries.classify_lines:
        settings["model"] = str(tmp_path / "model")
        train_class_model(
            spark,
            write_parquet(tmp_path / "c.parquet", [{"recclass": "A"}]),
            settings["model"],
        )
    for files_per_batch in (1, 3):
        input_dir = tmp_path / f"inbox{files_per_batch}"
        store = Store(spark, f"{tmp_path}/store{files_per_batch}")
        (input_dir / "later").mkdir(parents=True)
        for name in ("a", "b", "later/a"):
            (input_dir / name).write_text(
                "\n".join(make_delivery_line(id=key, name=name) for key in (1, 2))
            )
            os.utime(input_dir / name, (1e9, 1e9))
        job(
            read_text_stream(spark, str(input_dir), files_per_batch),
            store.path,
            **settings,
        ).awaitTermination()
        results.append(sorted(collect_rows(store.read(table).drop("source_file"))))
    assert (
        results[0] == results[1]
        and len(results[0]) == len({row[0] for row in results[0]}) == size
    )


def test_text_stream_upsert_keeps_last_line_of_latest_file(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "store")
    input_dir.mkdir()
    for age, names in enumerate([["first", "last"], ["late"]]):
        (input_dir / names[0]).write_text(
            "\n".join(make_delivery_line(name=name) for name in names)
        )
        os.utime(input_dir / names[0], (1.7e9 - age * 1e7,) * 2)
        deliveries.upsert_lines(
            read_text_stream(spark, str(input_dir)), target
        ).awaitTermination()
    assert_rows_equal(
        Store(spark, target).read(deliveries.LATEST).select("name", "lines_seen"),
        [("last", 3)],
    )


def test_upsert_rewrites_only_affected_files_and_late_data_does_not_replace_newer_rows(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, DELIVERY_LINE)
    harness.add(
        *(
            make_delivery_row(make_delivery_line(id=key, name=key), day=2)
            for key in range(5000)
        )
    )
    harness.run(deliveries.upsert_lines, rows_per_file=500)
    files_before = set(harness.store.read(deliveries.LATEST).inputFiles())
    harness.add(
        make_delivery_row(make_delivery_line(id=1, name="late"), day=1),
        make_delivery_row(make_delivery_line(id=2, name="new"), day=3),
    )
    harness.run(deliveries.upsert_lines, rows_per_file=500)
    latest_df = harness.store.read(deliveries.LATEST)
    assert_rows_equal(
        latest_df.filter("id IN (1, 2)").select("id", "name", "lines_seen"),
        [(1, "1", 2), (2, "new", 2)],
    )
    assert (
        latest_df.count() == 5000
        and len(files_before) >= 10
        and len(files_before - set(latest_df.inputFiles())) == 1
    )

    maintain_store(spark, harness.store.path, retention_hours=0)
    harness.add(make_delivery_row(make_delivery_line(id=4999)))
    harness.run(deliveries.upsert_lines)
    assert_rows_equal(
        harness.store.read(deliveries.LATEST).selectExpr("count(*)", "sum(lines_seen)"),
        [(5000, 5003)],
    )


@pytest.mark.parametrize(
    ("decay", "lat", "weight"), [(1.0, 2.0, 3.0), (0.5, 3.0, 2.0), (0.0, 6.0, 1.0)]
)
def test_center_update_applies_decay_to_older_batches(
    spark, tmp_path, decay, lat, weight
):
    harness = StreamHarness(spark, tmp_path, ENTRY)
    harness.add({"lat": 0, "lon": 0}, {"lat": 0, "lon": 0}, {"lat": 50, "lon": 50})
    harness.add({"lat": 6, "lon": 0})
    harness.run(update_centers, k=2, decay=decay)
    assert_rows_equal(
        harness.store.read(CENTERS),
        [(0, lat, 0.0, weight, 3), (1, 50.0, 50.0, decay, 1)],
    )


def test_centers_are_initialized_as_distinct_points_arrive(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ENTRY)
    harness.add({})
    harness.add({"lat": 9, "lon": 9})
    harness.add({"lat": 9, "lon": 9}, {"lat": 1, "lon": 1})
    harness.run(update_centers)
    assert_rows_equal(
        harness.store.read(CENTERS), [(0, 9.0, 9.0, 1.5, 2), (1, 1.0, 1.0, 1.0, 1)]
    )


def test_streaming_cluster_sizes_sum_to_valid_point_count(spark, small_dir):
    centers = stream_update_centers(spark, small_dir).collect()
    assert len(centers) == 3 and all(0 < row.weight < row.n for row in centers)
    assert (
        sum(row.n for row in centers)
        == read_table(spark, small_dir, "specimens").filter(has_valid_point()).count()
    )


def test_backfill_spans_multiple_batches_and_runs(spark, small_dir, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    batches_at_start = []

    def start_query(stream_df):
        batches_at_start.append(count_committed_batches(store))
        return entries.count_days_by_region(stream_df, store.path)

    backfill(
        read_table(spark, small_dir, "specimens"),
        start_query,
        str(tmp_path / "inbox"),
        key="entry_id",
    )
    assert [*batches_at_start, count_committed_batches(store)] == [0, 2, 3]


def test_query_stays_active_with_trigger_interval(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, DELIVERY_LINE)
    query = harness.start(deliveries.import_lines, interval="200 milliseconds")
    try:
        query.processAllAvailable()
        os.rename(
            write_parquet(
                tmp_path / "late.parquet",
                [make_delivery_row(make_delivery_line())],
                DELIVERY_LINE,
            ),
            harness.inbox / "late",
        )
        query.processAllAvailable()
        assert query.isActive and harness.store.read(deliveries.RECORDS).count() == 1
    finally:
        query.stop()
