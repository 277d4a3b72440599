"""Tests for the versioned store, JSON file helpers and scratch tables."""

from __future__ import annotations

import os
import shutil
from types import SimpleNamespace

import pytest

from findspot.jobs.maintenance import clean_up_aborted_commits, maintain_store
from findspot.sources import files
from findspot.sources.scratch import (
    IterationCheckpoint,
    materialize_and_cleanup,
    materialize,
    scratch_block,
    get_shared_folder,
)
from findspot.sources.store import ConcurrentWriteError, Store
from tests.support import assert_rows_equal


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "my store"))


def test_append_adds_and_overwrite_replaces(spark, store):
    store.write("numbers", spark.range(2), "append")
    store.write("numbers", spark.range(1), "append")
    assert_rows_equal(store.read("numbers"), [(0,), (0,), (1,)])
    store.write("numbers", store.read("numbers").distinct(), "overwrite")
    assert_rows_equal(store.read("numbers"), [(0,), (1,)])


def test_read_returns_latest_version_after_many_overwrites(spark, store):
    for i in range(12):
        store.write("numbers", spark.range(i, i + 1, numPartitions=1))
    assert_rows_equal(store.read("numbers"), [(11,)])


def test_reader_snapshot_is_isolated_from_overwrite(spark, store):
    store.write("numbers", spark.range(3))
    snapshot_df = store.read("numbers")
    store.write("numbers", spark.range(1))
    assert (snapshot_df.count(), store.read("numbers").count()) == (3, 1)
    assert spark.read.parquet(*store.paths("numbers")).count() == 1


def test_failed_commit_rolls_back_all_tables_and_deletes_its_files(spark, store):
    store.write("numbers", spark.range(1))
    with pytest.raises(ConnectionError), store.commit() as commit:
        commit.write("numbers", spark.range(5))
        commit.write("others", spark.range(5))
        raise ConnectionError
    assert_rows_equal(store.read("numbers"), [(0,)])
    assert not store.paths("others")
    assert sorted(os.listdir(store.path)) == ["_versions", store.version().folder]


def test_uncommitted_files_from_killed_writer_are_ignored(spark, store):
    with pytest.raises(SystemExit), store.commit() as commit:
        commit.write("numbers", spark.range(5), "append")
        raise SystemExit
    store.write("numbers", spark.range(1), "append")
    assert len(files.glob(spark, f"{store.path}/commit-*")) == 2
    assert_rows_equal(store.read("numbers"), [(0,)])

    os.mkdir(f"{store.path}/commit-00000001-write-elsewhere")
    assert [os.path.basename(path) for path in clean_up_aborted_commits(store)] == [
        "commit-00000001-write-elsewhere"
    ]
    assert set(os.listdir(store.path)) == {
        "_versions",
        store.version().folder,
        "commit-00000001-write-elsewhere",
    }


def test_conflicting_commit_raises_concurrent_write_error(spark, store):
    with pytest.raises(ConcurrentWriteError), store.commit() as commit:
        commit.write("numbers", spark.range(5), "append")
        store.write("numbers", spark.range(1), "overwrite")
    assert_rows_equal(store.read("numbers"), [(0,)])


def test_filesystem_calls_per_commit_do_not_grow_with_history(
    spark, store, monkeypatch
):
    calls, original_resolve = [], files._resolve
    monkeypatch.setattr(
        files, "_resolve", lambda *args: calls.append(1) or original_resolve(*args)
    )
    store.write("numbers", spark.range(1))

    def commit_and_count_calls(batch_id: int) -> int:
        calls.clear()
        with store.commit() as commit:
            commit.notes["batches"] = batch_id
        assert len(store.paths("numbers")) == 1
        return len(calls)

    assert (
        len(set([commit_and_count_calls(batch_id) for batch_id in range(70)][1:])) == 1
    )
    calls.clear()
    assert Store(spark, f"{store.path}/").version().number == 71 and len(calls) < 16


def test_maintenance_compacts_small_files_and_deletes_only_expired_files(spark, store):
    for i in range(3):
        store.write(
            "numbers",
            spark.range(0, 2, 1, 2).selectExpr("id", f"'x' AS extra_{i % 2}"),
            "append",
        )
    snapshot_df = store.read("numbers")
    retained_report = maintain_store(spark, store.path, retention_hours=1)
    assert (
        retained_report.files_before,
        retained_report.files_after,
        retained_report.files_left,
        snapshot_df.count(),
    ) == (6, 1, 7, 6)

    copy_path = shutil.copytree(store.path, f"{store.path} copied")
    copy_report = maintain_store(spark, copy_path, retention_hours=0)
    assert (
        copy_report.files_left == 7
        and len(copy_report.removable) == 6
        and all(map(os.path.exists, copy_report.removable))
    )

    version = store.version()
    expired_report = maintain_store(spark, store.path, retention_hours=0)
    assert (
        expired_report.files_before,
        expired_report.files_after,
        expired_report.files_left,
        expired_report.removable,
    ) == (1, 1, 1, [])
    assert store.version() == version
    compacted_df = store.read("numbers", "id bigint, extra_0 string, extra_1 string")
    assert_rows_equal(
        compacted_df,
        [
            (key, *extras)
            for key in (0, 1)
            for extras in [("x", None), (None, "x"), ("x", None)]
        ],
    )


def test_missing_table_reads_as_empty_with_schema_and_raises_without(store):
    assert store.read("numbers", "id bigint").count() == 0
    with pytest.raises(FileNotFoundError):
        store.read("numbers")


@pytest.mark.parametrize(
    ("table", "mode"), [("../numbers", "append"), ("numbers", "merge")]
)
def test_rejects_invalid_table_names_and_write_modes(spark, store, table, mode):
    with pytest.raises(ValueError):
        store.write(table, spark.range(1), mode)


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "value.json")
    files.write_json(spark, path, {"é": [0.1, 1e-300]})
    with pytest.raises(OSError):
        files.write_json(spark, path, {})
    assert files.read_json(spark, path) == {"é": [0.1, 1e-300]}


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_files = materialize(spark.range(3), "numbers").inputFiles()
    assert scratch_files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in scratch_files
    )


def test_scratch_block_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with scratch_block(spark):
        inner_files = materialize(outer_df, "numbers").inputFiles()
    assert inner_files and not any(files.exists(spark, path) for path in inner_files)
    assert materialize(outer_df, "numbers").count() == 3


def test_intermediate_checkpoints_are_deleted_and_result_is_retained(spark):
    checkpoint = IterationCheckpoint("numbers")
    checkpoint_files = []

    def run_iterations():
        df = spark.range(1)
        for _ in range(2):
            df = checkpoint.replace(df.selectExpr("id + 1 AS id"))
            checkpoint_files.append(df.inputFiles()[0])
        assert [files.exists(spark, path) for path in checkpoint_files] == [False, True]
        return df

    assert_rows_equal(materialize_and_cleanup(spark, "numbers", run_iterations), [(2,)])
    assert not files.exists(spark, checkpoint_files[1])


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
