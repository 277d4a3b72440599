"""Store maintenance: compact small files and vacuum files that readers no longer need.

The library deletes only files written by the current application. Expired files from other applications
are reported instead, for their owner or a storage lifecycle rule to remove.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from findspot.sources import files
from findspot.sources.store import Commit, Store, commit_number

FILE_BYTES = 128 << 20
RETENTION_HOURS = 7 * 24.0

_ALL_TABLE_FOLDERS = "commit-*/table=*"


@dataclass(frozen=True)
class MaintenanceReport:
    """Live data file counts before and after maintenance, the total left in storage, and the paths safe to delete."""

    files_before: int
    files_after: int
    files_left: int
    removable: list[str]


def _list_live_files(store: Store) -> dict[str, int]:
    return store.data_files(
        part for table in store.version().tables.values() for part in table.parts
    )


def _compact_small_files(commit: Commit, table_name: str, file_bytes: int) -> None:
    """Compact a table's files smaller than half the target size, preserving the union of their columns."""
    table = commit.base.tables[table_name]
    small_files = {
        file: size
        for file, size in commit.store.data_files(table.parts).items()
        if 2 * size < file_bytes
    }
    if len(small_files) > 1:
        df = commit.store.read_parts(small_files)
        num_partitions = max(1, sum(small_files.values()) // file_bytes)
        if table.key:
            df = df.repartitionByRange(num_partitions, table.key).sortWithinPartitions(
                table.key
            )
        else:
            df = df.repartition(num_partitions)
        commit.replace_files(
            table_name, small_files, df, StructType.fromJson(table.schema), table.key
        )


def find_expired_files(store: Store, retention_hours: float) -> list[str]:
    """Return the data files not referenced by any version that was current during the retention period."""
    cutoff = time.time() - 3600 * retention_hours
    version, retained_parts = store.version(), set()
    while True:
        retained_parts.update(
            part for table in version.tables.values() for part in table.parts
        )
        if version.finished_at <= cutoff or not version.number:
            break
        version = store.version(version.number - 1)
    candidates = (
        file
        for file in store.data_files([_ALL_TABLE_FOLDERS])
        if commit_number(file) <= version.number
    )
    return [
        file
        for file in candidates
        if file not in retained_parts and dirname(file) not in retained_parts
    ]


def clean_up_aborted_commits(store: Store) -> list[str]:
    """Delete this application's aborted commits that share the latest version number and so can never complete.

    Returns any such commit folders left by other applications. Readers ignore them.
    """
    latest_version = store.version()
    commit_paths = files.glob(
        store.spark,
        f"{files.escape_glob(store.path)}/commit-{latest_version.number:08d}-*",
    )
    aborted_folders = {
        basename(path): path
        for path in commit_paths
        if basename(path) != latest_version.folder
    }
    for folder in store.own_folders():
        if aborted_folders.pop(basename(folder.path), None):
            folder.discard()
    return list(aborted_folders.values())


def maintain_store(
    spark: SparkSession,
    target: str,
    file_bytes: int = FILE_BYTES,
    retention_hours: float = RETENTION_HOURS,
) -> MaintenanceReport:
    """Compact the small files of every table in a store, then vacuum superseded files past the retention period.

    Row data is unchanged, and all tables stay readable if the job is interrupted. Records of finished files
    and batches are preserved, so nothing is reloaded. Stop any stream that writes to the store first.
    """
    if file_bytes < 1 or not retention_hours >= 0:
        raise ValueError(
            "the file size must be positive and the retention time must not be negative"
        )
    store = Store(spark, target)
    files_before = len(_list_live_files(store))
    with store.commit("maintain") as commit:
        for name in commit.base.tables:
            _compact_small_files(commit, name, file_bytes)

    owned_folders = {basename(folder.path): folder for folder in store.own_folders()}
    removable = []
    for file in find_expired_files(store, retention_hours):
        folder, _, name = file.partition("/")
        if folder in owned_folders:
            owned_folders[folder].discard_file(name)
        else:
            removable.append(f"{target}/{file}")
    return MaintenanceReport(
        files_before,
        len(_list_live_files(store)),
        len(store.data_files([_ALL_TABLE_FOLDERS])),
        removable,
    )
