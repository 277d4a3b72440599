"""File utilities for any Hadoop file system the session can access (HDFS, object stores, local disk)."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _resolve(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file in ``folder`` that matches a glob pattern."""
    statuses = _glob_status(spark, f"{escape_glob(folder)}/{pattern}")
    return {status.getPath().toString(): status.getLen() for status in statuses}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its file system scheme and no relative segments."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise (FileExistsError if fs.exists(target_path) else OSError)(
            f"cannot move {source} to {target}"
        )


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value to a new JSON file via a temporary file, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by :func:`write_json`."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class OwnedFolder:
    """A uniquely named folder created by this process. The library never deletes anything outside such folders."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._spark = spark
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)

    def discard(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)

    def discard_file(self, name: str) -> None:
        """Delete a single file inside the folder."""
        if ".." in name.split("/"):
            raise ValueError(f"{name} lies outside {self.path}")
        self._system.delete(_resolve(self._spark, f"{self.path}/{name}")[1], False)

    def discard_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._system.deleteOnExit(self._location)
