"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from findspot.sources.files import OwnedFolder

_application_folders: dict[str, str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _application_folders:
        folder = OwnedFolder(spark, f"{shared_dir}/findspot")
        folder.discard_at_exit()
        _application_folders[shared_dir] = folder.path
    return _application_folders[shared_dir]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, deleted when the application or :func:`scratch_block` exits."""
    return f"{_block_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in streaming jobs."""
    folder = OwnedFolder(spark, f"{_get_application_folder(spark)}/block")
    token = _block_folder.set(folder.path)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.discard()


def _write_and_reload(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Unlike caching, this truncates the lineage, freezes the values of non-deterministic columns and gives
    the optimiser accurate size statistics.
    """
    return _write_and_reload(
        rows.sparkSession, rows, scratch_path(rows.sparkSession, label)
    )


def materialize_and_cleanup(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Store the result of ``compute`` as :func:`materialize` does, then delete its intermediate scratch tables."""
    path = scratch_path(spark, label)
    with scratch_block(spark):
        return _write_and_reload(spark, compute(), path)


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that retains only the latest iteration's scratch table."""

    def __init__(self, label: str):
        self._label = label
        self._folder: OwnedFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as :func:`materialize` does, then delete the previous checkpoint.

        ``rows`` may be derived from the previous checkpoint.
        """
        spark = rows.sparkSession
        previous_folder, self._folder = self._folder, OwnedFolder(
            spark, scratch_path(spark, self._label)
        )
        checkpoint_df = _write_and_reload(spark, rows, f"{self._folder.path}/rows")
        if previous_folder:
            previous_folder.discard()
        return checkpoint_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for repeated reads within the block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
