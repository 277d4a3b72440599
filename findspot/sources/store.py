"""A folder of Parquet tables with atomic multi-table commits.

A job often has several outputs that must stay consistent: loaded rows, rejected lines and processed
files. It writes them all to one new folder and then publishes the next version, a small manifest
that lists the paths of every table::

    catalog/commit-00000001-import-5f0c.../table=entries/part-*.parquet
                                           table=quarantine/part-*.parquet
    catalog/commit-00000002-import-9b1e.../table=entries/part-*.parquet
    catalog/_versions/00000001.json
                      00000002.json

Readers always use the latest version. Data files are immutable, so a job can overwrite the table it
is reading, and an interrupted commit leaves the previous state intact. Concurrency control is optimistic:
of two concurrent writers, the second to commit fails because its version number already exists.
"""

from __future__ import annotations

import re
import time
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from posixpath import basename, dirname
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from findspot.schemas import conform_to_schema
from findspot.sources import files
from findspot.sources.local import create_small_dataframe

WRITE_MODES = ("append", "overwrite")

# Per store: the last version this application saw, and the commit folders it created.
_last_seen_versions: dict[str, int] = {}
_owned_folders: dict[str, list[files.OwnedFolder]] = {}


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the store while a commit was open. The open commit was rolled back."""


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(f"{name!r} must be lower-case letters, digits and underscores")
    return name


def commit_number(part: str) -> int:
    """Extract the version number from a store-relative path."""
    return int(part.split("-")[1])


@dataclass(frozen=True)
class Table:
    """Table metadata: the JSON schema, ``parts`` (store-relative folders or files) and an optional unique key."""

    schema: dict
    parts: list[str]
    key: str | None = None


@dataclass(frozen=True)
class Version:
    """A snapshot of a store after a commit. ``notes`` carries small job metadata forward, such as the last batch."""

    number: int = 0
    folder: str = ""
    finished_at: float = 0.0
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def parts(self, table: str) -> list[str]:
        """Return a table's parts, or an empty list if it was never written."""
        return self.tables[table].parts if table in self.tables else []


@dataclass(frozen=True)
class Store:
    """A set of versioned tables under ``path``, which is created by the first commit."""

    spark: SparkSession
    path: str

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:08d}.json"

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search from the last one seen.

        Version numbers are contiguous, so no directory listing is needed.
        """

        def version_exists(number: int) -> bool:
            return number == 0 or files.exists(self.spark, self._version_file(number))

        latest = (
            last_seen
            if version_exists(last_seen := _last_seen_versions.get(self.path, 0))
            else 0
        )
        step = 1
        while version_exists(latest + step):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            if version_exists(latest + step):
                latest += step
        _last_seen_versions[self.path] = latest
        return latest

    def version(self, number: int | None = None) -> Version:
        """Load a committed version, by default the latest. Version 0 is the empty store."""
        number = self._newest_number() if number is None else number
        if number == 0:
            return Version()
        manifest = files.read_json(self.spark, self._version_file(number))
        return Version(
            **manifest
            | {
                "tables": {
                    name: Table(**table) for name, table in manifest["tables"].items()
                }
            }
        )

    def paths(self, table: str) -> list[str]:
        """Return a table's current Parquet folders and files, for external tools to read."""
        return [f"{self.path}/{part}" for part in self.version().parts(table)]

    def data_files(self, parts: Iterable[str]) -> dict[str, int]:
        """Map the store-relative path of each Parquet file in ``parts`` to its size in bytes."""
        patterns = (
            part if part.endswith(".parquet") else f"{part}/part-*.parquet"
            for part in parts
        )
        sizes = (
            item
            for pattern in patterns
            for item in files.get_file_sizes(self.spark, self.path, pattern).items()
        )
        return {"/".join(path.split("/")[-3:]): size for path, size in sizes}

    def read_parts(
        self, parts: Collection[str], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given parts. Without a schema, at least one part is required and their schemas are merged."""
        if not parts:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.options(recursiveFileLookup=True, mergeSchema=True)
        reader = reader if schema is None else reader.schema(schema)
        return reader.parquet(
            *(files.escape_glob(f"{self.path}/{part}") for part in parts)
        )

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table, by default with the schema of its last write.

        If a schema is given and the table was never written, return an empty DataFrame.
        """
        version = self.version()
        if schema is None:
            if table not in version.tables:
                raise FileNotFoundError(f"{self.path} holds no table {table!r}")
            schema = StructType.fromJson(version.tables[table].schema)
        return self.read_parts(version.parts(table), schema)

    def own_folders(self) -> list[files.OwnedFolder]:
        """Return the commit folders created by this application. The library only deletes from these."""
        return _owned_folders.setdefault(files.qualify_path(self.spark, self.path), [])

    @contextmanager
    def commit(self, label: str = "write") -> Iterator[Commit]:
        """Open a transaction that becomes visible to readers when the block exits without an error.

        Raises :class:`ConcurrentWriteError` on exit if another writer has committed in the meantime.
        """
        base = self.version()
        folder = files.OwnedFolder(
            self.spark,
            f"{self.path}/commit-{base.number + 1:08d}-{_validate_name(label)}",
        )
        self.own_folders().append(folder)
        commit = Commit(
            self, base, basename(folder.path), dict(base.tables), dict(base.notes)
        )
        try:
            yield commit
        except Exception:
            folder.discard()
            raise
        if (commit.tables, commit.notes) == (base.tables, base.notes):
            folder.discard()
            return
        version = Version(
            base.number + 1, commit.folder, time.time(), commit.tables, commit.notes
        )
        try:
            files.write_json(
                self.spark, self._version_file(version.number), asdict(version)
            )
        except FileExistsError as error:
            folder.discard()
            raise ConcurrentWriteError(
                f"{self.path} was changed by another writer; run the job again"
            ) from error

    def write(self, table: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Write one table in its own commit, and return the written rows reloaded from storage."""
        with self.commit() as commit:
            return commit.write(table, df, mode)


@dataclass(frozen=True)
class Commit:
    """An open transaction against version ``base`` of a store. It may write each table once and update ``notes``."""

    store: Store
    base: Version
    folder: str
    tables: dict[str, Table]
    notes: dict[str, Any]

    def _part(self, table: str) -> str:
        return f"{self.folder}/table={_validate_name(table)}"

    def _kept_parts(self, table: str, mode: str) -> list[str]:
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
        return self.base.parts(table) if mode == "append" else []

    def _declare(
        self,
        table: str,
        schema: StructType,
        retained_parts: list[str],
        key: str | None = None,
    ) -> str:
        self.tables[table] = Table(
            schema.toNullable().jsonValue(), [*retained_parts, self._part(table)], key
        )
        return f"{self.store.path}/{self._part(table)}"

    def write(self, table: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Append to or overwrite a table, and return the written rows reloaded from storage."""
        df.write.parquet(self._declare(table, df.schema, self._kept_parts(table, mode)))
        return self.store.read_parts([self._part(table)], df.schema)

    def clear(self, table: str, schema: StructType) -> None:
        """Truncate a table."""
        self.tables[_validate_name(table)] = Table(schema.jsonValue(), [])

    def replace_files(
        self,
        table: str,
        old_files: Collection[str],
        df: DataFrame,
        schema: StructType,
        key: str | None,
        max_file_rows: int = 0,
    ) -> list[DataFrame]:
        """Replace a table's ``old_files`` with ``df``. Return the reloaded new rows and the retained rows.

        ``schema`` and ``key`` describe the resulting table. ``max_file_rows``, if set, limits the rows per new file.
        """
        affected_dirs = {dirname(file) for file in old_files}
        removed_files = set(old_files)
        expanded_parts = (
            self.store.data_files([part]) if part in affected_dirs else [part]
            for part in self.base.parts(table)
        )
        retained_parts = [
            part
            for parts in expanded_parts
            for part in parts
            if part not in removed_files
        ]
        df.write.option("maxRecordsPerFile", max_file_rows).parquet(
            self._declare(table, schema, retained_parts, key)
        )
        return [
            self.store.read_parts([self._part(table)], df.schema),
            self.store.read_parts(retained_parts, schema),
        ]

    def write_apart(
        self,
        df: DataFrame,
        target_table: Column,
        schemas: Mapping[str, StructType],
        mode: str,
    ) -> list[DataFrame]:
        """Route ``df`` to several tables in one pass, and return the rows written to each, reloaded from storage.

        ``target_table`` names the table for each row, which is conformed to that table's schema. The data
        files also contain the other tables' columns, set to null.
        """
        paths = [
            self._declare(table, schema, self._kept_parts(table, mode))
            for table, schema in schemas.items()
        ]
        columns = {
            column.name: column for schema in schemas.values() for column in schema
        }
        tables_by_column = {
            name: [table for table, schema in schemas.items() if name in schema.names]
            for name in columns
        }
        routed_df = conform_to_schema(
            df.withColumn("table", target_table),
            StructType([*columns.values()]).add("table", "string"),
        )
        projection = [
            F.when(F.col("table").isin(tables_by_column[name]), F.col(name)).alias(name)
            for name in columns
        ]
        routed_df.select(*projection, "table").write.partitionBy("table").parquet(
            f"{self.store.path}/{self.folder}", "append"
        )
        for path in paths:
            files.make_folder(self.store.spark, path)
        return [
            self.store.read_parts([self._part(table)], schema)
            for table, schema in schemas.items()
        ]
