"""Upsert changes into a stored table by ``id``, rewriting only the files that contain a changed id."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from findspot.operators.versions import get_latest_per_id
from findspot.sources.scratch import materialize
from findspot.sources.store import Commit

ROWS_PER_FILE = 1_000_000


def _find_files_to_rewrite(
    existing_df: DataFrame, changes_df: DataFrame, may_have_duplicates: bool
) -> list[str]:
    """Return the files containing a changed or duplicate id. Reads only ``id`` and collects only file paths."""
    id_locations = existing_df.select(
        "id", F.substring_index("_metadata.file_path", "/", -3).alias("file")
    )
    ids = changes_df.select("id")
    if may_have_duplicates:
        id_locations = materialize(id_locations.groupBy("id", "file").count(), "places")
        ids = ids.union(
            id_locations.groupBy("id")
            .agg(F.sum("count").alias("n"))
            .filter("n > 1")
            .select("id")
        )
    else:
        id_locations = id_locations.filter(
            F.col("id").between(*ids.agg(F.min("id"), F.max("id")).first())
        )
    return [
        file
        for (file,) in id_locations.join(ids, "id", "semi")
        .select("file")
        .distinct()
        .collect()
    ]


def merge_by_id(
    commit: Commit,
    table: str,
    schema: StructType,
    changes_df: DataFrame,
    *,
    order: Sequence[str],
    totals: Mapping[str, Column],
    drop_repeats: Callable[[DataFrame], DataFrame],
    rows_per_file: int = ROWS_PER_FILE,
) -> list[DataFrame]:
    """Upsert into ``table``, leaving one row per id. Return the rewritten rows as read back, and the untouched rows.

    ``changes_df`` must have one row per id. When a change matches an existing row, the later by ``order`` is
    kept, with ``totals`` aggregated over both. ``drop_repeats`` deduplicates existing rows, since appends can
    leave duplicate ids. New files are range-partitioned by id, so later merges can skip most of them.
    """
    store = commit.store
    parts = commit.base.parts(table)
    changes_df = materialize(changes_df, "changes")
    may_have_duplicates = bool(parts) and commit.base.tables[table].key != "id"
    affected_files = (
        _find_files_to_rewrite(
            store.read_parts(parts, "id bigint"), changes_df, may_have_duplicates
        )
        if parts
        else []
    )
    existing_df = store.read_parts(affected_files, schema)
    combined_df = (
        drop_repeats(existing_df) if may_have_duplicates else existing_df
    ).unionByName(changes_df)
    # Each id now has at most two rows, so no partial aggregation is needed before the shuffle.
    merged_df = get_latest_per_id(
        combined_df.repartitionByRange("id"), order, **totals
    ).sortWithinPartitions("id")
    return commit.replace_files(
        table, affected_files, merged_df, schema, "id", rows_per_file
    )
