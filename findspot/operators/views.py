"""Format entries as human-readable captions or as string maps for schemaless consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findspot.functions.numbers import shortest_text
from findspot.schemas import RECORD_FIELDS

PREVIEW_ROWS = 400


def null_to_empty(value: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(value, F.lit(""))


def caption(field: str) -> Column:
    """Format a field as ``<field>: <value>``, rendering a missing value as ``null``."""
    return F.concat(
        F.lit(f"{field}: "), F.coalesce(F.col(field).cast("string"), F.lit("null"))
    )


def preview(
    entries: DataFrame, field: str = "location", num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return ``position, entry_id, caption`` for the first ``num_rows`` entries by ``entry_id``."""
    head_df = entries.orderBy("entry_id").limit(num_rows)
    sorted_captions = F.sort_array(
        F.collect_list(F.struct("entry_id", caption(field).alias("caption")))
    )
    exploded_df = head_df.agg(sorted_captions.alias("entries")).select(
        F.posexplode("entries")
    )
    return exploded_df.select((F.col("pos") + 1).alias("position"), "col.*")


def with_document(
    entries: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Add ``document``, a map from field name to string value that omits null fields."""
    dtypes = dict(entries.dtypes)
    string_cols = [
        (
            shortest_text(F.col(name))
            if dtypes[name] == "double"
            else F.col(name).cast("string")
        )
        for name in fields
    ]
    field_map = F.map_from_arrays(F.lit(list(fields)), F.array(*string_cols))
    return entries.withColumn(
        "document", F.map_filter(field_map, lambda _, value: value.isNotNull())
    )


def read_fields(
    documents: DataFrame, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Unpivot ``document`` to one row per entry and field, with a ``present`` flag and ``value`` (``''`` if absent)."""
    exploded_df = documents.select(
        "entry_id", "document", F.explode(F.lit(list(fields))).alias("field")
    )
    value = F.try_element_at("document", "field")
    return exploded_df.select(
        "entry_id",
        "field",
        value.isNotNull().alias("present"),
        null_to_empty(value).alias("value"),
    )
