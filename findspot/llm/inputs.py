"""Normalise operator inputs to a common schema, and join operator results back to the caller's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findspot.operators.joins import Lookup, lookup_join
from findspot.sources.scratch import materialize


def pack_row_struct(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all columns, which avoids name collisions with columns added later."""
    return df.select(*columns, F.struct("*").alias("row"))


def deduplicate_by_id(df: DataFrame, id_column: str, *order_columns: str) -> DataFrame:
    """Drop rows with a null id, and keep the row with the greatest ``order_columns`` values for each id.

    Only the ids and the rows with duplicate ids are shuffled.
    """
    df = df.filter(F.col(id_column).isNotNull())
    duplicate_ids = materialize(
        df.groupBy(id_column).count().filter("count > 1").select(id_column),
        "repeated-ids",
    )
    if duplicate_ids.isEmpty():
        return df
    lookup = Lookup(duplicate_ids, [id_column])
    packed = pack_row_struct(df, id_column, *order_columns)
    max_row = F.max_by("row", F.struct(*order_columns)).alias("row")
    deduplicated = (
        lookup.join(packed, "semi", spread_by=order_columns)
        .groupBy(id_column)
        .agg(max_row)
    )
    return (
        lookup.join(packed, "anti", spread_by=order_columns)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def to_utf8_bytes(text_column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, with its ``text`` as bytes."""
    texts = documents.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    return deduplicate_by_id(texts, "doc_id", "text")


def prepare_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id, label``, ignoring nulls. The label is 1 if any row for the id has a positive value, else 0."""
    valid_labels = labels.select(
        "doc_id", (F.col(label_column).cast("double") > 0).cast("int").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def join_on_doc_id(df: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Join a materialized table with one row per ``doc_id``. If its measured size is small, ``df`` is not shuffled."""
    return lookup_join(df, table, ["doc_id"], how, spread_by=["doc_id"])


def join_with_key_prefilter(
    texts: DataFrame, wide_table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join texts to a materialized table that has wide rows for a subset of their unique ``keys``.

    If the join keys alone can be broadcast, only the matching texts are shuffled.
    """
    key_lookup = Lookup(wide_table.select(*keys), keys)
    return (
        key_lookup.join(texts, "semi", spread_by=keys) if key_lookup.is_small else texts
    ).join(wide_table, list(keys))


def explode_text_spans(spans_sql: str, struct_sql: str) -> Column:
    """Explode the array ``spans_sql`` into one row per element, with the fields of ``struct_sql``.

    ``struct_sql`` can refer to the element as ``place`` and to the row's ``text`` as ``bytes``.
    Spark copies a binary column on every read, so the text is read only once.
    """
    return F.expr(
        f"inline(transform(array(text), bytes -> transform({spans_sql}, place -> {struct_sql}))[0])"
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return one row, with all its columns, for each document whose ``doc_id`` is not in ``excluded``."""
    packed = pack_row_struct(deduplicate_by_id(documents, "doc_id", "text"), "doc_id")
    return join_on_doc_id(
        packed, materialize(excluded.select("doc_id"), "unwanted"), "anti"
    ).select("row.*")
