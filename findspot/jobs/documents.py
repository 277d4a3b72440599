"""Read a Parquet dump of JSON documents from legacy indexes.

JSON allows duplicate keys, which Spark accepts only through a session config. These jobs therefore parse
in an isolated session and return the materialized result in the caller's session.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findspot import schemas
from findspot.operators.documents import (
    ALLOW_DUPLICATE_KEYS_SETTING,
    conform_documents,
    extract_document_points,
    count_field_types,
)
from findspot.sources.scratch import materialize_and_cleanup
from findspot.sources.store import Store


@dataclass(frozen=True)
class DocumentReport:
    """The ``documents`` written by an import, and their ``schema``."""

    schema: str
    documents: DataFrame


def _read_in_new_session(spark: SparkSession, source: str) -> DataFrame:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    return session.read.schema(schemas.DOCUMENT).parquet(source)


def import_documents(
    spark: SparkSession, source: str, target: str, mode: str = "overwrite"
) -> DocumentReport:
    """Import JSON documents cast to the declared types, and quarantine bodies that are not JSON objects."""
    documents = conform_documents(_read_in_new_session(spark, source))
    target_table = F.when(F.col("unreadable_body").isNull(), "documents").otherwise(
        "unreadable_documents"
    )
    table_schemas = {
        "documents": schemas.CONFORMED_DOCUMENT,
        "unreadable_documents": schemas.REJECTED_DOCUMENT,
    }
    with Store(spark, target).commit("import") as commit:
        stored_df, _ = commit.write_apart(documents, target_table, table_schemas, mode)
    return DocumentReport(stored_df.schema.simpleString(), stored_df)


def count_document_fields(spark: SparkSession, source: str) -> DataFrame:
    """Count documents by source index, top-level field and JSON type."""
    return materialize_and_cleanup(
        spark, "census", lambda: count_field_types(_read_in_new_session(spark, source))
    )


def locate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Extract each document's coordinates, whether its point is a string, an object or a nested object."""
    return materialize_and_cleanup(
        spark,
        "points",
        lambda: extract_document_points(_read_in_new_session(spark, source)),
    )
