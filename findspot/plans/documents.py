"""Queries over the JSON documents exported from legacy search indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from findspot.jobs.documents import (
    count_document_fields,
    import_documents,
    locate_documents,
)
from findspot.plans import sql_parts as sql
from findspot.sources.scratch import scratch_path
from findspot.sources.tables import table_path

_DOCUMENTS = """(
    SELECT DISTINCT doc_key, source_index,
           CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END AS doc
    FROM specimen_docs
)"""


def _json_string_sql(name: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{name}') = 'VARCHAR' THEN doc ->> '$.{name}' END"
    )


def conform_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the documents to the declared schema, write them and read them back."""
    return import_documents(
        spark, table_path(data_dir, "specimen_docs"), scratch_path(spark, "documents")
    ).documents


CONFORM_DOCUMENTS_SQL = f"""
    WITH given AS (
        SELECT *, coalesce(doc ->> '$.mass', doc ->> '$.massFF') AS m, doc ->> '$.year' AS y, doc ->> '$.id' AS i,
               doc ->> '$.lat' AS north, doc ->> '$.lon' AS east,
               list_count([doc ->> '$.name', doc ->> '$.nametype', doc ->> '$.recclass', doc ->> '$.fall',
                           m, y, i, north, east]) AS filled
        FROM {_DOCUMENTS} WHERE doc IS NOT NULL
    )
    SELECT doc_key, {_json_string_sql("name")} AS name, {_json_string_sql("nametype")} AS nametype, {_json_string_sql("recclass")} AS recclass,
           {sql.parse_decimal("m", "")} AS mass, {_json_string_sql("fall")} AS fall, {sql.parse_integer("y", "INT")} AS year,
           {sql.parse_integer("i", "BIGINT")} AS id, {sql.parse_decimal("north", "")} AS lat, {sql.parse_decimal("east", "")} AS lon,
           (filled - list_count([name, nametype, recclass, fall]) - list_count([mass, year, id, lat, lon]))::INT
               AS bad_values
    FROM given
"""


def document_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by source index, field name and JSON type."""
    return count_document_fields(spark, table_path(data_dir, "specimen_docs"))


DOCUMENT_FIELD_CENSUS_SQL = f"""
    SELECT source_index, key AS field,
           CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS kind,
           list_contains(string_split('{sql.FIELDS}', ', '), key) AS declared, count(*) AS docs
    FROM {_DOCUMENTS} AS d, json_each(d.doc) GROUP BY ALL
    UNION ALL
    SELECT source_index, '', 'unreadable', false, count(*) FROM {_DOCUMENTS} WHERE doc IS NULL GROUP BY source_index
"""


def normalize_document_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's coordinates from a location string, object or nested object."""
    return locate_documents(spark, table_path(data_dir, "specimen_docs"))


NORMALIZE_DOCUMENT_POINTS_SQL = f"""
    WITH found AS (
        SELECT doc_key, doc, CASE WHEN (doc ->> '$.location') IS NOT NULL THEN 'location'
                                  WHEN (doc ->> '$.pin.location') IS NOT NULL THEN 'pin.location' END AS path
        FROM {_DOCUMENTS}
    ),
    texts AS (
        SELECT *, doc ->> ('$.' || path) AS whole, doc ->> ('$.' || path || '.lat') AS north,
               doc ->> ('$.' || path || '.lon') AS east
        FROM found
    )
    SELECT doc_key, path, p.lat, p.lon, p IS NOT NULL AS geo_valid
    FROM (
        SELECT *, coalesce({sql.parse_point("whole")}, {sql.make_point(sql.parse_decimal("north"), sql.parse_decimal("east"))}) AS p
        FROM texts
    )
"""
