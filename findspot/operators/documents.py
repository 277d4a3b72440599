"""Parse JSON documents with schema drift.

The input is ``doc_key, source_index, body``, where rows with the same key are duplicates. Deduplication
runs after field extraction, so parseable bodies are never shuffled. A body with duplicate JSON keys
can be parsed only if :data:`ALLOW_DUPLICATE_KEYS_SETTING` is enabled in the session.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findspot.functions.geo import parse_point
from findspot.functions.json_values import (
    as_double,
    to_json_type,
    get_field,
    parse_object,
    get_sql_type,
    as_string,
    json_null_to_sql_null,
)
from findspot.functions.numbers import parse_integer
from findspot.operators.columns import with_columns_no_pushdown
from findspot.operators.counts import count_by
from findspot.schemas import CONFORMED_FIELDS, RECORD, RECORD_FIELDS

ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# Maps schema fields to their aliases in older documents.
_LEGACY_FIELD_NAMES = {"mass": ["massFF"]}


def _with_fields(documents: DataFrame) -> DataFrame:
    """Add ``fields``, the body's top-level fields; null unless the body is one complete JSON object."""
    return with_columns_no_pushdown(documents, fields=parse_object(F.col("body")))


def _get_field(name: str) -> Column:
    names = [name, *_LEGACY_FIELD_NAMES.get(name, [])]
    return F.coalesce(
        *(
            json_null_to_sql_null(F.try_element_at("fields", F.lit(key)))
            for key in names
        )
    )


def _cast_field(name: str) -> Column:
    """Cast a field to its schema type.

    Numbers may be quoted, integers must have no fraction or exponent, and text must be a JSON string.
    """
    value = F.col(name)
    data_type = RECORD[name].dataType.simpleString()
    if data_type == "string":
        return as_string(value, "STRING")
    if data_type == "double":
        return as_double(value)
    return parse_integer(as_string(value, "STRING", "BIGINT"), data_type)


def conform_documents(documents: DataFrame) -> DataFrame:
    """Cast each document's fields to the schema types. ``bad_values`` counts the failed casts.

    ``unreadable_body`` holds the raw body if it is not a JSON object, and is null otherwise.
    """
    extracted = _with_fields(documents).select(
        "doc_key",
        F.when(F.col("fields").isNull(), F.col("body")).alias("unreadable_body"),
        *(_get_field(name).alias(name) for name in CONFORMED_FIELDS),
    )
    non_null_count = reduce(
        add, (F.col(name).isNotNull().cast("int") for name in CONFORMED_FIELDS)
    )
    typed = with_columns_no_pushdown(extracted, given=non_null_count).withColumns(
        {name: _cast_field(name) for name in CONFORMED_FIELDS}
    )
    return (
        typed.withColumn("bad_values", F.col("given") - non_null_count)
        .drop("given")
        .distinct()
    )


def count_field_types(documents: DataFrame) -> DataFrame:
    """Count documents by source index, top-level field and JSON type (``kind``).

    A body that is not a JSON object is counted under the field ``''`` and the kind ``unreadable``.
    Documents are pre-aggregated by schema before their fields are exploded.
    """
    schema_json = F.to_json(
        F.transform_values("fields", lambda _, value: get_sql_type(value))
    )
    doc_schemas = (
        _with_fields(documents)
        .select("doc_key", "source_index", schema_json.alias("layout"))
        .distinct()
    )
    json_types = F.transform_values(
        F.from_json("layout", "map<string, string>"),
        lambda _, sql_type: to_json_type(sql_type),
    )
    exploded_fields = F.explode(
        F.coalesce(json_types, F.create_map(F.lit(""), F.lit("unreadable")))
    ).alias("field", "kind")
    fields = count_by(doc_schemas, "source_index", "layout").select(
        "source_index", exploded_fields, "n"
    )
    is_declared = F.col("field").isin(*RECORD_FIELDS).alias("declared")
    type_counts = count_by(fields, "source_index", "field", "kind", weight="n")
    return type_counts.select(
        "source_index", "field", "kind", is_declared, F.col("n").alias("docs")
    )


def extract_document_points(documents: DataFrame) -> DataFrame:
    """Each document's point, from ``location`` or else ``pin.location``; ``path`` tells which.

    The point may be ``"lat,lon"`` text, or an object whose ``lat`` and ``lon`` are numbers, quoted or not.
    """
    top_level = F.col("top")
    nested = F.col("nested")
    location = F.coalesce("top", "nested")
    pin_location = json_null_to_sql_null(get_field(_get_field("pin"), "location"))
    extracted = _with_fields(documents).select(
        "doc_key", _get_field("location").alias("top"), pin_location.alias("nested")
    )
    path = F.when(top_level.isNotNull(), "location").when(
        nested.isNotNull(), "pin.location"
    )
    lat_lon_text = F.concat(
        as_string(get_field(location, "lat")),
        F.lit(","),
        as_string(get_field(location, "lon")),
    )
    raw_points = with_columns_no_pushdown(
        extracted, path=path, text=F.coalesce(lat_lon_text, as_string(location))
    )
    points = with_columns_no_pushdown(raw_points, point=parse_point(F.col("text")))
    return points.select(
        "doc_key", "path", "point.*", F.col("point").isNotNull().alias("geo_valid")
    ).distinct()
