"""Extract values from schemaless JSON using Spark's VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from findspot.functions.numbers import DECIMAL_PATTERN, finite_or_null, is_full_match


def parse_object(json_text: Column) -> Column:
    """Parse a JSON object into ``map<string, variant>``. Return null for any other input.

    Spark stops parsing after the first JSON value, so it accepts ``{} junk``. To reject trailing content,
    the input is parsed as the first element of an array whose second element must be the input's checksum.
    """
    checksum = F.xxhash64(json_text)
    items = F.try_parse_json(
        F.concat(F.lit("["), json_text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    is_fully_parsed = items.isNotNull() & (
        F.try_variant_get(items, "$[1]", "bigint") == checksum
    )
    return F.when(
        is_fully_parsed, F.try_variant_get(items, "$[0]", "map<string, variant>")
    )


def json_null_to_sql_null(value: Column) -> Column:
    """Convert a JSON null to a SQL null so that it is treated as a missing field."""
    return F.when(~F.is_variant_null(value), value)


def get_field(value: Column, name: str) -> Column:
    """Return a field of a JSON object, or null if the field is missing or the value is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def get_sql_type(value: Column) -> Column:
    """Return a value's SQL type without type parameters, such as ``BIGINT``, ``DECIMAL`` or ``OBJECT``."""
    return F.substring_index(
        F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
    )


def to_json_type(sql_type: Column) -> Column:
    """Map a :func:`get_sql_type` result to ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    has_same_name = sql_type.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY")
    return (
        F.when(has_same_name, F.lower(sql_type))
        .when(sql_type != "VOID", "number")
        .otherwise("null")
    )


def as_string(value: Column, *sql_types: str) -> Column:
    """Return strings unquoted and other values as JSON text. If ``sql_types`` is given, other types become null."""
    text = value.try_cast("string")
    return (
        F.when(F.schema_of_variant(value).isin(*sql_types), text) if sql_types else text
    )


def as_double(value: Column) -> Column:
    """Convert a JSON number or a strictly numeric string to a finite double. Return null otherwise."""
    sql_type = F.schema_of_variant(value)
    has_valid_format = (sql_type != "STRING") | is_full_match(
        as_string(value), DECIMAL_PATTERN
    )
    return finite_or_null(
        F.when((sql_type != "BOOLEAN") & has_valid_format, value.try_cast("double"))
    )
