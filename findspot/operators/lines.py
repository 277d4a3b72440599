"""Parse lines of delimited text into typed rows. Quotes are always treated as literal characters."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findspot.functions.numbers import is_full_match, parse_decimal, parse_integer
from findspot.operators.columns import with_columns_no_pushdown
from findspot.schemas import RECORD_FIELDS, REJECTED_LINE, conform_to_schema

RECORD_SEPARATOR = ";"


def split_fields(
    line: Column, separator: str = RECORD_SEPARATOR, limit: int = -1
) -> Column:
    """Split a line into an array of fields, keeping empty ones. The separator is a literal, not a regex."""
    if not separator:
        raise ValueError("the separator must not be empty")
    return F.split(line, re.escape(separator), limit)


def with_named_fields(
    lines: DataFrame, names: str | Sequence[str], separator: str = RECORD_SEPARATOR
) -> DataFrame:
    """Split ``line`` and add one string column per name, matched to fields by position.

    ``names`` is a sequence or a comma-separated string. Missing trailing fields are null,
    and extra fields are ignored.
    """
    names = names.split(",") if isinstance(names, str) else list(names)
    columns = [*lines.columns, *names]
    if len({name.lower() for name in columns}) < len(columns):
        raise ValueError(f"column names repeat: {columns}")
    split_df = lines.withColumn(
        "_fields", split_fields(F.col("line"), separator, len(names) + 1)
    )
    return split_df.select(
        *lines.columns,
        *(F.get("_fields", index).alias(name) for index, name in enumerate(names)),
    )


def _parse_year(date: Column) -> Column:
    """Extract the year from a date string like ``01/01/1987 12:00:00 AM``."""
    digits = F.substring(date, 7, 4)
    return F.when(is_full_match(digits, "[0-9]{4}"), digits.try_cast("int"))


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each line into ten typed fields and a rejection ``reason``, which is null for valid lines.

    The reason is ``fields`` for missing fields or an empty location, and otherwise the name of the first
    numeric field that fails to parse. Strings are left unchanged and values are not range-checked. The
    raw ``line`` is kept only for rejected rows.
    """
    numeric_cols = {
        "mass": parse_decimal(F.col("mass")),
        "year": _parse_year(F.col("year")),
        "id": parse_integer(F.col("id")),
        "lat": parse_decimal(F.col("lat")),
        "lon": parse_decimal(F.col("lon")),
    }
    typed_df = with_columns_no_pushdown(
        with_named_fields(lines, RECORD_FIELDS),
        **numeric_cols,
        location=F.col("location"),
    )
    reason = F.when(F.col("location").isNull() | (F.col("location") == ""), "fields")
    for name in numeric_cols:
        reason = reason.when(F.col(name).isNull(), name)
    validated_df = typed_df.select(
        *lines.columns, *RECORD_FIELDS, reason.alias("reason")
    )
    return validated_df.withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`parse_records`."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason", "line")


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows from :func:`parse_records` in the quarantine schema."""
    return conform_to_schema(
        parsed_df.filter(F.col("reason").isNotNull()), REJECTED_LINE
    )


def fail_on_bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Add a lazy assertion to the output of :func:`parse_records` that fails the job on the first rejected line."""
    message = F.format_string("Bad %s in %s: %s", "reason", "source_file", "line")
    return parsed_df.filter(F.assert_true(F.col("reason").isNull(), message).isNull())


def parse_examples(lines: DataFrame) -> DataFrame:
    """Parse ``label,value`` lines into ``line_id, label, feature, usable``."""
    fields_df = with_named_fields(
        lines.select("line_id", "line"), ["label", "feature"], ","
    )
    typed_df = with_columns_no_pushdown(
        fields_df,
        label=parse_decimal(F.col("label")),
        feature=parse_decimal(F.col("feature")),
    )
    is_usable = F.col("label").isNotNull() & F.col("feature").isNotNull()
    return typed_df.select("line_id", "label", "feature", is_usable.alias("usable"))
