"""Strict conversions between numbers and strings. Unparseable input returns null instead of raising an error.

Spark's built-in casts are too permissive for raw input data: they accept ``NaN``, ``1d``, hexadecimal
floats and control characters as padding.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = "[+-]?[0-9]+"

# Restricted to these characters, a cast accepts only decimal numbers, so syntax validation is left to the cast.
DECIMAL_PATTERN = "[-+.0123456789eE]+"


def is_full_match(text: Column, pattern: str, padded: bool = False) -> Column:
    """Check whether the pattern matches the entire string, allowing surrounding spaces if ``padded``."""
    padding = " *" if padded else ""
    return text.rlike(rf"\A{padding}{pattern}{padding}\z")


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Return null for null input."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def parse_decimal(text: Column, padded: bool = True) -> Column:
    """Parse a decimal string with an optional sign and exponent into a finite double."""
    return finite_or_null(
        F.when(is_full_match(text, DECIMAL_PATTERN, padded), text.try_cast("double"))
    )


def parse_integer(text: Column, kind: str = "bigint", padded: bool = False) -> Column:
    """Parse an optionally signed integer string as the SQL type ``kind``. Return null on overflow."""
    return F.when(is_full_match(text, INTEGER_PATTERN, padded), text.try_cast(kind))


def shortest_text(value: Column) -> Column:
    """Format a double with the fewest digits that round-trip: ``21.0``, ``4.0E-4``, ``2.3E7``.

    Before Java 19, a cast can produce extra digits in scientific notation, so 2e23 becomes
    ``1.9999999999999998E23``. These rare values are reformatted with 15, 16 or 17 significant digits.
    """
    text = value.cast("string")
    candidates = (F.format_string(f"%.{decimals}E", value) for decimals in (14, 15, 16))
    round_trip = F.coalesce(
        *(
            F.when(candidate.try_cast("double") == value, candidate)
            for candidate in candidates
        )
    )
    normalized = F.regexp_replace(round_trip, r"(?<=[0-9])0*E(?:\+|(-))0*", "E$1")
    return F.when(
        text.contains("E") & (F.octet_length(text) > 17), normalized
    ).otherwise(text)
