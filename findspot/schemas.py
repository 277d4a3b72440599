"""Explicit schemas for every table. No job relies on schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RECORD_TYPES = {
    "name": _TEXT,
    "nametype": _TEXT,
    "recclass": _TEXT,
    "mass": _DOUBLE,
    "fall": _TEXT,
    "year": _INT,
    "id": _LONG,
    "lat": _DOUBLE,
    "lon": _DOUBLE,
    "location": _TEXT,
}

# A record holds the ten fields that describe a specimen, in the order they appear in a delivered line.
RECORD = _build_schema(**_RECORD_TYPES)
RECORD_FIELDS = tuple(_RECORD_TYPES)

# An entry is a stored record. A specimen that was imported twice has two entries with the same id.
ENTRY = _build_schema(entry_id=_LONG, **_RECORD_TYPES, reported_at=_TIME)
IMPORTED_ENTRY = _build_schema(
    entry_id=_LONG, **_RECORD_TYPES, reported_at=_TIME, source_file=_TEXT
)
KEYED_RECORD = _build_schema(entry_id=_LONG, **_RECORD_TYPES)

LINE = _build_schema(line_id=_LONG, line=_TEXT)
DELIVERY_LINE = _build_schema(
    line_id=_LONG, source_file=_TEXT, sent_at=_TIME, line=_TEXT
)
NUMBERED_LINE = _build_schema(
    line_id=_LONG, source_file=_TEXT, sent_at=_TIME, line=_TEXT, line_number=_LONG
)
DELIVERED_RECORD = _build_schema(
    line_id=_LONG, source_file=_TEXT, sent_at=_TIME, **_RECORD_TYPES
)
REJECTED_LINE = _build_schema(
    line_id=_LONG, source_file=_TEXT, reason=_TEXT, line=_TEXT, line_number=_LONG
)

DOCUMENT = _build_schema(doc_key=_TEXT, source_index=_TEXT, body=_TEXT)
REJECTED_DOCUMENT = _build_schema(doc_key=_TEXT, unreadable_body=_TEXT)

# The type of the location field varies between documents, so a separate job parses it.
CONFORMED_FIELDS = tuple(name for name in RECORD_FIELDS if name != "location")
CONFORMED_DOCUMENT = _build_schema(
    doc_key=_TEXT,
    **{name: _RECORD_TYPES[name] for name in CONFORMED_FIELDS},
    bad_values=_INT,
)

POINT = _build_schema(lat=_DOUBLE, lon=_DOUBLE)
REGION_BOX = _build_schema(
    region_id=_LONG, west=_DOUBLE, east=_DOUBLE, south=_DOUBLE, north=_DOUBLE
)
RADIUS_SEARCH = _build_schema(request_id=_LONG, center=POINT, distance_km=_DOUBLE)
SAVED_SEARCH = _build_schema(
    search_id=_LONG,
    year_gte=_INT,
    year_lte=_INT,
    top_left=_TEXT,
    bottom_right=_TEXT,
    center=POINT,
    distance_km=_DOUBLE,
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns in ``schema``, in order and cast to their declared types.

    Extra columns are dropped and missing columns are filled with null.
    """
    existing_columns = set(df.columns)
    return df.select(
        *(
            (F.col(field.name) if field.name in existing_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def find_schema_mismatches(actual: StructType, expected: StructType) -> list[str]:
    """Return a message for each expected column that is missing or has the wrong type. Extra columns are ignored."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    return [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in expected_types.items()
        if actual_types.get(name) != expected_type
    ]
