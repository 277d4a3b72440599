"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from findspot.operators.joins import BROADCAST_LIMIT_SETTING
from findspot.schemas import ENTRY
from findspot.sources.tables import DATA_FOLDER_TABLES, table_path

BROADCAST_SETTINGS = BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold"


def to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table. The first column defaults to a 1-based row number; other columns default to null."""
    keyed_rows = [
        {schema.names[0]: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(keyed_rows, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = ENTRY
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_parquet(
    path: Path | str, rows: Iterable[Mapping], schema: StructType = ENTRY
) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def make_delivery_line(**fields: object) -> str:
    """Build a semicolon-delimited delivery line from valid defaults and the given field overrides."""
    defaults = {
        "name": "Alpha",
        "nametype": "Valid",
        "recclass": "K5",
        "mass": "21.5",
        "fall": "Fell",
        "date": "01/01/1880 12:00:00 AM",
        "id": "1",
        "lat": "10.5",
        "lon": "-20.25",
        "location": "10.5,-20.25",
    }
    return ";".join(map(str, {**defaults, **fields}.values()))


def haversine_km(one: tuple[float, float], other: tuple[float, float]) -> float:
    (lat1, lon1), (lat2, lon2) = map(math.radians, one), map(math.radians, other)
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(haversine)))


def _sort_key(row: tuple) -> list:
    """Return a sort key that compares non-float values first, so rounding error does not change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [value for value in row if isinstance(value, float)]
    return [
        exact_values,
        [(1, 0.0) if math.isnan(value) else (0, value) for value in float_values],
    ]


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in DATA_FOLDER_TABLES:
            # Parquet min/max statistics exclude NaN, so DuckDB must not rely on them as value bounds.
            scan = f"FROM read_parquet('{table_path(data_dir, table)}', can_have_nan = true)"
            connection.sql(scan).create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    expected = run_duckdb(data_dir, query)
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
