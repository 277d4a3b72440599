"""Read stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from findspot import schemas
from findspot.sources.store import Store

# Tables that the import jobs maintain in a catalogue store.
ENTRIES = "entries"
QUARANTINE = "quarantine"

# A data folder holds these tables, each as a Parquet file or folder named ``<table>.parquet``.
DATA_FOLDER_TABLES = {
    "specimens": schemas.ENTRY,
    "specimen_lines": schemas.DELIVERY_LINE,
    "specimen_docs": schemas.DOCUMENT,
    "labeled_lines": schemas.LINE,
    "class_lines": schemas.LINE,
    "region_boxes": schemas.REGION_BOX,
    "radius_searches": schemas.RADIUS_SEARCH,
    "saved_searches": schemas.SAVED_SEARCH,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data folder."""
    return spark.read.schema(DATA_FOLDER_TABLES[table]).parquet(
        table_path(data_dir, table)
    )


def read_catalog(
    spark: SparkSession, path: str, schema: StructType = schemas.ENTRY
) -> DataFrame:
    """Read catalogue entries from a store written by the import jobs, or from plain Parquet.

    The result supports predicate pushdown and column pruning.
    """
    store = Store(spark, path)
    parts = store.version().parts(ENTRIES)
    return (
        store.read_parts(parts, schema)
        if parts
        else spark.read.schema(schema).parquet(path)
    )


def read_stored_schema(spark: SparkSession, path: str) -> StructType:
    """Return the physical schema of a catalogue's Parquet files."""
    return spark.read.parquet(*Store(spark, path).paths(ENTRIES) or [path]).schema


def register_temp_views(**tables: DataFrame) -> None:
    """Register each DataFrame as a temporary view in its session, for use in SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, statement: str, **tables: DataFrame) -> DataFrame:
    """Register ``tables`` as temporary views and run a SQL statement against them."""
    register_temp_views(**tables)
    return spark.sql(statement)
