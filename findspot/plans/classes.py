"""Queries that join, profile and maintain the class dictionary."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findspot.jobs import dictionaries
from findspot.operators import dictionary
from findspot.plans import sql_parts as sql
from findspot.sources.scratch import scratch_path
from findspot.sources.tables import register_temp_views, read_table, table_path

_FOLDED = f"translate(trim(recclass, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_LOWEST_IDS = f"(SELECT recclass, min(class_id) AS class_id FROM {sql.DICTIONARY} GROUP BY recclass)"


def _read_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dictionary.parse_dictionary(read_table(spark, data_dir, "class_lines"))


def join_class_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join entries to their class ids, registering the inputs as temp views ``entries`` and ``class_dictionary``."""
    register_temp_views(
        entries=read_table(spark, data_dir, "specimens"),
        class_dictionary=_read_dictionary(spark, data_dir),
    )
    joined = dictionary.with_class_ids(
        spark.table("entries"), spark.table("class_dictionary")
    )
    return joined.select("entry_id", "line_id", "id", "recclass", "class_id")


JOIN_CLASS_DICTIONARY_SQL = f"""
    SELECT entry_id, line_id, id, recclass, class_id FROM specimens JOIN {sql.DICTIONARY} USING (recclass)
"""


def unlisted_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classes missing from the dictionary, with entry counts and suggested ids for likely misspellings."""
    return dictionary.unlisted_classes(
        read_table(spark, data_dir, "specimens"), _read_dictionary(spark, data_dir)
    )


UNLISTED_CLASSES_SQL = f"""
    WITH classes AS (SELECT coalesce(recclass, '') AS recclass, count(*) AS n FROM specimens GROUP BY ALL),
    suggestions AS (SELECT {_FOLDED} AS folded, min(class_id) AS suggested_class_id FROM {sql.DICTIONARY} GROUP BY ALL)
    SELECT recclass, n, n / (SELECT count(*) FROM specimens) AS share, suggested_class_id
    FROM classes LEFT JOIN suggestions ON folded = {_FOLDED}
    WHERE recclass NOT IN (SELECT recclass FROM {sql.DICTIONARY})
"""


def class_mass_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entry count and the total, median and maximum mass for each class in the dictionary."""
    return dictionary.class_mass_profile(
        read_table(spark, data_dir, "specimens"), _read_dictionary(spark, data_dir)
    )


CLASS_MASS_PROFILE_SQL = f"""
    SELECT recclass, class_id, count(id) AS n, count(grams) AS weighed, sum(grams) AS total_mass,
           median(grams) AS median_mass, max(grams) AS max_mass
    FROM {_LOWEST_IDS}
    LEFT JOIN (SELECT *, CASE WHEN {sql.HAS_MASS} THEN mass END AS grams FROM specimens) USING (recclass)
    GROUP BY ALL
"""


def index_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a dictionary by indexing the distinct classes from the years 1700 to 2050."""
    class_dictionary = dictionaries.derive_dictionary(
        spark, table_path(data_dir, "specimens"), scratch_path(spark, "dictionary")
    )
    return class_dictionary.select(
        "recclass", F.col("class_id").cast("int").alias("label")
    )


INDEX_CLASS_LABELS_SQL = f"""
    SELECT recclass, (row_number() OVER (ORDER BY recclass) - 1)::INT AS label
    FROM (SELECT DISTINCT coalesce(recclass, '') AS recclass FROM specimens WHERE {sql.IN_YEARS})
"""


def extend_class_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the manually maintained dictionary and add any catalogue classes missing from it."""
    target_path = scratch_path(spark, "dictionary")
    dictionaries.import_dictionary(
        spark, table_path(data_dir, "class_lines"), target_path
    )
    return dictionaries.extend_dictionary(
        spark, table_path(data_dir, "specimens"), target_path
    )


EXTEND_CLASS_DICTIONARY_SQL = f"""
    SELECT recclass, class_id::BIGINT AS class_id, false AS added FROM {_LOWEST_IDS}
    UNION ALL
    SELECT recclass, (SELECT coalesce(max(class_id), 0) FROM {sql.DICTIONARY}) + row_number() OVER (ORDER BY recclass),
           true
    FROM (SELECT recclass FROM specimens WHERE {sql.HAS_CLASS} EXCEPT SELECT recclass FROM {sql.DICTIONARY})
"""
