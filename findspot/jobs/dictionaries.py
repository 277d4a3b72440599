"""Maintain a class dictionary in a store, as a table of ``recclass, class_id, added``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findspot.operators.dictionary import (
    index_classes,
    index_new_classes,
    parse_dictionary,
    skipped_lines,
)
from findspot.operators.filters import FIRST_YEAR, LAST_YEAR, in_years
from findspot.sources.store import Store
from findspot.sources.tables import read_catalog
from findspot.sources.text import read_lines

log = logging.getLogger(__name__)

DICTIONARY = "dictionary"
_SCHEMA = "recclass string, class_id bigint, added boolean"


def _to_dictionary_rows(classes: DataFrame, added: bool) -> DataFrame:
    return classes.select(
        "recclass", F.col("class_id").cast("bigint"), F.lit(added).alias("added")
    )


def import_dictionary(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Create a stored dictionary from manually maintained ``type,id`` text. Unparseable lines go to ``skipped_lines``."""
    lines = read_lines(spark, source)
    with Store(spark, target).commit("import") as commit:
        dictionary = commit.write(
            DICTIONARY, _to_dictionary_rows(parse_dictionary(lines), added=False)
        )
        if skipped_count := commit.write("skipped_lines", skipped_lines(lines)).count():
            log.warning(
                "%d dictionary lines were skipped; they are listed in %s",
                skipped_count,
                target,
            )
    return dictionary


def derive_dictionary(
    spark: SparkSession,
    catalog: str,
    target: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Create a stored dictionary by assigning zero-based ids to the classes in a catalogue."""
    classes = index_classes(
        read_catalog(spark, catalog).filter(in_years(first_year, last_year))
    )
    return Store(spark, target).write(
        DICTIONARY, _to_dictionary_rows(classes, added=False)
    )


def extend_dictionary(spark: SparkSession, catalog: str, target: str) -> DataFrame:
    """Append a catalogue's new classes to a stored dictionary, flagged as ``added``.

    Existing ids are never changed or reused. Returns one row per class, with its lowest id if it has several.
    """
    store = Store(spark, target)
    with store.commit("extend") as commit:
        new_classes = index_new_classes(
            read_catalog(spark, catalog), store.read(DICTIONARY, _SCHEMA)
        )
        commit.write(DICTIONARY, _to_dictionary_rows(new_classes, added=True), "append")
    grouped_by_class = store.read(DICTIONARY, _SCHEMA).groupBy("recclass")
    return grouped_by_class.agg(
        F.min("class_id").alias("class_id"), F.bool_and("added").alias("added")
    )
