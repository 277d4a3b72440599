"""The class dictionary, a lookup table from class names to the integer labels used by models.

A dictionary has the columns ``recclass`` and ``class_id``. Names are matched exactly: case, padding
and Unicode normalization form all matter.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findspot.functions.numbers import parse_integer
from findspot.operators.counts import count_by, count_by_class
from findspot.operators.filters import has_class, has_mass
from findspot.operators.joins import lookup_join
from findspot.operators.lines import with_named_fields
from findspot.operators.ordering import exact_medians, number_rows
from findspot.operators.views import null_to_empty
from findspot.sources.scratch import materialize


def _parse(lines: DataFrame) -> DataFrame:
    fields = with_named_fields(
        lines.select("line_id", "line"), ["recclass", "class_id"], ","
    )
    return fields.withColumn(
        "class_id", parse_integer(F.col("class_id"), "int", padded=True)
    )


def parse_dictionary(lines: DataFrame) -> DataFrame:
    """Parse ``type,id`` lines into ``line_id, recclass, class_id``, dropping lines without a valid id."""
    return _parse(lines).filter(F.col("class_id").isNotNull()).drop("line")


def skipped_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_dictionary` drops."""
    return _parse(lines).filter(F.col("class_id").isNull()).select("line_id", "line")


def deduplicate_classes(dictionary: DataFrame) -> DataFrame:
    """Deduplicate the dictionary by class, keeping the lowest id."""
    return dictionary.groupBy("recclass").agg(F.min("class_id").alias("class_id"))


def with_class_ids(
    df: DataFrame, dictionary: DataFrame, row_key: str = "entry_id"
) -> DataFrame:
    """Join each row to every dictionary row of its class. Rows with unmatched classes are dropped."""
    return lookup_join(df, dictionary, ["recclass"], spread_by=[row_key])


def unlisted_classes(entries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the classes missing from the dictionary, with their entry count and ``share`` of all entries.

    ``suggested_class_id`` refers to a dictionary class that differs only in padding and ASCII case.
    """
    normalized_name = F.translate(
        F.trim("recclass"), string.ascii_uppercase, string.ascii_lowercase
    ).alias("folded")
    suggestions = dictionary.groupBy(normalized_name).agg(
        F.min("class_id").alias("suggested_class_id")
    )
    unmatched = count_by_class(entries).join(dictionary, "recclass", "anti")
    share = F.col("n") / count_by(entries).scalar()
    unmatched_stats = unmatched.select(
        "recclass", "n", share.alias("share"), normalized_name
    )
    return unmatched_stats.join(suggestions, "folded", "left").drop("folded")


def index_classes(entries: DataFrame) -> DataFrame:
    """Build a dictionary with ids assigned from 0 in code point order. A null class becomes ``''``."""
    classes = entries.select(null_to_empty("recclass").alias("recclass")).distinct()
    return number_rows(classes, ["recclass"], "class_id")


def index_new_classes(entries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build dictionary rows for unmatched classes, assigning ids in code point order after the current maximum."""
    max_id = dictionary.agg(F.max("class_id")).first()[0]
    classes = count_by(entries.filter(has_class()), "recclass")
    unmatched = classes.join(
        deduplicate_classes(dictionary), "recclass", "left"
    ).filter(F.col("class_id").isNull())
    return number_rows(
        unmatched.select("recclass"), ["recclass"], "class_id", start=(max_id or 0) + 1
    )


def class_mass_profile(entries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Compute the entry count and the total, exact median and maximum mass for each dictionary class."""
    classes = deduplicate_classes(dictionary)
    matched = lookup_join(
        entries, classes, ["recclass"], "semi", spread_by=["entry_id"]
    )
    mass_counts = materialize(
        count_by(matched, "recclass", F.when(has_mass(), F.col("mass")).alias("mass")),
        "masses",
    )
    mass_not_null = F.col("mass").isNotNull()
    totals = mass_counts.groupBy("recclass").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(mass_not_null, F.col("n"))).alias("weighed"),
        F.sum(F.col("mass") * F.col("n")).alias("total_mass"),
        F.max("mass").alias("max_mass"),
    )
    medians = exact_medians(
        mass_counts.filter(mass_not_null), "recclass", "mass"
    ).withColumnRenamed("median", "median_mass")
    profile = (
        classes.join(totals, "recclass", "left")
        .join(medians, "recclass", "left")
        .fillna(0, ["n", "weighed"])
    )
    return profile.select(
        "recclass", "class_id", "n", "weighed", "total_mass", "median_mass", "max_mass"
    )
