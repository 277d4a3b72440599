"""Single-pass approximate aggregations that shuffle fixed-size sketches instead of rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findspot.functions.geo import has_valid_point, parse_point
from findspot.operators.filters import has_mass
from findspot.operators.views import null_to_empty

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_REGISTER_BITS = 14

# The frequent-items sketch has a maximum count error of 3.5 / counters times the total row count.
_COUNTERS_PER_FREQUENT_POINT = 50

# Per-task sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def distinct_points_per_year(entries: DataFrame) -> DataFrame:
    """Return the entry count and approximate ``distinct_points`` per year, with the overall total as year 0."""
    point_hash = F.xxhash64(F.col("lat") + 0.0, F.col("lon") + 0.0)
    by_year = entries.filter(has_valid_point()).groupBy("year")
    by_year = by_year.agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(point_hash, _REGISTER_BITS).alias("sketch"),
    )
    overall_df = by_year.agg(
        F.lit(0).alias("year"),
        F.zeroifnull(F.sum("n")).alias("n"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return by_year.unionByName(overall_df).select(
        "year", "n", F.hll_sketch_estimate("sketch").alias("distinct_points")
    )


def frequent_points(entries: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return coordinates shared by at least ``min_support`` of entries with a valid point, with an approximate ``n``.

    There are no false negatives, no point below 80% of that threshold is returned, and the error in ``n``
    is less than 10% of the threshold.
    """
    threshold = 0.9 * min_support
    top_k = math.ceil(1 / (0.8 * min_support))
    num_counters = top_k * _COUNTERS_PER_FREQUENT_POINT
    points_df = entries.filter(has_valid_point()).select(
        F.concat_ws(",", F.col("lat") + 0.0, F.col("lon") + 0.0).alias("place"),
        F.pmod(F.spark_partition_id(), _MERGE_GROUPS).alias("merge_group"),
    )
    partial_sketches_df = points_df.groupBy("merge_group").agg(
        F.count("*").alias("total"),
        F.expr(f"approx_top_k_accumulate(place, {num_counters})").alias("sketch"),
    )
    # Group by a constant so empty input yields no rows; a global aggregation fails when combining zero sketches.
    merged_df = partial_sketches_df.groupBy(F.lit(True)).agg(
        F.sum("total").alias("total"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    top_k_df = merged_df.select(
        "total", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    frequent_df = top_k_df.filter(F.col("count") >= threshold * F.col("total"))
    return frequent_df.withColumn("point", parse_point(F.col("item"))).select(
        "point.*", F.col("count").alias("n")
    )


def mass_quantiles(
    entries: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate mass percentiles (``p50`` etc.) per class as observed masses with rank error at most ``n / accuracy``."""
    estimates = F.percentile_approx(
        "mass", [percent / 100 for percent in percents], accuracy
    )
    by_class = entries.filter(has_mass()).groupBy(
        null_to_empty("recclass").alias("recclass")
    )
    summary_df = by_class.agg(F.count("*").alias("n"), estimates.alias("estimates"))
    percentile_cols = (
        F.col("estimates")[index].alias(f"p{percent}")
        for index, percent in enumerate(percents)
    )
    return summary_df.select("recclass", "n", *percentile_cols)
