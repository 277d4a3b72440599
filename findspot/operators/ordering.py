"""Exact row numbers, prefix sums and medians without sorting a whole table or group in one task.

A regular window function processes each group in a single task. Here the data is range-partitioned
and sorted, and only per-partition totals are combined across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from findspot.functions.literals import array_literal
from findspot.functions.partitions import row_in_partition
from findspot.operators.joins import lookup_join
from findspot.sources.scratch import materialize


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort and add the partition ID ``_slice`` and the index within the partition ``_row``.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_slice": F.spark_partition_id(), "_row": row_in_partition()}
    )
    return materialize(sorted_df, "sorted")


def _partition_offset(sorted_df: DataFrame, agg_expr: Column) -> Column:
    """Sum an integer aggregate over all preceding partitions. Collects one value per partition to the driver."""
    totals = dict(sorted_df.groupBy("_slice").agg(agg_expr).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return array_literal(list(offsets), "array<bigint>")[F.col("_slice")]


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``. End ``order_by`` with a tiebreaker key to avoid skew."""
    sorted_df = _range_partition_and_sort(df, order_by)
    row_number = _partition_offset(sorted_df, F.count("*")) + F.col("_row") + start
    return sorted_df.withColumn(output_col, row_number).drop("_slice", "_row")


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the non-null integer column ``value_col`` over all preceding rows."""
    sorted_df = _range_partition_and_sort(df, order_by)
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_slice").orderBy("_row")
    ) - F.col(value_col)
    return sorted_df.withColumn(
        output_col, _partition_offset(sorted_df, F.sum(value_col)) + local_sum
    ).drop("_slice", "_row")


def _key_run_offset(key: str, size_col: str) -> Column:
    """Sum ``size_col`` over the key's preceding runs. A run is one key's rows within one partition."""
    window = Window.partitionBy(key).orderBy("_slice")
    return F.sum(size_col).over(window) - F.col(size_col)


def number_rows_by_key(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add row numbers from 1 within each non-null ``key``. Scales to heavily skewed keys."""
    sorted_df = _range_partition_and_sort(df, [key, *order_by])
    runs = sorted_df.groupBy(key, "_slice").agg(
        F.count("*").alias("_size"), F.min("_row").alias("_first")
    )
    offsets = runs.select(
        key,
        "_slice",
        (_key_run_offset(key, "_size") - F.col("_first") + 1).alias("_shift"),
    )
    joined_df = lookup_join(
        sorted_df, materialize(offsets, "runs"), [key, "_slice"], spread_by=["_row"]
    )
    return joined_df.select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(output_col)
    )


def exact_medians(histogram: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` per non-null ``key`` from a histogram with value counts in ``n``.

    For an even count, the median is the mean of the two middle values. Cumulative counts are computed
    only within the one or two partitions that contain a key's midpoint.
    """
    sorted_df = _range_partition_and_sort(
        histogram.select(key, value_col, "n"), [key, value_col]
    )

    def contains_midpoint(offset_col: str, size_col: str) -> Column:
        """Check whether a run contains the key's midpoint. A midpoint on the boundary of two runs matches both."""
        return F.col("_total").between(
            2 * F.col(offset_col), 2 * (F.col(offset_col) + F.col(size_col))
        )

    runs = sorted_df.groupBy(key, "_slice").agg(F.sum("n").alias("_size"))
    runs = runs.withColumns(
        {
            "_before": _key_run_offset(key, "_size"),
            "_total": F.sum("_size").over(Window.partitionBy(key)),
        }
    )
    median_runs = materialize(
        runs.filter(contains_midpoint("_before", "_size")), "runs"
    )
    candidates = lookup_join(
        sorted_df, median_runs, [key, "_slice"], spread_by=[value_col]
    )
    local_sum = F.sum("n").over(
        Window.partitionBy(key, "_slice").orderBy("_row")
    ) - F.col("n")
    candidates = candidates.withColumn("_before", F.col("_before") + local_sum).filter(
        contains_midpoint("_before", "n")
    )
    return candidates.groupBy(key).agg(F.avg(value_col).alias("median"))
