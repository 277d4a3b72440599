"""Column-level helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown. Use for expensive filter columns.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, so a parsed
    value would be re-parsed for each reference. Filters are not pushed below the generator that
    produces their columns, and the generator used here yields exactly one row per input row.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )


def row_weight(weight_col: str | None) -> Column:
    """Return the column ``weight_col``, or a constant weight of 1 if none is given."""
    return F.col(weight_col) if weight_col else F.lit(1).cast("bigint")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
