"""Iterate over an arbitrarily large table of ``source_file`` names in groups of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findspot.operators.ordering import number_rows

FILES_PER_GROUP = 10_000


def iter_file_groups(
    files: DataFrame, group_size: int = FILES_PER_GROUP
) -> Iterator[list[str]]:
    """Yield sorted file names in groups of at most ``group_size``, collecting one group at a time to the driver."""
    if group_size < 1:
        raise ValueError("a group must hold at least one file")
    num_files = files.count()
    numbered = (
        number_rows(files, ["source_file"], "number")
        if num_files > group_size
        else files.selectExpr("*", "0 AS number")
    )
    for start in range(0, num_files, group_size):
        group = numbered.filter(F.col("number").between(start, start + group_size - 1))
        yield sorted(row["source_file"] for row in group.collect())
