"""Read and write headerless text files as DataFrames with one row per line.

A source is a text file, a folder of text files or a glob. A path ending in ``.parquet`` is instead read as
a table that already has the columns of :func:`read_lines`; missing columns are null.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import takewhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from findspot.schemas import NUMBERED_LINE
from findspot.sources import files
from findspot.sources.local import create_small_dataframe


def _is_parquet_path(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def with_file_metadata(text_df: DataFrame, source: str) -> DataFrame:
    """Select ``source_file, sent_at, line`` and line-numbering metadata from a text scan of ``source``."""
    segments = re.split("/+", files.qualify_path(text_df.sparkSession, source))
    return text_df.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("sent_at"),
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.lit(
            len(
                list(
                    takewhile(
                        lambda segment: segment == files.escape_glob(segment), segments
                    )
                )
            )
        ).alias("source_depth"),
    )


def with_line_ids(lines_df: DataFrame) -> DataFrame:
    """Number the lines from :func:`with_file_metadata`. Input that has a ``line_id`` is returned unchanged.

    ``line_number`` starts at 1 in each file, and ``line_id`` adds it to a 63-bit hash of the file's path
    relative to the source. Neither depends on splits, batches, other files or the source's location.
    Lines are not shuffled: a first pass counts the lines per split, and the result is broadcast. It holds
    three numbers per split, which is less than the driver already stores to plan the scan.
    """
    if "line_id" in lines_df.columns:
        return lines_df
    index_columns = {
        "split": F.xxhash64("source_file", "split_start"),
        "row": F.monotonically_increasing_id(),
    }
    indexed_df = lines_df.withColumns(index_columns)
    splits = indexed_df.groupBy("source_file", "source_depth", "split_start", "split")
    splits = splits.agg(F.count("*").alias("size"), F.max("row").alias("last_row"))
    cumulative_count = F.sum("size").over(
        Window.partitionBy("source_file").orderBy("split_start")
    )
    segments = F.split("source_file", "/+")
    relative_path = F.slice(
        segments, F.least(F.col("source_depth") + 1, F.size(segments)), F.size(segments)
    )
    file_id = F.pmod(F.xxhash64(relative_path), F.lit((1 << 63) - (1 << 48))).alias(
        "file_id"
    )
    offsets_df = splits.select(
        "split", (cumulative_count - F.col("last_row")).alias("shift"), file_id
    )
    numbered_df = indexed_df.join(F.broadcast(offsets_df), "split").withColumn(
        "line_number", F.col("row") + F.col("shift")
    )
    return numbered_df.withColumn(
        "line_id", F.col("file_id") + F.col("line_number")
    ).select(*NUMBERED_LINE.names)


def read_lines(
    spark: SparkSession, source: str, line_ending: str | None = None
) -> DataFrame:
    """Read ``line_id, source_file, sent_at, line, line_number``; see :func:`with_line_ids`.

    ``sent_at`` is the file's modification time. Lines end with LF, CRLF or CR unless ``line_ending``
    is specified.
    """
    if _is_parquet_path(source):
        return spark.read.schema(NUMBERED_LINE).parquet(source)
    return with_line_ids(
        with_file_metadata(spark.read.text(source, lineSep=line_ending), source)
    )


def read_files(spark: SparkSession, source: str, paths: Sequence[str]) -> DataFrame:
    """Read lines from one or more files returned by :func:`list_files`. No other text file is listed or opened."""
    if _is_parquet_path(source):
        paths_df = create_small_dataframe(
            spark, [(path,) for path in paths], "source_file string"
        )
        in_range_df = read_lines(spark, source).filter(
            F.col("source_file").between(min(paths), max(paths))
        )
        return in_range_df.join(F.broadcast(paths_df), "source_file", "semi")
    return with_line_ids(
        with_file_metadata(
            spark.read.text([files.escape_glob(unquote(path)) for path in paths]),
            source,
        )
    )


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """List the canonical ``source_file`` path of each file in a source, without opening any text file."""
    if _is_parquet_path(source):
        return read_lines(spark, source).select("source_file").distinct()
    return (
        spark.read.format("binaryFile")
        .load(source)
        .select(F.col("_metadata.file_path").alias("source_file"))
    )


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column to a new folder of text files with LF endings."""
    lines_df.select("line").write.text(path)
