"""Export catalogue entries as small batches of JSON documents, for consumers that load via bulk requests.

Each exported line is ``{"batch": ..., "document": {...}}``. The lines of a batch are contiguous within
one file, and each file holds many batches to avoid the small files problem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from findspot.functions.partitions import row_in_partition
from findspot.schemas import KEYED_RECORD

BATCH_SIZE = 50
_LINE_SCHEMA = StructType().add("batch", StringType()).add("document", KEYED_RECORD)


def write_batches(
    entries_df: DataFrame, path: str, batch_size: int = BATCH_SIZE
) -> None:
    """Export entries to a new folder. Rows are batched within each partition to avoid a shuffle."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    batch_id = F.concat_ws(
        "-", F.spark_partition_id(), F.floor(row_in_partition() / batch_size)
    )
    document = F.struct(*KEYED_RECORD.names)
    entries_df.select(batch_id.alias("batch"), document.alias("document")).write.json(
        path
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as ``entry_id``, ``batch`` and the ten record fields."""
    key, *fields = (f"document.{name}" for name in KEYED_RECORD.names)
    return (
        spark.read.schema(_LINE_SCHEMA)
        .json(path, mode="FAILFAST")
        .select(key, "batch", *fields)
    )
