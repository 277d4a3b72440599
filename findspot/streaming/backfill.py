"""Replay a stored table through a streaming job to backfill its output tables with historical data."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from findspot.sources import files
from findspot.streaming.runner import read_parquet_stream


def backfill(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    input_dir: str,
    *,
    key: str,
    portions: int = 3,
    runs: int = 2,
) -> None:
    """Write all rows of ``df``, unchanged, to a streaming job's ``input_dir`` and run the job over them.

    Rows are hash-partitioned by ``key`` into ``portions`` partitions of about one micro-batch each, so they
    do not arrive in event-time order. The partitions are spread over several ``runs``. The query created by
    ``start_query`` terminates after each run and resumes from its checkpoint, as it would when scheduled.
    """
    if not 1 <= runs <= portions:
        raise ValueError(
            "there must be at least one run, and at least one portion for each"
        )
    spark = df.sparkSession
    # The streaming file source ignores folders whose names start with an underscore.
    staging_dir = files.OwnedFolder(spark, f"{input_dir}/_staged").path
    partitioned_df = df.withColumn("portion", F.pmod(F.xxhash64(key), portions))
    partitioned_df.write.partitionBy("portion").parquet(staging_dir, mode="append")
    partition_dirs = files.glob(spark, f"{staging_dir}/portion=*")
    files_per_batch = (
        math.ceil(len(files.glob(spark, f"{staging_dir}/portion=*/part-*")) / portions)
        or 1
    )
    backfill_dir = files.OwnedFolder(spark, f"{input_dir}/backfill").path
    for run in range(runs):
        for index in range(run, len(partition_dirs), runs):
            files.move(spark, partition_dirs[index], f"{backfill_dir}/{index}")
        start_query(
            read_parquet_stream(spark, input_dir, df.schema, files_per_batch)
        ).awaitTermination()
