"""Write a stream to a store, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from findspot.sources.scratch import scratch_block
from findspot.sources.store import Commit, Store
from findspot.sources.text import with_file_metadata

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _file_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # By default Spark silently skips files more than a week older than the newest one.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read Parquet files under ``folder`` recursively as a stream with an explicit schema."""
    return _file_reader(spark, files_per_batch).schema(schema).parquet(folder)


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read text files under ``folder`` recursively as a stream of lines."""
    return with_file_metadata(_file_reader(spark, files_per_batch).text(folder), folder)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to the RocksDB state store for streams started in this context; session settings take precedence."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def count_committed_batches(store: Store) -> int:
    """Return the number of micro-batches committed to the store."""
    return store.version().notes.get("batches", 0)


def start_stream(
    stream: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Commit], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` for each micro-batch, within a commit that records the batch count.

    Spark may replay a batch after a failure; an already committed batch is not written again. The
    checkpoint is kept inside the store so the two stay in sync, which limits each store to one
    stream. With a trigger ``interval`` such as ``"1 minute"`` the query keeps running; without one it
    stops after processing all available data.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id < count_committed_batches(store):
            # A replayed batch must still be evaluated for the streaming state to advance.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_block(store.spark), store.commit("batch") as commit:
            commit.notes["batches"] = batch_id + 1
            write_batch(batch, commit)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return writer.start(checkpointLocation=f"{store.path}/checkpoint")
