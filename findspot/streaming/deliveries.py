"""Streaming jobs over delivered lines, read by ``read_text_stream`` or from tables that include line ids.

Each function starts a query that writes to the ``target`` store. No watermark is set, because
late-arriving files must still be processed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from findspot.jobs.imports import write_with_quarantine
from findspot.jobs.merging import ROWS_PER_FILE, merge_by_id
from findspot.operators.features import terms
from findspot.operators.lines import bad_lines, get_valid_records, parse_records
from findspot.operators.term_bayes import TermModel
from findspot.operators.versions import DELIVERY_ORDER, get_latest_per_id
from findspot.schemas import DELIVERED_RECORD, conform_to_schema
from findspot.sources.scratch import cached
from findspot.sources.store import Commit, Store
from findspot.sources.tables import QUARANTINE
from findspot.sources.text import with_line_ids
from findspot.streaming.runner import start_stream

RECORDS = "records"
PREDICTIONS = "predictions"
PREDICTIONS_SCHEMA = "line_id bigint, source_file string, id bigint, predicted string, probability double"
LATEST = "latest"
LATEST_SCHEMA = StructType(list(DELIVERED_RECORD)).add("lines_seen", "long")


def _start_parsing(
    lines: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame, Commit], None],
    interval: str | None,
) -> StreamingQuery:
    def parse_and_write(batch: DataFrame, commit: Commit) -> None:
        write_batch(parse_records(with_line_ids(batch)), commit)

    return start_stream(lines, store, parse_and_write, interval)


def import_lines(
    lines: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to ``records`` and rejected lines to ``quarantine``, exactly once."""

    def write_batch(parsed: DataFrame, commit: Commit) -> None:
        write_with_quarantine(commit, parsed, RECORDS, DELIVERED_RECORD)

    return _start_parsing(
        lines, Store(lines.sparkSession, target), write_batch, interval
    )


def upsert_lines(
    lines: DataFrame,
    target: str,
    interval: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> StreamingQuery:
    """Upsert each id's latest record and ``lines_seen`` count into ``latest``, regardless of arrival order.

    After every batch the table has one row per id. A batch rewrites only the files that contain its ids.
    """
    totals = {"lines_seen": F.sum("lines_seen")}

    def deduplicate(records: DataFrame) -> DataFrame:
        return get_latest_per_id(records, DELIVERY_ORDER, **totals)

    def write_batch(parsed: DataFrame, commit: Commit) -> None:
        with cached(parsed):
            commit.write(QUARANTINE, bad_lines(parsed), "append")
            merge_by_id(
                commit,
                LATEST,
                LATEST_SCHEMA,
                deduplicate(
                    conform_to_schema(
                        get_valid_records(parsed).withColumn("lines_seen", F.lit(1)),
                        LATEST_SCHEMA,
                    )
                ),
                order=DELIVERY_ORDER,
                totals=totals,
                drop_repeats=deduplicate,
                rows_per_file=rows_per_file,
            )

    return _start_parsing(
        lines, Store(lines.sparkSession, target), write_batch, interval
    )


def classify_lines(
    lines: DataFrame, target: str, model: str, interval: str | None = None
) -> StreamingQuery:
    """Classify each valid line with a saved model and append the results to ``predictions``."""
    spark = lines.sparkSession
    classifier = TermModel.load(spark, model)

    def write_batch(parsed: DataFrame, commit: Commit) -> None:
        features = get_valid_records(parsed).select(
            "line_id", "source_file", "id", terms(classifier.features)
        )
        commit.write(PREDICTIONS, classifier.predict(features), "append")

    return _start_parsing(lines, Store(spark, target), write_batch, interval)
