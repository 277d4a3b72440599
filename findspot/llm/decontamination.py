"""Find passages of benchmark items in documents using word-level Wu-Manber search.

The patterns are the items' windows of consecutive words. A shift table, indexed by the block of
words at the cursor, gives how far the cursor can advance without skipping the end of any pattern. When
the shift is zero, the hash of that suffix block selects a bucket of patterns, the prefix hash
filters it, and the words are then compared exactly.

Documents are scanned once and never shuffled. If the benchmark's measured size is small, its buckets
are shipped in the task closure. Otherwise they stay in a table, and candidate windows are joined to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findspot.llm.arrays import to_list_array, rebatch_by_text_size
from findspot.llm.inputs import prepare_texts, to_utf8_bytes, exclude_documents
from findspot.llm.sieve import BloomFilter
from findspot.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from findspot.llm.wu_manber import (
    MAX_SHIFT,
    ShiftTable,
    SuffixBuckets,
    bucket_keys,
    join_window_words,
    windows_by_length,
)
from findspot.operators.joins import broadcast_limit, measure_size_bytes, salted_join
from findspot.sources.scratch import materialize

WINDOW_WORDS = 10

# Approximate size of a benchmark's search tables, as a multiple of its text size in bytes.
_TABLE_GROWTH = 16

_PATTERN_KEYS = ["bucket", "words"]


class _BenchmarkMatcher:
    """Matches the word windows of a benchmark small enough to fit in a task's memory."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].combine_chunks()
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        windows = windows_by_length(words, window)
        self.table = ShiftTable(len(hashes))
        self.table.add(hashes, windows)
        self.buckets = [
            SuffixBuckets(words, hashes, starts, length)
            for length, starts in windows.items()
        ]

    def scan(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
            hashes = words.hashes()
            row_indices = words.owners()
            is_hit = np.zeros(len(hashes), bool)
            matches = [row_indices[:0]]
            for buckets in self.buckets:
                candidates = self.table.stops(hashes, row_indices, buckets.length)
                for starts, patterns in buckets.confirm(words, hashes, candidates):
                    is_hit[starts[:, None] + np.arange(buckets.length)] = True
                    matches.append(buckets.items_of(row_indices[starts], patterns))
            hits = np.flatnonzero(is_hit)
            doc_rows, item_rows = np.divmod(np.unique(np.concatenate(matches)), 1 << 32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "hit_words": to_list_array(
                        hits - words.bounds[row_indices[hits]],
                        row_indices[hits],
                        len(batch),
                    ),
                    "item_ids": to_list_array(
                        self.item_ids.take(item_rows), doc_rows, len(batch)
                    ),
                }
            )


def _emit_patterns(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        items = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
        hashes = items.hashes()
        row_indices = items.owners()
        for length, starts in windows_by_length(items, window).items():
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(row_indices[starts]),
                    "length": np.full(len(starts), length),
                    "bucket": bucket_keys(hashes, starts, length),
                    "words": join_window_words(items, starts, length),
                }
            )


def _emit_shifts(
    batches: Iterable[pa.RecordBatch], window: int, words: int
) -> Iterator[pa.RecordBatch]:
    table = ShiftTable(words)
    for batch in rebatch_by_text_size(batches):
        items = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
        table.add(items.hashes(), windows_by_length(items, window))
    cells = np.flatnonzero(table.shifts < MAX_SHIFT)
    yield pa.record_batch(
        {"cell": cells.astype(np.int32), "shift": table.shifts[cells]}
    )


def _build_merged_shift_table(items: DataFrame, window: int, words: int) -> ShiftTable:
    """Merge per-task shift tables by taking each cell's minimum. At most one row per cell is collected."""
    shifts = items.select("text").mapInArrow(
        partial(_emit_shifts, window=window, words=words), "cell int, shift byte"
    )
    min_shifts = shifts.groupBy("cell").agg(F.min("shift").alias("shift")).toArrow()
    table = ShiftTable(words)
    table.shifts[min_shifts["cell"].to_numpy()] = min_shifts["shift"].to_numpy()
    return table


def _emit_candidate_windows(
    batches: Iterable[pa.RecordBatch],
    table: ShiftTable,
    lengths: Sequence[int],
    buckets: BloomFilter,
) -> Iterator[pa.RecordBatch]:
    """Yield each document's candidate windows: those with a zero shift whose bucket passes the Bloom filter."""
    for batch in rebatch_by_text_size(batches):
        words = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        row_indices = words.owners()
        doc_rows, candidates = [], []
        for length in lengths:
            starts = table.stops(hashes, row_indices, length)
            starts = starts[buckets.passes(bucket_keys(hashes, starts, length))]
            word_offsets = starts - words.bounds[row_indices[starts]]
            fields = (
                word_offsets,
                word_offsets + length - 1,
                bucket_keys(hashes, starts, length),
                join_window_words(words, starts, length),
            )
            candidates.append(
                pa.StructArray.from_arrays(fields, ["first", "last", *_PATTERN_KEYS])
            )
            doc_rows.append(row_indices[starts])
        doc_rows = np.concatenate(doc_rows)
        candidates_by_doc = to_list_array(
            pa.concat_arrays(candidates).take(np.argsort(doc_rows)),
            np.sort(doc_rows),
            len(batch),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "stops": candidates_by_doc,
            }
        )


def _search_by_join(
    texts: DataFrame, items: DataFrame, window: int, id_type: str
) -> DataFrame:
    """Match a benchmark of any size using joins. Tasks receive only a bounded-size shift table and Bloom filter."""
    schema = f"item_id {id_type}, length bigint, bucket bigint, words binary"
    patterns = materialize(
        items.mapInArrow(partial(_emit_patterns, window=window), schema).distinct(),
        "patterns",
    )
    counts_by_length = {window: 0} | dict(patterns.groupBy("length").count().collect())
    table = _build_merged_shift_table(items, window, sum(counts_by_length.values()))
    scan = partial(
        _emit_candidate_windows,
        table=table,
        lengths=sorted(counts_by_length),
        buckets=BloomFilter(patterns, "bucket"),
    )
    candidate_type = "struct<first bigint, last bigint, bucket bigint, words binary>"
    scanned = materialize(
        texts.mapInArrow(
            scan, f"doc_id bigint, n_words bigint, stops array<{candidate_type}>"
        ),
        "stops",
    )

    # Aggregate words and items separately, so a document's occurrences never fan out by a pattern's item count.
    candidates = scanned.select("doc_id", F.inline("stops"))
    distinct_patterns = patterns.select(_PATTERN_KEYS).distinct()
    matches = materialize(
        salted_join(
            candidates,
            distinct_patterns,
            _PATTERN_KEYS,
            "semi",
            spread_by=["doc_id", "first"],
        ),
        "confirmed",
    )
    hits = matches.select(
        "doc_id", F.explode(F.sequence("first", "last")).alias("word")
    )
    matched_items = salted_join(
        matches.select("doc_id", *_PATTERN_KEYS).distinct(),
        patterns,
        _PATTERN_KEYS,
        spread_by=["doc_id"],
    )
    hit_words = hits.groupBy("doc_id").agg(F.collect_set("word").alias("hit_words"))
    item_ids = matched_items.groupBy("doc_id").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    return scanned.drop("stops").join(
        hit_words.join(item_ids, "doc_id"), "doc_id", "left"
    )


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Find benchmark matches and return ``doc_id, n_words, hit_words, item_ids`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every
    ``window`` consecutive words of an item's ``text`` form a pattern, and a shorter item forms a single
    pattern. ``hit_words`` holds the zero-based positions of the words inside any match, and
    ``item_ids`` lists the distinct items with a matching pattern. Both are sorted.

    Null and empty texts have no words and never match. An item with a null id contributes to ``hit_words``
    but not to ``item_ids``. The result is exact for a benchmark of any size.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = prepare_texts(documents)
    items = benchmark.select("item_id", to_utf8_bytes("text").alias("text")).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    if _TABLE_GROWTH * measure_size_bytes(items) <= broadcast_limit(items.sparkSession):
        schema = f"doc_id bigint, n_words bigint, hit_words array<bigint>, item_ids array<{id_type}>"
        results = texts.mapInArrow(
            _BenchmarkMatcher(items.toArrow(), window).scan, schema
        )
    else:
        results = _search_by_join(texts, items, window, id_type)
    array_columns = {
        name: F.array_compact(F.coalesce(name, F.array()))
        for name in ("hit_words", "item_ids")
    }
    return results.withColumns(
        {
            name: F.sort_array(F.array_distinct(values))
            for name, values in array_columns.items()
        }
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain a word window from any benchmark item, preserving all columns."""
    results = find_benchmark_passages(documents, benchmark, window)
    return exclude_documents(documents, results.filter(F.size("hit_words") > 0))
