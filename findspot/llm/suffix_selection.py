"""Select the candidate suffixes to rank when searching for duplicate substrings of a fixed length.

Sorting one row per corpus byte is too expensive, and almost all of that work would be wasted. A
*window* is a substring of the target length. Equal windows have equal fingerprints, so a window with
a unique fingerprint can safely be dropped. The rest are pruned to a subset that covers the same
bytes, each paired with another window that has the same fingerprint. A fingerprint match is only a
candidate; suffix ranking confirms the duplicate.

Windows are also grouped before they are shuffled. Equal windows have the same minimiser (the minimum
fingerprint among their shorter substrings), and adjacent windows usually share it. A *span* is a
run of windows with the same minimiser. Only spans whose minimiser occurs more than once are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findspot.llm.arrays import (
    MAX_BATCH_BYTES,
    sliding_uint64_view,
    concat_text_bytes,
    mix64,
    concat_ranges,
    run_offsets,
    slice_by_size,
    rebatch_by_text_size,
    align_batches_by_key,
)
from findspot.llm.inputs import explode_text_spans, join_with_key_prefilter
from findspot.operators.columns import union_all
from findspot.operators.joins import lookup_join
from findspot.sources.scratch import materialize_and_cleanup, materialize

PART_BYTES = 2 << 20

_SEGMENT_WINDOWS = 1 << 16
_LEAST_PART_PIECES = 8


def fingerprints(data: bytes, length: int, seed: int) -> np.ndarray:
    """Return a 64-bit hash of every substring of ``length`` bytes."""
    salt, *multipliers = np.random.default_rng(seed).integers(
        1 << 64, size=32, dtype=np.uint64
    ) | np.uint64(1)
    width = min(length, 8)
    hashes = mix64(
        (
            sliding_uint64_view(data)[: len(data) - width + 1]
            << np.uint64(64 - 8 * width)
        )
        + salt
    )
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step] * multipliers.pop()
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, count: int) -> np.ndarray:
    """Return the sliding minimum or maximum over ``count`` consecutive values."""
    width = 1
    while width < count:
        step = min(width, count - width)
        values = reducer(values[:-step], values[step:])
        width = width + step
    return values


def _find_repeated_minimisers(
    substring_hashes: np.ndarray, minimisers: np.ndarray, choices: int
) -> np.ndarray:
    """Return the hashes that are a minimiser at multiple positions. In periodic text, these can fall in one span."""
    padded = np.pad(minimisers, choices - 1, mode="edge")
    values, counts = np.unique(
        substring_hashes[
            substring_hashes == _sliding_extreme(np.maximum, padded, choices)
        ],
        return_counts=True,
    )
    return values[counts > 1]


def _split_by_minimiser(
    batches: Iterable[pa.RecordBatch], length: int, choices: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Split each text into spans by the minimum fingerprint among the ``choices`` substrings of each window."""
    for batch in rebatch_by_text_size(batches, _SEGMENT_WINDOWS):
        data, offsets = concat_text_bytes(batch["text"])
        substring_hashes = fingerprints(data, length - choices + 1, seed).view(np.int64)
        minimisers = _sliding_extreme(np.minimum, substring_hashes, choices)
        ends = offsets[1:] - length + 1
        boundaries = np.unique(
            np.concatenate([run_offsets(minimisers), offsets[:-1], ends])
        )
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < ends[rows]
        span_starts = boundaries[:-1][in_bounds]
        rows = rows[in_bounds]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": batch["start"].take(rows),
                "skip": (span_starts - offsets[rows]).astype(np.int32),
                "size": (np.diff(boundaries)[in_bounds] + length - 1).astype(np.int32),
                "minimiser": minimisers[span_starts],
                "recurs": np.isin(
                    minimisers[span_starts],
                    _find_repeated_minimisers(substring_hashes, minimisers, choices),
                ),
            }
        )


def _find_shared_segments(
    texts: DataFrame, length: int, choices: int, seed: int, part_bytes: int
) -> DataFrame:
    """Collect each text's spans with a repeated minimiser into ``cuts``, salting the partition key to bound its size."""
    schema = (
        "doc_id bigint, start int, skip int, size int, minimiser bigint, recurs boolean"
    )
    spans = materialize(
        texts.mapInArrow(
            partial(_split_by_minimiser, length=length, choices=choices, seed=seed),
            schema,
        ),
        "cuts",
    )
    num_parts = F.ceil(
        F.least(F.sum("size") / part_bytes, F.count("*") / _LEAST_PART_PIECES)
    )
    is_shared = (F.count("*") > 1) | F.bool_or("recurs")
    minimisers = spans.groupBy("minimiser").agg(
        is_shared.alias("is_shared"), num_parts.alias("parts")
    )
    shared_minimisers = materialize(
        minimisers.filter("is_shared").drop("is_shared"), "minimisers"
    )

    partition_key = F.col("minimiser").bitwiseXOR(
        F.pmod(F.xxhash64("doc_id", "start", "skip", "parts"), "parts")
    )
    span_struct = F.struct(
        "skip",
        "size",
        partition_key.alias("part"),
        (F.col("parts") > 1).alias("is_split"),
    )
    spans = lookup_join(
        spans, shared_minimisers, ["minimiser"], spread_by=["doc_id", "start", "skip"]
    )
    return spans.groupBy("doc_id", "start").agg(
        F.collect_list(span_struct).alias("cuts")
    )


def _find_duplicate_windows(
    spans: pa.RecordBatch, length: int, seed: int
) -> pa.RecordBatch:
    """Return the first, last and every ``length``-th window of each run with duplicate fingerprints, each with a match."""
    data, offsets = concat_text_bytes(spans["text"])
    window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    hashes = fingerprints(data, length, seed)[window_starts]
    order = np.argsort(hashes)
    group_offsets = run_offsets(hashes[order])
    first_in_group = np.repeat(
        np.minimum.reduceat(order, group_offsets[:-1]), np.diff(group_offsets)
    )
    matches = np.empty_like(order)
    matches[order] = first_in_group
    matches[first_in_group[group_offsets[:-1]]] = np.maximum.reduceat(
        order, group_offsets[:-1]
    )

    duplicates = np.flatnonzero(matches != np.arange(len(matches)))
    runs = run_offsets(window_starts[duplicates] - np.arange(len(duplicates)))
    keep_mask = concat_ranges(0, np.diff(runs)) % length == 0
    keep_mask[runs[1:] - 1] = True
    columns = {}
    for prefix, windows in (
        ("", duplicates[keep_mask]),
        ("twin_", matches[duplicates[keep_mask]]),
    ):
        rows = np.searchsorted(offsets, window_starts[windows], "right") - 1
        positions = (
            spans["start"].to_numpy()[rows] + window_starts[windows] - offsets[rows]
        )
        columns |= {
            f"{prefix}doc_id": spans["doc_id"].take(rows),
            f"{prefix}position": positions.astype(np.int32),
        }
    return pa.record_batch(columns)


def _find_duplicate_windows_by_part(
    batches: Iterable[pa.RecordBatch], length: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_by_key(batches, "part"):
        part_offsets = run_offsets(batch["part"].to_numpy())
        for part_slice in slice_by_size(
            np.diff(concat_text_bytes(batch["text"])[1][part_offsets]),
            MAX_BATCH_BYTES // 4,
        ):
            yield _find_duplicate_windows(
                batch[part_offsets[part_slice.start] : part_offsets[part_slice.stop]],
                length,
                seed,
            )


def _prune_redundant_windows(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Greedily select the farthest window that leaves no coverage gap. Input must be sorted by document and position."""
    for batch in filter(len, batches):
        doc_indices = np.cumsum(np.diff(batch["doc_id"].to_numpy(), prepend=0) != 0)
        sort_keys = (doc_indices << 32) + batch["position"].to_numpy()
        farthest = (
            np.searchsorted(sort_keys, sort_keys + length, "right") - 1
        ).tolist()
        selected = [0]
        while (row := max(farthest[selected[-1]], selected[-1] + 1)) < len(batch):
            selected.append(row)
        yield batch.take(selected)


def select_suffixes(
    texts: DataFrame, length: int, seed: int, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return ``doc_id, starts`` for the ``doc_id, text`` rows that may contain a duplicate window of ``length`` bytes.

    The windows at these offsets cover every byte of every duplicate window. Barring a fingerprint
    collision, which depends on ``seed``, each selected window equals another selected window.

    A minimiser whose spans exceed ``part_bytes`` is split across partition keys. Those spans are then
    deduplicated per key and split again by longer, more selective minimisers, until no key needs splitting.
    """
    segment_expr = f"struct(place AS start, substring(bytes, place + 1, {_SEGMENT_WINDOWS + length - 1}) AS text)"
    segments = explode_text_spans(
        f"sequence(0, length(bytes) - {length}, {_SEGMENT_WINDOWS})", segment_expr
    )
    texts = texts.filter(F.length("text") >= length).select("doc_id", segments)

    span_expr = "struct(place.part, start + place.skip AS start, substring(bytes, place.skip + 1, place.size) AS text)"
    schema = "doc_id bigint, position int, twin_doc_id bigint, twin_position int"
    window_dfs, choices = [], max(1, 2 * length // 3)
    while True:
        find_shared_cuts = partial(
            _find_shared_segments, texts, length, choices, seed, part_bytes
        )
        cuts = materialize_and_cleanup(
            texts.sparkSession, "shared-cuts", find_shared_cuts
        )
        spans = join_with_key_prefilter(texts, cuts, ["doc_id", "start"]).select(
            "doc_id", explode_text_spans("cuts", span_expr)
        )
        partitioned = spans.repartition("part").sortWithinPartitions(
            "part", "doc_id", "start"
        )
        window_dfs.append(
            materialize(
                partitioned.mapInArrow(
                    partial(_find_duplicate_windows_by_part, length=length, seed=seed),
                    schema,
                ),
                "windows",
            )
        )

        skewed_cuts = cuts.withColumn(
            "cuts", F.filter("cuts", lambda cut: cut["is_split"])
        ).filter(F.size("cuts") > 0)
        if skewed_cuts.isEmpty():
            break
        spans = join_with_key_prefilter(texts, skewed_cuts, ["doc_id", "start"]).select(
            "doc_id", explode_text_spans("cuts", span_expr)
        )
        if choices == 1:
            # All windows in a span are now identical (e.g. a run of dashes), so truncate it to one window.
            spans = spans.withColumn("text", F.substring("text", 1, length))
        deduplicated = spans.groupBy("part", "text").agg(
            F.min(F.struct("doc_id", "start")).alias("first")
        )
        texts = materialize(deduplicated.select("first.*", "text"), "split-pieces")
        choices = max(1, choices // 5)

    windows = (
        union_all(window_dfs)
        .repartition("doc_id")
        .sortWithinPartitions(*window_dfs[0].columns)
    )
    selected = windows.mapInArrow(
        partial(_prune_redundant_windows, length=length), schema
    )
    positions = selected.selectExpr(
        "stack(2, doc_id, position, twin_doc_id, twin_position) AS (doc_id, position)"
    )
    return positions.groupBy("doc_id").agg(F.collect_set("position").alias("starts"))
