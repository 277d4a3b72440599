"""Remove long substrings that occur more than once in a corpus (Lee et al., 2022), using suffix ranking."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findspot.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_text_bytes,
    to_list_array,
    rebatch_by_text_size,
)
from findspot.llm.inputs import join_on_doc_id, prepare_texts
from findspot.llm.prefix_doubling import find_tied_suffixes
from findspot.llm.suffix_selection import PART_BYTES, select_suffixes
from findspot.operators.joins import Lookup, lookup_join
from findspot.sources.scratch import materialize_and_cleanup, materialize

REPEAT_BYTES = 200

_MAX_ATTEMPTS = 5


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return ``doc_id, is_first`` for documents whose full text is identical to another document's."""
    digests = materialize(
        texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")), "digests"
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        digests,
        materialize(groups.filter("copies > 1"), "copied"),
        ["digest"],
        spread_by=["doc_id"],
    )
    return materialize(
        duplicates.selectExpr("doc_id", "doc_id = first AS is_first"), "copies"
    )


def _find_repeat_starts(texts: DataFrame, length: int, part_bytes: int) -> DataFrame:
    """Return ``doc_id, starts`` for a set of repeated ``length``-byte substrings that covers all such repeats.

    A candidate suffix that ends up with a unique rank was selected because of a fingerprint collision
    and may have masked a real repeat. In that case, selection is retried with a different seed.
    """
    for seed in range(_MAX_ATTEMPTS):
        select_candidates = partial(select_suffixes, texts, length, seed, part_bytes)
        candidates = materialize_and_cleanup(
            texts.sparkSession, "starts", select_candidates
        )
        tied = find_tied_suffixes(
            materialize(join_on_doc_id(texts, candidates), "chosen-texts"), length
        )
        if tied.count() == (candidates.agg(F.sum(F.size("starts"))).first()[0] or 0):
            starts = F.sort_array(F.collect_list("position")).alias("starts")
            return materialize(tied.groupBy("doc_id").agg(starts), "repeats")
    raise RuntimeError(f"fingerprints collided under {_MAX_ATTEMPTS} seeds")


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove ``width`` bytes at each of a text's sorted ``starts``."""
    for batch in rebatch_by_text_size(batches):
        data, offsets = concat_text_bytes(batch["text"])
        row_indices = batch["starts"].value_parent_indices().to_numpy()
        starts = batch["starts"].flatten().to_numpy()
        ends = starts + batch["width"].to_numpy()[row_indices]
        is_new_span = np.ones(len(starts) + 1, bool)
        is_new_span[1:-1] = (row_indices[1:] != row_indices[:-1]) | (
            starts[1:] > ends[:-1]
        )
        row_indices = row_indices[is_new_span[:-1]]
        starts = starts[is_new_span[:-1]]
        ends = ends[is_new_span[1:]]

        boundaries = np.column_stack(
            [offsets[row_indices] + starts, offsets[row_indices] + ends]
        ).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        removed_counts = np.bincount(row_indices, ends - starts, len(batch)).astype(
            np.int64
        )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(spans, row_indices, len(batch)),
                "kept": to_binary_array(
                    np.frombuffer(data, np.uint8)[keep_mask],
                    offsets - lengths_to_offsets(removed_counts),
                ),
            }
        )


def remove_repeats(
    documents: DataFrame, length: int = REPEAT_BYTES, *, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Remove repeated substrings from each document's UTF-8 bytes and return ``doc_id, n_bytes, spans, kept``.

    A byte is removed if it is part of a ``length``-byte substring that also occurs elsewhere, in the
    same document or another. All occurrences are removed, including overlapping ones, and substrings
    never cross document boundaries. ``spans`` lists the maximal removed ranges as ``start`` and
    exclusive ``end``. ``kept`` holds the remaining bytes; a removal may split a multi-byte character.

    Nothing is removed from null or empty texts, or those shorter than ``length``. The result is exact and
    independent of ``part_bytes``, which limits how much text sharing a passage is processed by one task.
    """
    if length < 1:
        raise ValueError("a repeat needs at least one byte")
    texts = prepare_texts(documents)
    duplicate_lookup = Lookup(
        _find_exact_duplicates(texts.filter(F.length("text") >= length)), ["doc_id"]
    )
    texts = duplicate_lookup.join(texts, "left", spread_by=["doc_id"])
    # Exact duplicates are removed in full, and one copy is enough to find substrings shared with other documents.
    distinct_texts = texts.filter("is_first IS NOT FALSE").drop("is_first")
    texts = join_on_doc_id(
        texts, _find_repeat_starts(distinct_texts, length, part_bytes), "left"
    )
    texts_with_spans = texts.selectExpr(
        "doc_id",
        "text",
        "IF(is_first IS NULL, coalesce(starts, array()), array(0)) AS starts",
        f"IF(is_first IS NULL, {length}, length(text)) AS width",
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start int, end int>>, kept binary"
    return texts_with_spans.mapInArrow(_remove_spans, schema)
