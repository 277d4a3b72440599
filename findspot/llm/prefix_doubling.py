"""Rank suffixes by prefix doubling (Manber and Myers, 1993), with one distributed sort per round.

A position's rank identifies the prefix of its suffix. Each round sorts pairs of a position's rank and
the rank at a fixed offset after it, then reranks the sorted pairs, which doubles the prefix length that
ranks represent. A position is dropped as soon as its rank is unique. Rows are range-partitioned by pair
*and* position, so a very frequent string is spread over many tasks and does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from findspot.llm.inputs import explode_text_spans
from findspot.sources.scratch import IterationCheckpoint, materialize

# Maximum length of the raw byte prefixes sorted in the first round.
_INITIAL_PREFIX_BYTES = 32

_POSITION_COLUMNS = ["doc_id", "position", "last_round"]
_RANK_BITS_PER_TASK = 36


def _prefix_lengths(length: int) -> list[int]:
    """Return the prefix length ranked in each round. Each is at most twice the previous one."""
    return (
        [length]
        if length <= _INITIAL_PREFIX_BYTES
        else [*_prefix_lengths((length + 1) // 2), length]
    )


def _build_initial_prefixes(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return the initial byte prefix at each of ``starts`` and at every position paired with them in later rounds.

    ``last_round`` is the last round in which a position needs a rank.
    """

    def tag_positions(positions: str, last_round: int) -> str:
        return f"transform({positions}, position -> struct(position, {last_round} AS last_round))"

    df = texts.withColumn("places", F.expr(tag_positions("starts", len(lengths) - 1)))
    for last_round, (prev_len, next_len) in reversed(
        list(enumerate(pairwise(lengths)))
    ):
        df = df.selectExpr(
            "*",
            f"array_except(transform(starts, at -> at + {next_len - prev_len}), starts) AS more",
        )
        positions_expr = f"places || {tag_positions('more', last_round)} AS places"
        df = df.selectExpr("doc_id", "text", "starts || more AS starts", positions_expr)
    prefix_expr = f"substring(bytes, place.position + 1, {lengths[0]})"
    struct_expr = f"struct(place.position AS position, place.last_round AS last_round, {prefix_expr} AS prefix)"
    return df.select("doc_id", explode_text_spans("places", struct_expr))


def _rank_sorted_slice(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Dense-rank one sorted partition and yield the rows that are ``tied`` with an adjacent row.

    The first and last rows may tie across partitions, so they are always yielded, with their key in ``edge``.
    """

    def build_batch(
        rows: pa.RecordBatch, ranks: np.ndarray, tied: np.ndarray, is_boundary: bool
    ) -> pa.RecordBatch:
        boundary_key = (
            pa.array([str(rows.select(keys).to_pylist())])
            if is_boundary
            else pa.nulls(len(rows), pa.string())
        )
        return pa.record_batch(
            [*rows.select(_POSITION_COLUMNS).columns, ranks, tied, boundary_key],
            [*_POSITION_COLUMNS, "rank", "tied", "edge"],
        )

    # Carry over the last row of each batch, since it may tie with the first row of the next.
    carryover, at_start = [], True
    ranks, tied = np.array(
        [TaskContext.get().partitionId() << _RANK_BITS_PER_TASK]
    ), np.array([False])
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        key_matches = (
            pc.equal(rows[key][1:], rows[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        )
        same_as_prev = np.logical_and.reduce(list(key_matches))
        ranks = ranks[-1] + np.append(0, np.cumsum(~same_as_prev))
        tied = np.append(tied[-1], same_as_prev) | np.append(same_as_prev, False)
        emit_mask = np.append(tied[:-1], False)
        if at_start and len(rows) > 1:
            yield build_batch(rows[:1], ranks[:1], tied[:1], True)
            emit_mask[0] = at_start = False
        yield build_batch(
            rows.filter(emit_mask), ranks[emit_mask], tied[emit_mask], False
        )
        carryover = [rows[-1:]]
    if carryover:
        yield build_batch(carryover[0], ranks[-1:], tied[-1:], True)


def _rerank(
    df: DataFrame, keys: Sequence[str], table: IterationCheckpoint
) -> DataFrame:
    """Return the rows with duplicate ``keys``, assigning the same ``rank`` to equal keys."""
    schema = "doc_id bigint, position int, last_round int, rank bigint, tied boolean, edge string"
    sorted_df = (
        df.select(*keys, *_POSITION_COLUMNS)
        .repartitionByRange(*keys, "doc_id", "position")
        .sortWithinPartitions(*keys)
    )
    ranked = table.replace(
        sorted_df.mapInArrow(partial(_rank_sorted_slice, keys=keys), schema)
    )

    # Safe to broadcast: each partition has at most two boundary rows, regardless of the data.
    boundaries = (
        ranked.filter("edge IS NOT NULL")
        .groupBy("edge")
        .agg(F.collect_set("rank").alias("ranks"))
    )
    rank_map = boundaries.filter(F.size("ranks") > 1).selectExpr(
        "explode(ranks) AS rank", "array_min(ranks) AS united"
    )
    ranked = ranked.join(
        F.broadcast(materialize(rank_map, "edges")), "rank", "left"
    ).filter("tied OR united IS NOT NULL")
    return ranked.select(*_POSITION_COLUMNS, F.coalesce("united", "rank").alias("rank"))


def find_tied_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Return ``doc_id, position, rank`` for suffixes that share their first ``length`` bytes with another suffix.

    ``texts`` has ``doc_id``, binary ``text``, and ``starts``: the distinct zero-based positions of the
    suffixes to rank. Each suffix must be at least ``length`` bytes long. Equal prefixes get equal ranks.
    """
    lengths = _prefix_lengths(length)
    checkpoint = IterationCheckpoint("ranks")
    ranks = _rerank(_build_initial_prefixes(texts, lengths), ["prefix"], checkpoint)
    for round_index, (prev_len, next_len) in enumerate(pairwise(lengths), start=1):
        offset_window = (
            Window.partitionBy("doc_id")
            .orderBy("position")
            .rangeBetween(next_len - prev_len, next_len - prev_len)
        )
        pairs = ranks.withColumn("next_rank", F.first("rank").over(offset_window))
        pairs = pairs.filter(
            (F.col("last_round") >= round_index) & F.col("next_rank").isNotNull()
        )
        ranks = _rerank(pairs, ["rank", "next_rank"], checkpoint)
    return ranks.drop("last_round")
