"""Group near-duplicate documents with SuperMinHash signatures (Ertl, 2017).

Documents with identical shingle sets are merged first. The remaining signatures are split into LSH bands,
documents that share a band are compared on their full sets, and verified pairs form connected components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findspot.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    concat_ranges,
    run_offsets,
    slice_by_size,
    rebatch_by_text_size,
)
from findspot.llm.inputs import prepare_texts, exclude_documents
from findspot.llm.meetings import (
    compare_tiles,
    compute_components,
    build_exhaustive_tiles,
    build_sampled_tiles,
    find_candidate_nodes,
    union_find,
    with_component_ids,
)
from findspot.llm.words import WHITESPACE_SPLIT_TABLE, TokenizedTexts
from findspot.operators.joins import lookup_join
from findspot.sources.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# A prime, so that stepping through the slots by any stride visits each of them once.
SIGNATURE_SLOTS = 257

_BLOCK_DOCUMENTS = 1024
_SHINGLES_PER_LOAD_UNIT = 512
_MAX_CELLS_PER_BATCH = 1 << 20


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of each text's distinct shingles, sorted by index and hash."""
    doc_indices, shingles = TokenizedTexts(texts, WHITESPACE_SPLIT_TABLE).shingles(
        words
    )
    offsets = run_offsets(doc_indices)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles), bool)
    is_new[1:] = shingles[1:] != shingles[:-1]
    is_new[offsets[:-1]] = True
    return doc_indices[is_new], shingles[is_new]


def super_minhash(
    set_indices: np.ndarray, elements: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute one signature per set. Two signatures match in a slot with probability equal to the Jaccard similarity.

    Every element has its own permutation of the slots, defined by a start and a stride. Its value for the
    slot of rank ``j`` is ``j`` plus a random fraction. Since one element cannot have a low value in every slot,
    the minima are spread more evenly than with independent hashes, which lowers the variance. Ranks are
    processed in ascending order, and a set is done once no slot is empty, as later values are always larger.
    """
    empty = np.iinfo(np.uint64).max
    fraction_bits = np.uint64(54)
    signatures = np.full((num_sets, SIGNATURE_SLOTS), empty)
    hashes = mix64(elements + GOLDEN_GAMMA)
    starts = hashes.astype(np.uint32) % SIGNATURE_SLOTS
    strides = (hashes >> np.uint64(32)).astype(np.uint32) % (SIGNATURE_SLOTS - 1) + 1
    multipliers = mix64(
        np.arange(1, SIGNATURE_SLOTS + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ) | np.uint64(1)
    next_rank = 0
    while len(elements):
        ranks = np.arange(
            next_rank,
            min(next_rank + 1 + next_rank // 4, SIGNATURE_SLOTS),
            dtype=np.uint32,
        )[:, None]
        values = (elements * multipliers[ranks]) >> (np.uint64(64) - fraction_bits)
        values |= ranks.astype(np.uint64) << fraction_bits
        slots = (
            set_indices * SIGNATURE_SLOTS + (starts + ranks * strides) % SIGNATURE_SLOTS
        )
        np.minimum.at(signatures.reshape(-1), slots.ravel(), values.ravel())
        next_rank += len(ranks)
        active = (signatures.max(axis=1) == empty)[set_indices]
        set_indices = set_indices[active]
        elements = elements[active]
        starts = starts[active]
        strides = strides[active]
    return signatures


def slots_per_band(similarity: float, false_negative_rate: float) -> int:
    """Return the largest band size that stays within ``false_negative_rate`` for pairs at exactly ``similarity``."""
    band_sizes = range(1, SIGNATURE_SLOTS + 1)
    return max(
        (
            n
            for n in band_sizes
            if (1 - similarity**n) ** (SIGNATURE_SLOTS // n) <= false_negative_rate
        ),
        default=1,
    )


def _compute_band_hashes(
    batches: Iterable[pa.RecordBatch], words: int, band_slots: int
) -> Iterator[pa.RecordBatch]:
    num_bands = SIGNATURE_SLOTS // band_slots
    for batch in rebatch_by_text_size(batches):
        doc_indices, shingles = shingle_sets(batch["text"], words)
        slots = mix64(
            super_minhash(doc_indices, shingles, len(batch))
            + np.arange(SIGNATURE_SLOTS, dtype=np.uint64) * GOLDEN_GAMMA
        )
        band_hashes = (
            slots[:, : num_bands * band_slots]
            .reshape(-1, band_slots)
            .sum(axis=1)
            .view(np.int64)
        )
        digests = np.zeros((2, len(batch)), np.uint64)
        np.add.at(digests[0], doc_indices, shingles)
        np.add.at(digests[1], doc_indices, mix64(shingles))
        row_offsets = np.arange(len(batch) + 1, dtype=np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.bincount(doc_indices, minlength=len(batch)),
                "digest": to_binary_array(digests.T.tobytes(), 16 * row_offsets),
                "bands": pa.ListArray.from_arrays(num_bands * row_offsets, band_hashes),
            }
        )


def _intersection_sizes(
    set_indices: np.ndarray, shingles: np.ndarray, num_sets: int
) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using a matrix product for frequent shingles."""
    order = np.argsort(shingles)
    postings = set_indices[order]
    offsets = run_offsets(shingles[order])
    starts, sizes = offsets[:-1], np.diff(offsets)
    intersections = np.zeros((num_sets, num_sets), np.int32)

    is_frequent = sizes > max(1, num_sets // 32)
    frequent = np.flatnonzero(is_frequent)
    for start in range(
        0, len(frequent), step := max(1, _MAX_CELLS_PER_BATCH // num_sets)
    ):
        chunk = frequent[start : start + step]
        incidence = np.zeros((num_sets, len(chunk)), np.float32)
        incidence[
            postings[concat_ranges(starts[chunk], sizes[chunk])],
            np.repeat(np.arange(len(chunk)), sizes[chunk]),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)

    rare = np.flatnonzero(~is_frequent & (sizes > 1))
    for chunk in (
        rare[chunk_slice]
        for chunk_slice in slice_by_size(sizes[rare] ** 2, _MAX_CELLS_PER_BATCH)
    ):
        shingle_ids = np.repeat(chunk, sizes[chunk])
        left = np.repeat(
            postings[concat_ranges(starts[chunk], sizes[chunk])], sizes[shingle_ids]
        )
        np.add.at(
            intersections.reshape(-1),
            left * num_sets
            + postings[concat_ranges(starts[shingle_ids], sizes[shingle_ids])],
            np.int32(1),
        )
    return intersections


def _link_tile(
    tile: pa.RecordBatch, words: int, similarity: Fraction
) -> pa.RecordBatch:
    """Return one edge per non-root document, giving the same components as all of the tile's verified pairs."""
    doc_indices, shingles = shingle_sets(tile["text"], words)
    sizes = np.bincount(doc_indices, minlength=len(tile))
    intersections = _intersection_sizes(doc_indices, shingles, len(tile))
    adjacency = np.empty(intersections.shape, bool)
    for rows in slice_by_size(np.full(len(tile), len(tile)), _MAX_CELLS_PER_BATCH):
        overlap = intersections[rows].astype(np.int64)
        adjacency[rows] = (
            overlap * similarity.denominator
            >= (sizes[rows, None] + sizes - overlap) * similarity.numerator
        )
    nodes = tile["node"].to_numpy()
    roots = nodes[union_find(adjacency)]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _find_large_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, team`` for components larger than one block, where ``team`` is the component id."""
    members = compute_components(edges).toDF("node", "team")
    component_loads = (
        members.join(nodes, "node").groupBy("team").agg(F.sum("load").alias("load"))
    )
    large_components = materialize(
        component_loads.filter("load > 1").select("team"), "teams"
    )
    return lookup_join(members, large_components, ["team"], spread_by=["node"])


def find_near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    *,
    false_negative_rate: float = 5e-6,
    block_documents: int = _BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for each document.

    Texts are split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct shingles
    of ``shingle_words`` words, or the whole sequence if it is shorter. Two documents are connected if the
    Jaccard similarity of their sets is at least ``similarity``. ``component_id`` is the smallest id in the
    connected component, and that document is ``kept``. A text that is null or has no words matches nothing.

    A pair exactly at the threshold is missed with probability at most ``false_negative_rate``, and a more
    similar pair far less often. Buckets are not capped: a task compares about ``block_documents`` documents
    (fewer if they are long) with as many others. Large clusters are first connected by a cheap sampled
    pass, which avoids comparing all pairs of their members.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity must lie above 0 and up to 1, and a shingle needs at least one word"
        )
    texts = prepare_texts(documents)
    compute_sketches = partial(
        _compute_band_hashes,
        words=shingle_words,
        band_slots=slots_per_band(similarity, false_negative_rate),
    )
    schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
    sketches = materialize(texts.mapInArrow(compute_sketches, schema), "sketches")
    digest_groups = sketches.filter("n_shingles > 0").groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    duplicate_sets = materialize(
        digest_groups.filter("copies > 1").drop("copies"), "copied-sets"
    )
    sketches = lookup_join(
        sketches, duplicate_sets, ["digest"], "left", spread_by=["doc_id"]
    )
    sketches = sketches.withColumn("node", F.coalesce("node", "doc_id"))

    load = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_LOAD_UNIT) / block_documents,
        F.lit(0.5),
    )
    distinct_sketches = sketches.filter("node = doc_id AND n_shingles > 0")
    nodes = find_candidate_nodes(
        distinct_sketches.select(
            F.explode("bands").alias("bucket"), "node", load.alias("load")
        )
    )
    candidates = lookup_join(
        texts.toDF("node", "text"),
        nodes.select("node"),
        ["node"],
        "semi",
        spread_by=["node"],
    )
    verify_tiles = partial(
        compare_tiles,
        contents=materialize(candidates, "candidates"),
        compare=partial(
            _link_tile,
            words=shingle_words,
            similarity=Fraction(similarity).limit_denominator(),
        ),
        schema="node bigint, root bigint",
    )

    large_group_nodes = nodes.filter("crowd > 1")
    if large_group_nodes.isEmpty():
        edges = verify_tiles(build_exhaustive_tiles(nodes))
    else:
        edges = verify_tiles(build_sampled_tiles(large_group_nodes))
        edges = edges.union(
            verify_tiles(
                build_exhaustive_tiles(
                    nodes, _find_large_components(large_group_nodes, edges)
                )
            )
        )
    clustered = with_component_ids(sketches, "doc_id", edges)
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns."""
    return exclude_documents(
        documents,
        find_near_duplicates(documents, similarity, shingle_words).filter("NOT kept"),
    )
