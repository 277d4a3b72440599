"""Cluster near-duplicate embeddings with spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their inner product exceeds the cap threshold. Each
direction in a product code concatenates one random codeword per block of coordinates, so the few
filters that a vector passes can be enumerated without scanning the rest. Vectors that share a filter
and a label are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findspot.llm.arrays import to_list_array
from findspot.llm.inputs import deduplicate_by_id
from findspot.llm.meetings import (
    FIRST_SIDE,
    SECOND_SIDE,
    compare_tiles,
    build_exhaustive_tiles,
    find_candidate_nodes,
    union_find,
    with_component_ids,
)
from findspot.operators.joins import lookup_join
from findspot.sources.scratch import materialize

COSINE_THRESHOLD = 0.93

# Fewer blocks mean fewer filters per vector, but more codewords to score in each block.
_MIN_BLOCKS = 3
_MAX_CODEWORDS = 1024

# For filtering, shorter vectors are rotated into the minimum dimension and longer ones projected to the maximum.
_LEAST_DIMENSIONS, _MOST_DIMENSIONS = 64, 192

_FILTERS_PER_CODE = 1
_TRIAL_PAIRS = 500
_TRIAL_CODES = 16
_MAX_SCORES_PER_BATCH = 1 << 20


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors. Dividing by the largest magnitude first avoids overflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _pad_and_normalize(embeddings: pa.Array) -> np.ndarray:
    """Return unit vectors, zero-padded to equal length because bucket collisions can mix dimensions in one tile."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    vectors = np.zeros((len(lengths), lengths.max()))
    vectors[np.arange(lengths.max()) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return _normalize_rows(vectors)


def _cap_threshold(dimensions: int, fraction: float) -> float:
    """Return the inner product with a fixed direction that the given ``fraction`` of all unit vectors exceeds."""
    thresholds = np.linspace(1, -1, 20_001)
    tail_mass = np.cumsum((1 - thresholds**2) ** ((dimensions - 3) / 2))
    return float(thresholds[np.searchsorted(tail_mass, fraction * tail_mass[-1])])


class CapFilters:
    """Independent product codes sized for about ``num_vectors`` vectors of the same dimension.

    Code size scales with the table, so a vector shares a filter with fewer than one unrelated vector
    on average. The number of codes is calibrated on random pairs with similarity exactly ``cosine``,
    so that such a pair shares a filter with probability ``recall``.
    """

    def __init__(
        self, dimensions: int, num_vectors: int, cosine: float, recall: float, seed: int
    ):
        rng = np.random.default_rng([seed, dimensions])
        num_filters = 256 * max(num_vectors, 16)
        num_blocks = max(_MIN_BLOCKS, math.ceil(math.log(num_filters, _MAX_CODEWORDS)))
        num_codewords = math.ceil(num_filters ** (1 / num_blocks))
        block_dim = math.ceil(
            min(max(dimensions, _LEAST_DIMENSIONS), _MOST_DIMENSIONS) / num_blocks
        )
        basis = np.linalg.qr(
            rng.standard_normal(
                sorted((num_blocks * block_dim, dimensions), reverse=True)
            )
        )[0]
        self.rotation = basis if len(basis) == dimensions else basis.T
        if dimensions > num_blocks * block_dim:
            # Allow for the approximate error that projection introduces in cosine similarity.
            cosine -= (1 - cosine**2) / math.sqrt(num_blocks * block_dim)
        self.height = _cap_threshold(
            num_blocks * block_dim, _FILTERS_PER_CODE / num_codewords**num_blocks
        )

        def sample_codebooks(num_codes: int) -> np.ndarray:
            codebooks = _normalize_rows(
                rng.standard_normal((num_blocks, num_codes, num_codewords, block_dim))
            ) / math.sqrt(num_blocks)
            return codebooks.astype(np.float32)

        self.codebooks = sample_codebooks(_TRIAL_CODES)
        self.codebooks = sample_codebooks(
            math.ceil(math.log1p(-recall) / math.log1p(-self._catch_rate(cosine, rng)))
        )

    def _catch_rate(self, cosine: float, rng: np.random.Generator) -> float:
        """Estimate the probability that a pair with this cosine similarity shares a filter in a single code."""
        num_blocks, num_codes, num_codewords, block_dim = self.codebooks.shape
        anchors, orthogonal = _normalize_rows(
            rng.standard_normal((2, _TRIAL_PAIRS, num_blocks * block_dim))
        )
        orthogonal = _normalize_rows(
            orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbors = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        matches = [
            set(zip(*(array.tolist() for array in self._decode(vectors))))
            for vectors in (anchors, neighbors)
        ]
        collisions = {
            (pair, filter_id // num_codewords**num_blocks)
            for pair, filter_id in matches[0] & matches[1]
        }
        return (len(collisions) + 1) / (_TRIAL_PAIRS * num_codes + 2)

    def _decode(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find matching row indices and filter ids block by block, pruning branches that cannot reach the threshold."""
        num_blocks, num_codes, num_codewords, block_dim = self.codebooks.shape
        subvectors = (
            rotated.astype(np.float32)
            .reshape(-1, num_blocks, block_dim)
            .transpose(1, 0, 2)
        )
        scores = (
            subvectors
            @ self.codebooks.reshape(num_blocks, -1, block_dim).transpose(0, 2, 1)
        ).reshape(num_blocks, -1, num_codewords)
        max_scores = scores.max(axis=2)
        candidates = np.flatnonzero(max_scores.sum(axis=0) >= self.height)
        partial_scores = np.zeros(len(candidates), np.float32)
        filter_ids = candidates % num_codes
        for block in range(num_blocks):
            required_scores = (
                self.height
                - partial_scores
                - max_scores[block + 1 :, candidates].sum(axis=0)
            )
            branch, codeword = np.nonzero(
                scores[block, candidates] >= required_scores[:, None]
            )
            candidates = candidates[branch]
            filter_ids = filter_ids[branch] * num_codewords + codeword
            partial_scores = (
                partial_scores[branch] + scores[block, candidates, codeword]
            )
        return candidates // num_codes, filter_ids

    def passed_by(self, unit_vectors: np.ndarray) -> pa.Array:
        """Return the ids of all filters that each unit vector passes."""
        batch_size = max(
            1, _MAX_SCORES_PER_BATCH // math.prod(self.codebooks.shape[:3])
        )
        results = []
        for start in range(0, len(unit_vectors), batch_size):
            batch = unit_vectors[start : start + batch_size]
            row_indices, filter_ids = self._decode(
                _normalize_rows(batch @ self.rotation)
            )
            results.append(to_list_array(filter_ids, row_indices, len(batch)))
        return pa.concat_arrays(results)


def _assign_filters(
    batches: Iterable[pa.RecordBatch], filters: Mapping[int, CapFilters]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"])
        for length in pc.unique(lengths).to_pylist():
            rows = batch.filter(pc.equal(lengths, length))
            filter_ids = filters[length].passed_by(
                _pad_and_normalize(rows["embedding"])
            )
            yield rows.select(["node", "scope"]).append_column("filters", filter_ids)


def link_tile(tile: pa.RecordBatch, cosine: float) -> pa.RecordBatch:
    """Return the neighbor count and tile-local component root for each vector with links in the tile."""
    unit_vectors = _pad_and_normalize(tile["embedding"])
    sides = tile["side"].to_numpy()
    scopes = tile["scope"].to_numpy()
    nodes = tile["node"].to_numpy()
    left = np.flatnonzero(sides != SECOND_SIDE)
    right = np.flatnonzero(sides != FIRST_SIDE)
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= cosine
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = is_similar & (scopes[left, None] == scopes[right])
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    neighbor_counts = np.einsum("ij,j->i", adjacency, tile["copies"].to_numpy())
    links = pa.record_batch(
        {
            "node": nodes,
            "root": nodes[union_find(adjacency)],
            "partners": neighbor_counts,
        }
    )
    return links.filter(neighbor_counts > 0)


def find_similar_embeddings(
    embeddings: DataFrame,
    cosine: float = COSINE_THRESHOLD,
    label: str | None = "label",
    *,
    recall: float = 0.999,
    block_vectors: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``vec_id, embedding`` rows by similarity and return ``vec_id, n_links, component_id, kept`` for each.

    Two vectors are linked if they have the same dimension and the same non-null ``label`` (pass None to
    ignore labels), and their double-precision cosine similarity is at least ``cosine``. ``n_links`` counts
    a vector's direct links, ``component_id`` is the smallest id in its connected component, and ``kept``
    marks the vector with that id. Null, empty and zero vectors, and those with a null or non-finite
    element, are never linked.

    There are no false positives. A pair exactly at the threshold is found with probability ``recall``, more
    similar pairs with higher probability, and identical vectors always. Buckets are never truncated: large
    ones are compared in tiles of ``block_vectors`` by ``block_vectors``, which return counts rather than pairs.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "cosine must lie above 0 and up to 1, and recall between 0 and 1"
        )
    df = embeddings.select(
        F.col("vec_id").cast("bigint"), "embedding", F.col(label) if label else F.lit(0)
    )
    df = deduplicate_by_id(
        df.toDF("vec_id", "embedding", "label"), "vec_id", "embedding", "label"
    )
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = df.filter(
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    distinct_df = valid_df.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    distinct_df = materialize(
        distinct_df.withColumn("scope", F.xxhash64("label", F.size("embedding"))),
        "vectors",
    )

    scope_counts = distinct_df.groupBy(
        "scope", F.size("embedding").alias("length")
    ).count()
    max_counts = scope_counts.groupBy("length").agg(F.max("count")).collect()
    filters = {
        length: CapFilters(length, num_vectors, cosine, recall, seed)
        for length, num_vectors in max_counts
    }
    assignments = distinct_df.select("node", "scope", "embedding").mapInArrow(
        partial(_assign_filters, filters=filters),
        "node bigint, scope bigint, filters array<bigint>",
    )
    members = materialize(assignments, "filters").select(
        "node", "scope", F.explode("filters").alias("filter")
    )
    # Filter ids are small, so bucket ids within a scope share their high bytes and compress well in a shuffle.
    bucket = F.expr("scope ^ filter AS bucket")
    load = F.lit(1 / block_vectors).alias("load")
    tiles = build_exhaustive_tiles(
        find_candidate_nodes(members.select(bucket, "node", load))
    )
    compare = partial(link_tile, cosine=cosine)
    links = compare_tiles(
        tiles,
        distinct_df.drop("label"),
        compare,
        "node bigint, root bigint, partners bigint",
    )

    df = lookup_join(
        df,
        distinct_df.filter("copies > 1"),
        ["label", "embedding"],
        "left",
        spread_by=["vec_id"],
    )
    df = df.select("vec_id", F.coalesce("node", "vec_id").alias("node"), "copies")
    neighbor_counts = materialize(
        links.groupBy("node").agg(F.sum("partners").alias("partners")), "partners"
    )
    df = lookup_join(df, neighbor_counts, ["node"], "left", spread_by=["vec_id"])
    n_links = F.coalesce("partners", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    clustered_df = with_component_ids(df, "vec_id", links)
    return clustered_df.select(
        "vec_id", n_links.alias("n_links"), "component_id", "kept"
    )
