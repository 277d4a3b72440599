"""Tests for near-duplicate text and embedding detection against a brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from findspot.llm import meetings, queries
from findspot.llm.minhash import SIGNATURE_SLOTS, find_near_duplicates, super_minhash
from findspot.llm.spherical_caps import CapFilters, find_similar_embeddings, link_tile
from findspot.sources.local import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    generate_prose,
    reference_components,
)
from tests.support import collect_rows


def brute_force_texts(texts: dict, threshold_pct: int) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = tuple((text or "").encode().lower().split())
        shingles[doc_id] = {
            tokens[i : i + 5] for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    pairs = combinations((doc_id for doc_id in shingles if shingles[doc_id]), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    return {
        doc_id: (len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in reference_components(shingles, edges).items()
    }


def brute_force_vectors(rows: list[tuple], cosine: float) -> dict:
    valid = {
        vec_id: (np.array(vector) / np.linalg.norm(vector), (label, len(vector)))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    pairs = combinations(valid, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if valid[a][1] == valid[b][1] and valid[a][0] @ valid[b][0] >= cosine
    ]
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    roots = reference_components((row[0] for row in rows), edges)
    return {
        vec_id: (degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    }


def test_super_minhash_estimates_jaccard_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(
        1 << 64, size=(400, 120), dtype=np.uint64
    )
    set_ids = np.repeat(np.arange(400), 90)
    left, right = (
        super_minhash(set_ids, subset.ravel(), 400)
        for subset in (elements[:, :90], elements[:, 30:])
    )
    estimates = (left == right).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.005)
        and estimates.var() < 0.7 * 0.25 / SIGNATURE_SLOTS
    )
    assert (super_minhash(set_ids[:90], elements[7, :90], 1) == left[7]).all()


def test_near_duplicates_handles_threshold_boundary_and_edge_case_texts(spark):
    tokens = [f"w{i}" for i in range(24)]
    boundary_texts = [" ".join(tokens), " ".join(tokens[:21]), " ".join(tokens[4:])]
    texts = dict(
        enumerate(
            [
                *boundary_texts,
                "A b",
                "a\tB\n",
                "a b c",
                "a,b",
                "É",
                "é",
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ],
            start=-3,
        )
    )
    actual = collect_by_id(find_near_duplicates(documents(spark, texts), 0.85))
    assert actual == brute_force_texts(texts, 85) and [
        actual[doc_id][1] for doc_id in (-3, -2, -1)
    ] == [-3, -3, -1]


@pytest.mark.usefixtures("many_batches")
def test_dense_and_chained_text_clusters_match_brute_force(spark):
    base_text = generate_prose(150, "crowd")
    chain = [generate_prose(200, "chain")]
    for step in range(25):
        chain.append(mutate_text(chain[-1], 3, step))
    texts = [*(mutate_text(base_text, seed % 6, seed) for seed in range(200)), *chain]
    texts += [base_text[:400] + generate_prose(40, seed) for seed in range(60)]
    random.Random(0).shuffle(texts)
    actual = collect_by_id(
        find_near_duplicates(documents(spark, texts), block_documents=70)
    )
    assert actual == brute_force_texts(dict(enumerate(texts)), 80)


def test_near_duplicates_query_matches_brute_force(spark, small_dir):
    texts = collect_by_id(
        queries.read_corpus_table(spark, small_dir, "documents").select(
            "doc_id", "text"
        )
    )
    assert collect_by_id(
        queries.near_duplicates(spark, small_dir)
    ) == brute_force_texts(texts, 85)


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_tiles_are_bounded_and_cover_only_cross_component_candidates_once(spark):
    rng = random.Random(0)
    buckets = {
        node: {0 if node < 70 else 1, *rng.sample(range(2, 60), 2)}
        for node in range(90)
    }
    rows = [(bucket, node, 0.1) for node in buckets for bucket in buckets[node]]
    nodes_df = meetings.find_candidate_nodes(
        create_small_dataframe(spark, rows, "bucket bigint, node bigint, load double")
    )
    components_df = create_small_dataframe(
        spark, [(node, 5) for node in range(40)], "node bigint, team bigint"
    )
    tiles, pair_counts = defaultdict(list), Counter()
    for node, tile, side in sorted(
        collect_rows(meetings.build_exhaustive_tiles(nodes_df, components_df))
    ):
        tiles[tile].append((node, side))
    for members in tiles.values():
        pair_counts.update(
            (a, b)
            for (a, side_a), (b, side_b) in combinations(members, 2)
            if side_a != side_b or side_a == meetings.BOTH_SIDES
        )
    assert all(
        pair_counts[a, b] == (b >= 40)
        for a, b in combinations(buckets, 2)
        if buckets[a] & buckets[b]
    )
    assert max(map(len, tiles.values())) < 40


def test_list_decoding_returns_exactly_the_filters_meeting_cap_threshold():
    filters = CapFilters(64, 1, cosine=0.99, recall=0.9, seed=0)
    vectors = np.random.default_rng(0).standard_normal((10, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for vector, filter_ids in zip(
        vectors @ filters.rotation, filters.passed_by(vectors).to_pylist()
    ):
        block_scores = np.einsum(
            "bcwd,bd->cbw",
            filters.codebooks,
            vector.reshape(len(filters.codebooks), -1),
        )
        filter_scores = np.concatenate(
            [sum(np.ix_(*code)).ravel() for code in block_scores]
        )
        assert filter_ids == np.flatnonzero(filter_scores >= filters.height).tolist()


@pytest.mark.parametrize(
    ("dimensions", "vectors"), [(3, 100), (64, 10**4), (200, 10**6), (3072, 10**8)]
)
def test_pairs_at_cosine_threshold_share_a_filter(dimensions, vectors):
    filters = CapFilters(dimensions, vectors, cosine=0.93, recall=0.999, seed=0)
    planes = np.linalg.qr(
        np.random.default_rng(1).standard_normal((400, dimensions, 2))
    )[0]
    left, right = (
        filters.passed_by(planes @ direction).to_pylist()
        for direction in ([1, 0], [0.93, math.sqrt(1 - 0.93**2)])
    )
    assert sum(bool(set(a) & set(b)) for a, b in zip(left, right)) >= 396


@pytest.mark.usefixtures("many_batches")
def test_clustered_duplicate_and_invalid_embeddings_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((30, 24))
    vectors = [
        (centroids[max(0, n % 60 - 30)] + rng.normal(0, n % 4 / 10, 24)).tolist()
        for n in range(360)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 0.0],
        [2.0, -0.0],
        [5.0],
    ]
    labeled_vectors = [
        *((vector, n % 7 // 5) for n, vector in enumerate(vectors)),
        *product(edge_cases * 2, [1, None]),
    ]
    rows = [(vec_id, *pair) for vec_id, pair in enumerate(labeled_vectors)]
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )
    embeddings_df = embeddings_df.selectExpr("*", "1 AS node")
    result_df = find_similar_embeddings(
        embeddings_df.union(embeddings_df.filter("vec_id < 5")),
        recall=0.999999,
        block_vectors=32,
    )
    assert collect_by_id(result_df) == brute_force_vectors(rows, 0.93)


def test_link_tile_does_not_link_vectors_of_different_dimensions():
    vectors = [[1.0, 2.0], [1.0, 2.0, 0.0], [2.0, 4.0]]
    tile_columns = {
        "node": [1, 2, 3],
        "scope": [7, 8, 7],
        "copies": [1, 1, 5],
        "side": [meetings.BOTH_SIDES] * 3,
    }
    links = link_tile(pa.record_batch({**tile_columns, "embedding": vectors}), 0.93)
    assert links.to_pydict() == {"node": [1, 3], "root": [1, 1], "partners": [5, 1]}


def test_similar_embeddings_returns_no_rows_for_empty_input(spark):
    empty_df = create_small_dataframe(
        spark, [], "vec_id bigint, embedding array<float>"
    )
    assert find_similar_embeddings(empty_df, label=None).count() == 0
