"""Tests for executor-side array code against pure Python reference implementations."""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from findspot.llm.arrays import iter_groups
from findspot.llm.learning import fit_boosted_trees, fit_lasso, sigmoid
from findspot.llm.meetings import union_find
from findspot.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from tests.llm.corpus import reference_components


@settings(deadline=None)
@given(st.lists(st.text("aaaaaB9 \n_\x00é😀", max_size=60), max_size=8))
def test_tokenization_matches_regex_and_hashes_map_one_to_one_to_tokens(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:], ALPHANUMERIC_TABLE)
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    tokens = tokenized.spellings(np.arange(tokenized.bounds[-1])).to_pylist()
    assert (tokens, tokenized.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)), st.integers(1, 6))
def test_iter_groups_preserves_groups_across_batch_boundaries(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    groups = [
        group["key"].to_pylist()
        for group in iter_groups(table.to_batches(batch_size), "key")
    ]
    assert groups == [list(group) for _, group in groupby(sorted(keys))]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_union_find_labels_components_by_lowest_row_index(edges):
    adjacency = np.zeros((20, 20), bool)
    for src, dst in edges:
        adjacency[src, dst] = adjacency[dst, src] = True
    assert dict(enumerate(union_find(adjacency).tolist())) == reference_components(
        range(20), edges
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((2000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_boosted_trees(
        features[:1500],
        labels[:1500],
        trees=20,
        depth=3,
        rate=0.5,
        feature_share=1,
        seed=0,
    )
    assert (
        (sum(tree.predict(features[1500:]) for tree in trees) > 0) == labels[1500:]
    ).mean() > 0.98


def test_lasso_recovers_true_weights_and_zeroes_irrelevant_features():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 12)) < 0.5
    labels = rng.random(20_000) < sigmoid(features[:, :2] @ [2.0, -1.5] + 0.5)
    intercept, weights = fit_lasso(
        features, labels.astype(float), np.ones(20_000), penalty=90
    )
    assert (
        np.allclose([intercept, *weights[:2]], [0.5, 2, -1.5], atol=0.25)
        and not weights[2:].any()
    )
