"""Tests for benchmark contamination detection against a brute-force n-gram search."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from findspot.llm import queries
from findspot.llm.decontamination import find_benchmark_passages
from findspot.sources.local import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support import collect_rows


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(texts: dict, items: list[tuple], window: int) -> dict:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            ngram_index[tokens[start : start + window]].add(item_id)
    results = {}
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in texts.items():
        tokens = split(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    hits.update(range(start, start + length))
                    matched_ids |= ngram_index[tokens[start : start + length]]
        results[doc_id] = (len(tokens), sorted(hits), sorted(matched_ids - {None}))
    return results


def hash_item_ids(item_ids: list[int]) -> str:
    return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()


def run_passage_search(spark, texts, items, *args) -> dict:
    benchmark = create_small_dataframe(spark, items, "item_id bigint, text string")
    return collect_by_id(
        find_benchmark_passages(documents(spark, texts), benchmark, *args)
    )


@pytest.fixture(params=["in_tasks", "joined"])
def either_plan(request) -> None:
    """Run the test with both the broadcast plan (small benchmarks) and the join plan (large benchmarks)."""
    if request.param == "joined":
        request.getfixturevalue("nothing_fits_broadcast")


@pytest.mark.usefixtures("many_batches", "either_plan")
@pytest.mark.parametrize("window", [10, 6, 1])
def test_finds_all_overlapping_matches(spark, window):
    rng = random.Random(window)

    def generate_text(length: int) -> str:
        return "".join(
            rng.choice(["ab", "AB", "Éa"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(length)
        )

    texts = dict(
        enumerate(
            [*(generate_text(rng.randrange(200)) for _ in range(150)), *EDGE_CASE_TEXTS]
        )
    )
    items = [
        *enumerate(generate_text(rng.randrange(4, 16)) for _ in range(30)),
        (40, "X"),
        (41, "😀 İß"),
        (42, None),
        (43, "?"),
    ]
    items += [items[0], (99, items[1][1]), (None, "side"), (2, "nul")]
    assert run_passage_search(spark, texts, items, window) == brute_force(
        texts, items, window
    )


def test_windows_do_not_cross_document_boundaries(spark):
    results = run_passage_search(spark, ["a b", "c", "A-b-C"] * 4, [(7, "a b c")])
    assert [results[doc_id] for doc_id in range(12)] == [
        (2, [], []),
        (1, [], []),
        (3, [0, 1, 2], [7]),
    ] * 4


@pytest.mark.usefixtures("either_plan")
def test_handles_empty_benchmark_or_corpus(spark):
    assert run_passage_search(spark, ["a b"], []) == {0: (2, [], [])}
    assert run_passage_search(spark, [], [(1, "a")]) == {}


def test_contamination_report_matches_brute_force(spark, medium_dir):
    texts = collect_by_id(
        queries.read_corpus_table(spark, medium_dir, "documents").select(
            "doc_id", "text"
        )
    )
    expected = brute_force(
        texts,
        collect_rows(queries.read_corpus_table(spark, medium_dir, "benchmark")),
        10,
    )
    assert any(hits for _, hits, _ in expected.values())
    assert collect_by_id(queries.benchmark_contamination(spark, medium_dir)) == {
        doc_id: (num_words, len(hits), len(ids), hash_item_ids(ids), bool(hits))
        for doc_id, (num_words, hits, ids) in expected.items()
    }
