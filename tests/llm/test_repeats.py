"""Tests for repeated substring removal against a brute-force count of sliding windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from findspot.llm import queries, suffix_selection
from findspot.llm.inputs import prepare_texts
from findspot.llm.prefix_doubling import find_tied_suffixes
from findspot.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    generate_prose,
)
from tests.support import collect_rows


def windows(texts: dict, length: int) -> dict:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        (doc_id, offset): data[offset : offset + length]
        for doc_id, data in encoded.items()
        for offset in range(len(data) - length + 1)
    }


def brute_force(texts: dict, length: int) -> dict:
    encoded = {
        doc_id: np.frombuffer((text or "").encode(), np.uint8)
        for doc_id, text in texts.items()
    }
    removal_masks = {doc_id: np.zeros(len(encoded[doc_id]), bool) for doc_id in texts}
    all_windows = windows(texts, length)
    counts = Counter(all_windows.values())
    for (doc_id, offset), window in all_windows.items():
        if counts[window] > 1:
            removal_masks[doc_id][offset : offset + length] = True
    results = {}
    for doc_id, mask in removal_masks.items():
        spans = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id] = (
            len(mask),
            [{"start": start, "end": end} for start, end in spans],
            encoded[doc_id][~mask].tobytes(),
        )
    return results


@pytest.mark.usefixtures("many_batches")
def test_suffix_ranks_are_equal_iff_prefixes_match(spark):
    rng = random.Random(0)
    texts = {
        doc_id: "".join(rng.choices(["a" * 40, "ab" * 9, "b"], k=9))
        for doc_id in range(8)
    } | {8: "a" * 400}
    all_starts_df = prepare_texts(documents(spark, texts)).selectExpr(
        "*", "sequence(0, length(text) - 67) AS starts"
    )
    ranks = {
        (doc_id, offset): rank
        for doc_id, offset, rank in collect_rows(
            find_tied_suffixes(all_starts_df.filter("length(text) >= 67"), 67)
        )
    }
    all_windows = windows(texts, 67)
    counts = Counter(all_windows.values())
    assert set(ranks) == {
        position for position, window in all_windows.items() if counts[window] > 1
    }
    ranked_windows = {(rank, all_windows[position]) for position, rank in ranks.items()}
    assert (
        len(ranked_windows)
        == len(set(ranks.values()))
        == len({window for _, window in ranked_windows})
    )


def test_remove_repeats_handles_length_threshold_overlaps_duplicates_and_edge_cases(
    spark,
):
    passage = "".join(random.Random(0).choices("abcdefgh", k=700))
    base_text = generate_prose(300, "base")
    texts = [
        *(
            f"{sep}{passage[:199]}{sep}{passage[200:400]}{sep}{passage[400:601]}"
            for sep in "<>"
        ),
        f"1{base_text[:250]}2{base_text[:250]}3",
        "é" * 100,
        "é" * 100,
        "ü" * 100 + "x",
        "ö" * 101,
        *(["short copy"] * 2),
        base_text[900:1050],
        base_text[1050:1200],
        base_text[300:],
        generate_prose(12_000, "long") + base_text[1300:1600],
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(
        remove_repeats(
            documents(spark, texts).selectExpr("*", "1 AS starts", "2 AS rank")
        )
    )
    assert actual == brute_force(dict(enumerate(texts)), 200)
    assert actual[0][1] == [{"start": 201, "end": 401}, {"start": 402, "end": 603}]


@pytest.mark.usefixtures("many_batches")
def test_frequent_passage_split_across_partitions_matches_brute_force(spark):
    passage = generate_prose(6, "passage")
    texts = [
        f"{generate_prose(4, seed % 70)} {passage} {generate_prose(4, -(seed % 90))}"
        for seed in range(150)
    ]
    texts += [
        mutate_text(generate_prose(40, "base"), 3, seed) for seed in range(30)
    ] + ["-" * size for size in range(44, 100)]
    actual = collect_by_id(remove_repeats(documents(spark, texts), 45, part_bytes=1500))
    assert actual == brute_force(dict(enumerate(texts)), 45)


def test_fingerprint_collisions_do_not_cause_false_positives(spark, monkeypatch):
    original_fingerprints = suffix_selection.fingerprints

    def collide_on_first_seed(data: bytes, length: int, seed: int) -> np.ndarray:
        return original_fingerprints(data, length, seed) >> np.uint64(0 if seed else 61)

    monkeypatch.setattr(suffix_selection, "fingerprints", collide_on_first_seed)
    texts = dict(
        enumerate([generate_prose(30, 1), generate_prose(30, 2), generate_prose(9, 1)])
    )
    assert collect_by_id(remove_repeats(documents(spark, texts), 30)) == brute_force(
        texts, 30
    )


def test_remove_repeats_returns_no_rows_for_empty_input(spark):
    assert remove_repeats(documents(spark, []), 40).count() == 0


def test_repeated_strings_query_matches_brute_force(spark, small_dir):
    texts = collect_by_id(
        queries.read_corpus_table(spark, small_dir, "documents").select(
            "doc_id", "text"
        )
    )
    assert collect_by_id(queries.repeated_strings(spark, small_dir)) == {
        doc_id: (
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in brute_force(texts, 200).items()
    }
