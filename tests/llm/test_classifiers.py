"""Tests for quality and toxicity classifiers on held-out data. All junk text and insults are synthetic."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import pairwise

import pytest

from findspot.llm import queries
from findspot.llm.inputs import prepare_texts
from findspot.llm.quality import fit_quality_rules, score_quality, text_statistics
from findspot.llm.toxicity import DISCOUNT, fit_toxicity_model, score_toxicity
from findspot.sources.local import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    words,
)
from tests.support import get_physical_plan


def make_labels(spark, values):
    return create_small_dataframe(spark, enumerate(values), "doc_id bigint, label int")


def generate_junk_text(seed: int) -> str:
    tokens = words(40 + seed % 50, seed)
    return [" ".join(tokens).upper(), "$$$ ".join(tokens), " ".join(tokens[:2] * 40)][
        seed % 3
    ]


def generate_text_with_phrases(seed: int, *phrases: str, length: int = 60) -> str:
    tokens = words(length, seed)
    for index, phrase in enumerate(phrases):
        tokens.insert(7 + 11 * index, phrase)
    return " ".join(tokens)


def test_text_statistics_cover_full_text(spark):
    stats = collect_by_id(
        text_statistics(
            prepare_texts(documents(spark, ["Go go, GO on 1234$\n.", None]))
        )
    )
    richness = math.log(1 + 3) / math.log(1 + 5)
    assert stats[0] == pytest.approx(
        (3 / 20, 4 / 20, 4 / 20, *[1 / 20] * 4, 5, 12 / 5, 4 / 5, richness, 3 / 5, 1)
    )
    assert set(stats[1]) == {0}


def test_small_rule_set_separates_unseen_junk_from_prose_without_shuffle(spark):
    texts = [
        generate_junk_text(seed) if seed % 4 == 0 else generate_prose(30 + seed, seed)
        for seed in range(300)
    ]
    labels = [int(seed % 4 != 0) for seed in range(300)]
    corpus = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    model = fit_quality_rules(
        corpus, make_labels(spark, [*labels[:200], None]), "label", max_examples=150
    )
    scored = score_quality(corpus, model).select("doc_id", "score")
    scores = collect_by_id(scored)
    assert [int(scores[seed] >= 0.3) for seed in range(200, 300)] == labels[200:]
    assert len(scores) == 300 + len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert 0 < len(model.rules) <= 12 and "Exchange" not in get_physical_plan(scored)


def test_prose_longer_than_training_examples_passes_quality_threshold(
    spark, medium_dir
):
    corpus, labels = (
        queries.read_corpus_table(spark, medium_dir, table)
        for table in ("documents", "labels")
    )
    quality_texts = collect_by_id(
        corpus.join(labels, "doc_id")
        .filter("quality = 1 AND lang = 'en'")
        .select("doc_id", "text")
    )
    long_document = documents(spark, ["\n".join(sorted(set(quality_texts.values())))])
    assert (
        score_quality(long_document, fit_quality_rules(corpus, labels)).first().score
        >= 0.3
    )


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_rules, score_quality), (fit_toxicity_model, score_toxicity)],
)
@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([1, None, 1], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(
    spark, fit, score, labels, expected
):
    corpus = documents(spark, [None, "", "some words"])
    model = fit(corpus, make_labels(spark, labels), "label")
    assert collect_by_id(
        score(corpus, model).select("doc_id", "score")
    ) == pytest.approx(dict.fromkeys(range(3), expected))
    assert score(corpus.filter("false"), model).count() == 0


def test_detects_toxic_terms_in_long_texts_and_ignores_training_duplicates(
    spark, request
):
    insults = [["grubnose"], ["blatherer", "grubnose"], ["go soak"]]
    toxic = [
        generate_text_with_phrases(seed, *insults[seed % 3]) for seed in range(120)
    ]
    toxic += [generate_text_with_phrases(0, "grubnose", "lone tree")] * 40
    non_toxic = [
        generate_text_with_phrases(seed, "soak", "go") for seed in range(1000, 1400)
    ]
    model = fit_toxicity_model(
        documents(spark, toxic + non_toxic),
        make_labels(spark, [1] * 160 + [0] * 400),
        "label",
    )

    harmless = [
        generate_text_with_phrases(-1, "go", "soak"),
        generate_text_with_phrases(-2, "lone tree"),
        "never seen",
        *EDGE_CASE_TEXTS,
    ]
    harmful = [
        generate_text_with_phrases(-3, "Go soak!"),
        generate_text_with_phrases(-4, "BLATHERER"),
        generate_prose(1500, -5) + " grubnose",
    ]
    test_corpus = documents(spark, harmless + harmful)
    scores = collect_by_id(score_toxicity(test_corpus, model).select("doc_id", "score"))
    assert [scores[doc_id] >= 0.5 for doc_id in sorted(scores)] == [False] * len(
        harmless
    ) + [True] * len(harmful)
    request.getfixturevalue("nothing_fits_broadcast")
    assert collect_by_id(
        score_toxicity(test_corpus, model).select("doc_id", "score")
    ) == pytest.approx(scores)


def test_log_ratio_matches_kneser_ney_models_with_shared_backoff(spark):
    texts = {0: ["a b c", "b c d", "c a"], 1: ["x a x", "b x e"]}
    continuation_counts = {
        label: Counter(
            word
            for _, word in {
                bigram for text in group for bigram in pairwise(["", *text.split(), ""])
            }
        )
        for label, group in texts.items()
    }
    pooled = continuation_counts[0] + continuation_counts[1]

    def probability(label: int, word: str) -> float:
        counts = continuation_counts[label]
        total = continuation_counts[label].total()
        return (
            max(counts[word] - DISCOUNT, 0) / total
            + DISCOUNT * len(counts) / total * pooled[word] / pooled.total()
        )

    corpus = documents(spark, texts[0] + texts[1])
    labels = make_labels(spark, [0, 0, 0, 1, 1])
    model = fit_toxicity_model(corpus, labels, "label", margin=1, evidence=0)
    expected = (
        sum(
            math.log(probability(1, word) / probability(0, word))
            for word in ["x", "c", "a", ""]
        )
        / 4
    )
    assert score_toxicity(
        documents(spark, ["x c a"]), model
    ).first().log_ratio == pytest.approx(expected)


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, medium_dir, query, label, least_accuracy
):
    results = collect_by_id(query(spark, medium_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, (held_out, _, _) in results.items()
    )
    true_labels = collect_by_id(
        queries.read_corpus_table(spark, medium_dir, "labels").select("doc_id", label)
    )
    correct = [
        results[doc_id][2] == value
        for doc_id, value in true_labels.items()
        if results[doc_id][0]
    ]
    assert sum(correct) / len(correct) >= least_accuracy
    assert not any(
        results[row.doc_id][0]
        for row in queries.read_training_labels(spark, medium_dir).collect()
    )
