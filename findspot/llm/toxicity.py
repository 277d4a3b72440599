"""Score toxicity by comparing two Kneser-Ney bigram models, trained on toxic and ordinary text respectively.

Each class discounts its bigram counts and backs off to its continuation counts (the number of
distinct words that precede a word). Both then back off to the continuation counts pooled across the
two classes. An n-gram keeps per-class counts only if the classes differ significantly on it; rare and
neutral n-grams are estimated from the pooled counts, so sampling noise does not accumulate in long texts.

Shared terms cancel in the likelihood ratio, so the difference between the two log-likelihoods
is a constant per word plus a weight for each distinctive word or bigram.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findspot.llm.arrays import to_list_array, run_offsets, rebatch_by_text_size
from findspot.llm.inputs import join_on_doc_id, prepare_labels, prepare_texts
from findspot.llm.learning import calibrate, probability
from findspot.llm.sieve import BloomFilter
from findspot.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from findspot.operators.joins import fits_broadcast, lookup_join, salted_join
from findspot.sources.scratch import materialize

THRESHOLD = 0.5
DISCOUNT = 0.75

_CLASSES = ("ordinary", "toxic")

# A word is a 32-bit hash with the second bit set; a bigram packs its context (high bits) and word (low bits).
# Texts begin and end with the boundary token, so a word's count as a context equals its unigram count.
_BOUNDARY = 1
_WORD_BITS = 32
_WORD_MASK = (1 << _WORD_BITS) - 1

_MIN_BIGRAM_COUNT = 8
_COUNT_BATCH_BYTES = 4 << 20
_PREFILTER_MASK = (1 << 20) - 1

# The per-word excess ratio is log-scaled down to this value, so that a few toxic words still
# affect the score of a text of any length.
_RATIO_SCALE = 1e-5


def _word_sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes with a boundary token after each text, their bigrams, and each text's token count."""
    words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
    sequence = np.insert(
        (words.hashes() >> np.uint64(_WORD_BITS)).view(np.int64) | 2,
        words.bounds[1:],
        _BOUNDARY,
    )
    return sequence, (np.roll(sequence, 1) << _WORD_BITS) | sequence, words.counts + 1


def _count_bigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count bigrams per class. ``settings`` is a 64-bit bitmap of the hashed words preceding the bigram in toxic text."""
    for batch in rebatch_by_text_size(batches, _COUNT_BATCH_BYTES):
        sequence, bigrams, lengths = _word_sequence(batch["text"])
        is_toxic = np.repeat(batch["label"].to_numpy().astype(np.int64), lengths)
        predecessor_bits = is_toxic << (np.roll(sequence, 2) >> (_WORD_BITS - 6))
        order = np.argsort(bigrams)
        offsets = run_offsets(bigrams[order])
        toxic_counts = np.add.reduceat(is_toxic[order], offsets[:-1])
        yield pa.record_batch(
            {
                "gram": bigrams[order[offsets[:-1]]],
                "n_ordinary": np.diff(offsets) - toxic_counts,
                "n_toxic": toxic_counts,
                "settings": np.bitwise_or.reduceat(
                    predecessor_bits[order], offsets[:-1]
                ),
            }
        )


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Count occurrences (``n_<class>``) of all words and frequent bigrams, and word continuations (``k_<class>``)."""
    partial_counts = examples.mapInArrow(
        _count_bigrams,
        "gram bigint, n_ordinary bigint, n_toxic bigint, settings bigint",
    )
    totals = [
        *(F.sum(f"n_{name}").alias(f"n_{name}") for name in _CLASSES),
        F.bit_or("settings").alias("settings"),
    ]
    bigrams = partial_counts.groupBy("gram").agg(*totals)
    word = F.col("gram").bitwiseAND(_WORD_MASK)
    is_frequent = F.col("n_ordinary") + F.col("n_toxic") >= _MIN_BIGRAM_COUNT
    ngrams = bigrams.withColumn(
        "gram",
        F.explode(F.when(is_frequent, F.array(word, "gram")).otherwise(F.array(word))),
    )
    continuations = (
        F.count_if(F.col(f"n_{name}") > 0).alias(f"k_{name}") for name in _CLASSES
    )
    ngrams = ngrams.groupBy("gram").agg(*totals, *continuations)
    unpacked_columns = {
        "context": F.shiftrightunsigned("gram", _WORD_BITS),
        "word": word,
    }
    return materialize(ngrams, "grams").withColumns(unpacked_columns)


def _discounted_count(count_col: str) -> Column:
    return F.greatest(F.col(count_col) - DISCOUNT, F.lit(0.0))


@dataclass(frozen=True)
class _LikelihoodRatioTest:
    """Likelihood-ratio test of whether the ratio of two counts exceeds ``margin`` times the expected odds."""

    margin: float
    evidence: float

    def favours(self, target_col: str, other_col: str, expected_odds: Column) -> Column:
        target_count = F.col(target_col)
        other_count = F.col(other_col)
        odds = expected_odds * self.margin

        def log_ratio_term(count: Column, expected_share: Column) -> Column:
            return F.when(
                count > 0,
                count * F.log(count / (target_count + other_count) / expected_share),
            ).otherwise(0.0)

        log_ratio = log_ratio_term(target_count, odds / (1 + odds)) + log_ratio_term(
            other_count, 1 / (1 + odds)
        )
        return (target_count > odds * other_count) & (log_ratio >= self.evidence)


def _fit_unigram_models(
    words: DataFrame, ratio_test: _LikelihoodRatioTest
) -> tuple[DataFrame, float] | None:
    """Return each word's probabilities ``p_<class>`` and the log ratio shared by all non-distinctive words."""
    totals = words.agg(*(F.sum(f"k_{name}").alias(name) for name in _CLASSES)).first()
    if not (totals.toxic and totals.ordinary):
        return None
    odds = F.lit(totals.toxic / totals.ordinary)
    is_distinctive = ratio_test.favours(
        "k_toxic", "k_ordinary", odds
    ) | ratio_test.favours("k_ordinary", "k_toxic", 1 / odds)
    pooled_prob = (F.col("k_toxic") + F.col("k_ordinary")) / (
        totals.toxic + totals.ordinary
    )
    words = words.withColumns({"distinctive": is_distinctive, "shared": pooled_prob})

    def sum_neutral(value: Column) -> Column:
        return F.sum(F.when(~F.col("distinctive"), value))

    # Per class: the probability mass freed by discounting, and the neutral words' mass relative to their pooled mass.
    masses = words.agg(
        *(
            (DISCOUNT * F.count_if(F.col(f"k_{name}") > 0) / totals[name]).alias(
                f"freed_{name}"
            )
            for name in _CLASSES
        ),
        *(
            (
                sum_neutral(_discounted_count(f"k_{name}"))
                / totals[name]
                / sum_neutral(F.col("shared"))
            ).alias(name)
            for name in _CLASSES
        ),
    ).first()
    lift = {name: (masses[name] or 0.0) + masses[f"freed_{name}"] for name in _CLASSES}
    for name in _CLASSES:
        class_prob = _discounted_count(f"k_{name}") / totals[name] + masses[
            f"freed_{name}"
        ] * F.col("shared")
        words = words.withColumn(
            f"p_{name}",
            F.when(F.col("distinctive"), class_prob).otherwise(
                lift[name] * F.col("shared")
            ),
        )
    return words, math.log(lift["toxic"] / lift["ordinary"])


def _log_ratio(prefix: str) -> Column:
    return F.log(F.col(f"{prefix}_toxic") / F.col(f"{prefix}_ordinary"))


def _bigram_weights(
    bigrams: DataFrame, words: DataFrame, ratio_test: _LikelihoodRatioTest
) -> DataFrame:
    """Compute weights for bigrams that the unigram models do not explain, and backoff weights for their contexts."""
    words = words.filter(F.col("n_ordinary") + F.col("n_toxic") >= _MIN_BIGRAM_COUNT)
    contexts = words.selectExpr(
        "word AS context", *(f"n_{name} + 1 AS after_{name}" for name in _CLASSES)
    )
    bigrams = lookup_join(
        bigrams,
        words.select("word", "p_ordinary", "p_toxic"),
        ["word"],
        spread_by=["context"],
    )
    bigrams = lookup_join(bigrams, contexts, ["context"], spread_by=["word"])

    odds = (
        F.col("after_toxic")
        * F.col("p_toxic")
        / (F.col("after_ordinary") * F.col("p_ordinary"))
    )
    # If a bigram always follows the same word, its count comes from duplicates of a single passage.
    has_varied_predecessors = 2 * F.bit_count("settings") >= F.least(
        "n_toxic", F.lit(64)
    )
    is_toxic = (
        ratio_test.favours("n_toxic", "n_ordinary", odds)
        & has_varied_predecessors
        & (F.col("n_toxic") >= _MIN_BIGRAM_COUNT)
    )
    distinctive = bigrams.filter(
        is_toxic | ratio_test.favours("n_ordinary", "n_toxic", 1 / odds)
    )
    discounted_probs = {
        f"own_{name}": _discounted_count(f"n_{name}") / F.col(f"after_{name}")
        for name in _CLASSES
    }
    distinctive = materialize(distinctive.withColumns(discounted_probs), "bigrams")

    backoffs = distinctive.groupBy("context").agg(
        *((1 - F.sum(f"own_{name}")).alias(f"rest_{name}") for name in _CLASSES)
    )
    backoffs = materialize(backoffs, "backoffs")
    interpolated_probs = {
        f"full_{name}": F.col(f"own_{name}")
        + F.col(f"rest_{name}") * F.col(f"p_{name}")
        for name in _CLASSES
    }
    distinctive = lookup_join(
        distinctive, backoffs, ["context"], spread_by=["word"]
    ).withColumns(interpolated_probs)
    weights = distinctive.select(
        "gram",
        (_log_ratio("full") - _log_ratio("rest") - _log_ratio("p")).alias("weight"),
    )
    return weights.union(backoffs.select("context", _log_ratio("rest")))


@dataclass(frozen=True)
class ToxicityModel:
    """The log-probability difference between two language models, with its calibration parameters.

    Each word adds ``neutral_ratio`` to the difference, and each matching ``gram`` in ``weights`` adds its ``weight``.
    """

    weights: DataFrame
    neutral_ratio: float
    intercept: float = 0.0
    slope: float = 0.0


def _sum_ngram_weights(
    batches: Iterable[pa.RecordBatch], model: pa.Table
) -> Iterator[pa.RecordBatch]:
    model = model.sort_by("gram")
    ngrams = model["gram"].to_numpy()
    weights = model["weight"].to_numpy()
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[ngrams & _PREFILTER_MASK] = True
    for batch in rebatch_by_text_size(batches):
        sequence, bigrams, lengths = _word_sequence(batch["text"])
        positions = np.flatnonzero(prefilter[sequence & _PREFILTER_MASK])
        text_indices = np.searchsorted(np.cumsum(lengths), positions, "right")
        excess = np.zeros(len(batch))
        for candidates in (sequence[positions], bigrams[positions]):
            rows = np.minimum(np.searchsorted(ngrams, candidates), len(ngrams) - 1)
            excess += np.bincount(
                text_indices, weights[rows] * (ngrams[rows] == candidates), len(batch)
            )
        with_length = batch.drop_columns("text").append_column(
            "length", pa.array(lengths)
        )
        yield with_length.append_column("excess", pa.array(excess))


def _extract_candidate_ngrams(
    batches: Iterable[pa.RecordBatch], weighted: BloomFilter
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its ``length`` and ``grams``, the counts of its n-grams that pass the Bloom filter."""
    for batch in rebatch_by_text_size(batches):
        sequence, bigrams, lengths = _word_sequence(batch["text"])
        ngrams = np.column_stack([sequence, bigrams]).ravel()
        positions = np.flatnonzero(weighted.passes(ngrams))
        text_indices = np.searchsorted(2 * np.cumsum(lengths), positions, "right")
        ngrams = ngrams[positions[np.lexsort((ngrams[positions], text_indices))]]
        offsets = np.union1d(run_offsets(text_indices), run_offsets(ngrams))
        counts = pa.StructArray.from_arrays(
            [ngrams[offsets[:-1]], np.diff(offsets)], ["gram", "n"]
        )
        with_length = batch.drop_columns("text").append_column(
            "length", pa.array(lengths)
        )
        yield with_length.append_column(
            "grams", to_list_array(counts, text_indices[offsets[:-1]], len(batch))
        )


def _with_excess_ratio(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` with ``excess``, the per-word log-likelihood ratio minus the neutral baseline."""
    base_schema = f"{texts.drop('text').schema.toDDL()}, length bigint"
    if fits_broadcast(model.weights):
        weight_sums = texts.mapInArrow(
            partial(_sum_ngram_weights, model=model.weights.toArrow()),
            f"{base_schema}, excess double",
        )
    else:
        extract = partial(
            _extract_candidate_ngrams, weighted=BloomFilter(model.weights, "gram")
        )
        candidates = materialize(
            texts.mapInArrow(
                extract, f"{base_schema}, grams array<struct<gram bigint, n bigint>>"
            ),
            "asked",
        )
        matched = salted_join(
            candidates.select("doc_id", F.inline("grams")),
            model.weights,
            ["gram"],
            spread_by=["doc_id"],
        )
        totals = matched.groupBy("doc_id").agg(
            F.sum(F.col("n") * F.col("weight")).alias("excess")
        )
        weight_sums = candidates.drop("grams").join(totals, "doc_id", "left")
    return weight_sums.withColumn("excess", F.zeroifnull("excess") / F.col("length"))


def _log_scaled_excess() -> Column:
    """Log-scale the excess ratio. Negative values are clamped to zero, so they score as neutral."""
    return F.log1p(F.greatest("excess", F.lit(0.0)) / _RATIO_SCALE)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    margin: float = 3.0,
    evidence: float = 5.0,
) -> ToxicityModel:
    """Fit and calibrate the model on all documents labelled 0 or 1 in ``labels``.

    An n-gram is distinctive if it favours one class by more than ``margin`` times the expected odds,
    with a log-likelihood ratio of at least ``evidence``. Null labels are ignored. If either class has no
    examples, every text scores the smoothed positive rate, or 0.5 if there are no examples at all.
    """
    examples = join_on_doc_id(
        prepare_texts(documents), materialize(prepare_labels(labels, label), "labels")
    )
    ngrams = _count_ngrams(examples)
    ratio_test = _LikelihoodRatioTest(margin, evidence)
    if fitted := _fit_unigram_models(ngrams.filter("context = 0"), ratio_test):
        words, neutral_ratio = fitted
        weights = _bigram_weights(ngrams.filter("context != 0"), words, ratio_test)
        weights = weights.union(
            words.filter("distinctive").select("gram", _log_ratio("p") - neutral_ratio)
        )
        weights = materialize(
            weights.groupBy("gram").agg(F.sum("weight").alias("weight")), "weights"
        )
        model = ToxicityModel(weights, neutral_ratio)
    else:
        model = ToxicityModel(ngrams.selectExpr("gram", "0D AS weight").limit(0), 0.0)

    score_bins = _with_excess_ratio(examples, model).groupBy(
        F.round(_log_scaled_excess(), 2)
    )
    histogram = np.array(
        sorted(score_bins.agg(F.sum("label"), F.count("*")).collect()), float
    ).reshape(-1, 3)
    intercept, slope = calibrate(*histogram.T)
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``log_ratio`` (toxic minus ordinary log-likelihood, per word).

    Texts are read in a single pass, without truncation. Null texts, empty texts and unseen words are neutral.
    A model that is too large to broadcast is joined to each text's n-gram counts instead, with the same result.
    """
    score = probability(model.intercept + model.slope * _log_scaled_excess()).alias(
        "score"
    )
    ratios = _with_excess_ratio(prepare_texts(documents), model)
    return ratios.select(
        "doc_id", score, (F.col("excess") + model.neutral_ratio).alias("log_ratio")
    )
