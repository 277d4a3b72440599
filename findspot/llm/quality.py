"""Score document quality with a sparse rule ensemble (Friedman and Popescu, 2008).

Boosted trees are trained on document-level text statistics. Each tree path becomes a rule, a lasso
selects a sparse subset, and the selected rules are compiled into one column expression. The model is
a short, human-readable list of rules, and applying it needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findspot.llm.arrays import concat_text_bytes, rebatch_by_text_size
from findspot.llm.inputs import prepare_labels, prepare_texts, exclude_documents
from findspot.llm.learning import (
    Condition,
    Tree,
    fit_boosted_trees,
    fit_lasso,
    probability,
    sql_double,
)
from findspot.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    count_term_frequencies,
)

THRESHOLD = 0.3

# Character classes, keyed by the statistic that measures their fraction of a text's bytes.
_CHARACTER_SHARES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "blank_share": " \t",
    "line_break_share": "\n",
    "sentence_end_share": ".!?",
    "pause_share": ",;:",
    "symbol_share": "#$%&*+/<=>@[\\]^_`{|}~",
}
_NUM_CHARACTER_CLASSES = len(_CHARACTER_SHARES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_SHARES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)

STATISTICS = (
    *_CHARACTER_SHARES,
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "vocabulary_richness",
    "top_word_share",
    "distinct_trigram_share",
)


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = concat_text_bytes(texts)
    bin_indices = np.repeat(
        np.arange(len(texts)) * _NUM_CHARACTER_CLASSES, np.diff(offsets)
    )
    bin_indices += np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    class_counts = np.bincount(
        bin_indices, minlength=len(texts) * _NUM_CHARACTER_CLASSES
    ).reshape(-1, _NUM_CHARACTER_CLASSES)

    words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
    word_doc_indices = words.owners()
    term_doc_indices, _, frequencies = count_term_frequencies(
        word_doc_indices, words.hashes()
    )
    max_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequency, term_doc_indices, frequencies)
    trigram_doc_indices, _, _ = count_term_frequencies(*words.shingles(3))
    divisor = np.maximum(words.counts, 1)
    return [
        *(class_counts.T[1:] / np.maximum(np.diff(offsets), 1)),
        words.counts.astype(float),
        np.bincount(word_doc_indices, words.lengths, len(texts)) / divisor,
        np.bincount(word_doc_indices, words.lengths <= 3, len(texts)) / divisor,
        # Use a ratio of logarithms, since the raw type-token ratio falls with length even in high-quality text.
        np.log1p(np.bincount(term_doc_indices, minlength=len(texts)))
        / np.log1p(divisor),
        max_frequency / divisor,
        np.bincount(trigram_doc_indices, minlength=len(texts))
        / np.maximum(words.counts - 2, 1),
    ]


def _compute_batch_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [*passthrough.columns, *_compute_statistics(batch["text"])],
            [*passthrough.schema.names, *STATISTICS],
        )


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the :data:`STATISTICS` columns, which are all 0 for an empty text."""
    schema = (
        texts.drop("text")
        .withColumns(dict.fromkeys(STATISTICS, F.lit(None).cast("double")))
        .schema
    )
    return texts.mapInArrow(_compute_batch_statistics, schema)


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log-odds of good quality: the ``intercept`` plus the weight of each matching rule.

    A rule is a SQL conjunction over the :data:`STATISTICS`.
    """

    intercept: float
    rules: dict[str, float]

    def score(self) -> Column:
        """Return the probability of good quality as an expression over the :data:`STATISTICS` columns."""
        terms = (
            f"IF({rule}, {sql_double(weight)}, 0D)"
            for rule, weight in self.rules.items()
        )
        return probability(F.expr(" + ".join([sql_double(self.intercept), *terms])))


def _extract_distinct_rules(
    trees: list[Tree], features: np.ndarray
) -> tuple[list[tuple[Condition, ...]], np.ndarray]:
    """Return the shortest tree path for each distinct split of the examples, and an example-by-rule match matrix."""
    rules, columns, seen = [], [], set()
    for path in sorted((path for tree in trees for path in tree.paths()), key=len):
        matches = np.logical_and.reduce(
            [condition.holds(features) for condition in path]
        )
        split_key = np.packbits(matches ^ matches[0]).tobytes()
        if split_key not in seen:
            seen.add(split_key)
            rules.append(path)
            columns.append(matches)
    return rules, np.array(columns, bool).reshape(len(rules), len(features)).T


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 0.025,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents labelled 0 or 1 in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash, and only their statistics are collected
    to the driver. A higher ``penalty`` selects fewer rules; it is scaled by the square root of the
    number of examples. Null labels are ignored. If either class is missing, the model has no rules
    and the score is the smoothed fraction of positive labels, or 0.5 if there are no examples.
    """
    sampled_labels = (
        prepare_labels(labels, label)
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_examples)
    )
    examples = (
        text_statistics(
            prepare_texts(documents).join(F.broadcast(sampled_labels), "doc_id")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.column_stack([examples[name].to_numpy() for name in STATISTICS])
    targets = examples["label"].to_numpy()

    boosted_trees = fit_boosted_trees(
        features,
        targets,
        trees=trees,
        depth=depth,
        rate=0.15,
        feature_share=0.4,
        seed=seed,
    )
    rules, matches = _extract_distinct_rules(boosted_trees, features)
    _, first_indices, pattern_ids = np.unique(
        np.packbits(matches, axis=1), axis=0, return_index=True, return_inverse=True
    )
    positives = np.bincount(pattern_ids, targets)
    totals = np.bincount(pattern_ids)
    intercept, weights = fit_lasso(
        matches[first_indices], positives, totals, penalty * np.sqrt(len(targets))
    )
    conjunctions = (
        " AND ".join(condition.sql(STATISTICS) for condition in rule) for rule in rules
    )
    return RuleEnsemble(
        intercept,
        {
            rule: weight
            for rule, weight in zip(conjunctions, weights.tolist())
            if weight
        },
    )


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the text statistics for each document.

    Texts are never truncated. A null or empty text is scored with all statistics set to 0.
    """
    return text_statistics(prepare_texts(documents)).select(
        "doc_id", model.score().alias("score"), *STATISTICS
    )


def drop_low_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, preserving all columns."""
    return exclude_documents(
        documents, score_quality(documents, model).filter(F.col("score") < threshold)
    )
