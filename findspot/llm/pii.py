"""Detect and redact personally identifiable information (PII). Text is processed only by built-in Spark functions.

Generators produce overlapping candidate spans with high recall. Well-formed email addresses, IPv4
addresses, card numbers and international phone numbers are always accepted. All other candidates are
scored by gradient-boosted trees, compiled to a SQL expression over format and context features, and are
accepted if their calibrated probability reaches the threshold for their kind.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from findspot.llm.inputs import join_on_doc_id, deduplicate_by_id, pack_row_struct
from findspot.llm.learning import (
    Tree,
    fit_boosted_trees,
    calibrate,
    probability,
    sigmoid,
)
from findspot.llm.pii_candidates import (
    KINDS,
    features,
    is_valid_candidate,
    generate_candidates,
)
from findspot.operators.columns import with_columns_no_pushdown
from findspot.sources.scratch import materialize

_CALIBRATION_SHARE = 0.3


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees over named features, with Platt scaling of their sum and a probability threshold per kind."""

    feature_names: list[str]
    trees: list[Tree]
    intercept: float
    slope: float
    thresholds: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a candidate is PII. Requires the feature columns."""
        margin = F.expr(" + ".join(tree.sql(self.feature_names) for tree in self.trees))
        return probability(self.intercept + self.slope * margin)

    def threshold(self) -> Column:
        """Return the decision threshold for a row's ``kind``."""
        return F.coalesce(
            *(
                F.when(F.col("kind") == kind, threshold)
                for kind, threshold in self.thresholds.items()
            )
        )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves ``precision``, or 1.0 if none does."""
    for percent in range(50, 100):
        accepted_labels = labels[probabilities >= percent / 100]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return percent / 100
    return 1.0


def fit_span_model(
    annotated: DataFrame,
    *,
    precision: float = 0.95,
    max_examples: int = 20_000,
    trees: int = 40,
    depth: int = 5,
    seed: int = 0,
) -> SpanModel:
    """Train a model on ``doc_id, text, spans``, where ``spans`` lists the ``kind, start, end`` of all PII.

    A candidate is a positive example if it exactly matches one of the spans. At most ``max_examples``
    candidates are sampled by a hash of their document id, and only their labels and features are collected
    to the driver. 30% are held out to calibrate the scores and to select, for each kind, a threshold
    that achieves ``precision``. A kind that never achieves it, or has no examples, adds no spans.
    """
    annotated = deduplicate_by_id(
        annotated.select("doc_id", "text", "spans"), "doc_id", "text"
    )
    annotated = materialize(annotated, "annotated")
    candidates = (
        generate_candidates(annotated)
        .filter("NOT strict")
        .join(annotated.drop("text"), "doc_id")
    )
    is_positive = F.expr(
        "exists(spans, span -> span.kind = kind AND span.start = start AND span.end = `end`) IS TRUE"
    )
    sort_keys = (F.xxhash64("doc_id", F.lit(seed)), "kind", "start")
    feature_columns = features()
    rows = (
        candidates.orderBy(*sort_keys)
        .limit(max_examples)
        .select(is_positive, *feature_columns.values())
        .collect()
    )
    examples = np.array(rows, float).reshape(len(rows), 1 + len(feature_columns))
    calibration, training = np.split(
        examples, [int(_CALIBRATION_SHARE * len(examples))]
    )

    ensemble = fit_boosted_trees(
        training[:, 1:],
        training[:, 0],
        trees=trees,
        depth=depth,
        rate=0.4,
        feature_share=0.7,
        seed=seed,
    )
    labels = calibration[:, 0]
    feature_matrix = calibration[:, 1:]
    margins = sum(
        (tree.predict(feature_matrix) for tree in ensemble), np.zeros(len(labels))
    )
    intercept, slope = calibrate(margins, labels, np.ones(len(labels)))
    probabilities = sigmoid(intercept + slope * margins)
    kind_masks = {
        kind: feature_matrix[:, list(feature_columns).index(f"is_{kind}")] > 0
        for kind in KINDS
    }
    thresholds = {
        kind: _select_threshold(probabilities[mask], labels[mask], precision)
        for kind, mask in kind_masks.items()
    }
    return SpanModel(list(feature_columns), ensemble, intercept, slope, thresholds)


def select_spans(texts: DataFrame, model: SpanModel) -> DataFrame:
    """Return one row for each span to redact in ``doc_id, text``, with its ``probability``.

    Every valid strict span is kept. A span predicted by the model is dropped if another span contains it.
    """
    candidates = generate_candidates(texts).filter(
        ~F.col("strict") | is_valid_candidate()
    )
    with_features = with_columns_no_pushdown(candidates, **features())
    scored = with_columns_no_pushdown(
        with_features,
        probability=F.when(F.col("strict"), 1.0).otherwise(model.probability()),
    )
    accepted = scored.filter(
        F.col("strict") | (F.col("probability") >= model.threshold())
    )
    accepted = accepted.select(
        "doc_id",
        "kind",
        "strict",
        "start",
        "end",
        "byte_start",
        "byte_end",
        "probability",
    )

    sort_keys = "start", *map(F.desc, ("end", "strict", "probability")), "kind"
    span_window = Window.partitionBy("doc_id").orderBy(*sort_keys)
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        accepted.withColumn("reached", max_previous_end)
        .filter("strict OR reached IS NULL OR `end` > reached")
        .drop("reached")
    )


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Detect PII and return ``doc_id, spans`` for each document.

    ``spans`` lists ``kind, start, end, strict, probability``, sorted by kind in the order of ``KINDS`` and then
    by start. Offsets are in code points and ``end`` is exclusive. Strict spans of different kinds may
    overlap. Null and empty texts have no spans, and texts of any length are scanned in full.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")
    span = F.struct("kind", "start", "end", "strict", "probability").alias("span")
    sorted_spans = F.sort_array(
        F.collect_list(
            F.struct(F.array_position(F.lit(list(KINDS)), F.col("kind")), span)
        )
    )
    spans_by_doc = (
        select_spans(texts, model)
        .groupBy("doc_id")
        .agg(sorted_spans["span"].alias("spans"))
    )
    return (
        texts.select("doc_id")
        .join(spans_by_doc, "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
    )


def redact_personal_data(
    documents: DataFrame, model: SpanModel, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``, preserving all columns.

    Overlapping spans are merged and use the kind of the first. A null text stays null. If
    ``length_column`` is given, it is set to the new length of each redacted text. Other rows are unchanged.
    """
    documents = deduplicate_by_id(documents, "doc_id", "text")
    spans = select_spans(documents.select("doc_id", "text"), model)
    span_window = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "kind")
    gap_start = F.coalesce(
        F.max("byte_end").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    gap = F.when(
        F.col("byte_start") >= F.col("resume"), F.struct("resume", "byte_start", "kind")
    )
    edits = spans.withColumn("resume", gap_start).groupBy("doc_id")
    edits = edits.agg(
        F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("byte_end").alias("tail")
    )

    # Slice by byte offset, as locating a code point would rescan the text from the start for every span.
    rows = join_on_doc_id(
        pack_row_struct(documents, "doc_id", "text"),
        materialize(edits, "redactions"),
        "left",
    )
    segment_sql = "string(substring(bytes, gap.resume + 1, gap.byte_start - gap.resume)) || '[' || upper(gap.kind) || ']'"
    redact_sql = f"bytes -> array_join(transform(gaps, gap -> {segment_sql}), '') || string(substring(bytes, tail + 1))"
    rows = rows.withColumn(
        "edited",
        F.expr(
            f"IF(gaps IS NULL, NULL, transform(array(binary(text)), {redact_sql})[0])"
        ),
    )
    redacted_row = F.col("row").withField("text", F.col("edited"))
    if length_column:
        redacted_row = redacted_row.withField(
            length_column,
            F.length("edited").cast(documents.schema[length_column].dataType),
        )
    return rows.select(
        F.inline(
            F.array(
                F.when(F.col("edited").isNull(), F.col("row")).otherwise(redacted_row)
            )
        )
    )
