"""Train, apply and evaluate the Naive Bayes classifiers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findspot.operators import evaluation
from findspot.operators.boxes import join_boxes
from findspot.operators.counts import count_by, count_by_world_region
from findspot.operators.dictionary import (
    deduplicate_classes,
    parse_dictionary,
    with_class_ids,
)
from findspot.operators.features import (
    HASH_BUCKETS,
    HASHED_FIELDS,
    SEED,
    deterministic_random,
    labeled_examples,
    split,
    terms,
    with_hashed_vector,
)
from findspot.operators.filters import has_class
from findspot.operators.lines import get_valid_records, parse_examples, parse_records
from findspot.operators.term_bayes import TermModel
from findspot.operators.vector_bayes import VectorModel
from findspot.schemas import REGION_BOX
from findspot.sources.scratch import materialize
from findspot.sources.tables import read_catalog
from findspot.sources.text import read_lines

log = logging.getLogger(__name__)

# Default features for the class model.
CLASS_TERMS = ("nametype", "fall", "year", "cell")


@dataclass(frozen=True)
class ClassifierReport:
    """A classifier's test set metrics, with job-specific ``details``.

    ``predictions`` contains the ``line_id``, true ``label`` and ``predicted`` label of every test row.
    """

    train_size: int
    labels: int
    test_size: int
    correct: int
    accuracy: float | None
    details: DataFrame
    predictions: DataFrame


@dataclass(frozen=True)
class LoadedExamples:
    """The number of invalid lines (``unusable``) and the valid ``examples`` as ``line_id, label, feature``."""

    unusable: int
    examples: DataFrame


def load_examples(spark: SparkSession, source: str) -> LoadedExamples:
    """Read ``label,value`` text as labelled examples with one feature."""
    lines = parse_examples(read_lines(spark, source))
    return LoadedExamples(
        lines.filter(~F.col("usable")).count(), lines.filter("usable").drop("usable")
    )


def _build_report(
    model: VectorModel, details: DataFrame, predictions: DataFrame
) -> ClassifierReport:
    test_metrics = evaluation.accuracy(predictions).first()
    return ClassifierReport(
        *model.terms.training_size(), *test_metrics, details, predictions
    )


def _count_by_region(entries: DataFrame, regions: str | None) -> DataFrame:
    """Count entries per region as ``region, n``, including empty regions. The default world regions need no join."""
    if regions is None:
        return count_by_world_region(entries).selectExpr(
            "bigint(region) AS region", "n_shared AS n"
        )
    boxes = entries.sparkSession.read.schema(REGION_BOX).parquet(regions)
    matches = join_boxes(entries, boxes).selectExpr("region_id AS region", "1 AS n")
    return count_by(
        matches.union(boxes.selectExpr("region_id", "0")), "region", weight="n"
    )


def region_classifier(
    spark: SparkSession,
    catalog: str,
    test_file: str,
    regions: str | None = None,
    train_share: float = 0.6,
    seed: int = SEED,
) -> ClassifierReport:
    """Train a model to predict a region from its entry count, and evaluate it on a file of ``region,count`` examples.

    ``regions`` is a Parquet table of bounding boxes, by default the eight world regions. Training uses a random
    sample of at least one region. The details columns are ``region, n, trained, predicted, test_rows``.

    This is only a baseline: with one feature and one example per label, all scores of a
    multinomial model tie and the lowest region id in the training set is always predicted.
    """
    counts = materialize(
        _count_by_region(read_catalog(spark, catalog), regions), "regions"
    )
    random_value = deterministic_random("region", seed)
    is_train = (random_value < train_share) | (
        random_value == counts.agg(F.min(random_value)).first()[0]
    )
    counts = labeled_examples(counts.withColumn("trained", is_train), "region", ["n"])
    model = VectorModel.train(counts.filter("trained"), dimensions=1)

    examples = (
        parse_examples(read_lines(spark, test_file)).filter("usable").drop("usable")
    )
    predictions = materialize(
        model.predict(labeled_examples(examples, "label", ["feature"])), "predictions"
    )
    test_counts = count_by(predictions, "label").withColumnRenamed("n", "test_rows")
    details = (
        model.predict(counts)
        .join(test_counts, "label", "left")
        .fillna(0, ["test_rows"])
    )
    return _build_report(
        model,
        details.select("region", "n", "trained", "predicted", "test_rows"),
        predictions,
    )


def class_classifier(
    spark: SparkSession,
    source: str,
    dictionary: str,
    features: Sequence[str] = HASHED_FIELDS,
    train_share: float = 0.7,
    seed: int = SEED,
) -> ClassifierReport:
    """Train a model to predict a source record's class from hashed features, and evaluate it on a held-out set.

    Records whose class is missing from the ``type,id`` dictionary are dropped. The details columns are
    ``line_id, class_id, part, predicted``, with predictions for test rows only.
    """
    if not features or not set(features) <= set(HASHED_FIELDS):
        raise ValueError(
            f"features must be some of {HASHED_FIELDS}; the class itself would give the answer away"
        )
    records = get_valid_records(parse_records(read_lines(spark, source)))
    classes = deduplicate_classes(parse_dictionary(read_lines(spark, dictionary)))
    labeled = with_class_ids(records, classes, "line_id").select(
        "line_id", F.col("class_id").alias("label"), *features
    )
    train, test = split(
        with_hashed_vector(materialize(labeled, "records"), features),
        "line_id",
        train_share,
        seed,
    )
    model = VectorModel.train(train, HASH_BUCKETS)

    predictions = materialize(
        model.predict(test.select("line_id", "label", "features")), "predictions"
    )
    id_columns = "line_id", F.col("label").alias("class_id")
    details = train.select(*id_columns, F.lit("train").alias("part")).unionByName(
        predictions.select(*id_columns, F.lit("test").alias("part"), "predicted"),
        allowMissingColumns=True,
    )
    return _build_report(model, details, predictions)


def build_class_examples(
    entries: DataFrame, features: Sequence[str] = CLASS_TERMS
) -> DataFrame:
    """Build ``id, label, terms`` examples from the classified entries."""
    return entries.filter(has_class()).select(
        "id", F.col("recclass").alias("label"), terms(features)
    )


def train_class_model(
    spark: SparkSession,
    catalog: str,
    model: str,
    features: Sequence[str] = CLASS_TERMS,
    smoothing: float = 1.0,
) -> int:
    """Train a class model on all classified entries, save it to ``model`` and return the number of classes."""
    examples = build_class_examples(read_catalog(spark, catalog), features)
    _, class_count = TermModel.train(
        examples, model, smoothing, features
    ).training_size()
    return class_count


def classify_unclassified(spark: SparkSession, catalog: str, model: str) -> DataFrame:
    """Predict a class for each unclassified entry using a saved model."""
    unclassified = read_catalog(spark, catalog).filter(~has_class())
    classifier = TermModel.load(spark, model)
    return classifier.predict(
        unclassified.select("entry_id", terms(classifier.features))
    )


def choose_smoothing(
    spark: SparkSession,
    catalog: str,
    smoothings: Sequence[float] = (0.1, 1.0, 10.0),
    folds: int = 5,
) -> DataFrame:
    """Cross-validate the class model for several smoothing values, and log the one with the highest accuracy."""
    scores = evaluation.cross_validate(
        build_class_examples(read_catalog(spark, catalog)), smoothings, folds
    )
    scores = materialize(scores, "scores")
    totals = scores.groupBy("smoothing").agg(F.sum("correct").alias("correct"))
    log.info(
        "Smoothing %g is best, with %d right predictions",
        *totals.orderBy(F.desc("correct"), "smoothing").first(),
    )
    return scores
