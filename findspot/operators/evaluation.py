"""Classifier evaluation metrics. Predictions have a true ``label`` column and a ``predicted`` column.

An optional ``weight`` column gives each row's frequency weight. Labels not seen during training and
null predictions count as incorrect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findspot.operators.columns import row_weight
from findspot.operators.counts import count_by
from findspot.operators.term_bayes import TermModel, predict_out_of_fold
from findspot.sources.local import create_small_dataframe
from findspot.sources.scratch import materialize, scratch_path


def accuracy(
    predictions: DataFrame, *keys: str, weight: str | None = None
) -> DataFrame:
    """Compute ``total, correct, accuracy`` per key, or overall. Accuracy is null when the total is zero."""
    total = F.zeroifnull(F.sum(row_weight(weight)))
    correct = F.zeroifnull(
        F.sum(F.when(F.col("label") == F.col("predicted"), row_weight(weight)))
    )
    ratio = F.try_divide(correct, total)
    return predictions.groupBy(*keys).agg(
        total.alias("total"), correct.alias("correct"), ratio.alias("accuracy")
    )


def confusion_matrix(predictions: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the count ``n`` of each observed ``label, predicted`` pair, with the overall ``accuracy`` on each row."""
    counts = materialize(
        count_by(predictions, "label", "predicted", weight=weight), "confusion"
    )
    return counts.withColumn(
        "accuracy",
        F.lit(accuracy(counts, weight="n").first()["accuracy"]).cast("double"),
    )


def precision_and_recall(
    predictions: DataFrame, labels: DataFrame, weight: str | None = None
) -> DataFrame:
    """Compute precision, recall and the ``actual, predicted, correct`` counts for each ``label`` in ``labels``."""
    weight_col = row_weight(weight)
    zero = F.lit(0).cast("bigint")
    correct_weight = F.when(F.col("label") == F.col("predicted"), weight_col).otherwise(
        zero
    )
    count_cols = ("actual", "predicted", "correct")
    unpivoted = F.stack(
        F.lit(2),
        "label",
        weight_col,
        zero,
        correct_weight,
        "predicted",
        zero,
        weight_col,
        zero,
    )
    counts = predictions.select(unpivoted.alias("label", *count_cols)).groupBy("label")
    counts = labels.join(
        counts.agg(*(F.sum(name).alias(name) for name in count_cols)), "label", "left"
    )
    return counts.fillna(0, list(count_cols)).withColumns(
        {
            "precision": F.try_divide("correct", "predicted"),
            "recall": F.try_divide("correct", "actual"),
        }
    )


def predict_holdout(
    examples: DataFrame, train_tenths: int, smoothing: float = 1.0
) -> DataFrame:
    """Train on ``train_tenths`` tenths of the ``id, label, terms`` examples and predict the holdout set.

    The split uses the id modulo 10, so a specimen's entries never leak between the two sets. Duplicate
    examples are aggregated first and scored once, so each prediction has a weight ``n``.
    """
    is_training = (F.pmod("id", 10) < train_tenths).alias("training")
    weighted_df = materialize(
        count_by(examples, is_training, "label", "terms"), "examples"
    )
    model_path = scratch_path(examples.sparkSession, "model")
    model = TermModel.train(
        weighted_df.filter("training"), model_path, smoothing, weight="n"
    )
    return model.predict(weighted_df.filter(~F.col("training")).drop("training"))


def cross_validate(
    examples: DataFrame, smoothing_values: Sequence[float], num_folds: int
) -> DataFrame:
    """Compute accuracy per ``smoothing`` and ``fold`` on ``id, label, terms`` examples, assigning folds by id."""
    if num_folds < 2 or not smoothing_values:
        raise ValueError(
            "a cross-validation needs at least two folds and one smoothing"
        )
    smoothing_values = sorted(set(map(float, smoothing_values)))
    folds_df = examples.withColumn("fold", F.pmod("id", num_folds).cast("int"))
    weighted_df = materialize(count_by(folds_df, "fold", "label", "terms"), "examples")
    scores = accuracy(
        predict_out_of_fold(weighted_df, num_folds, smoothing_values),
        "smoothing",
        "fold",
        weight="n",
    )
    trials = [
        (smoothing, fold) for smoothing in smoothing_values for fold in range(num_folds)
    ]
    trials_df = create_small_dataframe(
        examples.sparkSession, trials, "smoothing double, fold int"
    )
    return trials_df.join(scores, ["smoothing", "fold"], "left").fillna(
        0, ["total", "correct"]
    )
