"""Multinomial Naive Bayes over string terms, stored as a table of counts.

Training is a single aggregation, the model can be read and queried like any table, and neither the labels
nor the vocabulary need to fit on one machine. Because counts are additive, all cross-validation
folds are trained in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from findspot.functions.kernels import (
    ALL_EXAMPLES_TERM,
    TIE_TOLERANCE,
    ScoringConfig,
    predict_labels,
    score_block,
)
from findspot.operators.columns import union_all
from findspot.operators.counts import count_by
from findspot.operators.joins import fits_broadcast, lookup_join, salted_join
from findspot.sources.scratch import materialize
from findspot.sources.store import Store

_COUNTS = "term_counts"

_TERMS_PER_BLOCK = 64
_PARAMETERS_PER_TASK = 200_000

# When the model is too large to broadcast, each task scores a chunk of rows against a block of labels.
_ROWS_PER_CHUNK = 8192
_LABELS_PER_BLOCK = 256


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _explode_terms(df: DataFrame) -> DataFrame:
    exploded_df = df.withColumn(
        "term", F.explode(F.array_append("terms", ALL_EXAMPLES_TERM))
    )
    return exploded_df.filter(F.col("term").isNotNull())


def _validate_smoothing(smoothing: float) -> float:
    if not 0 < smoothing < math.inf:
        raise ValueError(f"smoothing must be finite and above zero, not {smoothing}")
    return float(smoothing)


@dataclass(frozen=True)
class TermModel:
    """Naive Bayes model whose ``counts`` table holds the term frequencies per label as ``label, term, n``.

    ``features`` lists the features the terms were derived from, so they can be reproduced after loading.
    If ``dimensions`` is set, terms are indices into vectors of that length: every index is in the vocabulary,
    even if unseen in training, and prediction input must have ``amounts`` alongside ``terms``.
    """

    counts: DataFrame
    smoothing: float = 1.0
    features: Sequence[str] = ()
    dimensions: int | None = None

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        path: str,
        smoothing: float = 1.0,
        features: Sequence[str] = (),
        weight: str | None = None,
    ) -> TermModel:
        """Train on ``label, terms`` examples, optionally weighted by the ``weight`` column, and save the model."""
        params = {
            "smoothing": _validate_smoothing(smoothing),
            "features": list(features),
        }
        counts_df = count_by(_explode_terms(examples), "label", "term", weight=weight)
        with Store(examples.sparkSession, path).commit("train") as commit:
            commit.notes["model"] = params
            return cls(commit.write(_COUNTS, counts_df), **params)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TermModel:
        """Load the latest model saved at ``path``."""
        store = Store(spark, path)
        return cls(store.read(_COUNTS), **store.version().notes["model"])

    def training_size(self) -> tuple[int, int]:
        """Return the number of training examples and the number of distinct labels."""
        label_counts_df = self.counts.filter(F.col("term") == ALL_EXAMPLES_TERM)
        return tuple(
            label_counts_df.agg(
                F.zeroifnull(F.sum("n")).cast("bigint"), F.count("*")
            ).first()
        )

    def parameters(self) -> DataFrame:
        """Return ``label, term, log_prior, log_theta`` for every label-term pair, including unseen pairs.

        Intended for inspection: the result is far larger than the counts and is not needed for prediction.
        The vocabulary is split into blocks so that no single task has to enumerate all of it.
        """
        example_count, label_count = self.training_size()
        term_count = self._vocabulary().count()
        prior = (F.col("examples") + self.smoothing) / (
            example_count + self.smoothing * label_count
        )
        theta = (F.zeroifnull("n") + self.smoothing) / (
            F.col("occurrences") + self.smoothing * term_count
        )

        num_blocks = term_count // _TERMS_PER_BLOCK + 1
        vocabulary_df = self._vocabulary().withColumn(
            "block", F.pmod(F.hash("term"), num_blocks)
        )
        labels_df = self._labels().withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        labels_df = labels_df.repartition(
            label_count * term_count // _PARAMETERS_PER_TASK + 1, "label", "block"
        )
        pairs_df = lookup_join(labels_df, vocabulary_df, ["block"], spread_by=["label"])
        pair_counts_df = lookup_join(
            pairs_df, self.counts, ["label", "term"], "left", spread_by=["term"]
        )
        return pair_counts_df.select(
            "label",
            "term",
            F.log(prior).alias("log_prior"),
            F.log(theta).alias("log_theta"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``terms`` with the ``predicted`` label and its posterior ``probability``.

        Out-of-vocabulary terms are ignored and ties resolve to the lowest label. Both columns are
        null if the training set was empty.
        """
        return self.predict_for_smoothings(df, [self.smoothing]).drop("smoothing")

    def predict_for_smoothings(
        self, df: DataFrame, smoothings: Sequence[float]
    ) -> DataFrame:
        """Like :meth:`predict`, but return one prediction per row and ``smoothing`` value."""
        smoothings = [_validate_smoothing(value) for value in smoothings]
        if self._small_counts is None:
            return self._predict_by_blocks(df, smoothings)
        schema = StructType(list(self._without_terms(df).schema)).add(
            "smoothing", "double"
        )
        schema.add("predicted", self.counts.schema["label"].dataType).add(
            "probability", "double"
        )
        config = ScoringConfig(
            smoothings, self.dimensions, by_amount=bool(self.dimensions)
        )
        return df.mapInArrow(
            partial(predict_labels, counts=self._small_counts, scoring=config), schema
        )

    @cached_property
    def _small_counts(self) -> pa.Table | None:
        """The counts as an Arrow table if small enough to ship in the task closure and be freed with it, else None."""
        return (
            self.counts.toArrow()
            if fits_broadcast(self.counts) or self.counts.isEmpty()
            else None
        )

    def _without_terms(self, df: DataFrame) -> DataFrame:
        return df.drop("terms", "amounts") if self.dimensions else df.drop("terms")

    def _labels(self) -> DataFrame:
        example_count = F.sum(F.when(F.col("term") == ALL_EXAMPLES_TERM, F.col("n")))
        occurrences = F.sum("n") - example_count
        return self.counts.groupBy("label").agg(
            example_count.alias("examples"), occurrences.alias("occurrences")
        )

    def _vocabulary(self) -> DataFrame:
        return (
            self.counts.filter(F.col("term") != ALL_EXAMPLES_TERM)
            .select("term")
            .distinct()
        )

    def _counts_by_block(self, df: DataFrame, num_blocks: int) -> DataFrame:
        """For each row ``_chunk`` and label ``_block``, return the label totals and counts for the chunk's terms."""
        chunk_terms_df = materialize(
            _explode_terms(df).select("_chunk", "term").distinct(), "asked"
        )
        label_totals_df = self._labels().selectExpr(
            "label", f"'{ALL_EXAMPLES_TERM}' AS term", "examples AS n", "occurrences"
        )
        counts_df = label_totals_df.unionByName(
            self.counts.filter(F.col("term") != ALL_EXAMPLES_TERM),
            allowMissingColumns=True,
        )
        counts_df = counts_df.withColumn("_block", F.pmod(F.hash("label"), num_blocks))
        # A common term fans out to nearly every label, so a few chunks per salt are enough to fill a task.
        matched_df = materialize(
            salted_join(
                chunk_terms_df,
                counts_df,
                ["term"],
                spread_by=["_chunk"],
                rows_per_salt=100,
            ),
            "met",
        )
        known_terms_df = (
            matched_df.filter(F.col("term") != ALL_EXAMPLES_TERM)
            .select("_chunk", "term")
            .distinct()
        )
        return matched_df.unionByName(
            known_terms_df.withColumn("_block", _explode_range(num_blocks)),
            allowMissingColumns=True,
        )

    def _predict_by_blocks(
        self, df: DataFrame, smoothings: Sequence[float]
    ) -> DataFrame:
        """Score without broadcasting. Each block returns only its top labels and log-sum-exp of scores per row."""
        df = materialize(
            df.withColumn("_row", F.monotonically_increasing_id()), "cases"
        )
        chunked_df = df.withColumn(
            "_chunk", F.pmod(F.hash("_row"), df.count() // _ROWS_PER_CHUNK + 1)
        )
        label_count, term_count = self.counts.agg(
            F.count_if(F.col("term") == ALL_EXAMPLES_TERM), F.count_distinct("term")
        ).first()
        num_blocks = max(1, label_count // _LABELS_PER_BLOCK)
        config = ScoringConfig(
            smoothings,
            self.dimensions or term_count - 1,
            by_amount=bool(self.dimensions),
        )

        input_df = chunked_df.select(
            "_row", "_chunk", "terms", *(["amounts"] if config.by_amount else [])
        )
        sides = input_df.withColumn(
            "_block", _explode_range(num_blocks)
        ), self._counts_by_block(chunked_df, num_blocks)
        grouped_rows, grouped_counts = (
            side.groupBy("_chunk", "_block") for side in sides
        )
        label_score_type = f"struct<label {self.counts.schema['label'].dataType.simpleString()}, score double>"
        schema = f"_row bigint, smoothing double, leaders array<{label_score_type}>, log_total double"
        scored_df = grouped_rows.cogroup(grouped_counts).applyInArrow(
            lambda rows, counts: score_block(rows, counts, config), schema
        )

        merged_df = scored_df.groupBy("_row", "smoothing").agg(
            F.flatten(F.collect_list("leaders")).alias("leaders"),
            F.max(F.array_max("leaders.score")).alias("best"),
            F.collect_list("log_total").alias("totals"),
        )
        best_candidate = F.array_min(
            F.filter("leaders", lambda x: x["score"] >= F.col("best") - TIE_TOLERANCE)
        )
        normalizer = F.aggregate(
            "totals", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("winner.score"))
        )
        prediction_cols = F.col("winner.label").alias("predicted"), (
            1 / normalizer
        ).alias("probability")
        predictions_df = merged_df.withColumn("winner", best_candidate).select(
            "_row", "smoothing", *prediction_cols
        )
        return self._without_terms(df).join(predictions_df, "_row").drop("_row")


def predict_out_of_fold(
    examples: DataFrame, folds: int, smoothings: Sequence[float]
) -> DataFrame:
    """Predict each ``fold, label, terms, n`` example per smoothing value, using a model trained on the other folds."""
    other_folds = F.array_remove(F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold"))
    counts_df = count_by(_explode_terms(examples), "fold", "label", "term", weight="n")
    counts_df = counts_df.withColumn("tested", F.explode(other_folds))
    counts_df = materialize(
        count_by(counts_df, "tested", "label", "term", weight="n"), "counts"
    )

    def predict_fold(fold: int) -> DataFrame:
        model = TermModel(counts_df.filter(F.col("tested") == fold).drop("tested"))
        # Each batch scores a distinct term list only once, so co-locate examples that differ only in label.
        holdout_df = (
            examples.filter(F.col("fold") == fold)
            .repartition("terms")
            .sortWithinPartitions(F.xxhash64("terms"))
        )
        return model.predict_for_smoothings(holdout_df, smoothings)

    return union_all(predict_fold(fold) for fold in range(folds))
