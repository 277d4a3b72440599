"""Multinomial Naive Bayes over MLlib feature vectors, for any number of labels.

The model has the same parameters as MLlib's estimator, but stores them as a table of sums per label and
feature instead of a dense matrix, and does not re-index the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findspot.functions.kernels import ALL_EXAMPLES_TERM
from findspot.operators.counts import count_by
from findspot.operators.term_bayes import TermModel
from findspot.sources.scratch import materialize


def _vector_to_terms(df: DataFrame) -> DataFrame:
    """Replace the ``features`` vector with its active indices (``terms``) and their values (``amounts``)."""
    vector = F.unwrap_udt("features")
    indices = F.coalesce(
        vector["indices"], F.transform(vector["values"], lambda _, index: index)
    )
    return df.withColumns(
        {"terms": indices.cast("array<string>"), "amounts": vector["values"]}
    ).drop("features")


@dataclass(frozen=True)
class VectorModel:
    """A :class:`TermModel` wrapper that uses vector indices as terms."""

    terms: TermModel

    @classmethod
    def train(
        cls, examples: DataFrame, dimensions: int, smoothing: float = 1.0
    ) -> VectorModel:
        """Fit on ``label`` and non-negative ``features`` of length ``dimensions`` in a single aggregation."""
        term_values = F.arrays_zip(
            F.array_append("terms", ALL_EXAMPLES_TERM), F.array_append("amounts", 1.0)
        )
        exploded_df = _vector_to_terms(examples).select(
            "label", F.inline(term_values).alias("term", "amount")
        )
        counts_df = materialize(
            count_by(exploded_df, "label", "term", weight="amount"), "counts"
        )
        return cls(TermModel(counts_df, smoothing, dimensions=dimensions))

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the ``predicted`` label (lowest on ties, null if the training set was empty)."""
        return self.terms.predict(_vector_to_terms(df)).drop("probability")
