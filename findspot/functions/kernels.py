"""Vectorized kernels that run on executors, one bounded batch of rows at a time.

This module is pickled by value, so executors need NumPy and PyArrow but not this package. It must
therefore not import anything else from the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel term present in every training example, so its count is the number of examples per label.
ALL_EXAMPLES_TERM = ""

# Log scores within this tolerance of the maximum are tied. Ties resolve to the lowest label.
TIE_TOLERANCE = 1e-9

_UNKNOWN_TERM = -1
_MAX_SCORES_PER_BATCH = 1 << 18
_MAX_EDGES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class ScoringConfig:
    """Scoring options: the smoothing values, and the vocabulary size if it differs from that of the counts table.

    With ``by_amount``, each row weights its ``terms`` by ``amounts``, and out-of-vocabulary terms are also scored.
    """

    smoothings: Sequence[float]
    term_count: int | None
    by_amount: bool


class _TermScorer:
    """Sparse Naive Bayes scorer for some or all of a model's labels, built from ``label, term, n`` counts.

    If the counts cover only part of the vocabulary, each label's ``ALL_EXAMPLES_TERM`` row holds its total
    ``occurrences`` across all terms, and rows with a null label list terms seen with other labels.
    """

    def __init__(self, counts: pa.Table, scoring: ScoringConfig):
        is_example = pc.equal(counts["term"], ALL_EXAMPLES_TERM)
        example_counts = counts.filter(is_example).sort_by("label")
        term_counts = counts.filter(pc.invert(is_example))
        labeled_counts = term_counts.filter(pc.is_valid(term_counts["label"]))
        self.labels = example_counts["label"].combine_chunks()
        self.examples = example_counts["n"].to_numpy()
        self.vocabulary = pc.unique(term_counts["term"])
        self.term_count = scoring.term_count or len(self.vocabulary) or 1
        self.by_amount = scoring.by_amount
        self.term = pc.index_in(labeled_counts["term"], self.vocabulary).to_numpy()
        self.label = pc.index_in(labeled_counts["label"], self.labels).to_numpy()
        self.n = labeled_counts["n"].to_numpy()
        if "occurrences" in counts.column_names:
            self.occurrences = example_counts["occurrences"].to_numpy()
        else:
            self.occurrences = np.bincount(self.label, self.n, len(self.labels))
        self.workspace = np.empty(
            (2, _MAX_SCORES_PER_BATCH // len(self.labels) + 1, len(self.labels))
        )

    def distinct_cases(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct samples, each a row of term ids and a row of weights, and each input row's sample index."""
        lengths = pc.list_value_length(batch["terms"]).fill_null(0).to_numpy()
        flat_ids = (
            pc.index_in(batch["terms"].flatten(), self.vocabulary)
            .fill_null(_UNKNOWN_TERM)
            .to_numpy()
        )
        is_filled = np.arange(lengths.max(initial=1)) < lengths[:, None]
        term_ids = np.full(is_filled.shape, _UNKNOWN_TERM, float)
        weights = np.zeros(is_filled.shape)
        term_ids[is_filled] = flat_ids
        weights[is_filled] = (
            batch["amounts"].flatten().to_numpy()
            if self.by_amount
            else flat_ids != _UNKNOWN_TERM
        )
        samples = np.stack([term_ids, weights], axis=1)
        sample_bytes = (
            samples.reshape(len(samples), -1).view(f"V{samples[0].nbytes}").ravel()
        )
        _, first_indices, row_to_sample = np.unique(
            sample_bytes, return_index=True, return_inverse=True
        )
        return samples[first_indices], row_to_sample

    def leaders(
        self, samples: np.ndarray, smoothing: float
    ) -> tuple[pa.ListArray, np.ndarray]:
        """Return each sample's candidates (``label`` and log ``score``) and the log-sum-exp of all its scores.

        A label is a candidate if it ties with the maximum score and scores higher than all lower labels.
        The first candidate is the prediction unless a label outside this scorer scores higher.
        """
        candidate_counts = [[0]]
        candidate_labels = []
        candidate_scores = []
        log_totals = []
        for start in range(0, len(samples), self.workspace.shape[1]):
            scores = self._scores(
                samples[start : start + self.workspace.shape[1]], smoothing
            )
            max_scores = scores.max(axis=1, keepdims=True)
            is_candidate = scores >= max_scores - TIE_TOLERANCE
            tied = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > 1)
            is_candidate[tied, 1:] &= (
                scores[tied, 1:] > np.maximum.accumulate(scores[tied], axis=1)[:, :-1]
            )
            sample_indices, label_indices = np.divmod(
                np.flatnonzero(is_candidate), len(self.labels)
            )
            candidate_counts.append(np.bincount(sample_indices, minlength=len(scores)))
            candidate_labels.append(label_indices)
            candidate_scores.append(scores[sample_indices, label_indices])
            scores -= max_scores
            log_totals.append(
                max_scores.ravel() + np.log(np.exp(scores, out=scores).sum(axis=1))
            )
        columns = [
            self.labels.take(np.concatenate(candidate_labels)),
            np.concatenate(candidate_scores),
        ]
        candidates = pa.StructArray.from_arrays(columns, ["label", "score"])
        offsets = np.cumsum(np.concatenate(candidate_counts), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, candidates), np.concatenate(log_totals)

    def _scores(self, samples: np.ndarray, smoothing: float) -> np.ndarray:
        """Compute log scores of shape (samples, labels).

        Only terms used by these samples are densified. Unknown terms share the last row of ``log_theta``.
        """
        term_ids = samples[:, 0].astype(int)
        weights = samples[:, 1]
        used_ids = np.unique(term_ids[term_ids != _UNKNOWN_TERM])
        term_to_row = np.full(len(self.vocabulary) + 1, len(used_ids))
        term_to_row[used_ids] = np.arange(len(used_ids))
        rows = term_to_row[self.term]
        totals = self.occurrences + smoothing * self.term_count
        mask = rows < len(used_ids)
        log_theta = np.tile(np.log(smoothing / totals), (len(used_ids) + 1, 1))
        log_theta[rows[mask], self.label[mask]] = np.log(
            (self.n[mask] + smoothing) / totals[self.label[mask]]
        )

        scores, term_scores = self.workspace[:, : len(samples)]
        scores[:] = np.log(self.examples + smoothing)
        for id_column, weight_column in zip(term_ids.T, weights.T, strict=True):
            log_theta.take(term_to_row[id_column], axis=0, out=term_scores, mode="clip")
            term_scores[weight_column != 1] *= weight_column[weight_column != 1, None]
            scores += term_scores
        return scores


def predict_labels(
    batches: Iterable[pa.RecordBatch], counts: pa.Table, scoring: ScoringConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each batch once per ``smoothing``, replacing its term columns with ``predicted`` and ``probability``."""
    scorer = _TermScorer(counts, scoring) if len(counts) else None
    for batch in filter(len, batches):
        passthrough = batch.drop_columns(
            ["terms", "amounts"] if scoring.by_amount else ["terms"]
        )
        if scorer:
            samples, row_to_sample = scorer.distinct_cases(batch)
        for smoothing in scoring.smoothings:
            predicted = pa.nulls(len(batch), counts["label"].type)
            probability = pa.nulls(len(batch), pa.float64())
            if scorer:
                candidates, log_totals = scorer.leaders(samples, smoothing)
                predicted, score = (
                    pc.list_element(candidates, 0).take(row_to_sample).flatten()
                )
                probability = pa.array(
                    np.exp(score.to_numpy() - log_totals[row_to_sample])
                )
            result = passthrough.append_column(
                "smoothing", pa.repeat(smoothing, len(batch))
            )
            yield result.append_column("predicted", predicted).append_column(
                "probability", probability
            )


def score_block(rows: pa.Table, counts: pa.Table, scoring: ScoringConfig) -> pa.Table:
    """Score a chunk of rows against one block of labels, returning ``_row, smoothing, leaders, log_total``."""
    if not len(rows) or counts["label"].null_count == len(counts):
        return pa.table({})
    scorer, results = _TermScorer(counts, scoring), []
    samples, row_to_sample = scorer.distinct_cases(
        rows.combine_chunks().to_batches()[0]
    )
    for smoothing in scoring.smoothings:
        candidates, log_totals = scorer.leaders(samples, smoothing)
        score_columns = {
            "leaders": candidates.take(row_to_sample),
            "log_total": log_totals[row_to_sample],
        }
        results.append(
            pa.table(
                {
                    "_row": rows["_row"],
                    "smoothing": pa.repeat(smoothing, len(rows)),
                    **score_columns,
                }
            )
        )
    return pa.concat_tables(results)


def _shuffled_order(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Return the indices that sort nodes by a seeded hash of their ids."""
    multiplier = np.random.default_rng(seed).integers(
        1 << 64, dtype=np.uint64
    ) | np.uint64(1)
    hashes = nodes.view(np.uint64) * multiplier
    return np.argsort((hashes ^ (hashes >> np.uint64(32))) * multiplier)


def _find_component_roots(edges: pa.Table, seed: int) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    order = _shuffled_order(nodes, seed)
    nodes = nodes[order]
    a, b = np.argsort(order)[endpoints].reshape(2, -1)

    # Union-find: link each edge's higher-index root to the lower-index one, then compress the paths.
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes[root]})


def local_roots(
    batches: Iterable[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Find connected components in each bounded chunk of a task's ``a, b`` edges, and yield each node's ``root``.

    The root is the first node of its component in an order that depends only on ``seed``, so tasks
    that share nodes tend to choose the same roots.
    """
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += len(batch)
        if edge_count >= _MAX_EDGES_PER_BATCH:
            yield _find_component_roots(pa.Table.from_batches(chunk), seed)
            chunk, edge_count = [], 0
    if edge_count:
        yield _find_component_roots(pa.Table.from_batches(chunk), seed)
