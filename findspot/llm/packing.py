"""Pack documents into training sequences so that related documents share a sequence.

Documents are sorted by a topic term and split into shards of equal size. Each shard gets a BM25
inverted index, weighted by corpus-wide document frequencies. A seed document is used as the query,
and its top-scoring unused neighbours fill the seed's window. A neighbour that does not fit is split,
and its remainder seeds the next window, so only the last window of a shard can be short.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findspot.llm.arrays import (
    MAX_BATCH_BYTES,
    to_binary_array,
    lengths_to_offsets,
    iter_groups,
    mix64,
    concat_ranges,
    run_offsets,
    slice_by_size,
    rebatch_by_text_size,
)
from findspot.llm.inputs import join_on_doc_id, prepare_texts
from findspot.llm.tokens import Encoder
from findspot.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    count_term_frequencies,
)
from findspot.operators.ordering import with_exclusive_prefix_sum
from findspot.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75

_QUERY_TERMS = 32

# Document frequencies are counted by term hash, which bounds the size of the table that every task needs.
# Two extra slots hold the total document and word counts.
_FREQUENCY_SLOTS = 1 << 21
_ALL_DOCUMENTS = _FREQUENCY_SLOTS
_ALL_WORDS = _FREQUENCY_SLOTS + 1

# Every document counts as at least this large, which bounds the number of documents in a shard.
_MIN_DOCUMENT_BYTES = 256


def _count_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_ALL_WORDS + 1, np.int64)
    for batch in rebatch_by_text_size(batches):
        words = TokenizedTexts(batch["text"], ALPHANUMERIC_TABLE)
        _, terms, _ = count_term_frequencies(words.owners(), words.hashes())
        np.add.at(counts, terms & (_FREQUENCY_SLOTS - 1), 1)
        counts[[_ALL_DOCUMENTS, _ALL_WORDS]] += len(batch), words.bounds[-1]
    yield pa.record_batch(
        {"slot": np.flatnonzero(counts).astype(np.int32), "n": counts[counts > 0]}
    )


def compute_corpus_statistics(texts: DataFrame) -> dict:
    """Compute BM25 statistics over ``text``: the ``idf`` of each term slot and the ``mean_words`` per text."""
    partition_counts = texts.select("text").mapInArrow(
        _count_frequencies, "slot int, n bigint"
    )
    totals = partition_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_ALL_WORDS + 1)
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    num_docs = counts[_ALL_DOCUMENTS]
    doc_freqs = np.minimum(counts[:_FREQUENCY_SLOTS], counts[_ALL_DOCUMENTS])
    idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
    # A term that occurs in only one document cannot retrieve a neighbour.
    idf[doc_freqs < 2] = 0
    return {
        "idf": idf.astype(np.float32),
        "mean_words": max(counts[_ALL_WORDS], 1) / max(num_docs, 1),
    }


def _compute_bm25_weights(
    texts: pa.Array, statistics: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term hash and BM25 weight of each text's distinct terms."""
    words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
    doc_indices, terms, term_freqs = count_term_frequencies(
        words.owners(), words.hashes()
    )
    length_norms = (
        _K1 * (1 - _B + _B * words.counts / statistics["mean_words"])
    ).astype(np.float32)
    term_freqs = term_freqs.astype(np.float32)
    saturated_tf = term_freqs * (_K1 + 1) / (term_freqs + length_norms[doc_indices])
    return (
        doc_indices,
        terms,
        statistics["idf"][terms & (_FREQUENCY_SLOTS - 1)] * saturated_tf,
    )


def _sample_topic_terms(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sample one term per text by weighted MinHash, so texts with more weighted overlap more often get the same term."""
    for batch in rebatch_by_text_size(batches):
        doc_indices, terms, weights = _compute_bm25_weights(batch["text"], shared.value)
        hashes = (mix64(terms.view(np.uint64)) >> np.uint64(41)).astype(np.float32)
        priorities = weights**2 / -np.log((hashes + 0.5) / (1 << 23))
        max_priorities = np.zeros(len(batch), np.float32)
        topics = np.zeros(len(batch), np.int64)
        np.maximum.at(max_priorities, doc_indices, priorities)
        is_selected = priorities == max_priorities[doc_indices]
        topics[doc_indices[is_selected]] = terms[is_selected]
        sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64),
            _MIN_DOCUMENT_BYTES,
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "topic": topics, "size": sizes}
        )


def _iter_shard_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a shard into slices, to avoid allocating per-byte or per-word arrays for the whole shard."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), 4 * MAX_BATCH_BYTES)


class InvertedIndex:
    """BM25 index over one shard, with a query for each document built from its highest-weighted terms."""

    def __init__(self, texts: pa.Array, statistics: dict):
        postings = []
        for rows in _iter_shard_slices(texts):
            doc_indices, terms, weights = _compute_bm25_weights(texts[rows], statistics)
            postings.append((doc_indices + rows.start, terms, weights))
        doc_indices, terms, weights = map(np.concatenate, zip(*postings))
        term_order = np.argsort(terms)
        self._documents = doc_indices[term_order]
        self._weights = weights[term_order]
        self._size = len(texts)
        offsets = run_offsets(terms[term_order])
        sizes = np.diff(offsets)
        term_ids = np.repeat(np.arange(len(sizes)), sizes)

        # Non-negative floats sort like their bit patterns, so one sort orders the postings by document and weight.
        shared_postings = np.flatnonzero(sizes[term_ids] > 1)
        shared_postings = shared_postings[
            np.argsort(
                (self._documents[shared_postings] << 32)
                - self._weights[shared_postings].view(np.int32)
            )
        ]
        counts = np.bincount(self._documents[shared_postings], minlength=len(texts))
        query_term_ids = term_ids[
            shared_postings[
                concat_ranges(
                    lengths_to_offsets(counts)[:-1], np.minimum(counts, _QUERY_TERMS)
                )
            ]
        ]
        self._queries = lengths_to_offsets(np.minimum(counts, _QUERY_TERMS))
        self._list_starts = offsets[query_term_ids]
        self._list_sizes = sizes[query_term_ids]

    def scores(self, seed: int) -> np.ndarray:
        """Return the BM25 score of every document in the shard for the seed document's query."""
        terms = slice(*self._queries[seed : seed + 2])
        postings = concat_ranges(self._list_starts[terms], self._list_sizes[terms])
        return np.bincount(
            self._documents[postings], self._weights[postings], self._size
        ).astype(float, copy=False)


def retrieval_order(
    index: InvertedIndex, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return the order in which a shard's documents are packed into windows. Ties go to the lowest index."""
    order, filled = [], 0
    used_mask = np.zeros(len(lengths))
    scores = np.zeros(len(lengths))
    for _ in range(len(lengths)):
        best = int(scores.argmax())
        order.append(best)
        used_mask[best] = scores[best] = -np.inf
        is_seed = filled == 0 or filled + lengths[best] > window
        filled = (filled + lengths[best]) % window
        if is_seed:
            scores = index.scores(best) + used_mask
    return np.array(order)


def _encode_texts(
    encoder: Encoder, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with ``end_id`` appended to each text, and each text's resulting length."""
    encoded = (encoder.encode(texts[rows]) for rows in _iter_shard_slices(texts))
    ids, lengths = zip(
        *(
            (np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1)
            for ids, offsets in encoded
        )
    )
    return np.concatenate(ids, dtype="<u4"), np.concatenate(lengths)


def _pack_shards(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, window: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for shard in iter_groups(batches, "shard"):
        # A worker keeps its copy of a broadcast between tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in shared.value:
            shared.value["encoder"] = Encoder(shared.value["tokenizer"])
        ids, lengths = _encode_texts(shared.value["encoder"], shard["text"], end_id)
        # Arrow would otherwise retain the memory of the encoder's hash tables while NumPy builds the index.
        pa.default_memory_pool().release_unused()
        order = retrieval_order(
            InvertedIndex(shard["text"], shared.value), lengths, window
        )

        # The documents form one token stream in this order. A piece is the part of a document within one window.
        doc_starts = np.empty(len(shard), np.int64)
        doc_starts[order] = lengths_to_offsets(lengths[order])[:-1]
        piece_counts = (doc_starts + lengths - 1) // window - doc_starts // window + 1
        rows = np.repeat(np.arange(len(shard)), piece_counts)
        window_ids = concat_ranges(doc_starts // window, piece_counts)
        piece_starts = np.maximum(window_ids * window - doc_starts[rows], 0)
        token_offsets = np.append(
            lengths_to_offsets(lengths)[rows] + piece_starts, len(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"].take(rows),
                "start": piece_starts,
                "length": np.diff(token_offsets),
                "ids": to_binary_array(ids, 4 * token_offsets),
                "doc_tokens": lengths[rows],
                "sequence_id": (shard["shard"][0].as_py() << 32) + window_ids,
                "offset": (doc_starts[rows] + piece_starts) % window,
            }
        )


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    *,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack documents and return one row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``tokenizer`` is a JSON definition, as returned by :func:`findspot.llm.tokens.read_tokenizer`. A document
    is encoded as its token ids followed by ``end_id``, so a null or empty text yields only that id. Each of
    its ``doc_tokens`` ids belongs to exactly one piece, which stores ``length`` ids from ``start`` as
    little-endian unsigned 32-bit integers. A sequence's pieces are contiguous from ``offset`` 0
    up to ``sequence_tokens``. Sequence ids are unique but not consecutive.

    A shard holds about ``shard_bytes`` of text, regardless of topic skew. The result
    does not depend on how the input is partitioned.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence needs room for at least one token")
    texts = prepare_texts(documents)
    shared = texts.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer, **compute_corpus_statistics(texts)}
    )
    topics = texts.mapInArrow(
        partial(_sample_topic_terms, shared=shared),
        "doc_id bigint, topic bigint, size bigint",
    )
    doc_offsets = with_exclusive_prefix_sum(
        materialize(topics, "topics"), ["topic", "doc_id"], "size", "before"
    )
    shards = materialize(
        doc_offsets.selectExpr("doc_id", f"before DIV {shard_bytes} AS shard"), "shards"
    )
    utf8_texts = texts.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )
    sharded_texts = (
        join_on_doc_id(utf8_texts, shards)
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id")
    )
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return sharded_texts.mapInArrow(
        partial(_pack_shards, shared=shared, window=sequence_tokens, end_id=end_id),
        schema,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces in order, without padding, into ``sequence_id, n_tokens, doc_ids, ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        ids.alias("ids"),
    )
