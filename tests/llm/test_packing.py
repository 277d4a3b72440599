"""Tests for sequence packing against the reference tokenizer, and for retrieval against the BM25 formula."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from findspot.llm import queries
from findspot.llm.inputs import prepare_texts
from findspot.llm.packing import (
    InvertedIndex,
    assemble_sequences,
    compute_corpus_statistics,
    pack_documents,
)
from findspot.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    words,
)
from tests.support import collect_rows

EDGE_CASE_FRAGMENTS = [*"aZ9  \n\t.,!'é×\xa0\x85\N{EM SPACE}\x1c語😀", "'s"]


@pytest.fixture(scope="module")
def definition() -> str:
    return read_tokenizer(queries.TOKENIZER_FILE)


def token_ids(tokenizer_json: str, texts: dict) -> dict:
    non_null_texts = [text or "" for text in texts.values()]
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        non_null_texts, add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


def check_sequence_lengths(pieces: list[tuple], expected: dict) -> list[int]:
    """Assert that pieces cover documents and sequences without gaps or overlaps; return sorted sequence lengths."""
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, num_tokens, _, _ in sorted(pieces):
        ids = expected[doc_id]
        assert (start, checksum, num_tokens) == (
            doc_lengths[doc_id],
            zlib.crc32(ids[start : start + length]),
            len(ids),
        )
        doc_lengths[doc_id] += length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    for sequence_id, offset, length in sorted(
        (*piece[5:], piece[2]) for piece in pieces
    ):
        assert offset == sequence_lengths[sequence_id] and length > 0
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_with_chunk_cache_matches_tokenizer(name):
    encoder = Encoder(read_tokenizer(name))
    tokenizer = Tokenizer.from_str(read_tokenizer(name))

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(
                st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]), max_size=30
            ).map("".join),
            max_size=5,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def test_inverted_index_computes_bm25_with_global_corpus_statistics(spark):
    texts = ["a a b c", "a b b d e", "c d", "e f", "", "a f f", "b"]
    term_freqs = [Counter(text.split()) for text in texts]

    def bm25_score(term: str, tf: Counter) -> float:
        doc_freq = sum(term in doc_terms for doc_terms in term_freqs)
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / (17 / 7))
        return (
            math.log(1 + (7 - doc_freq + 0.5) / (doc_freq + 0.5))
            * tf[term]
            * 2.2
            / (tf[term] + length_norm)
        )

    index = InvertedIndex(
        pa.array(texts[:5]),
        compute_corpus_statistics(prepare_texts(documents(spark, texts))),
    )
    assert index.scores(0) == pytest.approx(
        [sum(bm25_score(term, tf) for term in "abc") for tf in term_freqs[:5]]
    )


def test_packing_groups_related_documents(spark, definition):
    texts = [
        " ".join(f"{word[:2]}{doc_id % 6}" for word in words(12, doc_id)) + " the"
        for doc_id in range(180)
    ]
    sequences = assemble_sequences(
        pack_documents(documents(spark, texts), definition, 128)
    ).collect()
    assert (
        len(sequences) > 30
        and sum(len({doc_id % 6 for doc_id in row.doc_ids}) > 1 for row in sequences)
        <= 5
    )


@pytest.mark.usefixtures("many_batches")
def test_sharded_packing_is_lossless_and_deterministic_with_duplicates_and_edge_cases(
    spark, definition
):
    texts = dict(
        enumerate(
            [
                *(generate_prose(seed, seed) for seed in range(90)),
                *[generate_prose(50, "copy")] * 60,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    expected = token_ids(definition, texts)
    pieces_df, rerun_df = (
        pack_documents(df, definition, 64, shard_bytes=4000)
        for df in (
            documents(spark, texts),
            documents(spark, texts).repartition(3).selectExpr("*", "0 AS shard"),
        )
    )
    pieces = collect_rows(pieces_df)
    assert sorted(pieces) == sorted(collect_rows(rerun_df))
    lengths = check_sequence_lengths(
        [(*piece[:3], zlib.crc32(piece[3]), *piece[4:]) for piece in pieces], expected
    )
    shards = {piece[5] >> 32 for piece in pieces}
    assert (
        lengths[-1] == 64
        and 10 < len(shards)
        and sum(length < 64 for length in lengths) <= len(shards)
    )

    expected_sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece[5:]):
        expected_sequences[piece[5]] += piece[3]
    assert (
        collect_by_id(assemble_sequences(pieces_df).select("sequence_id", "ids"))
        == expected_sequences
    )


def test_packed_pieces_query_covers_all_tokens_with_minimal_padding(
    spark, medium_dir, definition
):
    texts = collect_by_id(
        queries.read_corpus_table(spark, medium_dir, "documents").select(
            "doc_id", "text"
        )
    )
    lengths = check_sequence_lengths(
        collect_rows(queries.packed_pieces(spark, medium_dir)),
        token_ids(definition, texts),
    )
    assert set(lengths[1:]) == {2048}
