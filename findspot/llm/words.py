"""Vectorized word tokenization and hashing for batches of UTF-8 texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from findspot.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    concat_text_bytes,
    mix64,
    concat_ranges,
    run_offsets,
    hash_spans,
)

_SPACE = ord(" ")

# Number of hash bits kept in a packed term-frequency key; the remaining bits hold the text index.
TERM_BITS = 42


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    return (
        bytes(range(256))
        .translate(bytes.maketrans(separators, b" " * len(separators)))
        .lower()
    )


WHITESPACE_SPLIT_TABLE = _build_translation_table(b"\t\n\v\f\r")
ALPHANUMERIC_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class TokenizedTexts:
    """The words of a batch of non-null texts, in order. Text ``i`` spans word indices ``bounds[i] : bounds[i + 1]``.

    Only A-Z is lowercased, and all non-ASCII characters are treated as word characters.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        space = pa.scalar(b" ", pa.large_binary())
        empty = pa.scalar(b"", pa.large_binary())
        data, text_offsets = concat_text_bytes(
            pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
        )
        self._data = b" " + data.translate(translation_table)
        in_word = np.frombuffer(self._data, np.uint8) != _SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = self._edges[::2].copy()
        self.lengths = self._edges[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, text_offsets + 1)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        return to_binary_array(
            self._data, np.append(self._edges, len(self._data))
        ).take(2 * word_indices)

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, computed over all of its bytes."""
        return hash_spans(self._data, self._starts, self.lengths)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each ``size``-word shingle. A shorter text with any words yields one shingle."""
        # Zero-pad between texts so that a short text's shingle does not extend into the next text.
        text_starts = self.bounds[:-1] + size * np.arange(len(self.counts))
        padded = np.zeros(self.bounds[-1] + size * (len(self.counts) + 1), np.uint64)
        padded[concat_ranges(text_starts, self.counts)] = self.hashes()
        rolling_hashes = padded[:-size].copy()
        for offset in range(1, size):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[offset : offset - size]
        num_shingles = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        return np.repeat(np.arange(len(num_shingles)), num_shingles), mix64(
            rolling_hashes[concat_ranges(text_starts, num_shingles)]
        )


def count_term_frequencies(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash (truncated to :data:`TERM_BITS`) and frequency of each distinct term in each text."""
    keys = (text_indices << TERM_BITS) | (hashes >> np.uint64(64 - TERM_BITS)).view(
        np.int64
    )
    keys.sort()
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]
    return keys >> TERM_BITS, keys & ((1 << TERM_BITS) - 1), np.diff(offsets)
