"""Shift and hash tables for word-level Wu-Manber (1994) matching, with word n-grams as patterns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from findspot.llm.arrays import GOLDEN_GAMMA, concat_ranges, run_offsets, slice_by_size
from findspot.llm.words import TokenizedTexts

MAX_SHIFT = 127

_LEAST_TABLE_BITS, _MOST_TABLE_BITS = 12, 24

# Each batch is split into lanes of this many words, so all lane cursors advance in one vectorized operation.
_LANE_WORDS = 64
_MAX_COMPARISONS_PER_BATCH = 1 << 18


def windows_by_length(items: TokenizedTexts, window: int) -> dict[int, np.ndarray]:
    """Return the start offsets of all sliding windows of ``window`` words, grouped by window length.

    A non-empty text shorter than ``window`` produces a single window of its own length.
    """
    lengths = np.minimum(items.counts, window)
    windows = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_indices = np.flatnonzero(lengths == length)
        windows[length] = concat_ranges(
            items.bounds[item_indices], items.counts[item_indices] - length + 1
        )
    return windows


def join_window_words(
    words: TokenizedTexts, starts: np.ndarray, length: int
) -> pa.Array:
    """Join the words of each window with spaces."""
    return pc.binary_join_element_wise(
        *(words.spellings(starts + offset) for offset in range(length)), b" "
    )


def _block_words(length: int) -> int:
    return min(3, (length + 1) // 2)


def _block_hashes(
    hashes: np.ndarray, block_ends: np.ndarray, length: int
) -> np.ndarray:
    block_hash = hashes[block_ends]
    for offset in range(1, _block_words(length)):
        block_hash = block_hash * GOLDEN_GAMMA + hashes[block_ends - offset]
    return block_hash


def bucket_keys(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Pack each window's suffix hash (its bucket) into the high 32 bits and its prefix hash into the low 32."""
    suffix, prefix = (
        _block_hashes(hashes, starts + end - 1, length)
        for end in (length, _block_words(length))
    )
    return ((suffix << np.uint64(32)) | (prefix >> np.uint64(32))).view(np.int64)


class ShiftTable:
    """Maps each block of words to the largest shift that cannot skip the end of a pattern window.

    The table is sized for texts of ``words`` words, up to 16 MiB. Hash collisions keep the smaller
    shift. A block has a separate slot per window length, so short items do not reduce other shifts.
    """

    def __init__(self, words: int):
        self._bits = min(
            max(_LEAST_TABLE_BITS, (16 * words).bit_length()), _MOST_TABLE_BITS
        )
        self.shifts = np.full(1 << self._bits, MAX_SHIFT, np.int8)

    def _cells(
        self, hashes: np.ndarray, block_ends: np.ndarray, length: int
    ) -> np.ndarray:
        slots = _block_hashes(hashes, block_ends, length) >> np.uint64(64 - self._bits)
        return slots.view(np.int64) ^ (length % len(self.shifts))

    def add(self, hashes: np.ndarray, windows: dict[int, np.ndarray]) -> None:
        """Update the shift of every block in the given windows."""
        for length, starts in windows.items():
            for block_end in range(_block_words(length) - 1, length):
                slots = self._cells(hashes, starts + block_end, length)
                self.shifts[slots] = np.minimum(
                    self.shifts[slots], min(length - 1 - block_end, MAX_SHIFT)
                )

    def stops(
        self, hashes: np.ndarray, text_indices: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the start offsets of candidate windows of ``length`` words that do not cross a text boundary."""
        max_shift = min(length - _block_words(length) + 1, MAX_SHIFT)
        cursors = np.arange(length - 1, len(hashes), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(hashes))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._cells(hashes, cursors, length)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + shifts.clip(1, max_shift)
            in_lane = cursors < lane_ends
            cursors = cursors[in_lane]
            lane_ends = lane_ends[in_lane]
        starts = np.concatenate(candidate_ends) - length + 1
        return starts[text_indices[starts] == text_indices[starts + length - 1]]


class SuffixBuckets:
    """Windows of one ``length``, sorted by bucket. Duplicate windows share one pattern that lists all their items."""

    def __init__(
        self, items: TokenizedTexts, hashes: np.ndarray, starts: np.ndarray, length: int
    ):
        self.items, self.length = items, length
        pattern_ids = (
            join_window_words(items, starts, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        order = np.argsort(pattern_ids, kind="stable")
        self.item_rows = items.owners()[starts[order]]
        self.item_bounds = run_offsets(pattern_ids[order])
        self.starts = starts[order[self.item_bounds[:-1]]]

        keys = bucket_keys(hashes, self.starts, length)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def confirm(
        self, words: TokenizedTexts, hashes: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Verify candidates word by word against their bucket, yielding batches of match offsets and pattern ids."""
        keys = bucket_keys(hashes, candidates, self.length)
        bucket_starts = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - bucket_starts
        for batch in slice_by_size(sizes, _MAX_COMPARISONS_PER_BATCH):
            starts = np.repeat(candidates[batch], sizes[batch])
            pattern_ids = self.by_key[concat_ranges(bucket_starts[batch], sizes[batch])]
            for offset in range(self.length):
                expected = self.items.spellings(self.starts[pattern_ids] + offset)
                is_match = pc.equal(
                    words.spellings(starts + offset), expected
                ).to_numpy(zero_copy_only=False)
                starts = starts[is_match]
                pattern_ids = pattern_ids[is_match]
            yield starts, pattern_ids

    def items_of(self, text_indices: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Expand pattern matches to (text index, item row) pairs, packed into the high and low 32 bits."""
        text_indices, pattern_ids = np.divmod(
            np.unique((text_indices << 32) | pattern_ids), 1 << 32
        )
        sizes = self.item_bounds[pattern_ids + 1] - self.item_bounds[pattern_ids]
        return (np.repeat(text_indices, sizes) << 32) | self.item_rows[
            concat_ranges(self.item_bounds[pattern_ids], sizes)
        ]
