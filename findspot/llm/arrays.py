"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in batches of about this size so that the working arrays fit in the CPU cache.
MAX_BATCH_BYTES = 1 << 19

# The 64-bit golden ratio, an odd multiplier that spreads consecutive integers evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the number of values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end of ``data``."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash over all bytes of each non-empty span of ``data``."""
    windows = sliding_uint64_view(data)
    hashes = windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        num_extra_blocks = (lengths[long_spans] - 1) >> 3
        span_idx = np.repeat(long_spans, num_extra_blocks)
        offset = 8 * concat_ranges(1, num_extra_blocks)
        blocks = (
            windows[starts[span_idx] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[span_idx] - offset, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(blocks + offset.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(num_extra_blocks)[:-1],
        )
    return mix64(hashes)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group values into ``num_lists`` lists. ``parent_indices`` gives each value's list index and must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices. Each may exceed ``target_size`` by less than the size of its last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
        )
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy() + 64, target_bytes
        ):
            yield batch[row_slice]


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign the boundaries of batches sorted by the integer ``key``, so that no key spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_group_start or (buffered and buffered[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct value of the integer ``key``. The input must be sorted by ``key``."""
    for batch in align_batches_by_key(batches, key):
        for start, end in pairwise(run_offsets(batch[key].to_numpy()).tolist()):
            yield batch[start:end]
