"""Bloom filter for pruning join keys within a task when the other table is too large to broadcast."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findspot.llm.arrays import mix64

# Each slot is 64 bits, so this caps the filter at 32 MiB.
_MAX_SLOTS = 1 << 22
_BITS_PER_KEY = 4


def _compute_slot_masks(keys: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot index and bitmask for each key."""
    hashes = mix64(keys.view(np.uint64)).view(np.int64)
    masks = np.bitwise_or.reduce(
        [1 << ((hashes >> 6 * i) & 63) for i in range(_BITS_PER_KEY)]
    )
    return (hashes >> 6 * _BITS_PER_KEY) % slots, masks


def _build_partial_filter(
    batches: Iterable[pa.RecordBatch], slots: int
) -> Iterator[pa.RecordBatch]:
    bitset = np.zeros(slots, np.int64)
    for batch in batches:
        np.bitwise_or.at(bitset, *_compute_slot_masks(batch[0].to_numpy(), slots))
    yield pa.record_batch(
        {"slot": np.flatnonzero(bitset).astype(np.int32), "bits": bitset[bitset != 0]}
    )


class BloomFilter:
    """A bounded-size Bloom filter over the non-null bigint ``key`` column of a materialized table of any size.

    There are no false negatives. The false positive rate is below 1% for tables with under 20 million
    keys and rises beyond that, which increases shuffle volume but never changes a join's result.
    """

    def __init__(self, table: DataFrame, key: str, max_slots: int = _MAX_SLOTS):
        num_slots = min(table.count() + 1, max_slots)
        slot_masks = table.select(key).mapInArrow(
            partial(_build_partial_filter, slots=num_slots), "slot int, bits bigint"
        )
        slot_masks = (
            slot_masks.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        self._marked = np.zeros(num_slots, np.int64)
        self._marked[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that the table might contain."""
        slot_indices, masks = _compute_slot_masks(keys, len(self._marked))
        return self._marked[slot_indices] & masks == masks
