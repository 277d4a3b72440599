"""Tests that the Bloom filter has no false negatives, regardless of its size limit."""

from __future__ import annotations

import numpy as np
import pytest

from findspot.llm.sieve import BloomFilter


@pytest.mark.parametrize(
    ("most_slots", "strangers_passing"), [(1 << 22, 0.001), (2100, 0.01), (1, 1.0)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, most_slots, strangers_passing
):
    bloom_filter = BloomFilter(
        spark.range(-5000, 5000, numPartitions=3), "id", most_slots
    )
    assert bloom_filter.passes(np.arange(-5000, 5000)).all()
    assert bloom_filter.passes(np.arange(5000, 105_000)).mean() <= strangers_passing


def test_empty_bloom_filter_rejects_all_keys(spark):
    assert not BloomFilter(spark.range(0), "id").passes(np.arange(100)).any()
