from __future__ import annotations

from collections.abc import Iterator

import pytest

_SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def many_batches(spark) -> Iterator[None]:
    """Split small tables into multiple partitions and Arrow batches to simulate large inputs."""
    for key, value in _SMALL_BATCH_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in _SMALL_BATCH_SETTINGS:
        spark.conf.unset(key)
