"""Row positions within a DataFrame's partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Per the Spark docs, the lower 33 bits of monotonically_increasing_id hold the row index within the partition.
_ROW_MASK = (1 << 33) - 1


def row_in_partition() -> Column:
    """Return the row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)
