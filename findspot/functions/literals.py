"""Build query literals from small nested values."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: list, sql_type: str) -> Column:
    """Convert an arbitrarily nested list to a single literal of type ``sql_type``.

    ``lit`` would make one JVM call per element; the optimiser constant-folds this expression to the same value.
    """
    return F.from_json(F.lit(json.dumps(values)), sql_type)
