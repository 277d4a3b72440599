"""Spark session setup for local mode. On a cluster, supply your own session."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession


def create_local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local session with one shuffle partition per core; ``settings`` override the defaults."""
    cores = cores or os.cpu_count() or 1
    defaults = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        # Capturing call sites adds about ten JVM calls per column expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Let similar queries, such as streaming micro-batches, reuse cached generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("findspot")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()
