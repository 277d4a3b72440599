"""Distributed connected components for graphs of any size."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from findspot.functions.kernels import local_roots
from findspot.operators.joins import lookup_join
from findspot.sources.scratch import (
    IterationCheckpoint,
    materialize_and_cleanup,
    materialize,
)

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for every node in the bigint edge list ``a, b``.

    A component's id is one of its node ids. Each task finds the components of its own partition.
    When tasks assign a node different roots, the conflicting roots form the edges of a contracted
    graph for the next iteration. On average, each iteration removes a constant fraction of the nodes,
    regardless of graph diameter. Edges already partitioned by neighbourhood nearly converge in one
    iteration. Intermediate tables are cleaned up at the end.
    """
    return materialize_and_cleanup(
        edges.sparkSession,
        "components",
        partial(_contract_graph, edges, edges_per_task),
    )


def _contract_graph(edges: DataFrame, edges_per_task: int) -> DataFrame:
    node_window = Window.partitionBy("node").orderBy(F.xxhash64("root"))
    label_exprs = {
        "component": F.first("root").over(node_window),
        "is_chosen": F.row_number().over(node_window) == 1,
    }
    is_consistent = F.col("root") == F.col("component")
    iteration_labels = []
    while True:
        # Sort for determinism, so a retried task produces the same batches and roots.
        sorted_edges = edges.select("a", "b").sortWithinPartitions("a", "b")
        roots = sorted_edges.mapInArrow(
            partial(local_roots, seed=len(iteration_labels)), "node bigint, root bigint"
        )
        roots = materialize(roots.withColumns(label_exprs), "roots")
        iteration_labels.append(roots.filter("is_chosen").select("node", "component"))
        conflict_count = roots.filter(~is_consistent).count()
        if not conflict_count:
            break
        symmetric_edges = F.stack(
            F.lit(2), "root", "component", "component", "root"
        ).alias("a", "b")
        edges = roots.filter(~is_consistent).select(symmetric_edges).distinct()
        # Range partitioning co-locates a node's edges but still splits high-degree nodes across tasks.
        edges = edges.repartitionByRange(
            math.ceil(2 * conflict_count / edges_per_task), "a", "b"
        )

    components = iteration_labels.pop()
    checkpoint = IterationCheckpoint("components")
    for labels in reversed(iteration_labels):
        merged_labels = checkpoint.replace(components.toDF("component", "merged"))
        joined = lookup_join(
            labels, merged_labels, ["component"], "left", spread_by=["node"]
        )
        components = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components
