"""Compare the members of hash buckets in bounded-size tiles, and group linked nodes into connected components.

Near duplicates share many buckets, and one skewed bucket may hold much of a table, so neither enumerating
pairs nor comparing bucket by bucket scales. Instead, each node is assigned to one *home* bucket, its largest
by total load, and is replicated as a *guest* to the larger home buckets of nodes it shares a bucket with. Home
and guest nodes are hashed into blocks, and a *tile* is one block or a pair, which a task compares as a matrix.

A node's ``load`` is the fraction of a block's capacity that it uses.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findspot.llm.arrays import iter_groups
from findspot.operators.components import EDGES_PER_TASK, connected_components
from findspot.operators.joins import lookup_join
from findspot.sources.scratch import materialize

# Values of ``side``: a node's block is compared with itself, or is the first or second block of a pair.
BOTH_SIDES, FIRST_SIDE, SECOND_SIDE = 0, 1, 2

_TILES_PER_BATCH = 1000


def find_candidate_nodes(memberships: DataFrame) -> DataFrame:
    """Return ``node, load, buckets, crowd`` for the nodes in ``bucket, node, load`` rows that share a bucket.

    ``buckets`` lists the shared buckets by descending total load, and ``crowd`` is the total load of the first.
    """
    bucket_stats = memberships.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum("load").alias("crowd")
    )
    shared_buckets = materialize(
        bucket_stats.filter("size > 1").drop("size"), "shared-buckets"
    )
    shared_memberships = lookup_join(
        memberships, shared_buckets, ["bucket"], spread_by=["node"]
    )
    ranked_buckets = F.sort_array(
        F.collect_list(F.struct("crowd", "bucket")), asc=False
    ).alias("ranked")
    nodes = shared_memberships.groupBy("node", "load").agg(ranked_buckets)
    nodes = nodes.selectExpr(
        "node", "load", "ranked.bucket AS buckets", "ranked[0].crowd AS crowd"
    )
    return materialize(nodes, "nodes")


def _assign_blocks(assignments: DataFrame) -> DataFrame:
    """Hash each ``home, node, load, is_guest`` row to a ``block``.

    Each home bucket has ``own`` blocks for its home nodes, followed by ``guests`` blocks for its guest nodes.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0)))

    assignments = materialize(assignments, "seats")
    is_guest = F.col("is_guest")
    block_counts = assignments.groupBy("home").agg(
        count_blocks(~is_guest).alias("own"), count_blocks(is_guest).alias("guests")
    )
    assignments = lookup_join(
        assignments, materialize(block_counts, "homes"), ["home"], spread_by=["node"]
    )
    node_hash = F.xxhash64("node", "home")
    block = F.when(is_guest, F.col("own") + F.pmod(node_hash, "guests")).otherwise(
        F.pmod(node_hash, "own")
    )
    return assignments.withColumn("block", block)


def build_sampled_tiles(nodes: DataFrame) -> DataFrame:
    """Return ``node, tile, side`` rows that assign each node to one random block in each of its two largest buckets.

    This takes linear work, and almost surely connects a large group in which most pairs are linked.
    """
    home_bucket = F.explode(F.slice("buckets", 1, 2)).alias("home")
    assignments = _assign_blocks(
        nodes.select(home_bucket, "node", "load", F.lit(False).alias("is_guest"))
    )
    return assignments.select(
        "node",
        F.xxhash64("home", "block").alias("tile"),
        F.lit(BOTH_SIDES).alias("side"),
    )


def build_exhaustive_tiles(
    nodes: DataFrame, known_groups: DataFrame | None = None
) -> DataFrame:
    """Return ``node, tile, side`` rows such that any two nodes sharing a bucket are compared in exactly one tile.

    ``known_groups`` maps some nodes to a ``team``. Nodes with the same one are already connected and are not compared.
    """
    home_key = F.struct(
        "crowd", F.col("buckets")[0].alias("home"), F.lit(False).alias("is_team")
    )
    if known_groups is not None:
        nodes = lookup_join(nodes, known_groups, ["node"], "left", spread_by=["node"])
        group_key = F.struct(
            F.lit(math.inf).alias("crowd"),
            F.xxhash64("team").alias("home"),
            F.lit(True).alias("is_team"),
        )
        home_key = F.when(F.col("team").isNull(), home_key).otherwise(group_key)
    nodes = nodes.select("node", "load", "buckets", home_key.alias("address"))

    # The home buckets of a bucket's members are all at least as large as that bucket, so the collected set is
    # bounded by roughly the square root of the total number of memberships.
    memberships = nodes.withColumn("bucket", F.explode("buckets")).drop("buckets")
    homes_by_bucket = materialize(
        memberships.groupBy("bucket").agg(F.collect_set("address").alias("hosts")),
        "hosts",
    )
    memberships = lookup_join(
        memberships,
        homes_by_bucket.filter(F.size("hosts") > 1),
        ["bucket"],
        spread_by=["node"],
    )
    larger_homes = F.filter("hosts", lambda other_key: other_key > F.col("address"))[
        "home"
    ]
    replication_targets = memberships.groupBy("node", "load").agg(
        F.array_distinct(F.flatten(F.collect_list(larger_homes))).alias("homes")
    )

    replicas = replication_targets.selectExpr(
        "explode(homes) AS home", "node", "load", "true AS is_guest", "false AS is_team"
    )
    assignments = _assign_blocks(
        replicas.union(
            nodes.selectExpr("address.home", "node", "load", "false", "address.is_team")
        )
    )
    block = F.col("block")
    other_block = F.col("other")
    first_block = F.when(F.col("is_team"), F.col("own")).otherwise(0)
    last_block = (
        F.when(F.col("is_guest"), F.col("own")).otherwise(
            F.col("own") + F.col("guests")
        )
        - 1
    )
    assignments = assignments.filter(first_block <= last_block).withColumn(
        "other", F.explode(F.sequence(first_block, last_block))
    )
    side = (
        F.when(block == other_block, BOTH_SIDES)
        .when(block < other_block, FIRST_SIDE)
        .otherwise(SECOND_SIDE)
    )
    tile = F.xxhash64(
        "home", F.least(block, other_block), F.greatest(block, other_block)
    )
    return assignments.select("node", tile.alias("tile"), side.alias("side"))


def compare_tiles(
    tiles: DataFrame,
    contents: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Join ``tiles`` to ``contents`` on ``node``, apply ``compare`` to each tile, and materialize the results."""

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = []
        for tile in iter_groups(batches, "tile"):
            results.append(compare(tile))
            if len(results) == _TILES_PER_BATCH:
                yield pa.concat_batches(results)
                results = []
        if results:
            yield pa.concat_batches(results)

    tile_rows = (
        tiles.join(contents, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return materialize(tile_rows.mapInArrow(compare_partition, schema), "links")


def union_find(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots >= roots).all():
            return roots
        np.minimum.at(roots, roots.copy(), min_roots)
        while (roots[roots] != roots).any():
            roots = roots[roots]


def compute_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for the endpoints of materialized ``node, root`` links.

    The number of partitions scales with the edge count.
    """
    edges = links.filter("node != root").selectExpr("node AS a", "root AS b")
    return connected_components(
        edges.repartition(max(1, math.ceil(edges.count() / EDGES_PER_TASK)))
    )


def with_component_ids(df: DataFrame, id_column: str, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest node connected to a row's ``node``, and ``kept``, true if that is the row's id."""
    components = compute_components(links)
    min_nodes = materialize(
        components.groupBy("component").agg(F.min("node").alias("smallest")), "smallest"
    )
    node_mapping = lookup_join(
        components, min_nodes, ["component"], spread_by=["node"]
    ).filter("node != smallest")
    df = lookup_join(
        df, node_mapping.drop("component"), ["node"], "left", spread_by=[id_column]
    )
    component_id = F.coalesce("smallest", "node")
    return df.withColumns(
        {"component_id": component_id, "kept": F.col(id_column) == component_id}
    )
