"""Initial k-means centres, sampled from all points using k-means++ (Arthur and Vassilvitskii, 2007).

Each centre is one weighted sample from the whole table: every point gets an exponentially distributed key
whose rate is its weight times its squared distance to the nearest chosen centre, and an aggregation selects
the smallest key. Multiple initializations are sampled in the same passes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findspot.functions.literals import array_literal
from findspot.operators.features import deterministic_random


def squared_distances_sql(features: Sequence[str], k: int) -> str:
    """Build a SQL array expression of a row's squared distances to the first ``k`` centres in ``_centers``.

    The centres are read from a column rather than inlined, so every pass reuses the same generated code.
    """
    distances = (
        " + ".join(
            f"pow(`{name}` - _centers[{cluster}][{axis}], 2)"
            for axis, name in enumerate(features)
        )
        for cluster in range(k)
    )
    return f"array({', '.join(distances)})"


def sample_initial_centers(
    points: DataFrame, features: Sequence[str], k: int, num_inits: int, seed: int
) -> list[np.ndarray]:
    """Sample ``num_inits`` sets of ``k`` distinct points weighted by ``n``, or all points if there are fewer.

    Any prefix of an initialization is a valid initialization for a smaller ``k``.
    """
    centers_by_init: list[list[list[float]]] = [[] for _ in range(num_inits)]
    for num_chosen in range(k):
        exploded_inits = F.posexplode(
            array_literal(centers_by_init, "array<array<array<double>>>")
        ).alias("start", "_centers")
        min_sq_distance = (
            F.expr(f"array_min({squared_distances_sql(features, num_chosen)})")
            if num_chosen
            else F.lit(1.0)
        )
        candidates_df = points.select(*features, "n", exploded_inits).withColumn(
            "speed", F.col("n") * min_sq_distance
        )
        sampling_key = F.try_divide(
            -F.log1p(
                -deterministic_random(
                    F.struct(*features, "start", F.size("_centers")), seed
                )
            ),
            "speed",
        )
        grouped = candidates_df.withColumn("time", sampling_key).groupBy("start")
        sampled_rows = (
            grouped.agg(*(F.min_by(name, "time").alias(name) for name in features))
            .dropna()
            .collect()
        )
        if len(sampled_rows) < num_inits:
            break
        for init_index, *center in sampled_rows:
            centers_by_init[init_index].append(center)
    return [np.array(centers) for centers in centers_by_init if centers]
