"""K-means clustering whose result is a fixed point of Lloyd's algorithm.

Spark ML's ``KMeans`` (k-means|| seeding, distributed Lloyd iterations) gives
the starting centers. It stops on a center-movement tolerance or an iteration
limit, so some points can still sit nearer another cluster's mean. The
refinement below continues Lloyd's algorithm until no point changes cluster:
then every point is no farther from its own cluster's mean than from any
other.

Each refinement pass is one aggregation over the (checkpointed) point table
with the current centers as literals: assignment is a column expression, so
no assignment column is stored and the lineage does not grow. Only k x d
numbers reach the driver per pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _squared_distance(features: Sequence[str], center: Sequence[float]) -> Column:
    return sum(((F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c)))
                for f, c in zip(features, center)), F.lit(0.0))


def nearest_center(features: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest center (lowest index on ties), as an int column."""
    best_index: Column = F.lit(0)
    best_distance = _squared_distance(features, centers[0])
    for i, center in enumerate(centers[1:], start=1):
        d = _squared_distance(features, center)
        closer = d < best_distance
        best_index = F.when(closer, F.lit(i)).otherwise(best_index)
        best_distance = F.when(closer, d).otherwise(best_distance)
    return best_index.cast("int")


def _farthest_point(points: DataFrame, features: Sequence[str],
                    centers: Sequence[Sequence[float]]) -> tuple[list[float], float]:
    """The point farthest from its nearest center, and that squared distance."""
    distances = [_squared_distance(features, c) for c in centers]
    nearest = F.least(*distances) if len(distances) > 1 else distances[0]
    row = (points.select(nearest.alias("_d"), F.array(*features).alias("_p"))
           .agg(F.max_by("_p", "_d").alias("p"), F.max("_d").alias("d")).first())
    if row is None or row.p is None:
        return [], 0.0
    return [float(v) for v in row.p], float(row.d)


def lloyd_refine(points: DataFrame, features: Sequence[str],
                 centers: Sequence[Sequence[float]]) -> list[list[float]]:
    """Continue Lloyd's algorithm from ``centers`` until no point moves.

    Every pass that moves a point lowers the sum of squared distances; should rounding
    keep it from falling, the centers are as good as they get.

    An emptied cluster is re-seeded with the point farthest from its nearest
    center, when such a point lies at a positive distance (that is, when there
    are more distinct points than non-empty clusters).
    """
    centers = [list(map(float, c)) for c in centers]
    k = len(centers)
    previous: list[list[float]] | None = None
    spread = math.inf
    while True:
        assigned = nearest_center(features, centers)
        nearest = [_squared_distance(features, c) for c in centers]
        aggregates = [F.count(F.lit(1)).alias("n"),
                      F.sum(F.least(*nearest, nearest[0])).alias("spread")] + [F.avg(f).alias(f) for f in features]
        if previous is not None:
            moved = nearest_center(features, previous) != assigned
            aggregates.append(F.sum(moved.cast("long")).alias("moved"))
        stats = {r["_c"]: r for r in points.groupBy(assigned.alias("_c")).agg(*aggregates)
                 .collect()}
        last, spread = spread, sum(r["spread"] for r in stats.values())
        if previous is not None and (sum(r["moved"] for r in stats.values()) == 0
                                     or spread >= last):
            return centers
        new_centers = [[float(stats[i][f]) for f in features] if i in stats else None
                       for i in range(k)]
        empty = [i for i, c in enumerate(new_centers) if c is None]
        if empty:
            filled = [c for c in new_centers if c is not None]
            point, distance = _farthest_point(points, features, filled)
            if distance > 0.0:
                new_centers[empty[0]] = point
                # Restart the stability check: assignments change by construction.
                previous, centers = None, [c if c is not None else centers[i]
                                           for i, c in enumerate(new_centers)]
                continue
            # Every point sits on a center: fewer distinct points than clusters.
            previous, centers, k = None, filled, len(filled)
            continue
        previous, centers = centers, new_centers


def kmeans_fixed_point(points: DataFrame, features: Sequence[str], k: int,
                       seed: int = 1, max_iter: int = 40) -> list[list[float]]:
    """Centers of a k-means clustering that Lloyd's algorithm leaves unchanged.

    ``points`` should be materialised (checkpointed); it is scanned once per pass.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features",
                   predictionCol="_prediction").fit(assembled)
    start = [list(map(float, c)) for c in model.clusterCenters()]
    return lloyd_refine(points, features, start)
