"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscope.llm.common import written


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of ``edges``; component is the smallest node reachable.

    Each round, every node joins the neighbour (or itself) that comes first in a hashed order, new
    in each round, and the edges are rewritten between the joined nodes. The expected number of
    nodes shrinks by a constant factor, so the rounds grow with the logarithm of the graph, for
    long chains too. A node with very many neighbours is reduced by a map-side minimum.
    Edges with a null end and loops are ignored; an empty table gives an empty result.
    """
    step = written(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .where(F.col("a") != F.col("b")).distinct(), "edges")
    labels = None
    turn = 0
    while not step.isEmpty():
        turn += 1
        both = step.union(step.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("h"), F.col(c).alias("n"))
        hook = written(
            both.groupBy("a").agg(F.min(order("b")).alias("near"))
            .select(F.col("a").alias("old"),
                    F.when(F.col("near") < order("a"), F.col("near.n")).otherwise(F.col("a"))
                    .alias("new")), "hooks")
        if labels is None:
            labels = hook.select(F.col("old").alias("node"), F.col("new").alias("label"))
        else:
            labels = written(
                labels.join(hook, labels.label == hook.old, "left")
                .select("node", F.coalesce("new", "label").alias("label")), "labels")
        step = written(
            step.join(hook.toDF("a", "na"), "a").join(hook.toDF("b", "nb"), "b")
            .where("na != nb")
            .select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b"))
            .distinct(), "edges")
    if labels is None:
        return step.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = written(labels.groupBy("label").agg(F.min("node").alias("component")), "smallest")
    return labels.join(smallest, "label").select("node", "component")
