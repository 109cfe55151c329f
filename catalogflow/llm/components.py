"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogflow.config import materialize


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` holds two columns of one sortable type. Returns (node, root),
    without the roots themselves. Each round links every node's neighbours to
    the smallest of them, first the larger neighbours, then the smaller ones,
    until each component is a star around its smallest node. A round is made of
    minima, which are combined before the shuffle, and joins, which adaptive
    execution splits where one node has very many edges. Its edges are written
    to the shared folder, so neither the plan nor the work lost with an
    executor grows with the rounds.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct()
    edges = materialize(edges)
    mark = _mark(edges)
    while mark[0]:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        edges = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        near = edges.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = materialize(near.union(least).distinct())
        if (new := _mark(edges)) == mark:
            break
        mark = new
    return edges
