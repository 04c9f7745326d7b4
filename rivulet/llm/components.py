"""Connected components of a graph given by its links, without ever gathering a component."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import written


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that join what ``a[i]`` - ``b[i]`` join: each node to the smallest one it can reach."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right, root = places[: len(a)], places[len(a) :], np.arange(len(nodes))
    while True:
        x, y = root[left], root[right]
        apart = x != y
        if not apart.any():
            break
        low, high = np.minimum(x, y)[apart], np.maximum(x, y)[apart]
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    joined = root != np.arange(len(nodes))
    return nodes[joined], nodes[root[joined]]


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; ``component`` is the smallest node it can reach.

    Alternates two steps until nothing changes: every node passes the smallest
    of its neighbours on to the larger ones, then to the smaller ones.  Links
    never outnumber the given ones by more than a constant, a node with many
    links is summed up before the shuffle, and paths halve with every round.
    """
    pair = F.struct(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    now = written(links.where(F.col(a) != F.col(b)).select(pair.alias("p")).select("p.*").distinct(), "links")
    seen = None
    while True:
        both = now.union(now.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        now = written(small.union(lowest).distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = now.select(F.col("low").alias("node")).distinct()
    return now.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
