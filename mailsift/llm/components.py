"""Connected components of a link table, as rounds of Spark joins.

Each round makes every node link to the smallest neighbour it knows, first
through its larger and then through its smaller neighbours. The links become
stars around each component's smallest node after a number of rounds that grows
with the logarithm of the component's size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.tables import saved


def _through_larger(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the smallest node around it."""
    back = links.select(F.col("near").alias("node"), F.col("node").alias("near"))
    least = links.union(back).groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
    return back.join(least, "node").select(F.col("near").alias("node"), F.col("root").alias("near")).distinct()


def _through_smaller(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the smallest of them."""
    least = links.groupBy("node").agg(F.min("near").alias("root"))
    moved = links.join(least, "node").select(F.col("near").alias("node"), F.col("root").alias("near"))
    return moved.where("node > near").union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``, where ``root`` is
    the smallest node reachable. Roots list themselves; no links give no rows."""
    pairs = saved(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
        .where("node > near").distinct()
    )
    before = None
    while (state := pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()) != before:
        before = state
        pairs = saved(_through_smaller(_through_larger(pairs)))
    roots = pairs.select(F.col("near").alias("node"), F.col("near").alias("root")).distinct()
    return pairs.select("node", F.col("near").alias("root")).union(roots)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A star forest with the components of the links ``a[i]``-``b[i]``: each
    node but the smallest of its component once, and that smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        for end in (left, right):
            np.minimum.at(new, root[end], least)
            np.minimum.at(new, end, least)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    below = root < np.arange(len(nodes))
    return nodes[below], nodes[root[below]]
