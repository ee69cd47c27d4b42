"""Connected components of graphs of any size, and the parts that near-duplicate searches share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beneflux.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """A row (node, root) for each node of the links (a, b); nodes of one component share their root.

    Nodes are 64-bit hashes, and so stand in random order.  Each step names
    every node after the smallest among itself and its neighbours and keeps
    the links between different names; what is linked stays linked, and the
    number of nodes falls by a constant factor or more.  Only one row per node
    is ever grouped, after sums within each task.
    """
    links = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        names = saved(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "names")
        new = names.withColumnsRenamed({"node": "old", "root": "new"})
        if roots is None:
            roots = names
        else:
            roots = roots.join(new, F.col("root") == F.col("old"), "left").select("node", F.coalesce("new", "root").alias("root"))
        left = links.join(new, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
        left = left.join(new, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
        links = saved(left.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else saved(roots, "roots")


def closest_links(likeness: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the pairs with at least this likeness, through the most alike (Borůvka).

    Whatever limit is applied to the pairs later, the forest joins the same
    rows as all pairs would.  Takes a symmetric matrix; returns the two ends.
    """
    n = len(likeness)
    if n == 2:
        return (np.array([0]), np.array([1])) if likeness[0, 1] >= least else (np.zeros(0, int), np.zeros(0, int))
    i, j = np.triu_indices(n, 1)
    close = likeness[i, j] >= least
    i, j, value = i[close], j[close], likeness[i, j][close]
    order = np.lexsort((j, i, -value))  # a strict order, so that no circle can arise
    i, j = i[order], j[order]
    group, ends = np.arange(n), []
    while len(i):
        best = np.full(n, len(i))
        np.minimum.at(best, group[i], np.arange(len(i)))
        np.minimum.at(best, group[j], np.arange(len(i)))
        chosen = np.unique(best[best < len(i)])
        ends.append(np.stack([i[chosen], j[chosen]]))
        while True:  # the smallest number of each new group reaches all its members
            a, b = group[i[chosen]], group[j[chosen]]
            low = np.minimum(a, b)
            to = np.arange(n)
            np.minimum.at(to, a, low)
            np.minimum.at(to, b, low)
            new = to[group]
            if (new == group).all():
                break
            group = new
        apart = group[i] != group[j]
        i, j = i[apart], j[apart]
    return tuple(np.concatenate(ends, axis=1)) if ends else (np.zeros(0, int), np.zeros(0, int))
