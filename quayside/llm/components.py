"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Positions in a and b of links that connect the same nodes 0 to n - 1 as all links do.

    At most a few links per node are kept, however dense a group is.
    """
    root, kept, left = np.arange(n), [], np.arange(len(a))
    while len(left):
        high, low = np.maximum(root[a[left]], root[b[left]]), np.minimum(root[a[left]], root[b[left]])
        apart = high != low
        left, high, low = left[apart], high[apart], low[apart]
        _, first = np.unique(high, return_index=True)
        kept.append(left[first])
        root[high[first]] = low[first]
        while (root != (up := root[root])).any():
            root = up
    return np.concatenate(kept) if kept else np.empty(0, np.int64)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): for every node of links (a, b), the smallest node reachable from it.

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked to its smallest neighbour. The number of passes grows with the
    logarithm of the component size. Links with a NULL end or from a node to itself are
    ignored; no links give an empty table.
    """
    links = links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    links, before = stored(links), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            roots = links.select("b").distinct().selectExpr("b AS node", "b AS component")
            return links.selectExpr("a AS node", "b AS component").union(roots)
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = stored(
            links.join(least, "a")
            .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
            .distinct()
        )
