"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


def _with_least(pairs: DataFrame) -> DataFrame:
    """(u, v) pairs with the least v of each u.  Both sides are plain tables, so hot nodes are split at run time."""
    least = saved(pairs.groupBy("u").agg(F.min("v").alias("least")))
    return pairs.join(least, "u")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of the undirected ``links``; the root is the component's least node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its least one, then every node hands its smaller
    neighbours to its least one.  The number of passes grows with the
    logarithm of the longest path, and no node's links are gathered.
    """
    links = saved(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct())
    state = None
    while True:
        both = saved(links.union(links.select("v", "u")))
        root = F.least("u", "least")
        links = _with_least(both).where("v > u").select(F.col("v").alias("u"), root.alias("v")).distinct()
        links = saved(links)
        pairs = _with_least(links)
        links = saved(pairs.select("u", F.col("least").alias("v"))
                      .union(pairs.select(F.col("v").alias("u"), F.col("least").alias("v")))
                      .where("u != v").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(links.select("v", "v").distinct())
