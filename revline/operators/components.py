"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revline.session import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest neighbour ``m`` of its first end."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("m")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (bigint columns ``a, b``); the root is the component's smallest node.

    Union-find by alternating stars: every node links its larger neighbours to
    its smallest one, then its smaller neighbours among themselves, until each
    component is a star around its root. The number of rounds grows with the
    logarithm of the longest chain. Neighbours are never gathered: smallest ones
    are aggregated before the shuffle. Loops and repeated edges do no harm;
    edges with a NULL end are ignored.
    """
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = stored(pairs, "components"), None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        small = _to_smallest(large)
        ends = F.explode(F.array("a", "b"))
        small = small.select(ends.alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
        pairs = stored(small, "components")
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
