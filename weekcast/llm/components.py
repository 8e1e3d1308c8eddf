"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for each linked node: ``node``, ``component``. ``links``: ``a``, ``b``.

    Nodes are re-hung, in turn, on the least neighbour of their larger and of
    their smaller neighbours, until every component is a star around its
    smallest node. The number of rounds grows with the logarithm of its size.
    A smallest node itself is not listed.
    """
    links = stored(links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least"))
        large = both.join(least, "node").filter("component > node").select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        large = stored(large, "large-star")
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array("node", "component")).alias("node"), F.col("least").alias("component"))
        links = stored(small.filter("node != component").distinct(), "small-star")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now
