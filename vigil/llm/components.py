"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the component's smallest node, for every node with a link.

    ``links`` has two columns of node ids, ``a`` and ``b``, without nulls. Each pass
    moves links towards the smallest neighbour, first of larger and then of smaller
    nodes, until every component is a star around its root. Links are counted and
    joined as tables; the driver sees one checksum a pass. No links give no rows.
    """
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select(F.col("b"), F.col("b")).distinct())
        seen = mark
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        # every larger neighbour of a node now links to the node's smallest
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lower, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(small.union(lower).distinct(), "components")
