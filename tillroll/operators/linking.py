"""Groups of things that are linked directly or through any chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.checkpoints import settled


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("smallest"))


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's group, as ``node`` and ``root``.

    ``links`` has the columns ``a`` and ``b`` of one type. Links of a node to
    itself or to NULL are ignored, so a node without any other link is not in
    the result. An empty table gives an empty table.

    Every link points from its larger to its smaller end. Each round first moves
    the smaller end to the smallest node that it points to itself, and then
    lets all nodes below a common one point to the smallest of them. A chain
    shortens by half or more each time, and the number of links never grows, so
    a node linked to a tenth of all others costs no more than its links.
    """
    links = settled(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("a < b or b < a").distinct())
    state = None
    while True:
        beyond = _smallest(links).withColumnsRenamed({"high": "low"})
        moved = links.join(beyond, "low", "left").select("high", F.coalesce("smallest", "low").alias("low")).distinct()
        lowest = _smallest(moved)
        among = moved.join(lowest, "high").where("low > smallest").select(F.col("low").alias("high"), F.col("smallest").alias("low"))
        links = settled(among.union(lowest.select("high", "smallest")).distinct())
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            roots = links.select("low").distinct()
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots.select("low", "low"))
