"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.scratch import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``root``.

    ``links`` has the columns ``a`` and ``b``. In each round every node takes
    the smallest root among its neighbours and then the root of that root, so
    long chains shorten fast. Each round is written to the shared folder.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        moved = roots.join(near, "node").select("node", F.least("root", "near").alias("next"), F.col("root").alias("was"))
        jump = roots.select(F.col("node").alias("next"), F.col("root").alias("beyond"))
        moved = saved(moved.join(jump, "next", "left").select("node", F.least("next", "beyond").alias("root"), "was"), "roots")
        roots = moved.select("node", "root")
        if moved.where("root <> was").isEmpty():
            return roots
