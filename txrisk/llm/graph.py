"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (``a``, ``b``): columns ``node``, ``component``.

    ``component`` is the smallest node that can be reached. Each round points every
    neighbour of a node to the smallest one it knows, first among larger neighbours and then
    among smaller ones; long chains shorten quickly and each round moves every link at most
    twice. Links are only ever joined and aggregated, so a node may have any number of them.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = stored(links, "components")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Larger neighbours move to the smallest neighbour of the node.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        large = stored(large.distinct(), "components")
        # The smaller neighbours of a node, and the node itself, move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        new = stored(small.unionByName(least.withColumnRenamed("least", "b")).distinct(), "components")
        if new.count() == links.count() and new.exceptAll(links).isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        links = new
