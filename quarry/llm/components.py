"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.workspace import checkpointed


def components(links: DataFrame) -> DataFrame:
    """``node, root``: every node of ``links`` (columns ``a``, ``b``, of any
    ordered type) with the smallest node it can reach.

    Links are rewired towards ever smaller neighbours until each component is
    a star, in a number of steps that grows with the logarithm of its size.
    Each step groups only to find a minimum, so a node with very many links
    isn't gathered in one task. Links with a null end and links of a node to
    itself don't count; without links the result is empty.
    """
    links = checkpointed(_falling(links.where("a is not null and b is not null")))
    state = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = checkpointed(_falling(smaller.unionByName(least.withColumnRenamed("least", "b"))))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _falling(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
