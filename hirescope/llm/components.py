"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node that has a link; ``root`` is the component's smallest node.

    ``links`` has columns ``a`` and ``b``.  Each pass hangs neighbours below the
    smallest node around them, first the larger ones and then the smaller ones,
    until every component is a star.  The number of passes grows with the
    logarithm of the longest chain.
    """
    stars = scratch.keep(_downward(links), "links")
    while not _are_stars(stars):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = _hang(_downward(larger))
        smaller = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(hung.select("a", F.col("least").alias("b")))
        new = scratch.keep(_downward(smaller), "links")
        scratch.drop(stars)
        stars = new
    leaves, centres = stars.select(F.col("a").alias("node"), F.col("b").alias("root")), stars.select(F.col("b").alias("node"), F.col("b").alias("root"))
    return leaves.unionByName(centres.distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either hangs below a single other one or has all its links from below."""
    ends = links.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(links.select(F.col("b").alias("a"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up + down > 1").isEmpty()


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang(links: DataFrame) -> DataFrame:
    """Add to each link (a, b) the smallest of a and all that a links to."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    # Merged on the executors: broadcasting in every pass would pile up on the driver.
    return links.join(least.hint("merge"), "a")
