"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinispark.llm.frames import stored


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links, to see whether a round changed anything."""
    return tuple(links.agg(F.count(F.lit(1)),
                           F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return (both.where("b > a").join(least.hint("merge"), "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    passed_on = (down.join(least.hint("merge"), "a").where("b > least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
    return passed_on.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``links`` (``a``, ``b``, both ``long``).

    The component is its smallest node.  Rounds of large and small stars bring
    every node next to that node in a logarithmic number of rounds; each round
    shuffles at most as many links as there are, and no component is ever
    gathered in one place.  Links aren't broadcast either, as their files may be
    far smaller than they are in memory.  An empty table gives an empty result.
    """
    links = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _state(links)
    while before[0]:
        links = stored(_small_star(_large_star(links)), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
