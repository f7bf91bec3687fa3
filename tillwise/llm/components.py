"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import stored


def _linked(pairs: DataFrame) -> DataFrame:
    """Distinct links (a, b) with a < b from pairs (root, member)."""
    return (pairs.where("root <> member")
            .select(F.least("root", "member").alias("a"), F.greatest("root", "member").alias("b"))
            .distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of all its neighbours and itself."""
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = around.groupBy("a").agg(F.min(F.least("a", "b")).alias("root"))
    return _linked(links.join(smallest, "a").select("root", F.col("b").alias("member")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("b").agg(F.min("a").alias("root"))
    return _linked(links.join(smallest, "b").select("root", F.col("a").alias("member"))
                   .unionByName(smallest.select("root", F.col("b").alias("member"))))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two long columns); root is the smallest node reachable.

    Rounds repeat until the links no longer change; their number grows slowly
    with the longest chain.  Only two numbers per round reach Spark's driver.
    """
    a, b = links.columns
    links = stored(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                   .where("a <> b").distinct(), "links")
    seen = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return (links.select(F.col("b").alias("node"), F.col("a").alias("root"))
            .unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()))
