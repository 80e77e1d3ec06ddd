"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.session import materialize


def _lowest(links: DataFrame) -> DataFrame:
    """For every ``node`` the smallest of itself and its neighbours."""
    return links.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node that can reach a smaller one to the smallest node it reaches.

    ``links`` has long columns a and b, in any order, repeats and self-links
    allowed.  Returns node and component; the smallest node of a component has no row.

    Alternates two steps until the links no longer change: every node hands its
    larger neighbours to its smallest one, then every node hands its smaller
    neighbours to the smallest.  Components end as stars around their smallest
    node after a number of rounds that grows with the logarithm of their size.
    Minima are combined before each shuffle and joined back, so a node with very
    many neighbours is never gathered in one task.  Each round is written to the
    shared folder, which keeps plans short and survives lost executors.
    """
    links = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select("node", F.col("other").alias("component"))
        before = state
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        grown = (both.join(_lowest(both), "node").where("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        low = _lowest(grown)
        links = materialize(
            grown.join(low, "node").where("other != low").select(F.col("other").alias("node"), F.col("low").alias("other"))
            .union(low.where("node != low").select("node", F.col("low").alias("other"))).distinct())
