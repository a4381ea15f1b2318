"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b): node and component, its smallest node.

    Each pass hangs every node on its smallest neighbour and joins the links
    between what remains, so a component shrinks to one node in a number of
    passes that grows with the logarithm of its size. Aggregates combine before
    the shuffle and both sides of each join are stored, so a node with very many
    links is split by adaptive execution. No side of a join is broadcast: node tables
    compress well, so a small file may fill the driver.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    steps = []
    while not steps or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("above")), "links-above")
        steps.append(above)
        one, other = (above.select(F.col("node").alias(x), F.col("above").alias(f"{x}_above")) for x in "ab")
        links = stored(links.join(one.hint("merge"), "a").join(other.hint("merge"), "b").where("a_above <> b_above").select(
            F.least("a_above", "b_above").alias("a"), F.greatest("a_above", "b_above").alias("b")).distinct(), "links")
    found = steps.pop().select("node", F.col("above").alias("component"))
    for above in reversed(steps):
        later = found.select(F.col("node").alias("above"), "component")
        found = above.join(later.hint("merge"), "above", "left").select("node", F.coalesce("component", "above").alias("component"))
    return found
