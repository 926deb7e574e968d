"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import saved


def _star(links: DataFrame, small: bool) -> DataFrame:
    """One star step: tie neighbours of each node to the least node around it.

    The large step moves neighbours greater than the node, the small step the
    node and those below it.  Both keep the components.
    """
    if small:
        near = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        near = links.select(F.col("a").alias("u"), F.col("b").alias("v")) \
            .union(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    if small:
        moved = near.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")) \
            .union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    else:
        moved = near.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of the links ``a``, ``b``.

    Large and small star steps alternate until nothing changes, in about
    log(n) passes.  No node's neighbours are gathered in one place: each step
    is an aggregation and a join, and each pass is saved before the next.
    """
    links = saved(links.where("a <> b").select("a", "b").distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(links.select(F.col("b"), F.col("b"))).distinct()
        before = state
        links = saved(_star(_star(links, small=False), small=True), "components")
