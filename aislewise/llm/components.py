"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.staging import written


def _towards_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: hang the neighbours of every node onto its smallest neighbour.

    With ``both_ways`` larger neighbours move (large star), else smaller ones and the node itself
    (small star). Minima are combined before the shuffle and the join back may split a hub's
    links over tasks, so no task needs all links of a node.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if both_ways:
        around = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Written, because Spark splits a hub's links only if both sides come right from a shuffle.
        low = written(around.groupBy("a").agg(F.min("b").alias("low")), "smallest-neighbours")
        return (down.select(F.col("b").alias("a"), F.col("a").alias("b")).join(low, "a")
                .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
    low = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(low, "a")
    return (moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", F.col("low").alias("b")))
            .where("a <> b"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Map linked nodes to the smallest node they can reach: columns ``node``, ``root``.

    Alternates large-star and small-star steps until all links point at roots, which takes about
    as many rounds as the logarithm of the longest chain. Each round's links are written to the
    shared folder. Links with a null end and links of a node to itself are ignored. The roots
    themselves and nodes without links do not appear.
    """
    now = written(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    state = None
    while True:
        now = written(_towards_smallest(_towards_smallest(now, True), False).distinct(), "links")
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = tuple(found)
