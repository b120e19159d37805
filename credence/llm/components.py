"""Connected components of a table of links, by alternating large and small stars.

Every pass replaces the links around each node by links to the smallest
neighbour, so components shrink to stars in a number of passes that grows with
the logarithm of their size.  Links stay in Spark; each pass is written to the
shared folder, so a lost executor repeats one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.session import staged


def _to_smallest(links: DataFrame, large: bool) -> DataFrame:
    """One star pass over links (a, b) with a < b: around each node, neighbours move to the smallest of them."""
    if large:
        around = links.union(links.select("b", "a")).toDF("node", "next")
        moved = F.col("next") > F.col("node")
    else:
        around = links.select(F.col("b").alias("node"), F.col("a").alias("next"))
        moved = F.lit(True)
    centres = around.groupBy("node").agg(F.min("next").alias("centre"))
    if large:
        centres = centres.withColumn("centre", F.least("node", "centre"))
    stars = around.join(centres, "node").filter(moved).select(F.col("centre").alias("a"), F.col("next").alias("b"))
    if not large:
        stars = stars.union(centres.select(F.col("centre").alias("a"), F.col("node").alias("b")))
    return stars.filter("a <> b").distinct()


def _mark(links: DataFrame) -> tuple:
    """A value that changes when the set of links does."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(hash(b, a))")).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node of ``links`` (a < b).

    The smallest node of a component has no row of its own; nodes without links have none either.
    """
    links = staged(links, "links")
    before = _mark(links)
    while before[0]:
        links = staged(_to_smallest(_to_smallest(links, large=True), large=False), "stars")
        after = _mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
