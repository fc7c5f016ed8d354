"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that has a link.

    ``links`` has two long columns ``a`` and ``b``, in any order and with repeats; the
    result has ``node`` and ``root``, without rows for nodes that are their own root.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest one, then every node hands its smaller neighbours to the smallest of
    them. Each step is a grouping and a join, and the number of rounds grows with the
    logarithm of the longest chain. Only a row count and a checksum reach the driver."""
    edges = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "links",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        before = state
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = staged(small.union(lowest).distinct(), "links")
