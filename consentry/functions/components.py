"""Connected components of a large graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentry.sources.registry import join_side, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, component) for each node that occurs in ``edges`` (columns
    a and b); the component is its smallest node.

    Alternates two steps until nothing changes: link the larger neighbours of
    each node to the smallest node around it, then link its smaller neighbours
    to that smallest node.  Each step keeps components whole and at most as many
    edges as before, and a chain shortens by half, so the number of rounds grows
    with the logarithm of the longest chain.
    """
    links = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while rows := links.count():
        # a > b on every edge
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        upward = links.select(F.col("b").alias("a"), F.col("a").alias("up"))
        large = (join_side(upward, rows).join(around, "a").select(F.col("up").alias("a"), F.col("low").alias("b"))
                 .distinct())
        large = stored(large, "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = join_side(large, rows).join(low, "a")
        links = stored(small.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
                                    .alias("a"), F.col("low").alias("b")).where("a <> b").distinct(), "links")
        now = links.agg(F.count("a"), F.sum(F.col("b").cast("decimal(38,0)")),
                        F.sum(F.col("a").cast("decimal(38,0)")), F.countDistinct("a")).first()
        if now == before and now[0] == now[3]:
            break
        before = now
    tops = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        tops.select(F.col("b").alias("node"), F.col("b").alias("component")))
