"""Connected components of graphs too large to broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from consentry.functions.components import connected_components


def test_long_tables_of_links_are_not_broadcast(spark):
    # Stars of 1,000 nodes: files of well compressed numbers, far longer in memory.
    edges = spark.range(150_000).select((F.col("id") - F.col("id") % 1000).alias("a"), F.col("id").alias("b"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1m")
    try:
        parts = connected_components(edges)
        assert parts.count() == 150_000
        assert parts.where(F.col("component") != F.col("node") - F.col("node") % 1000).isEmpty()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
