"""Running values along command order within a key, without a per-key task.

A window partitioned by the key alone puts a busy key's whole history into
one task.  Here command sequence numbers are cut into fixed blocks: the
window runs per (key, block), which holds at most one block of rows, and
what came before the block is carried in from one summary row per
(key, block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEQ_BLOCK = 1 << 16


def _blocked(df: DataFrame, seq: str, block: int) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.col(seq) / F.lit(block)).cast("long"))


def running_sum_before(df: DataFrame, keys: list[str], seq: str, value: Column, name: str,
                       block: int = SEQ_BLOCK, tiebreak: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows of the same keys that come
    earlier in (``seq``, ``tiebreak``) order (0 when none)."""
    order = [seq] + ([tiebreak] if tiebreak else [])
    b = _blocked(df.withColumn("_v", value.cast("long")), seq, block)
    per_block = b.groupBy(*keys, "_blk").agg(F.sum("_v").alias("_bs"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*keys, "_blk",
                               F.coalesce(F.sum("_bs").over(earlier), F.lit(0)).alias("_carry"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (b.withColumn("_in", F.coalesce(F.sum("_v").over(inside), F.lit(0)))
            .join(carried, [*keys, "_blk"], "inner")
            .withColumn(name, (F.col("_carry") + F.col("_in")).cast("long"))
            .drop("_v", "_blk", "_carry", "_in"))


def running_max_before(df: DataFrame, keys: list[str], seq: str, value: Column, name: str,
                       block: int = SEQ_BLOCK, backwards: bool = False) -> DataFrame:
    """Add ``name``: the largest ``value`` over rows of the same keys with a
    smaller ``seq`` (``backwards``: a larger one); NULL when there is none."""
    b = _blocked(df.withColumn("_v", value), seq, block)
    toward = F.desc if backwards else F.asc
    ahead = (Window.unboundedPreceding, -1)
    per_block = b.groupBy(*keys, "_blk").agg(F.max("_v").alias("_bm"))
    carried = per_block.select(*keys, "_blk", F.max("_bm").over(
        Window.partitionBy(*keys).orderBy(toward("_blk")).rowsBetween(*ahead)).alias("_carry"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(toward(seq)).rowsBetween(*ahead)
    return (b.withColumn("_in", F.max("_v").over(inside)).join(carried, [*keys, "_blk"], "inner")
            .withColumn(name, F.greatest("_carry", "_in")).drop("_v", "_blk", "_carry", "_in"))


def previous_value(df: DataFrame, keys: list[str], seq: str, value: str, name: str,
                   block: int = SEQ_BLOCK, tiebreak: str | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the row of the same keys just before in
    (``seq``, ``tiebreak``) order (NULL for the first row), like ``lag``."""
    order = [seq] + ([tiebreak] if tiebreak else [])
    b = _blocked(df, seq, block)
    lasts = b.groupBy(*keys, "_blk").agg(
        F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    carried = lasts.select(*keys, "_blk", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_blk")).alias("_carry"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(*order)
    return (b.withColumn("_rn", F.row_number().over(inside))
            .withColumn("_lag", F.lag(value).over(inside))
            .join(carried, [*keys, "_blk"], "inner")
            .withColumn(name, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_blk", "_rn", "_lag", "_carry"))
