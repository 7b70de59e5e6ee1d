"""Global positions and new keys without a single-partition window.

A window with no ``partitionBy`` moves every row into one task.  Instead the
rows are range-partitioned on the sort order, numbered inside each sorted
partition, and shifted by the number of rows in all earlier partitions.  The
per-partition counts are one row per partition (as many as the chosen
number of partitions), so that small table is the only thing broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consentry.sources.registry import shared_folder

_ROW_BITS = 33  # monotonically_increasing_id: partition index << 33 | row index


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (a total order:
    include a unique key as the last sort column)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_mid", mid)
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS)) \
                   .withColumn("_row", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    # The ids are only stable within one evaluation of the plan: materialise
    # them once (reliable checkpoint in the shared checkpoint folder) so the
    # per-partition counts and every later use see the same numbering.
    shared_folder(spark)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    offsets = F.broadcast(offsets.fillna(0, ["_off"]))
    out = tagged.join(offsets, "_part", "inner")
    return out.withColumn(name, (F.col("_off") + F.col("_row") + 1).cast("long")) \
              .drop("_mid", "_part", "_row", "_off")


def number_by_value(df: DataFrame, col: str, name: str, block: int = 1 << 16) -> DataFrame:
    """Add the 1-based position of each row in ascending ``col`` (unique
    numbers such as command or request sequence numbers).

    Rows are numbered inside blocks of ``block`` consecutive values (a window
    per block holds at most that many rows) and shifted by the number of rows
    in earlier blocks (one row per block).  The result is a function of the
    data alone, so every evaluation gives the same numbers.
    """
    b = df.withColumn("_blk", F.floor(F.col(col) / F.lit(block)).cast("long"))
    sizes = b.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_blk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_blk").orderBy(col)
    return (b.withColumn("_r", F.row_number().over(inside)).join(offsets, "_blk", "inner")
            .withColumn(name, (F.col("_off") + F.col("_r")).cast("long"))
            .drop("_blk", "_r", "_off"))


def assign_new_keys(df: DataFrame, order: str | list[Column], base: Column | int,
                    name: str) -> DataFrame:
    """Give rows dense keys ``base + position``: in ascending order of one
    unique numeric column (given by name), or in a general ``order``."""
    base_c = base if isinstance(base, Column) else F.lit(int(base))
    if isinstance(order, str):
        pos = number_by_value(df, order, "_pos")
    else:
        pos = global_position(df, order, name="_pos")
    return pos.withColumn(name, (base_c + F.col("_pos")).cast("long")).drop("_pos")


def next_key_base(table: DataFrame, key: str, first_key: int) -> DataFrame:
    """One-row frame with the largest stored key (``first_key - 1`` when empty)."""
    return table.agg(F.coalesce(F.max(key), F.lit(first_key - 1)).cast("long").alias("_base"))
