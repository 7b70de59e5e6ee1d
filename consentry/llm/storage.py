"""Tables of a corpus, and tables written once and read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from consentry.sources.registry import fresh_folder, join_side, stored

__all__ = ["fresh_folder", "in_small_batches", "join_side", "stored", "table"]

TEXTS_AT_ONCE = 1000


def table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with its session set to hand Python at most ``TEXTS_AT_ONCE``
    rows at a time.  Spark's default of 10,000 suits numbers; of whole texts it
    fills tens of MB in each worker several times over.  Lower settings stay."""
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= TEXTS_AT_ONCE:
        conf.set(name, str(TEXTS_AT_ONCE))
    return docs
