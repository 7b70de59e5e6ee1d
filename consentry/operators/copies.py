"""Compare two copies of the registry without moving what is equal.

Keys are cut into ranges.  Each copy sums two hashes of its rows per range, and
only ranges whose sums differ are compared row by row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentry.functions.columns import wide_sum
from consentry.schemas import REGISTRY_TABLES, SCHEMAS, key_column
from consentry.sources.registry import Registry, stored

KEYS_PER_RANGE = 4096


def with_range(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn("key_range", F.floor(F.col(key) / KEYS_PER_RANGE))


def hashed_rows(rows: DataFrame, table: str, is_copy: bool) -> DataFrame:
    """Table, range of keys, key and two hashes of each row."""
    key, columns = key_column(table), SCHEMAS[table].names
    gaps = [F.col(c).isNull() for c in columns]  # hashes pass over NULLs
    return with_range(rows, key).select(
        F.lit(table).alias("table_name"), "key_range", F.col(key).cast("long").alias("row_key"),
        F.lit(is_copy).alias("is_copy"), F.lit(1).alias("number"),
        F.xxhash64(*columns, *gaps).alias("hash"), F.xxhash64(F.lit(1), *gaps, *columns).alias("other_hash"))


def range_digests(rows: DataFrame) -> DataFrame:
    """Per table and range of keys, its ends and how far the original's number of
    rows and two sums of row hashes exceed those of the copy."""

    def excess(column: str) -> Column:
        value = F.col(column).cast("decimal(20,0)")
        return wide_sum(F.when(F.col("is_copy"), -value).otherwise(value)).alias(column)

    return rows.groupBy("table_name", "key_range").agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"),
        excess("number"), excess("hash"), excess("other_hash"))


def differing_ranges(original: Registry, copy: Registry) -> DataFrame:
    """Ranges of keys in which two copies of a table differ.  A row repeated in
    only one of them counts here, and drops out when rows are compared."""
    rows = reduce(DataFrame.unionByName, (
        hashed_rows(reg.table(t), t, is_copy) for t in REGISTRY_TABLES
        for reg, is_copy in ((original, False), (copy, True))))
    return (range_digests(rows).where("number != 0 OR hash != 0 OR other_hash != 0")
            .select("table_name", "key_range", "first_key", "last_key"))


def differing_rows(original: DataFrame, copy: DataFrame, ranges: DataFrame, table: str,
                   ends: tuple[int | None, int | None]) -> DataFrame:
    """Compare the rows of some ranges, one result per key that differs.

    ``ends`` are the least and greatest key of the ranges.  They reach the scan,
    which passes over all other parts of a table sorted by its key.
    """
    key = key_column(table)
    columns = sorted(c for c in SCHEMAS[table].names if c != key)

    def side(rows: DataFrame, name: str) -> DataFrame:
        near = rows.where(F.col(key).between(*(F.lit(end).cast("long") for end in ends)))
        return (with_range(near, key).join(ranges, "key_range", "left_semi")
                .select(F.col(key).cast("long").alias("row_key"), F.struct(*columns).alias(name)))

    pairs = (side(original, "ours").unionByName(side(copy, "theirs"), allowMissingColumns=True)
             .groupBy("row_key").agg(*(F.first(name, ignorenulls=True).alias(name) for name in ("ours", "theirs"))))
    changed = F.array_compact(F.array(*(
        F.when(~F.col(f"ours.{c}").eqNullSafe(F.col(f"theirs.{c}")), F.lit(c)) for c in columns)))
    kind = (F.when(F.col("theirs").isNull(), "MISSING").when(F.col("ours").isNull(), "ADDED")
            .when(F.size(changed) > 0, "CHANGED"))
    return (pairs.select(F.lit(table).alias("table_name"), "row_key", kind.alias("difference"),
                         F.when(kind == "CHANGED", F.array_join(changed, ", ")).alias("changed_columns"))
            .where("difference IS NOT NULL"))


def compare_registry_copies(original: Registry, copy: Registry) -> DataFrame:
    """Every row that a copy of the registry lacks, adds or changes, with the
    names of the columns that differ.

    Rows are matched by their table's key; repeated rows count once.  NULL
    equals NULL only, and text compares exactly.
    """
    ranges = stored(differing_ranges(original, copy), "differing_ranges")
    ends = {row[0]: (row[1], row[2]) for row in  # one row per table
            ranges.groupBy("table_name").agg(F.min("first_key"), F.max("last_key")).collect()}
    return reduce(DataFrame.unionByName, (
        differing_rows(original.table(t), copy.table(t), ranges.where(F.col("table_name") == t), t,
                       ends.get(t, (None, None)))
        for t in REGISTRY_TABLES))
