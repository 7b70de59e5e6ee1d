"""Add arriving rows to the stored registry, without breaking its unique keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from consentry.operators.commands import JobOutput, output_for
from consentry.operators.quality import normalised
from consentry.schemas import REGISTRY_TABLES, UNIQUE_KEYS, key_column
from consentry.sources.registry import Registry, table_path, write_parquet

Ends = dict[str, str | None]


def write_with_ends(out: JobOutput, name: str, rows: DataFrame, columns: list[str]) -> tuple[DataFrame, Ends]:
    """Write ``rows`` and read them back, with the least and greatest value of
    ``columns`` as text, found while the rows are written."""
    seen = Observation()
    written = out.write(name, rows.observe(seen, *(
        end(c).cast("string").alias(f"{end.__name__}_{c}") for c in columns for end in (F.min, F.max))))
    return written, seen.get


def holders(stored: DataFrame, rows: DataFrame, column: str, ends: Ends) -> DataFrame:
    """The stored rows whose value in ``column`` occurs in ``rows``.

    The least and greatest arriving values reach the scan, which passes over all
    other parts of a table sorted by that column.  The few arriving values are
    then the small side of a join, so the stored table need not be shuffled.
    """
    least, greatest = (F.lit(ends[f"{end}_{column}"]).cast(stored.schema[column].dataType) for end in ("min", "max"))
    return (stored.where(F.col(column).between(least, greatest))
            .join(rows.select(column).distinct(), column, "left_semi"))


def not_stored(known: DataFrame, arriving: DataFrame) -> DataFrame:
    """The distinct arriving rows that are not among the ``known`` stored ones,
    column by column.  Equal rows meet in one group, NULLs included."""
    both = (arriving.withColumn("is_stored", F.lit(False))
            .unionByName(known.withColumn("is_stored", F.lit(True))))
    return (both.groupBy(*arriving.columns).agg(F.bool_or("is_stored").alias("is_stored"))
            .where("NOT is_stored").drop("is_stored"))


def key_clashes(stored: DataFrame, known: DataFrame, new: DataFrame, ends: Ends, table: str) -> DataFrame:
    """(table_name, row_key, key_column, stored_rows, new_rows) for each new row
    and unique column whose value another stored or new row holds.

    ``known`` are the distinct stored rows that have the key of an arriving row.
    """
    key = key_column(table)
    parts = []
    for column in UNIQUE_KEYS[table]:
        held = known if column == key else (
            holders(stored, new, column, ends).where(F.col(key).isNotNull()).select(key, column).distinct())
        values = (new.select(F.col(column).alias("value"), F.lit(False).alias("is_stored"))
                  .unionByName(held.select(F.col(column).alias("value"), F.lit(True).alias("is_stored"))))
        clashing = (values.groupBy("value").agg(F.count_if("is_stored").alias("stored_rows"),
                                                (F.count_if(~F.col("is_stored")) - 1).alias("new_rows"))
                    .where("new_rows > 0 OR new_rows = 0 AND stored_rows > 0"))
        parts.append(new.select(F.col(key).cast("long").alias("row_key"), F.col(column).alias("value"))
                     .join(clashing, "value")
                     .select(F.lit(table).alias("table_name"), "row_key", F.lit(column).alias("key_column"),
                             "stored_rows", "new_rows"))
    return reduce(DataFrame.unionByName, parts)


def load_new_rows(stored: Registry, arriving: Registry, append_to: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Load a batch of arriving rows; one result row per refused row and clashing column.

    Rows that are stored already are skipped, so a batch may be loaded again.  A
    new row is refused if another row, stored or new, has its value in a unique
    column; of two new rows that clash, both are refused.  '' counts as NULL.

    All new rows are written to ``judged/<table>`` in the job's folder, accepted
    ones under ``refused=false`` and the others, with the reason, under
    ``refused=true``.  ``append_to`` names the folder of the stored tables, if the
    accepted rows are to be added there.
    """
    out = output_for(stored, "load_new_rows", out_dir)
    new, clashes = {}, []
    for table in REGISTRY_TABLES:
        key, before = key_column(table), normalised(stored, table)
        # The batch is read once, and the stored rows with its keys are found once.
        batch, ends = write_with_ends(out, f"arriving/{table}", normalised(arriving, table), [key])
        known = out.write(f"known/{table}", holders(before, batch, key, ends).distinct())
        new[table], ends = write_with_ends(out, f"new/{table}", not_stored(known, batch), UNIQUE_KEYS[table])
        clashes.append(key_clashes(before, known, new[table], ends, table))
    clashes = out.write("clashes", reduce(DataFrame.unionByName, clashes))
    reasons = clashes.groupBy("table_name", "row_key").agg(
        F.concat(F.array_join(F.sort_array(F.collect_set("key_column")), ", "), F.lit(" already taken")).alias("reason"))
    for table, rows in new.items():
        why = reasons.where(F.col("table_name") == table).drop("table_name")
        judged = (rows.join(why, F.col(key_column(table)) == F.col("row_key"), "left").drop("row_key")
                  .withColumn("refused", F.col("reason").isNotNull()))
        write_parquet(judged, f"{out.folder}/judged/{table}", ["refused"])
        if append_to:
            judged.where("NOT refused").select(*rows.columns).write.mode("append").parquet(table_path(append_to, table))
    return clashes
