"""Data-quality jobs: the registry's declared constraints evaluated as Spark jobs.

The stored tables carry no enforced constraints (Parquet has none), so the
declared rules in ``consentry.schemas`` are evaluated here:

* row rules (NOT NULL, length, code lists, numeric ranges, the e-mail
  pattern, date order) are one projection per table: every rule becomes a
  ``when(broken, name)`` element of an array, the array is compacted and
  exploded.  No shuffle except the final de-duplication of the small output.
* unique keys count rows per key value first (a map-side combined
  aggregate of one column), and only the few values held more than once are
  re-checked for being held by *different* rows.  Exact copies of a row
  (re-delivered logs) therefore never count as duplicates, and the full-row
  comparison runs only on suspect rows, not on the whole table.
* foreign keys are ``left_anti`` joins of the child column against the
  parent key; AQE broadcasts the parent when it is small and otherwise
  keeps a sort-merge join.

Throughout, ``''`` in a text column counts as NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from consentry.functions.columns import AS_OF, ts_lit
from consentry.schemas import (DEFAULTS, DOMAINS, FOREIGN_KEYS, MAX_LENGTH, NOT_NULL, ORDERS,
                               PATTERNS, RANGES, REGISTRY_TABLES, SCHEMAS, UNIQUE_KEYS,
                               key_column)
from consentry.sources.registry import Registry, blanks_to_null, registry_job, write_parquet

RULE_COLUMNS = ["table_name", "row_key", "rule"]


def normalised(reg: Registry, table: str) -> DataFrame:
    """A stored table with '' read as NULL (repeated rows are kept)."""
    return blanks_to_null(reg.table(table))


def row_rule_checks(table: str) -> list[tuple[str, Column]]:
    """(rule name, broken condition) for every declared row rule of a table.

    A condition that evaluates to NULL is treated as passing, as a declared
    CHECK constraint does; only ``not_null`` fails on NULL.
    """
    checks: list[tuple[str, Column]] = []
    for col in NOT_NULL.get(table, []):
        checks.append((f"{col}:not_null", F.col(col).isNull()))
    for col, limit in MAX_LENGTH.get(table, {}).items():
        checks.append((f"{col}:too_long", F.char_length(F.col(col)) > F.lit(limit)))
    for col, codes in DOMAINS.get(table, {}).items():
        checks.append((f"{col}:domain", ~F.col(col).isin(*codes)))
    for col, (low, high) in RANGES.get(table, {}).items():
        checks.append((f"{col}:range", ~F.col(col).between(F.lit(low), F.lit(high))))
    for col, pattern in PATTERNS.get(table, {}).items():
        checks.append((f"{col}:pattern", ~F.col(col).rlike(pattern)))
    for later, earlier in ORDERS.get(table, []):
        checks.append((f"{later}:order", ~(F.col(later) > F.col(earlier))))
    return checks


def broken_rules(df: DataFrame, table: str) -> DataFrame:
    """(table_name, row_key, rule) for every row rule a row breaks."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
             for name, cond in row_rule_checks(table)]
    key = key_column(table)
    return (df.select(F.col(key).cast("long").alias("row_key"),
                      F.explode(F.array_compact(F.array(*flags))).alias("rule"))
            .select(F.lit(table).alias("table_name"), "row_key", "rule"))


def duplicate_key_rows(df: DataFrame, table: str, distinct: bool = False) -> DataFrame:
    """(table_name, key_column, key_value, row_count, row_key) for every distinct
    row that holds a key value also held by another, different row.

    ``distinct`` says that no row of ``df`` repeats.  Rows per value then are
    different rows, so only key columns are read, and a repeated primary key is
    listed once.
    """
    key = key_column(table)
    parts = []
    for col in UNIQUE_KEYS.get(table, []):
        holders = df.where(F.col(col).isNotNull())
        # Cheap pass: values seen on more than one row (copies included).
        repeated = holders.groupBy(col).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
        if distinct:
            counted = repeated if col == key else holders.select(key, col).join(repeated, col)
        else:
            # Exact pass, on suspect rows only: distinct rows per value, counted by
            # a partial aggregate and joined back (a join on a hot value can be
            # split by adaptive execution; a window over it could not).
            rows = holders.join(repeated.select(col), col, "left_semi").dropDuplicates()
            per_value = rows.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
            counted = rows.join(per_value, col, "inner").where("row_count > 1")
        parts.append(counted.select(
            F.lit(table).alias("table_name"), F.lit(col).alias("key_column"),
            F.col(col).cast("string").alias("key_value"),
            F.col("row_count").cast("long").alias("row_count"),
            F.col(key).cast("long").alias("row_key")))
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(reg: Registry, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """(table_name, row_key, fk_column, missing_value) on the declared foreign keys."""
    get = (lambda t: tables[t]) if tables else (lambda t: normalised(reg, t))
    parts = []
    for child, col, parent, parent_key in FOREIGN_KEYS:
        keys = get(parent).select(F.col(parent_key).alias(col)).where(F.col(col).isNotNull())
        refs = get(child).select(F.col(key_column(child)).cast("long").alias("row_key"),
                                 F.col(col).cast("long").alias(col)).where(F.col(col).isNotNull())
        missing = refs.join(keys, col, "left_anti")
        parts.append(missing.select(F.lit(child).alias("table_name"), "row_key",
                                    F.lit(col).alias("fk_column"),
                                    F.col(col).alias("missing_value")))
    return reduce(DataFrame.unionByName, parts).dropDuplicates()


@registry_job
def check_row_rules(reg: Registry, out_dir: str | None = None) -> DataFrame:
    """Split each table by the declared row rules and list what was broken, one
    row per (table, row key, rule).  Valid rows are written to
    ``<out_dir>/<table>/quarantined=false``, the others beside them."""
    out = out_dir or reg.output_dir("check_row_rules")
    parts = []
    for t in REGISTRY_TABLES:
        broken = reduce(Column.__or__, (F.coalesce(cond, F.lit(False)) for _, cond in row_rule_checks(t)))
        path = write_parquet(normalised(reg, t).withColumn("quarantined", broken), f"{out}/{t}", ["quarantined"])
        schema = StructType([*SCHEMAS[t].fields, StructField("quarantined", BooleanType())])
        split = reg.spark.read.schema(schema).parquet(path)
        parts.append(broken_rules(split.where("quarantined"), t))
    return reduce(DataFrame.unionByName, parts).dropDuplicates()


@registry_job
def check_unique_keys(reg: Registry) -> DataFrame:
    """Key values held by two or more distinct rows, per table and key column."""
    parts = [duplicate_key_rows(normalised(reg, t), t) for t in REGISTRY_TABLES]
    return (reduce(DataFrame.unionByName, parts)
            .select("table_name", "key_column", "key_value", "row_count")
            .dropDuplicates())


@registry_job
def check_foreign_keys(reg: Registry) -> DataFrame:
    """Child rows whose non-NULL reference has no parent."""
    return orphan_rows(reg)


def quarantine_rules(reg: Registry, tables: dict[str, DataFrame]) -> DataFrame:
    """Every broken rule of every row: row rules, duplicates and orphans.
    No row of ``tables`` may repeat."""
    row = [broken_rules(tables[t], t) for t in REGISTRY_TABLES]
    dup = [duplicate_key_rows(tables[t], t, distinct=True).select(
        "table_name", "row_key", F.concat(F.col("key_column"), F.lit(":duplicate")).alias("rule"))
        for t in REGISTRY_TABLES]
    orphans = orphan_rows(reg, tables).select(
        "table_name", "row_key", F.concat(F.col("fk_column"), F.lit(":orphan")).alias("rule"))
    return reduce(DataFrame.unionByName, row + dup + [orphans]).dropDuplicates()


def load_extracts(reg: Registry, out_dir: str) -> dict:
    """Normalise and validate the ten extracts; write accepted rows per table
    and the quarantine under ``out_dir``.

    Returns the written paths and, per table, the accepted and quarantined
    row counts (accepted rows are counted while they are written).
    """
    spark = reg.spark
    # Normalise and de-duplicate each table once; every check below reads the
    # staged copy instead of repeating that shuffle.
    tables = {}
    for t in REGISTRY_TABLES:
        staged = write_parquet(normalised(reg, t).dropDuplicates(), f"{out_dir}/staged/{t}")
        tables[t] = spark.read.schema(SCHEMAS[t]).parquet(staged)
    quarantine_path = write_parquet(quarantine_rules(reg, tables),
                                    f"{out_dir}/quarantine", partition_by=["table_name"])
    quarantine = spark.read.parquet(quarantine_path)
    paths, counts = {"quarantine": quarantine_path}, {}
    for t in REGISTRY_TABLES:
        key = key_column(t)
        bad_keys = (quarantine.where(F.col("table_name") == t)
                    .select(F.col("row_key").alias(key)).distinct())
        seen = Observation()
        accepted = tables[t].join(bad_keys, key, "left_anti").observe(seen, F.count(F.lit(1)).alias("rows"))
        paths[t] = write_parquet(accepted, f"{out_dir}/accepted/{t}")
        counts[t] = seen.get["rows"]
    per_table = quarantine.groupBy("table_name").agg(
        F.countDistinct("row_key").alias("quarantined"))
    for row in per_table.collect():  # at most ten rows
        counts[f"{row['table_name']}:quarantined"] = row["quarantined"]
    return {"paths": paths, "counts": counts}


@registry_job
def load_registry_extracts(reg: Registry, out_dir: str | None = None) -> DataFrame:
    """Run the whole load and return the quarantine (table, row key, rule)."""
    out = out_dir or reg.output_dir("load_registry_extracts")
    result = load_extracts(reg, out)
    return reg.spark.read.parquet(result["paths"]["quarantine"]).select(*RULE_COLUMNS)


def defaults_of(table: str, as_of: str, actor: str) -> dict[str, Column]:
    """The declared default of each column that has one ("now" is the clock,
    "user" the actor), in the column's type."""
    special = {"now": ts_lit(as_of), "user": F.lit(actor)}
    return {col: (special[value] if value in special else F.lit(value)).cast(SCHEMAS[table][col].dataType)
            for col, value in DEFAULTS.get(table, {}).items()}


def fill_defaults(df: DataFrame, table: str, as_of: str, actor: str) -> DataFrame:
    """Fill declared defaults into NULL cells."""
    return df.withColumns({col: F.coalesce(F.col(col), value)
                           for col, value in defaults_of(table, as_of, actor).items()})


def filled_values(df: DataFrame, table: str, as_of: str, actor: str) -> DataFrame:
    """(table_name, row_key, column_name, value) for each default that
    ``fill_defaults`` puts into a row."""
    fills = [F.when(F.col(col).isNull(), F.struct(F.lit(col).alias("column_name"), value.cast("string").alias("value")))
             for col, value in defaults_of(table, as_of, actor).items()]
    return df.select(F.lit(table).alias("table_name"), F.col(key_column(table)).cast("long").alias("row_key"),
                     F.inline(F.array_compact(F.array(*fills)))).distinct()


def ingested_table(reg: Registry, table: str, as_of: str = AS_OF,
                   actor: str = "loader") -> DataFrame:
    """A table with '' as NULL, declared defaults filled, one row per distinct row."""
    return fill_defaults(normalised(reg, table).dropDuplicates(), table, as_of, actor)


@registry_job
def ingest_citizens(reg: Registry, as_of: str = AS_OF, actor: str = "loader",
                    out_dir: str | None = None) -> DataFrame:
    """Load the citizens extract and write it; returns the written table."""
    out = out_dir or reg.output_dir("ingest_citizens")
    path = write_parquet(ingested_table(reg, "citizens", as_of, actor), f"{out}/citizens")
    return reg.spark.read.schema(SCHEMAS["citizens"]).parquet(path)


@registry_job
def ingest_registry(reg: Registry, as_of: str = AS_OF, actor: str = "loader",
                    out_dir: str | None = None) -> DataFrame:
    """Load all ten extracts with declared defaults filled, write each table to
    ``<out_dir>/<table>``, and list every value that was filled in."""
    out = out_dir or reg.output_dir("ingest_registry")
    for t in REGISTRY_TABLES:
        write_parquet(ingested_table(reg, t, as_of, actor), f"{out}/{t}")
    return reduce(DataFrame.unionByName,
                  (filled_values(normalised(reg, t), t, as_of, actor) for t in REGISTRY_TABLES))
