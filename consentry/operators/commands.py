"""Command feeds: reading, de-duplicating, keying and writing job results.

The registry's changes arrive as two raw feeds (citizen and request
commands) in arrival order.  Resent commands are identical copies of the
same ``command_seq``.  Every change job reads the distinct commands of one
type, decides an outcome per command, and writes the new state of each
table it touches to a fresh folder (never over its input).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from consentry.functions.keys import assign_new_keys
from consentry.schemas import KEY_START, SCHEMAS, key_column
from consentry.sources.registry import Registry, blanks_to_null, registry_job, write_parquet


def commands_of(reg: Registry, feed: str, command_type: str) -> DataFrame:
    """Distinct commands of one exact type ('' read as NULL)."""
    return commands_of_frame(reg.table(feed).where(F.col("command_type") == command_type))


def commands_of_frame(cmds: DataFrame) -> DataFrame:
    """Distinct commands of a feed ('' read as NULL; copies share command_seq)."""
    return blanks_to_null(cmds).dropDuplicates(["command_seq"])


def largest_key(table: DataFrame, key: str, first_key: int) -> int:
    """The largest stored key (``first_key - 1`` when the table is empty).

    A single aggregated scalar: the only value brought to the driver.
    """
    value = table.agg(F.max(key)).first()[0]
    return int(value) if value is not None else first_key - 1


def new_keys(reg: Registry, rows: DataFrame, table: str, name: str,
             order_by: str = "command_seq") -> DataFrame:
    """Give ``rows`` keys continuing after ``table``'s largest key, in
    ascending ``order_by`` (a unique number), without a single-partition
    window."""
    key = key_column(table)
    base = largest_key(reg.table(table), key, KEY_START.get(table, 1))
    return assign_new_keys(rows, order_by, base, name)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Columns of ``table`` in declared order and types (missing ones NULL)."""
    cols = []
    for field in SCHEMAS[table].fields:
        c = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


class JobOutput:
    """Where a change job wrote its tables, and their row counts."""

    def __init__(self, reg: Registry, folder: str):
        self.reg, self.folder = reg, folder
        self.paths: dict[str, str] = {}

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as ``name`` and return it read back (lineage cut)."""
        path = write_parquet(df, f"{self.folder}/{name}", partition_by)
        self.paths[name] = path
        return self.reg.spark.read.parquet(path)

    def write_counted(self, name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``write``, with the number of rows, counted while they are written.
        The number is kept beside the rows, as the table ``<name>_count``."""
        seen = Observation()
        rows = self.write(name, df.observe(seen, F.count(F.lit(1)).alias("rows")))
        number = seen.get["rows"]
        self.write(f"{name}_count", self.reg.spark.range(1).select(F.lit(number).cast("long").alias("rows")))
        return rows, number


def output_for(reg: Registry, job: str, out_dir: str | None) -> JobOutput:
    return JobOutput(reg, out_dir or reg.output_dir(job))


def round_frame(df: DataFrame) -> DataFrame:
    """Cut the lineage between rounds of an iterative job (reliable checkpoint
    in the session's checkpoint folder)."""
    from consentry.sources.registry import shared_folder
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


@registry_job
def dedupe_command_feeds(reg: Registry) -> DataFrame:
    """One row per (feed, command_seq) with its copy count and whether it arrived late.

    ``late``: a command with a smaller sequence number in the same feed has a
    later time.  The running maximum of earlier times is a prefix maximum,
    computed per block of sequence numbers and then across blocks, so no
    window holds a whole feed.
    """
    parts = []
    for feed, table in (("citizen", "citizen_commands"), ("request", "request_commands")):
        cmds = reg.table(table).select("command_seq", "command_type", "command_ts")
        distinct = cmds.groupBy("command_seq").agg(
            F.first("command_type").alias("command_type"),
            F.first("command_ts").alias("command_ts"),
            F.count(F.lit(1)).alias("copies"))
        parts.append(with_late_flag(distinct).select(
            F.lit(feed).alias("feed"), "command_seq", "command_type", "command_ts",
            F.col("copies").cast("long").alias("copies"), "late"))
    return parts[0].unionByName(parts[1])


SEQ_BLOCK = 1 << 16


def with_latest_before(cmds: DataFrame, name: str = "latest_before") -> DataFrame:
    """Add the largest command_ts among commands with a smaller command_seq
    (NULL for the first), as a prefix maximum per block of sequence numbers
    carried across blocks, so no window holds a whole feed."""
    from pyspark.sql import Window
    blocked = cmds.withColumn("_block", F.floor(F.col("command_seq") / SEQ_BLOCK))
    block_max = blocked.groupBy("_block").agg(F.max("command_ts").alias("_bmax"))
    before_block = block_max.select(
        "_block", F.max("_bmax").over(Window.orderBy("_block").rowsBetween(
            Window.unboundedPreceding, -1)).alias("_prev_blocks"))
    in_block = Window.partitionBy("_block").orderBy("command_seq").rowsBetween(
        Window.unboundedPreceding, -1)
    flagged = (blocked.withColumn("_prev_in", F.max("command_ts").over(in_block))
               .join(F.broadcast(before_block), "_block", "left"))
    return flagged.withColumn(name, F.greatest(F.col("_prev_in"), F.col("_prev_blocks"))) \
                  .drop("_block", "_prev_in", "_prev_blocks")


def with_late_flag(cmds: DataFrame) -> DataFrame:
    """Add ``late``: the largest command_ts among smaller command_seq is later."""
    return (with_latest_before(cmds, "_latest")
            .withColumn("late", F.coalesce(F.col("_latest") > F.col("command_ts"), F.lit(False)))
            .drop("_latest"))


@registry_job
def late_commands(reg: Registry) -> DataFrame:
    """Commands of both feeds that arrived after a later-stamped command, with
    how late they were: the gap between the latest earlier-arrived stamp and
    their own.  Such commands are applied in arrival order, so their outcome
    may differ from what their time stamp suggests."""
    parts = []
    for feed, table in (("citizen", "citizen_commands"), ("request", "request_commands")):
        cmds = (reg.table(table).select("command_seq", "command_type", "command_ts")
                .dropDuplicates(["command_seq"]))
        late = with_latest_before(cmds).where(F.col("latest_before") > F.col("command_ts"))
        seconds = (F.unix_micros(F.col("latest_before").cast("timestamp"))
                   - F.unix_micros(F.col("command_ts").cast("timestamp"))) / F.lit(1_000_000.0)
        parts.append(late.select(F.lit(feed).alias("feed"), "command_seq", "command_type",
                                 "command_ts", "latest_before", seconds.alias("late_seconds")))
    return parts[0].unionByName(parts[1])
