"""Access to the registry tables as DataFrames with their declared schemas.

A ``Registry`` points at a folder holding one Parquet dataset per table
(``<root>/<table>.parquet``) and/or at DataFrames handed in directly (tests,
outputs of an earlier job).  Tables are read lazily with the declared
``StructType``, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import functools
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from consentry.schemas import SCHEMAS


MOST_BROADCAST_ROWS = 100_000


class Registry:
    """Lazily opened registry tables.

    ``Registry(spark, root)`` reads ``root/<table>.parquet``;
    ``Registry(spark, frames={...})`` serves the given DataFrames, falling back
    to ``root`` for the rest.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if self.root is None:
            raise KeyError(f"table {name!r} was not given and no root folder is set")
        df = read_table(self.spark, self.root, name)
        self._frames[name] = df
        return df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def with_tables(self, **frames: DataFrame) -> "Registry":
        """A registry that serves ``frames`` in place of the stored tables."""
        merged = dict(self._frames)
        merged.update(frames)
        return Registry(self.spark, self.root, merged)

    def output_dir(self, job: str) -> str:
        """A fresh folder for a job's written tables, under the session's
        checkpoint folder (the shared folder the cluster names)."""
        return fresh_folder(self.spark, job)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one registry table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Store '' as NULL in every string column; other text is kept as is."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(c == "", F.lit(None).cast("string")).otherwise(c).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``;
    without it the job stops here, since a folder on one machine would scatter
    its outputs.  A local session (as in tests) gets a fresh local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        folder = tempfile.mkdtemp(prefix="consentry-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new path under the session's shared folder."""
    return os.path.join(shared_folder(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Later steps then read the finished rows, not the plan that made them:
    costly steps run once, and a lost executor costs only its own tasks.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` as one side of a join between tables of up to ``rows`` rows.

    Spark takes the size of a table's files for its size in memory.  Files of
    well compressed numbers, or a few rows that a plan multiplies, can thus fill
    the driver when they are broadcast, so longer tables are sorted and merged.
    """
    return df.hint("merge") if rows > MOST_BROADCAST_ROWS else df


def registry_job(fn):
    """Let a job take either a ``Registry`` or ``(spark, data_dir)``."""

    @functools.wraps(fn)
    def wrapper(source, data_dir: str | None = None, **params):
        if isinstance(source, Registry):
            reg = source
        else:
            reg = Registry(source, data_dir)
        return fn(reg, **params)

    return wrapper


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
