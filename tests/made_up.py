"""Registry tables built from a few made-up rows."""

from __future__ import annotations

from consentry.schemas import SCHEMAS
from consentry.sources.registry import Registry


def registry(spark, **tables) -> Registry:
    """A registry of the given tables (lists of dicts; other columns are NULL)
    and empty tables for the rest."""
    frames = {}
    for name, schema in SCHEMAS.items():
        rows = [tuple(row.get(c) for c in schema.names) for row in tables.pop(name, [])]
        frames[name] = spark.createDataFrame(rows, schema)
    assert not tables, f"unknown tables {list(tables)}"
    return Registry(spark, frames=frames)


def counting_reads(rows):
    """The same rows, and a counter of how many of them jobs have read."""
    counter = rows.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return rows.mapInPandas(count, rows.schema), counter
