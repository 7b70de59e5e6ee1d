"""Join building blocks shared by the reports.

Requests reach citizens only through credentials, and organisations by key.
Each helper projects only the columns a report needs, so the Parquet scans
stay narrow, and leaves the join strategy to the optimizer (AQE turns the
organisation side into a broadcast at run time when it is small, and splits
skewed partitions of hot credentials or organisations).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentry.functions.columns import full_name
from consentry.sources.registry import Registry


def with_owners(rows: DataFrame, reg: Registry, with_national_id: bool = False) -> DataFrame:
    """Add citizen_id and citizen_name to rows with a digital_id (those whose
    citizen exists).  The rows, mostly a filtered few, meet the credentials
    first and the citizens after, so the two large tables never meet in full."""
    ids = reg.digital_ids.select("digital_id", "citizen_id")
    cols = [F.col("citizen_id"), full_name().alias("citizen_name")]
    if with_national_id:
        cols.append(F.col("national_id"))
    people = reg.citizens.select(*cols)
    return rows.join(ids, "digital_id", "inner").join(people, "citizen_id", "inner")


def wanted(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """The rows of a large table whose key occurs in ``rows``, so a left join
    from a few rows does not move the whole table."""
    return table.join(rows.select(key).distinct(), key, "left_semi")


def entity_names(reg: Registry, *extra: str) -> DataFrame:
    return reg.authorized_entities.select("entity_id", "entity_name", *extra)


def distinct_logs(reg: Registry, *cols: str, where: Column | None = None,
                  of: DataFrame | None = None) -> DataFrame:
    """Audit logs with repeated deliveries collapsed: all, those that meet
    ``where``, or those of the requests in ``of``.  Both cut the logs down before
    they are shuffled.

    Copies of a log carry the same ``log_id`` and are identical, so one row per
    ``log_id`` is the distinct set.  The logs are hash-partitioned by
    ``request_id`` first: the de-duplication and a following join on
    ``request_id`` then reuse that one shuffle.
    """
    logs = reg.access_logs.select(*dict.fromkeys(["log_id", "request_id", *cols]))
    if where is not None:
        logs = logs.where(where)
    if of is not None:
        logs = wanted(logs, of, "request_id")
    return logs.repartition("request_id").dropDuplicates(["request_id", "log_id"])
