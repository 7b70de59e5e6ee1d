"""Comparing two copies of the registry: odd keys, and tables that need no second look."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from consentry.operators.copies import compare_registry_copies
from consentry.sources.registry import Registry
from made_up import registry


def alert(key, severity, status="NEW"):
    return dict(alert_id=key, severity=severity, status=status)


def test_repeated_ids_copies_and_missing_keys(spark):
    original = registry(spark, alerts=[alert(1, "LOW"), alert(1, "LOW"), alert(2, ""), alert(3, "LOW"),
                                       alert(3, "HIGH"), alert(None, "LOW"), alert(-5000, "LOW")])
    copy = registry(spark, alerts=[alert(1, "LOW"), alert(2, None, "new"), alert(None, "HIGH"),
                                   alert(90_000, "LOW"), alert(90_000, "HIGH"), alert(-5000, "LOW")])
    got = [tuple(r) for r in compare_registry_copies(original, copy).collect()]
    assert sorted(got) == [("alerts", 2, "CHANGED", "severity, status"), ("alerts", 3, "MISSING", None),
                           ("alerts", 90_000, "ADDED", None)]


def test_equal_tables_are_not_read_again(spark, small):
    original = Registry(spark, small)
    first = original.alerts.agg(F.min("alert_id")).first()[0]
    notes = F.when(F.col("alert_id") == first, "seen").otherwise(F.col("resolution_notes"))
    found = compare_registry_copies(original, original.with_tables(
        alerts=original.alerts.withColumn("resolution_notes", notes)))
    assert [tuple(r) for r in found.collect()] == [("alerts", first, "CHANGED", "resolution_notes")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    keys = set(re.findall(r"Relation \[(\w+)#", plan))
    assert "alert_id" in keys and not keys & {"citizen_id", "request_id", "log_id"}
