"""Stored summaries: periods answered from sketches, and the dashboards' tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from consentry.plans import marts
from consentry.sources.registry import Registry
from folders import data_root
from made_up import registry


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("first,last", [("2025-10-01", "2025-12-31"), ("2025-03-15", "2025-03-20")])
def test_reach_is_near_the_exact_count(spark, name, first, last):
    reg = Registry(spark, os.path.join(data_root(), name))
    exact = {r.entity_id: r for r in reg.access_requests
             .where(F.to_date("request_date").between(first, last))
             .join(reg.digital_ids.select("digital_id", "citizen_id"), "digital_id", "left")
             .groupBy("entity_id").agg(F.count("*").alias("requests"), F.countDistinct("citizen_id").alias("citizens"))
             .collect()}
    got = marts.entity_reach(reg, first_day=first, last_day=last).collect()
    assert {r.entity_id for r in got} == set(exact)
    for r in got:
        assert r.requests == exact[r.entity_id].requests
        assert abs(r.citizens - exact[r.entity_id].citizens) <= 0.1 * exact[r.entity_id].citizens


def test_a_new_day_leaves_other_days_alone(spark, tmp_path):
    def asked(day, *credentials):
        return [{"request_id": 100 * day + d, "entity_id": 1, "digital_id": d,
                 "request_date": dt.datetime(2025, 5, day)} for d in credentials]

    # Made-up credentials: 1 and 2 belong to one citizen, 9 is not stored.
    reg = registry(spark, access_requests=asked(1, 1, 2, 3), digital_ids=[
        {"digital_id": d, "citizen_id": c} for d, c in ((1, 7), (2, 7), (3, 8), (4, 9))])
    path = str(tmp_path / "reach")
    marts.add_to_reach(reg.access_requests, reg.digital_ids, path)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "reach").rglob("*.parquet")}
    later = registry(spark, access_requests=asked(2, 1, 4, 9)).access_requests
    marts.add_to_reach(later, reg.digital_ids, path)
    assert before == {p: p.stat().st_mtime_ns for p in before}

    def between(first, last):
        return [tuple(r) for r in marts.reach_between(spark.read.parquet(path), first, last).collect()]

    assert between("2025-05-01", "2025-05-01") == [(1, 3, 2.0)]
    assert between("2025-05-02", "2025-05-02") == [(1, 3, 2.0)]
    assert between("2025-05-01", "2025-05-31") == [(1, 6, 3.0)]
    assert between("2025-06-01", "2025-06-30") == []


def test_mart_has_every_day_and_no_secret_is_exported(spark, small, tmp_path):
    from consentry.operators.exports import export_citizen_files
    reg = Registry(spark, small)
    marts.build_access_mart(reg, out_dir=str(tmp_path / "mart"))
    days = spark.read.parquet(str(tmp_path / "mart" / "days"))
    first, last, count = days.agg(F.min("day"), F.max("day"), F.count("*")).first()
    assert (last - first).days + 1 == count
    assert days.where("is_weekend != (dayofweek(day) IN (1, 7))").isEmpty()
    export_citizen_files(reg, out_dir=str(tmp_path / "files"))
    files = spark.read.parquet(str(tmp_path / "files" / "citizen_files"))
    text = files.schema.simpleString()
    assert "entity_name" in text and "category_name" in text
    assert "biometric_hash" not in text and "encryption_key" not in text


def test_written_logs_leave_no_request_without_one(spark, small, tmp_path):
    from consentry.operators.rules import reconcile_audit_trail
    reg = Registry(spark, small)
    # Without some logs, so that there is something to write.
    cut = reg.with_tables(access_logs=reg.access_logs.where("request_id % 5 <> 0"))
    first = reconcile_audit_trail(cut, out_dir=str(tmp_path / "trail"))
    assert not first.where("problem = 'MISSING'").isEmpty()
    written = spark.read.parquet(str(tmp_path / "trail" / "new_logs"))
    full = reg.with_tables(access_logs=cut.access_logs.unionByName(written))
    again = reconcile_audit_trail(full)
    assert sorted(again.collect()) == sorted(first.where("problem <> 'MISSING'").collect())
