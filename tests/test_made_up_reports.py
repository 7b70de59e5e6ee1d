"""Reports and jobs on made-up rows with expected results: empty denominators,
references to missing rows, and groups too large for 64-bit sums."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from consentry.operators import quality, rules
from consentry.plans import analytics, audit
from consentry.schemas import SCHEMAS
from consentry.sources.registry import Registry
from made_up import registry

NOW = datetime(2025, 12, 31, 12)
DAY = timedelta(days=1)


def test_key_figures(spark):
    reg = registry(
        spark, citizens=[{"citizen_id": 1, "status": "ACTIVE"}, {"citizen_id": 2, "status": "SUSPENDED"}],
        access_requests=[
            {"request_id": 1, "request_date": NOW, "request_status": "PENDING", "risk_score": Decimal("0.50")},
            {"request_id": 2, "request_date": NOW - DAY, "request_status": "APPROVED", "risk_score": Decimal("0.25")},
            {"request_id": 3, "request_date": NOW - 30 * DAY, "request_status": "PENDING", "risk_score": Decimal("0.99")}],
        violations=[{"violation_id": 1, "status": "INVESTIGATING"}, {"violation_id": 2, "status": "DISMISSED"}],
        alerts=[{"alert_id": 1, "status": "NEW", "severity": "HIGH"}, {"alert_id": 2, "status": "NEW", "severity": "LOW"}])
    assert analytics.executive_kpis(reg).first().asDict() == {
        "active_citizens": 1, "requests_today": 1, "pending_requests": 2, "open_violations": 1,
        "avg_risk_7d": 0.375, "new_serious_alerts": 1}
    assert analytics.executive_kpis(registry(spark)).first()["avg_risk_7d"] is None


def test_violations_keep_missing_requests_and_say_where_they_stand(spark):
    def violation(i, **more):
        return {"violation_id": i, "entity_id": 1, "violation_date": NOW - i * DAY, "reported_to_authority": "N", **more}

    reg = registry(
        spark, authorized_entities=[{"entity_id": 1, "entity_name": "Bank"}],
        citizens=[{"citizen_id": 5, "first_name": "Ada", "last_name": "Made-Up"}],
        digital_ids=[{"digital_id": 7, "citizen_id": 5}],
        access_requests=[{"request_id": 9, "digital_id": 7, "purpose": "loan"}],
        violations=[violation(1, request_id=9, status="CONFIRMED"), violation(2, request_id=404, status="DISMISSED"),
                    violation(3, status="INVESTIGATING"), violation(4, status="CONFIRMED", reported_to_authority="Y"),
                    violation(5, entity_id=2), violation(200)])
    got = [(r["violation_id"], r["request_purpose"], r["citizen_affected"], r["status_detail"])
           for r in audit.violation_investigations(reg).collect()]
    assert got == [(1, "loan", "Ada Made-Up", "Violation confirmed - penalties applied"),
                   (2, None, None, "After investigation - no violation found"),
                   (3, None, None, "Under investigation"),
                   (4, None, None, "Escalated to regulatory authority")]


def test_alerts_show_only_requests_that_exist(spark):
    reg = registry(spark, access_requests=[{"request_id": 1, "entity_id": 1}],
                   alerts=[{"alert_id": i, "request_id": i, "alert_date": NOW} for i in (1, 2)])
    assert [r["request_id"] for r in audit.alert_investigations(reg).collect()] == [1, None]


def test_attestation_of_an_empty_registry(spark):
    assert {r["current_value"] for r in audit.compliance_attestation(registry(spark)).collect()} == {"%"}


def test_response_times_of_a_million_alerts(spark):
    alerts = spark.range(1_000_000).select(*(
        (F.col("id") if c == "alert_id" else F.lit(value)).cast(SCHEMAS["alerts"][c].dataType).alias(c)
        for c, value in {**dict.fromkeys(SCHEMAS["alerts"].names), "alert_id": 0, "alert_type": "DATA_BREACH",
                         "severity": "HIGH", "status": "RESOLVED", "alert_date": "2025-12-20 00:00:00",
                         "reviewed_date": "2025-12-22 00:30:00"}.items()))
    row = analytics.alert_response_times(Registry(spark, frames={"alerts": alerts})).first()
    assert (row["total"], row["avg_hours"], row["min_hours"], row["max_hours"]) == (1_000_000, 48.5, 48.5, 48.5)


def test_row_rules_split_each_table(spark, small, tmp_path):
    broken = quality.check_row_rules(spark, small, out_dir=str(tmp_path / "o"))
    for table in ("citizens", "alerts"):
        stored = spark.read.parquet(f"{small}/{table}.parquet")
        parts = spark.read.parquet(str(tmp_path / "o" / table))
        key = stored.columns[0]
        bad = {r[key] for r in parts.where("quarantined = 'true'").collect()}
        assert parts.count() == stored.count()
        assert bad == {r["row_key"] for r in broken.where(F.col("table_name") == table).collect()}


@pytest.mark.parametrize("table, guard", [("access_logs", rules.guard_access_logs), ("violations", rules.guard_violations)])
def test_guards_notice_a_change_in_any_column(spark, table, guard):
    schema = SCHEMAS[table]
    samples = {"string": "a", "bigint": 1, "int": 1, "timestamp_ntz": NOW, "decimal(10,2)": Decimal("1.00")}
    changed = {"string": "b", "bigint": 2, "int": 2, "timestamp_ntz": NOW + timedelta(microseconds=1),
               "decimal(10,2)": Decimal("1.01")}
    kinds = [f.dataType.simpleString() for f in schema]
    before, after = [], []
    for i in range(1, 2 * len(kinds)):  # each column changes once, and once becomes NULL
        row = [i, *(samples[k] for k in kinds[1:])]
        before.append(tuple(row))
        at = (i - 1) % (len(kinds) - 1) + 1
        row[at] = changed[kinds[at]] if i < len(kinds) else None
        after.append(tuple(row))
    got = guard(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert len(got) == len(before) and {r["op"] for r in got} == {"UPDATE"}
    assert {r["allowed"] for r in got} == {table == "violations"}
