"""Merging people registered twice, masking the registry, and loading it with
defaults, on made-up rows."""

from __future__ import annotations

import hashlib
import hmac
from datetime import datetime

from consentry.operators import identities, quality
from consentry.schemas import SCHEMAS
from consentry.sources.registry import Registry
from made_up import registry

BORN = datetime(1990, 5, 17)


def person(i, national_id="", email=None, status="ACTIVE"):
    return {"citizen_id": i, "national_id": national_id, "email": email, "status": status, "date_of_birth": BORN}


def test_people_registered_twice_become_one(spark, tmp_path):
    reg = registry(
        spark, citizens=[person(1, "A", "x@example.org", "INACTIVE"), person(2, " A ", "y@example.org"),
                         person(3, "B", " Y@Example.org"), person(4, "C", "not an address"),
                         person(5, " ", "not an address"), person(6, ""), person(7, "D", None, "INACTIVE"),
                         person(8, "D", None, "Active ")],
        digital_ids=[{"digital_id": 9, "citizen_id": 3}, {"digital_id": 10, "citizen_id": 99}],
        alerts=[{"alert_id": 1}, {"alert_id": 2, "citizen_id": 1}])
    out = str(tmp_path / "merged")
    rows = {tuple(r) for r in identities.merge_duplicate_citizens(reg, out_dir=out).collect()}
    assert rows == {(1, 2, 3), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 2), (8, 7, 2)}
    written = {t: spark.read.schema(SCHEMAS[t]).parquet(f"{out}/{t}")
               for t in ("citizens", "digital_ids", "consent_records", "alerts")}
    assert {r[0] for r in written["citizens"].select("citizen_id").collect()} == {2, 4, 5, 6, 7}
    assert {tuple(r) for r in written["digital_ids"].select("digital_id", "citizen_id").collect()} == {(9, 2), (10, 99)}
    assert {tuple(r) for r in written["alerts"].select("alert_id", "citizen_id").collect()} == {(1, None), (2, 2)}
    again = identities.merge_duplicate_citizens(Registry(spark, frames=written))
    assert again.where("records > 1 OR citizen_id <> person_id").isEmpty()


def test_masked_tables_share_tokens_and_hold_no_identity(spark, tmp_path):
    reg = registry(spark, citizens=[person(1, "A", "x@example.org")],
                   digital_ids=[{"digital_id": 5, "citizen_id": 1}, {"digital_id": 6, "citizen_id": 2}],
                   consent_records=[{"consent_id": 3, "citizen_id": 1}],
                   access_requests=[{"request_id": i, "digital_id": d} for i, d in ((1, 5), (2, 6), (3, 7), (4, None))])
    out = str(tmp_path / "masked")
    rows = {r["request_id"]: (r["citizen_token"], r["birth_year"])
            for r in identities.mask_registry(reg, secret="made up", out_dir=out).collect()}

    def token(i):
        return hmac.new(b"made up", str(i).encode(), hashlib.sha256).hexdigest()

    assert rows == {1: (token(1), 1990), 2: (token(2), None), 3: (None, None), 4: (None, None)}
    assert spark.read.parquet(f"{out}/consent_records").first()["citizen_token"] == token(1)
    hidden = {"citizen_id", "digital_id", "national_id", "email", "date_of_birth", "purpose", "created_by", "approved_by"}
    for table in ("citizens", "digital_ids", "consent_records", "access_requests"):
        assert not hidden & set(spark.read.parquet(f"{out}/{table}").columns)


def test_defaults_are_filled_and_listed(spark, tmp_path):
    when = datetime(2025, 1, 1)
    log = {"log_id": 1, "action_timestamp": when, "created_date": None}
    reg = registry(spark, access_logs=[log, log], holidays=[
        {"holiday_id": 2, "holiday_type": "", "is_recurring": "y", "created_date": when}])
    out = str(tmp_path / "loaded")
    assert sorted(map(tuple, quality.ingest_registry(reg, out_dir=out).collect())) == [
        ("access_logs", 1, "created_date", "2025-12-31 23:59:59"), ("holidays", 2, "holiday_type", "PUBLIC")]
    logs = spark.read.parquet(f"{out}/access_logs").collect()
    assert [r["created_date"] for r in logs] == [datetime(2025, 12, 31, 23, 59, 59)]
