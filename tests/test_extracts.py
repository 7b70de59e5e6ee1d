"""The whole load of the extracts: odd rows, and the rows it reads."""

from __future__ import annotations

import re

from consentry.operators.quality import load_extracts, quarantine_rules
from consentry.schemas import REGISTRY_TABLES
from consentry.sources.registry import Registry
from made_up import registry

PEOPLE = [dict(citizen_id=1, national_id="A", email="a@x.org"), dict(citizen_id=1, national_id="A", email="a@x.org"),
          dict(citizen_id=2, national_id="B", email="b@x.org"), dict(citizen_id=2, national_id="C", email="c@x.org"),
          dict(citizen_id=3, national_id="C", email=""), dict(citizen_id=None, national_id="A", email=None)]


def test_duplicates_among_copies_and_missing_keys(spark, tmp_path):
    loaded = load_extracts(registry(spark, citizens=PEOPLE, holidays=[
        dict(holiday_id=None, holiday_name="Spring"), dict(holiday_id=None, holiday_name="Spring")]), str(tmp_path))
    found = spark.read.parquet(loaded["paths"]["quarantine"]).where("rule LIKE '%:duplicate'")
    assert {(r["table_name"], r["row_key"], r["rule"]) for r in found.collect()} == {
        ("citizens", 2, "citizen_id:duplicate"), ("citizens", 1, "national_id:duplicate"),
        ("citizens", None, "national_id:duplicate"), ("citizens", 2, "national_id:duplicate"),
        ("citizens", 3, "national_id:duplicate")}
    # A row without a key can't be named by the quarantine, and stays.
    assert loaded["counts"]["citizens"] == 1 and loaded["counts"]["holidays"] == 1
    assert loaded["counts"]["citizens:quarantined"] == 3 and loaded["counts"]["alerts"] == 0


def test_full_rows_are_not_compared_again(spark, small):
    reg = Registry(spark, small)
    plan = quarantine_rules(reg, {t: reg.table(t) for t in REGISTRY_TABLES})._jdf.queryExecution().executedPlan()
    scans = re.findall(r"FileScan parquet \[([^]]*)\]", plan.toString())
    # No rule is about this column, so only a comparison of full rows would read it.
    assert scans and not any("registration_date" in columns for columns in scans)
