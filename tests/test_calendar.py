"""The weekend-only calendar rule, as a gate of its own and inside change jobs."""

from __future__ import annotations

from datetime import datetime

from consentry.operators import  rules
from consentry.schemas import SCHEMAS
from consentry.sources.registry import Registry

# Made-up commands: 2025-06-04 is a Wednesday, 2025-06-07 a Saturday and
# 2025-12-27 a Saturday that the made-up calendar lists as a holiday.
WEDNESDAY = datetime(2025, 6, 4, 10, 0)
SATURDAY = datetime(2025, 6, 7, 10, 0)
HOLIDAY = datetime(2025, 12, 27, 9, 30)


def _registry(spark, small):
    base = Registry(spark, small)
    holidays = spark.createDataFrame(
        [(1, "Made-up day", datetime(2025, 12, 27), "PUBLIC", "N", datetime(2025, 1, 1))],
        SCHEMAS["holidays"])
    blank = {f: None for f in SCHEMAS["citizen_commands"].fieldNames()}
    status = spark.createDataFrame(
        [{**blank, "command_seq": i, "command_ts": ts, "actor": "t", "command_type": "SET_STATUS",
          "citizen_id": 1000, "new_status": "ACTIVE"}
         for i, ts in ((1, WEDNESDAY), (2, SATURDAY), (3, HOLIDAY))],
        SCHEMAS["citizen_commands"])
    blank = {f: None for f in SCHEMAS["request_commands"].fieldNames()}
    review = spark.createDataFrame(
        [{**blank, "command_seq": i, "command_ts": ts, "actor": "t", "command_type": "REVIEW",
          "request_id": -1, "decision": "APPROVED"}
         for i, ts in ((1, WEDNESDAY), (2, SATURDAY), (3, HOLIDAY))],
        SCHEMAS["request_commands"])
    return base.with_tables(holidays=holidays, citizen_commands=status, request_commands=review)


def test_gates_allow_only_non_holiday_weekends(spark, small, tmp_path):
    reg = _registry(spark, small)
    citizen = {r.command_seq: (r.allowed, r.error_code) for r in
               rules.gate_citizen_changes(reg, out_dir=str(tmp_path / "c")).collect()}
    assert citizen == {1: (False, -20100), 2: (True, None), 3: (False, -20101)}
    request = {r.command_seq: (r.allowed, r.error_code)
               for r in rules.gate_request_changes(reg).collect()}
    assert request == {1: (False, -20102), 2: (True, None), 3: (False, -20103)}
