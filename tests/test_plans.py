"""Plan shape of the reports: JVM-side expressions only, no cartesian product,
filters reaching the Parquet scan."""

from __future__ import annotations

import inspect

import pytest

from consentry.plans import analytics, audit, packaged, retrieval, windows

REPORTS = [(m.__name__.rsplit(".", 1)[1], name, fn)
           for m in (retrieval, analytics, audit, packaged, windows)
           for name, fn in inspect.getmembers(m, inspect.isfunction)
           if getattr(fn, "__wrapped__", None) is not None
           and name not in ("daily_access_metrics",)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,fn", REPORTS, ids=[r[1] for r in REPORTS])
def test_report_plan_stays_in_the_jvm(spark, small, module, name, fn):
    plan = _plan(fn(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    assert "CartesianProduct" not in plan, name


def test_time_bound_reaches_the_scan(spark, small):
    plan = _plan(analytics.daily_request_trends(spark, small))
    assert "PushedFilters: [IsNotNull(request_date), GreaterThanOrEqual(request_date" in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(retrieval.request_stats_by_status(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "purpose" not in scan and "user_agent" not in scan


def test_logs_are_cut_down_before_they_are_shuffled(spark, small):
    plan = audit.denied_attempts(spark, small)._jdf.queryExecution().executedPlan()
    pushed = [part[:3000] for part in plan.toJSON().split('"dataFilters"')[1:]]
    assert any("DENIED" in p and "action_timestamp" in p for p in pushed)
    for report in (packaged.citizen_access_history, packaged.entity_activity):
        assert "LeftSemi" in _plan(report(spark, small)), report.__name__
