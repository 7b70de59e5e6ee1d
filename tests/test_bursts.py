"""Burst detection on made-up requests, including ties and hour boundaries."""

from __future__ import annotations

from datetime import datetime, timedelta

from consentry.plans import audit
from consentry.schemas import SCHEMAS
from consentry.sources.registry import Registry


def test_bursts_cross_hour_blocks_and_keep_ties_together(spark):
    # Made-up requests: organisation 1 has a burst spanning 10:58 to 11:03 (two
    # hour blocks) with two requests at the same instant, then a lone request.
    t = datetime(2025, 3, 3, 10, 58)
    blank = {f: None for f in SCHEMAS["access_requests"].fieldNames()}
    times = [(1, t), (2, t + timedelta(seconds=100)), (3, t + timedelta(seconds=100)),
             (4, t + timedelta(seconds=300)), (5, t + timedelta(hours=2)),
             (6, t + timedelta(hours=2, seconds=30))]
    rows = [{**blank, "request_id": rid, "entity_id": 1, "digital_id": 9, "request_date": ts,
             "purpose": "p", "data_category": "PERSONAL_INFO", "request_status": "DENIED"}
            for rid, ts in times]
    requests = spark.createDataFrame(rows, SCHEMAS["access_requests"])
    reg = Registry(spark, frames={"access_requests": requests})
    got = audit.request_bursts(reg, gap_seconds=300, min_requests=3).collect()
    assert len(got) == 1
    b = got[0]
    assert (b.request_count, b.started, b.ended, b.span_seconds, b.denied) == \
        (4, t, t + timedelta(seconds=300), 300.0, 4)
    pairs = audit.request_bursts(reg, gap_seconds=300, min_requests=2).collect()
    assert sorted(r.request_count for r in pairs) == [2, 4]
