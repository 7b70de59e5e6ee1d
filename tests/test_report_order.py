"""Sort orders the reports promise (row sets are checked against SQL elsewhere)."""

from __future__ import annotations

import math

from consentry.plans import analytics, audit, packaged, retrieval

SEVERITY = {"CRITICAL": 0, "HIGH": 1, "MEDIUM": 2, "LOW": 3}


def _rows(df):
    return df.collect()


def test_alert_response_times_order_by_type_then_real_severity(spark, medium):
    rows = _rows(analytics.alert_response_times(spark, medium))
    keys = [(r.alert_type, SEVERITY.get(r.severity, 9)) for r in rows]
    assert keys == sorted(keys)


def test_risk_bands_run_high_to_low(spark, medium):
    order = {"HIGH RISK": 0, "MODERATE RISK": 1, "LOW RISK": 2}
    bands = [order[r.risk_level] for r in _rows(analytics.risk_distribution(spark, medium))]
    assert bands == sorted(bands)


def test_pending_requests_put_unscored_first_then_highest_risk_then_oldest(spark, medium):
    rows = _rows(retrieval.pending_requests(spark, medium))

    def key(r):
        return (0 if r.risk_score is None else 1,
                -(r.risk_score or 0.0), r.request_date)
    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


def test_queue_positions_follow_the_queue(spark, medium):
    rows = _rows(packaged.pending_request_queue(spark, medium))
    assert [r.queue_position for r in rows] == list(range(1, len(rows) + 1))
    scores = [math.inf if r.risk_score is None else r.risk_score for r in rows]
    assert scores == sorted(scores, reverse=True)


def test_newest_and_soonest_first(spark, medium):
    regs = [r.registration_date for r in _rows(retrieval.active_citizens(spark, medium))]
    assert regs == sorted(regs, reverse=True)
    days = [r.holiday_date for r in _rows(retrieval.upcoming_holidays(spark, medium))]
    assert days == sorted(days)
    denied = [r.action_timestamp for r in _rows(audit.denied_attempts(spark, medium))]
    assert denied == sorted(denied, reverse=True)


def test_counts_descending(spark, medium):
    stats = [r.request_count for r in _rows(retrieval.request_stats_by_status(spark, medium))]
    assert stats == sorted(stats, reverse=True)
    totals = [r.total for r in _rows(retrieval.consent_summary_by_category(spark, medium))]
    assert totals == sorted(totals, reverse=True)


def test_one_organisations_requests_in_one_status_keep_their_positions(spark, medium):
    listing = packaged.entity_requests_by_status(spark, medium)
    one = packaged.entity_requests_by_status(spark, medium, entity_id=100, status="DENIED")
    want = sorted(tuple(r) for r in _rows(listing.where("entity_id = 100 AND request_status = 'DENIED'")))
    assert want and sorted(tuple(r) for r in _rows(one)) == want
