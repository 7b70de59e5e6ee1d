"""Consent periods on made-up consents spanning several thirty-day blocks."""

from __future__ import annotations

from datetime import datetime

from consentry.plans import audit
from consentry.schemas import SCHEMAS
from consentry.sources.registry import Registry


def test_periods_end_at_revocation_expiry_or_the_next_grant(spark):
    # Made-up consents of citizen 7 for category 1: three grants for any
    # organisation type months apart, one for banks only, one revoked early.
    d = datetime
    rows = [
        (1, 7, 1, None, "GRANTED", d(2025, 1, 5), d(2026, 1, 5), None, "FULL", d(2025, 1, 5)),
        (2, 7, 1, None, "REVOKED", d(2025, 4, 9), d(2026, 4, 9), d(2025, 5, 1), "FULL",
         d(2025, 4, 9)),
        (3, 7, 1, None, "GRANTED", d(2025, 9, 1), d(2025, 10, 1), None, "PARTIAL",
         d(2025, 9, 1)),
        (4, 7, 1, "BANK", "GRANTED", d(2025, 2, 1), None, None, "FULL", d(2025, 2, 1)),
    ]
    consents = spark.createDataFrame(rows, SCHEMAS["consent_records"])
    reg = Registry(spark, frames={"consent_records": consents})
    got = {r.consent_id: (r.valid_to, r.end_reason) for r in audit.consent_timeline(reg).collect()}
    assert got == {1: (d(2025, 4, 9), "SUPERSEDED"), 2: (d(2025, 5, 1), "REVOKED"),
                   3: (d(2025, 10, 1), "EXPIRED"), 4: (None, None)}


def test_gaps_in_the_record_never_read_as_consent(spark):
    d = datetime
    rows = [
        (1, 1, 1, None, "REVOKED", d(2025, 3, 1), d(2026, 3, 1), None, "FULL", None),
        (2, 2, 1, None, "EXPIRED", d(2025, 3, 1), d(2027, 3, 1), None, "FULL", None),
        (3, 3, 1, None, "EXPIRED", d(2025, 3, 1), None, None, "FULL", None),
        (4, 4, 1, None, "GRANTED", None, None, None, "FULL", d(2025, 3, 2)),
        (5, 5, 1, None, "GRANTED", None, None, None, "FULL", None),
    ]
    reg = Registry(spark, frames={"consent_records": spark.createDataFrame(rows, SCHEMAS["consent_records"])})
    now = d(2025, 12, 31, 23, 59, 59)
    got = {r.consent_id: (r.valid_from, r.valid_to, r.end_reason) for r in audit.consent_timeline(reg).collect()}
    assert got == {1: (d(2025, 3, 1), d(2025, 3, 1), "REVOKED"), 2: (d(2025, 3, 1), now, "EXPIRED"),
                   3: (d(2025, 3, 1), now, "EXPIRED"), 4: (d(2025, 3, 2), None, None), 5: (None, None, None)}
