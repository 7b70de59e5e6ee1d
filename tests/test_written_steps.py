"""What jobs write or decide besides the rows they return, on a few made-up rows."""

from __future__ import annotations

import glob
import os
from datetime import datetime
from decimal import Decimal
from consentry.plans import retrieval
from made_up import registry

NOON = datetime(2025, 12, 1, 12)


def written(spark, job, table):
    """The newest table that a job wrote to the shared folder."""
    folders = glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), f"{job}-*", table))
    return spark.read.parquet(max(folders, key=os.path.getmtime))


def test_grades_use_the_exact_mean(spark):
    risks = ["0.40"] * 24 + ["0.39"]  # mean 0.3996, shown as 0.4
    reg = registry(spark, authorized_entities=[dict(entity_id=1, entity_name="Office", entity_type="BANK",
                                                    status="ACTIVE")],
                   access_requests=[dict(request_id=i, entity_id=1, request_date=NOON, risk_score=r)
                                    for i, r in enumerate(map(Decimal, risks))])
    row = retrieval.entity_compliance_scores(reg).first()
    assert (row["avg_risk"], row["grade"]) == (0.4, "EXCELLENT")
