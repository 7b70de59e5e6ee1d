"""Review latency: exact counts and means, sketch percentiles equal to the data's own."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

import brute
from consentry.plans import analytics


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_latency_per_organisation_and_month(spark, name):
    from folders import data_root
    folder = os.path.join(data_root(), name)
    got = analytics.approval_latency(spark, folder).toPandas()
    req = brute.read(folder, "access_requests")
    req = req[req.approval_date.notna()].copy()
    req["month"] = req.request_date.dt.to_period("M").dt.to_timestamp().dt.date
    req["h"] = (req.approval_date - req.request_date) / pd.Timedelta(hours=1)
    for (entity, month), grp in req.groupby(["entity_id", "month"]):
        row = got[(got.entity_id == entity) & (got.month == month)]
        assert len(row) == 1
        row = row.iloc[0]
        ok = grp[grp.h >= 0].h.to_numpy()
        assert row.reviewed == len(ok)
        assert row.reviewed_before_request == int((grp.h < 0).sum())
        if len(ok):
            assert abs(row.mean_hours - ok.mean()) <= 0.005 + 1e-9
            for q, col in ((0.5, "median_hours"), (0.9, "p90_hours")):
                want = np.quantile(ok, q, method="inverted_cdf")
                assert abs(row[col] - want) < 1e-6
    assert len(got) == req.groupby(["entity_id", "month"]).ngroups
