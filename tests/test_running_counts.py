"""Capped running counts over seed history and earlier commands equal direct counts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from consentry.operators.history import running_counts

K, LOOKBACK = 3, 10

events = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 4), st.integers(0, 60)),
                  min_size=0, max_size=12)
commands = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 4), st.integers(0, 60)),
                    min_size=1, max_size=25)


def _direct(seed, cmds, distinct):
    out = {}
    for i, (key, member, at) in enumerate(cmds):
        seq = i + 1
        history = [(m, a) for k, m, a in seed if k == key]
        history += [(m if distinct else -(j + 1), a) for j, (k, m, a) in enumerate(cmds[:i])
                    if k == key]
        latest = {}
        for m, a in history:
            latest[m] = max(a, latest.get(m, a))
        out[seq] = min(K, sum(1 for a in latest.values() if a >= at - LOOKBACK))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=events, cmds=commands, block=st.integers(1, 6), distinct=st.booleans())
def test_running_counts_equal_direct_counts(spark, seed, cmds, block, distinct):
    seed_rows = [(k, m if distinct else 1000 + i, a) for i, (k, m, a) in enumerate(seed)]
    seed_df = spark.createDataFrame(seed_rows, "key long, member long, at long")
    cmd_rows = [(k, i + 1, m if distinct else -(i + 1), a) for i, (k, m, a) in enumerate(cmds)]
    cmd_df = spark.createDataFrame(cmd_rows, "key long, seq long, member long, at long")
    got = {r.seq: r["count"] for r in
           running_counts(seed_df, cmd_df, K, LOOKBACK, block, distinct_members=distinct).collect()}
    assert got == _direct(seed_rows, [(k, m, a) for k, _, m, a in cmd_rows], distinct)
