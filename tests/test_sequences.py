"""Block-wise running values equal plain per-key running values."""

from __future__ import annotations

import random

import pandas as pd

from consentry.functions.sequences import previous_value, running_sum_before
from pyspark.sql import functions as F


def _rows(n=400, keys=3, seed=7):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(1, 5000), n)
    return [(rnd.randrange(keys), s, rnd.choice([None, 0, 1, 2, 3])) for s in seqs]


def test_running_sum_and_previous_value_match_per_key_scans(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k long, seq long, v long")
    got = previous_value(running_sum_before(df, ["k"], "seq", F.coalesce("v", F.lit(0)), "s",
                                            block=7), ["k"], "seq", "v", "p", block=7)
    got = got.toPandas().set_index("seq").sort_index()
    want = pd.DataFrame(rows, columns=["k", "seq", "v"]).sort_values("seq")
    want["s"] = want.groupby("k").v.transform(lambda x: x.fillna(0).cumsum().shift(1)).fillna(0)
    want["p"] = want.groupby("k").v.shift(1)
    want = want.set_index("seq").sort_index()
    assert (got.s.astype(int) == want.s.astype(int)).all()
    same = (got.p == want.p) | (got.p.isna() & want.p.isna())
    assert same.all()


def test_number_by_value_is_the_rank_across_blocks(spark):
    from consentry.functions.keys import number_by_value
    values = random.Random(3).sample(range(-50, 3000), 300)
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = {r.v: r.pos for r in number_by_value(df, "v", "pos", block=7).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}
