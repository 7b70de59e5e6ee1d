"""Contact updates applied in one batch equal applying them one at a time."""

from __future__ import annotations

import os

import pandas as pd
import pytest

import brute


def _same(a: pd.Series, b: pd.Series) -> pd.Series:
    return (a == b) | (a.isna() & b.isna())


def test_ten_thousand_commands_on_one_address(spark, monkeypatch):
    """People take one made-up address in turn, or try to; large groups go in slices."""
    from consentry.operators import addresses
    moves, holder, want = [], None, []
    for seq in range(1, 10_001):
        person = seq * 7 % 101 + 1
        leaves = person == holder and seq % 3
        moves.append((seq, person, None, f"own{person}@x.org" if leaves else "all@x.org", True))
        free = leaves or holder in (None, person)
        want.append((seq, None if free else "DUPLICATE"))
        holder = None if leaves else person if free else holder
    people = spark.createDataFrame([(i, str(i), f"first{i}@x.org") for i in range(1, 102)],
                                   "citizen_id long, national_id string, email string")
    changes = spark.createDataFrame(moves, "command_seq long, person long, national_id string, email string, takes boolean")
    for rows in (addresses.SLICE_ROWS, 3000):
        got = addresses.settle_addresses(people, changes, rows).collect()
        assert sorted(map(tuple, got)) == want
