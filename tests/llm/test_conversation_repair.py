"""Cheapest repairs, held against a search through all edits.  All turns here are made up."""

from __future__ import annotations

import heapq
import random
import re

from consentry.llm.conversation_repair import repair, repair_conversations


def cheapest(rows):
    """Cost and edits by trying all ways in order of (cost, edits), without a grammar table."""
    faults, seen = [], set()
    for role, text in rows:
        end = text.rstrip()[-1:]
        faults.append("gone" if not end or (role, text) in seen else "cut" if end not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (audit, at, roles) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((audit, at, roles))
        if len(roles) <= len(rows) + 2:
            for new in "ua":
                heapq.heappush(heap, (cost + 3, audit + "I", at, roles + new))
        if at < len(rows):
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            if faults[at] != "gone":
                more = 3 * (faults[at] == "cut")
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + (rows[at][0][:1] or "-")))
                for new in "ua":
                    heapq.heappush(heap, (cost + more + 3, audit + "R", at + 1, roles + new))


def test_repairs_equal_a_search_through_all_edits():
    rng = random.Random(5)
    for _ in range(400):
        rows = [(rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]),
                 rng.choice(["One.", "Two!", "Three?", "cut", "", " \n", "Four. "])) for _ in range(rng.randint(0, 6))]
        got = repair([(i, *r) for i, r in enumerate(rows)])
        assert (got["cost"], got["audit"]) == cheapest(rows), rows
        roles = "".join(m["role"][0] for m in got["messages"])
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_long_conversations_set_common_edits_aside():
    sound = [(i, ("user", "assistant")[i % 2], f"Text {i}.") for i in range(3000)]
    assert repair(sound)["audit"] == "K" * 3000
    broken = [r for r in sound if r[0] % 100 != 50]
    got = repair(broken)
    assert got["cost"] == 3 * 30 and got["gaps"] == 30 and len(got["messages"]) == 3000
    assert repair([(i, "user", "Same.") for i in range(3000)])["audit"] == "K" + "D" * 2999 + "I"


def test_faults_odd_rows_and_clashing_columns(spark):
    rows = [(1, 0, "user", "Hello.", "x"), (1, 1, "assistant", "Yes.", "x"), (1, 1, "assistant", "Yes.", "x"),
            (1, 5, "user", "and", "x"), (2, None, None, None, None), (None, 3, "user", "Hm.", "x"),
            (None, 4, "assistant", "Ha!", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    got = {r["conv_id"]: r for r in repair_conversations(frame).collect()}
    first = got[1]
    assert (first["gaps"], first["blank"], first["duplicate"], first["truncated"], first["illegal"]) == (3, 0, 1, 1, 1)
    assert (first["audit"], first["cost"]) == ("KKDD", 8)
    assert [tuple(m) for m in first["messages"]] == [("user", "Hello."), ("assistant", "Yes.")]
    assert (got[2]["audit"], got[2]["cost"], got[2]["gaps"], got[2]["messages"]) == ("D", 4, 0, [])
    assert got[None]["audit"] == "KK"
    assert repair_conversations(frame.limit(0)).count() == 0
