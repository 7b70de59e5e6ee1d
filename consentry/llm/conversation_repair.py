"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or an optional system message and then user and
assistant in turns.  Each conversation's rows are read by a generalised LR
parser for that grammar.  Besides keeping a row, it may delete it, give it
another role, or insert an empty message before it, each at a price.  The
parser follows all choices together in a graph-structured stack; stacks with
equal tops merge into the cheaper one (the earlier edits in the alphabet, among
equals), so a row costs the same however many ways led to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from consentry.llm.storage import in_small_batches

REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}

# The role grammar: chat -> u a | s u a | chat u a, or nothing.  State 5 has read
# a chat; states 4, 7 and 8 have read a whole right-hand side of 2, 3 and 3 parts.
SHIFTS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 3, (2, "a"): 4, (3, "a"): 7, (5, "u"): 6, (6, "a"): 8}
PARTS = {4: 2, 7: 3, 8: 3}
AFTER_CHAT = {0: 5}
ACCEPTED = (0, 5)

BLANKS = " \t\n\v\f\r"
SPLIT_OFF = 64  # edits held per stack before those common to all are set aside

REPAIRED = """messages array<struct<role:string,text:string>>, audit string, cost long,
              gaps long, blank long, duplicate long, truncated long, illegal long"""


class Stacks:
    """The graph-structured stack: for each top, its cheapest edits so far.

    A stack is (state, stack below).  Merging by (cost, edits) is exact: edits
    of equal cost that read the same rows never begin one another, so what
    follows cannot turn their order round.
    """

    def __init__(self):
        self.tops = {0: (0, "", (0, None))}
        self.settled: list[str] = []

    @staticmethod
    def _pushed(stack: tuple, sign: str) -> tuple | None:
        """The stack after one more role, reduced as far as it goes."""
        state = SHIFTS.get((stack[0], sign))
        if state is None:
            return None
        stack = (state, stack)
        if state in PARTS:
            for _ in range(PARTS[state]):
                stack = stack[1]
            stack = (AFTER_CHAT[stack[0]], stack)
        return stack

    @staticmethod
    def _merge(tops: dict, cost: int, edits: str, stack: tuple | None) -> bool:
        if stack is None or stack[0] in tops and tops[stack[0]][:2] <= (cost, edits):
            return False
        tops[stack[0]] = (cost, edits, stack)
        return True

    def insert(self) -> None:
        """Add the stacks that inserted messages lead to."""
        waiting = list(self.tops.values())
        while waiting:
            cost, edits, stack = waiting.pop()
            for sign in ROLES:
                new = self._pushed(stack, sign)
                if self._merge(self.tops, cost + INSERT, edits + "I", new):
                    waiting.append(self.tops[new[0]])

    def read(self, sign: str, must_go: bool, unfinished: bool) -> None:
        """Go on by one row: keep it, change its role, or delete it."""
        self.insert()
        tops: dict = {}
        extra = UNFINISHED * unfinished
        for cost, edits, stack in self.tops.values():
            self._merge(tops, cost + DELETE, edits + "D", stack)
            if not must_go:
                self._merge(tops, cost + extra, edits + "K", self._pushed(stack, sign))
                for other in ROLES:
                    self._merge(tops, cost + extra + REROLE, edits + "R", self._pushed(stack, other))
        self.tops = tops
        if len(next(iter(tops.values()))[1]) > SPLIT_OFF:
            same = len(commonprefix([t[1] for t in tops.values()]))
            self.settled.append(next(iter(tops.values()))[1][:same])
            self.tops = {k: (cost, edits[same:], stack) for k, (cost, edits, stack) in tops.items()}

    def best(self) -> tuple[int, str]:
        self.insert()
        cost, edits = min(self.tops[s][:2] for s in ACCEPTED if s in self.tops)
        return cost, "".join(self.settled) + edits


def repaired_messages(rows: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The conversation that a list of edits leaves."""
    out: list[dict[str, str]] = []
    left = iter(rows)
    for edit in audit:
        role, text = next(left) if edit != "I" else ("", "")
        if edit in "RI":
            role = "assistant" if out and out[-1]["role"][:1] == "u" else "user"
        if edit != "D":
            out.append({"role": role, "text": text})
    return out


def repair(rows: Iterable[tuple[int | None, str | None, str | None]]) -> dict:
    """Faults and repair of one conversation's (turn, role, text) rows in order."""
    stacks, kept, seen, turns = Stacks(), [], set(), set()
    counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    for turn, role, text in rows:
        row = role or "", text or ""
        end = row[1].rstrip(BLANKS)[-1:]
        fault = ("blank" if not end else "duplicate" if row in seen
                 else "truncated" if end not in ".!?" else None)
        if fault:
            counts[fault] += 1
        if kept and kept[-1][0][:1] + row[0][:1] not in ("su", "ua", "au"):
            counts["illegal"] += 1
        stacks.read(row[0][:1], fault in ("blank", "duplicate"), fault == "truncated")
        kept.append(row)
        seen.add(row)
        turns.add(turn)
    turns.discard(None)
    cost, audit = stacks.best()
    return {"messages": repaired_messages(kept, audit), "audit": audit, "cost": cost,
            "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, **counts}


def repair_conversations(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: ``key``, the repaired ``messages``, the edits in
    order as letters (``audit``: Keep, Rerole, Delete, Insert), their cost, and
    what was wrong: ``gaps`` in the turn numbers, ``blank`` and repeated
    (``duplicate``) messages, messages that end without a stop (``truncated``)
    and neighbours whose roles may not follow each other (``illegal``).

    Blank and repeated messages always go.  Rows are taken by turn (NULL first),
    then role and text.  NULL text is blank, a NULL role is no role, and rows
    with a NULL key make up one conversation.  No rows give no conversations.
    Rows stream from a sorted partition; a task holds one conversation at a time,
    as it is one row of the result.
    """
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, {REPAIRED}"
    fields = rows.sparkSession.createDataFrame([], schema).schema

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for b in batches for line in zip(*(c.to_pylist() for c in b.columns)))
        done, size = [], 0
        for conversation, members in groupby(lines, itemgetter(0)):
            done.append({key: conversation, **repair(m[1:] for m in members)})
            size += len(done[-1]["audit"]) + 1
            if size > 4000:
                yield pa.RecordBatch.from_pylist(done, schema=arrow)
                done, size = [], 0
        yield pa.RecordBatch.from_pylist(done, schema=arrow)

    arrow = to_arrow_schema(fields)
    columns = [F.col(key), F.col(turn).cast("long").alias("_turn"), F.col(role).alias("_role"),
               F.col(text).alias("_text")]
    ordered = (in_small_batches(rows).select(columns).repartition(key)
               .sortWithinPartitions(key, F.asc_nulls_first("_turn"), "_role", "_text"))
    return ordered.mapInArrow(repaired, fields)


def conversation_text(messages: Column) -> Column:
    """``role:text`` of each message, one per line."""
    return F.array_join(F.transform(messages, lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
