"""Counting over earlier rows of the same key, without a per-key task.

Point-in-time risk scoring asks, for every request, how many earlier rows of
the same organisation (or credential) fall inside a look-back.  A window
partitioned by the key alone would put a busy organisation's entire history
into one task.  Every such count here is instead a *prefix count*: the total
weight of events strictly before a probe in the key's (time, tiebreak)
order.  A prefix count splits into

* the weight of all earlier **days** of the key: one row per (key, day),
  summed with a running window over days (the per-key list is one row per
  active day, so even the busiest key stays small), and
* the weight earlier on the **same day**: a running sum in a window
  partitioned by (key, day).

Look-back counts are differences of two prefix counts, and the number of
distinct organisations asking for a credential is a prefix count of +1 at
each request and -1 where that request stops being the organisation's
latest one inside the look-back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consentry.functions.sequences import running_max_before

LOW = -(2 ** 63)          # tiebreak before every row at the same time
HIGH = 2 ** 63 - 1        # tiebreak after every row at the same time
MICROS_PER_DAY = 86_400_000_000


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def prefix_weights(events: DataFrame, probes: DataFrame) -> DataFrame:
    """Sum of event weights strictly before each probe, per key.

    ``events``: (key, at, tb, weight) with ``at`` in microseconds and ``tb`` a
    long tiebreak.  ``probes``: (probe_id, key, at, tb).  Returns (probe_id,
    total) with total 0 when nothing precedes.  An event at exactly the
    probe's (at, tb) does not count.
    """
    ev = events.select("key", "at", "tb", F.col("weight").cast("long").alias("weight"),
                       F.lit(None).cast("long").alias("probe_id"), F.lit(1).alias("kind"))
    pr = probes.select("key", "at", "tb", F.lit(0).cast("long").alias("weight"),
                       F.col("probe_id").cast("long").alias("probe_id"), F.lit(0).alias("kind"))
    rows = ev.unionByName(pr).withColumn("day", F.floor(F.col("at") / MICROS_PER_DAY))

    # Weight of all earlier days of the key (one row per key and active day).
    per_day = rows.groupBy("key", "day").agg(F.sum("weight").alias("day_weight"))
    earlier_days = per_day.select(
        "key", "day",
        F.coalesce(F.sum("day_weight").over(
            Window.partitionBy("key").orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before_day"))

    # Weight earlier on the same day; probes sort before events at a tie.
    same_day = Window.partitionBy("key", "day").orderBy("at", "tb", "kind") \
        .rowsBetween(Window.unboundedPreceding, -1)
    in_day = (rows.withColumn("in_day", F.coalesce(F.sum("weight").over(same_day), F.lit(0)))
              .where(F.col("kind") == 0))
    return (in_day.join(earlier_days, ["key", "day"], "inner")
            .select("probe_id", (F.col("before_day") + F.col("in_day")).alias("total")))


def count_in_lookback(rows: DataFrame, key: str, ts: str, row_id: str,
                      lookback_days: int, weight: Column | None = None) -> DataFrame:
    """For every row: the weighted number of rows of the same key strictly
    before it in (ts, row_id) order with ts >= its ts - lookback_days.

    Returns (row_id, count).
    """
    w = weight if weight is not None else F.lit(1)
    base = rows.select(F.col(key).alias("key"), _micros(F.col(ts)).alias("at"),
                       F.col(row_id).cast("long").alias("rid"), w.cast("long").alias("weight"))
    events = base.where(F.col("weight") != 0).select(
        "key", "at", F.col("rid").alias("tb"), "weight")
    window = lookback_days * MICROS_PER_DAY
    # Probe 2r+1 sits at the row itself, probe 2r at the start of its look-back.
    probes = base.select("key", "at", F.col("rid").alias("tb"),
                         (F.col("rid") * 2 + 1).alias("probe_id")).unionByName(
        base.select("key", (F.col("at") - window).alias("at"), F.lit(LOW).alias("tb"),
                    (F.col("rid") * 2).alias("probe_id")))
    totals = prefix_weights(events, probes)
    sides = totals.select(F.floor(F.col("probe_id") / 2).alias(row_id),
                          F.when(F.col("probe_id") % 2 == 1, F.col("total"))
                          .otherwise(-F.col("total")).alias("signed"))
    return sides.groupBy(row_id).agg(F.sum("signed").cast("long").alias("count"))


def distinct_in_lookback(rows: DataFrame, key: str, other: str, ts: str, row_id: str,
                         lookback_days: int) -> DataFrame:
    """For every row: the number of distinct ``other`` values among rows of the
    same key strictly before it in (ts, row_id) order with ts >= its ts -
    lookback_days.  Returns (row_id, count).

    An earlier row s is counted by row r exactly when s is the latest row of
    its (key, other) pair before r and is still inside r's look-back, so s
    adds +1 from just after itself until the earlier of its pair's next row
    or the end of its look-back reach; the count is a prefix sum of those
    +1 / -1 events.
    """
    window = lookback_days * MICROS_PER_DAY
    base = rows.select(F.col(key).alias("key"), F.col(other).alias("other"),
                       _micros(F.col(ts)).alias("at"), F.col(row_id).cast("long").alias("rid"))
    base = base.withColumn("day", F.floor(F.col("at") / MICROS_PER_DAY))
    # The pair's next row: the next one the same day, else the first row of
    # the pair's next active day (found on one row per pair and day).
    same_day = Window.partitionBy("key", "other", "day").orderBy("at", "rid")
    firsts = base.groupBy("key", "other", "day").agg(
        F.min(F.struct("at", "rid")).alias("first"))
    following = firsts.select(
        "key", "other", "day",
        F.lead("first").over(Window.partitionBy("key", "other").orderBy("day")).alias("nxt"))
    linked = (base.withColumn("next_at", F.lead("at").over(same_day))
              .withColumn("next_rid", F.lead("rid").over(same_day))
              .join(following, ["key", "other", "day"], "left")
              .withColumn("next_at", F.coalesce("next_at", F.col("nxt.at")))
              .withColumn("next_rid", F.coalesce("next_rid", F.col("nxt.rid"))))
    reach = F.col("at") + window
    # End at the pair's next row when that comes no later than the reach.
    ends_at_next = F.col("next_at").isNotNull() & (F.col("next_at") <= reach)
    starts = linked.select("key", "at", F.col("rid").alias("tb"), F.lit(1).alias("weight"))
    ends = linked.select(
        "key",
        F.when(ends_at_next, F.col("next_at")).otherwise(reach).alias("at"),
        F.when(ends_at_next, F.col("next_rid")).otherwise(F.lit(HIGH)).alias("tb"),
        F.lit(-1).alias("weight"))
    probes = base.select("key", "at", F.col("rid").alias("tb"), F.col("rid").alias("probe_id"))
    totals = prefix_weights(starts.unionByName(ends), probes)
    return totals.select(F.col("probe_id").alias(row_id), F.col("total").cast("long").alias("count"))


# ---------------------------------------------------------------- history that grows with a feed
#
# Scoring a feed of new submissions counts, for every command, rows inside a
# look-back with *no upper bound*, where the rows are the stored ones plus what
# the earlier commands (by command_seq) of the same key added.  Command times
# are not monotone in command_seq (late arrivals), so this counts in two
# dimensions.  What the feed does to history is written as changes: from its
# command on, a change adds its weight to the rows of one time.  The commands
# before number s fall into one range of 2^b numbers for each bit b set in s, so
# a count over them is a sum of prefix counts by time, one per range.
#
# Stored rows that the feed never touches need no such care: every count in the
# risk formula is capped, and the k rows with the latest times of a key answer a
# count up to k.

STORED = -1  # number of changes that come before every command
SEED_BLOCK = -1
DEFAULT_BLOCK_SEQS = 1 << 16


def latest_members(events: DataFrame, k: int, distinct_members: bool = True) -> DataFrame:
    """Per (key, block): the k members with the latest ``at`` (each member at
    its latest time).  ``events``: (key, block, member, at).

    The row_number filter is planned as a partial window group limit before
    the shuffle, so a hot key sends at most k rows per input partition.
    """
    rows = events
    if distinct_members:
        rows = rows.groupBy("key", "block", "member").agg(F.max("at").alias("at"))
    w = Window.partitionBy("key", "block").orderBy(F.desc("at"), F.desc("member"))
    return (rows.select("key", "block", "member", "at")
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r"))


def seed_counts(seed: DataFrame, probes: DataFrame, k: int, lookback_micros: int,
                distinct_members: bool = True) -> DataFrame:
    """For probes (key, seq, at): min(k, number of seed members with latest
    time >= at - lookback).  ``seed`` is (key, member, at) history that
    precedes every probe.  Returns (seq, count)."""
    top = latest_members(seed.withColumn("block", F.lit(SEED_BLOCK)), k, distinct_members)
    hits = (probes.select("key", "seq", "at").join(
        top.select("key", F.col("at").alias("_seen")), "key", "left")
        .groupBy("seq").agg(F.count_if(F.col("_seen") >= F.col("at") - F.lit(lookback_micros))
                            .alias("count")))
    return hits.select("seq", F.col("count").cast("long").alias("count"))


def counts_since(changes: DataFrame, probes: DataFrame) -> DataFrame:
    """For probes (key, seq, at): the weight of the key's changes (key, seq, at,
    weight) with a smaller seq and a time of at least ``at``.  Returns (seq,
    count) for every probe."""
    low, high = (x or 0 for x in probes.agg(F.min("seq"), F.max("seq")).first())
    bits = (high - low).bit_length() + 1
    first = "array(struct(-1 AS bits, -1L AS number))"

    def ranges(side: int) -> str:
        """The ranges of each size that hold ``seq`` (0), or end just before it (1)."""
        return (f"transform(filter(sequence(0, {bits - 1}), b -> shiftright(seq - {low}L, b) % 2 = {side}), "
                f"b -> struct(b AS bits, shiftright(seq - {low}L, b) - {side}L AS number))")

    def spread(rows: DataFrame, of: str, *cols) -> DataFrame:
        nodes = rows.select("*", F.explode(F.expr(of)).alias("_range"))
        return nodes.select(F.struct("key", "_range").alias("key"), *cols)

    # Times are negated: "at least" becomes a prefix.
    time = (-F.col("at")).alias("at")
    totals = prefix_weights(
        spread(changes, f"if(seq < {low}, {first}, {ranges(0)})", time, F.lit(0).alias("tb"), "weight"),
        spread(probes, f"concat({first}, {ranges(1)})", time, F.lit(HIGH).alias("tb"),
               F.col("seq").alias("probe_id")))
    return totals.groupBy(F.col("probe_id").alias("seq")).agg(F.sum("total").alias("count"))


def latest_time_changes(stored: DataFrame, added: DataFrame, removed: DataFrame | None = None,
                        block_seqs: int = DEFAULT_BLOCK_SEQS) -> DataFrame:
    """Changes that count each member of a key at its latest time.

    ``stored``: the latest time of each member (key, member, at) over rows that
    stay; ``added``: rows (key, seq, member, at) that commands add; ``removed``:
    stored rows, in the same columns, that commands remove.  Whenever a member's
    latest time moves, it leaves the old time and joins the new one.
    """
    pair = ["key", "member"]
    rows = added.select(*pair, "seq", F.col("at").alias("new"), F.lit(None).cast("long").alias("old"))
    if removed is not None:
        rows = rows.unionByName(removed.select(*pair, "seq", F.lit(None).cast("long").alias("new"),
                                               F.col("at").alias("old")))
    rows = running_max_before(rows, pair, "seq", F.col("new"), "_added", block_seqs)
    rows = running_max_before(rows, pair, "seq", F.col("old"), "_left", block_seqs, backwards=True)
    rows = rows.join(stored.select(*pair, F.col("at").alias("_stays")), pair, "left")
    moves = rows.select("key", "seq", F.greatest("_stays", "_added", "_left", "old").alias("before"),
                        F.greatest("_stays", "_added", "_left", "new").alias("after"))
    moves = moves.where(~F.col("before").eqNullSafe(F.col("after")))
    start = stored if removed is None else stored.unionByName(removed.select(*pair, "at"))
    start = start.groupBy(*pair).agg(F.max("at").alias("at"))
    return (start.select("key", F.lit(STORED).cast("long").alias("seq"), "at", F.lit(1).alias("weight"))
            .unionByName(moves.where("before IS NOT NULL").select("key", "seq", F.col("before").alias("at"),
                                                                  F.lit(-1).alias("weight")))
            .unionByName(moves.where("after IS NOT NULL").select("key", "seq", F.col("after").alias("at"),
                                                                 F.lit(1).alias("weight"))))


def capped_sum(k: int, *counts: DataFrame) -> DataFrame:
    """(seq, count): the sum of several counts per seq, at most k."""
    rows = counts[0].select("seq", "count")
    for more in counts[1:]:
        rows = rows.unionByName(more.select("seq", "count"))
    return rows.groupBy("seq").agg(F.least(F.lit(k), F.sum("count")).cast("long").alias("count"))


def running_counts(seed: DataFrame, commands: DataFrame, k: int, lookback_micros: int,
                   block_seqs: int = DEFAULT_BLOCK_SEQS, distinct_members: bool = True,
                   removed: DataFrame | None = None) -> DataFrame:
    """For every command (key, seq, member, at): min(k, number of members whose
    latest time is >= at - lookback) over ``seed`` (key, member, at), which
    precedes every command, and the key's commands with a smaller seq.  Without
    ``distinct_members`` each row counts by itself.  Returns (seq, count).

    ``removed`` holds further stored rows (key, seq, member, at) that count only
    up to command ``seq``.
    """
    probes = commands.select("key", "seq", (F.col("at") - lookback_micros).alias("at"))
    seed = seed.select("key", "member", "at").join(commands.select("key").distinct(), "key", "left_semi")
    if distinct_members:
        touched = commands.select("key", "member")
        if removed is not None:
            touched = touched.unionByName(removed.select("key", "member"))
        latest = seed.groupBy("key", "member").agg(F.max("at").alias("at")).join(
            touched.distinct().withColumn("_touched", F.lit(True)), ["key", "member"], "left")
        seed = latest.where("_touched IS NULL").drop("_touched")
        changes = latest_time_changes(latest.where("_touched").drop("_touched"), commands, removed, block_seqs)
    else:
        changes = commands.select("key", "seq", "at", F.lit(1).alias("weight"))
        if removed is not None:
            for seq, weight in ((F.lit(STORED).cast("long"), 1), (F.col("seq"), -1)):
                changes = changes.unionByName(removed.select("key", seq.alias("seq"), "at",
                                                             F.lit(weight).alias("weight")))
    return capped_sum(k, counts_since(changes, probes),
                      seed_counts(seed, commands, k, lookback_micros, distinct_members=False))
