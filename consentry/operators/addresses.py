"""Who may take the national ids and e-mails that commands ask for.

A registration needs a national id and an e-mail that nobody holds; a contact
change needs an e-mail that no other person holds.  Both depend on what earlier
commands took and gave up.  Only commands that compete can affect each other, so
they are split into groups connected by people, addresses and ids, and each
group is gone through in command order.  People whose addresses nobody else
wants need no group.  A group of more than ``SLICE_ROWS`` commands is taken in
slices, each starting from what the former ones left.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentry.functions.components import connected_components
from consentry.sources.registry import stored

SLICE_ROWS = 200_000
DUPLICATE, NOT_FOUND = "DUPLICATE", "NOT_FOUND"


def settle_addresses(citizens: DataFrame, changes: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """(command_seq, error) for each change; NULL means that it takes effect.

    ``changes``: command_seq, person, national_id, email, takes.  A registration
    has a national id and the person ``-command_seq``; a contact change has none
    and names a stored citizen or such a person (NOT_FOUND if the registration
    was refused).  ``takes`` is false for commands that fail for another reason
    and only ask whether they would be duplicates.
    """
    changes = stored(changes, "changes")
    people = citizens.select(F.col("citizen_id").alias("person"), "national_id", "email")
    movers = changes.where("national_id IS NULL AND person > 0").select("person").distinct()
    wanted = changes.select("email").distinct()
    # Citizens who stay where they are hold their address for good.
    settled = people.join(movers, "person", "left_anti").select("email").join(wanted, "email", "left_semi").distinct()
    known = people.select("national_id").join(changes.select("national_id"), "national_id", "left_semi").distinct()
    marked = (changes.join(settled.withColumn("_held", F.lit(True)), "email", "left")
              .join(known.withColumn("_known", F.lit(True)), "national_id", "left"))
    marked = stored(marked.select(*changes.columns, F.coalesce("_held", "_known").alias("refused")), "marked")
    open_changes = marked.where("refused IS NULL").drop("refused")
    homes = stored(people.join(movers, "person", "left_semi").select("person", "email"), "homes")

    groups = stored(_groups(open_changes, homes), "groups")
    grouped = stored(open_changes.join(groups, "person"), "grouped")
    free = open_changes.join(groups, "person", "left_anti").select("command_seq", F.lit(None).cast("string").alias("error"))
    refused = marked.where("refused").select("command_seq", F.lit(DUPLICATE).alias("error"))
    return refused.unionByName(free).unionByName(_in_order(grouped, homes.join(groups, "person"), slice_rows))


def _groups(changes: DataFrame, homes: DataFrame) -> DataFrame:
    """(person, group) of everyone who competes with others."""
    held = changes.select("person", "email").unionByName(homes)
    crowded = held.groupBy("email").agg((F.min("person") != F.max("person")).alias("_c")).where("_c").drop("_c")
    ids = changes.where("national_id IS NOT NULL").select("person", "national_id")
    shared = ids.groupBy("national_id").agg((F.min("person") != F.max("person")).alias("_c")).where("_c").drop("_c")
    node = lambda kind, name: F.xxhash64(F.lit(kind), F.col(name))
    links = (held.join(crowded, "email").select(node("person", "person").alias("a"), node("email", "email").alias("b"),
                                                "person")
             .unionByName(ids.join(shared, "national_id").select(
                 node("person", "person").alias("a"), node("id", "national_id").alias("b"), "person")))
    links = stored(links, "links")
    found = connected_components(links.select("a", "b"))
    return links.select("person", F.col("a").alias("node")).distinct().join(found, "node").select(
        "person", F.col("component").alias("group"))


def _in_order(changes: DataFrame, homes: DataFrame, slice_rows: int) -> DataFrame:
    """Go through each group's changes in command order, slice by slice."""
    large = changes.groupBy("group").count().where(F.col("count") > slice_rows).select("group", F.lit(True).alias("_large"))
    changes = stored(changes.join(large, "group", "left").withColumn("slice", F.when(
        F.col("_large"), F.floor(F.col("command_seq") / slice_rows)).otherwise(-1)).drop("_large"), "slices")
    homes = homes.select("group", "person", "email", F.lit(None).cast("string").alias("national_id"),
                         F.lit(-1).cast("long").alias("command_seq"))
    done = None
    for (number,) in changes.select("slice").distinct().orderBy("slice").collect():  # few: rows over slice_rows
        state = homes
        if done is not None:
            state = state.unionByName(done.where("error IS NULL AND takes").select(*homes.columns))
        part = changes.where(F.col("slice") == number)
        now = stored(part.groupBy("group").cogroup(state.groupBy("group")).applyInPandas(
            _go_through, "command_seq long, error string").join(part, "command_seq"), "settled")
        done = now if done is None else done.unionByName(now)
    if done is None:
        return changes.select("command_seq", F.lit(None).cast("string").alias("error"))
    return done.select("command_seq", "error")


def _go_through(changes: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    """One group's changes in order, from who holds what before them."""
    ids = set(state["national_id"].dropna())
    email_of = dict(state.sort_values("command_seq")[["person", "email"]].itertuples(index=False))
    holders: dict[str, set[int]] = {}
    for person, email in email_of.items():
        holders.setdefault(email, set()).add(person)
    rows = []
    changes = changes.sort_values("command_seq")
    for seq, person, national_id, email, takes in changes[
            ["command_seq", "person", "national_id", "email", "takes"]].itertuples(index=False):
        new = isinstance(national_id, str)
        others = holders.get(email, set())
        error = None
        if not new and person < 0 and person not in email_of:
            error = NOT_FOUND
        elif new and national_id in ids or len(others) > (person in others):
            error = DUPLICATE
        elif takes:
            if new:
                ids.add(national_id)
            holders.get(email_of.get(person), set()).discard(person)
            holders.setdefault(email, set()).add(person)
            email_of[person] = email
        rows.append((seq, error))
    return pd.DataFrame(rows, columns=["command_seq", "error"])
