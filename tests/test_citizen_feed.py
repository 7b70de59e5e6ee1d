"""The citizen feed as a whole equals its commands applied one by one."""

from __future__ import annotations

import os
import re
from datetime import datetime, timedelta

import pandas as pd
import pytest

import brute
from brute import _blank
from consentry.operators import citizen_feed
from consentry.schemas import MAX_LENGTH, NOT_NULL
from consentry.sources.registry import Registry
from folders import data_root
from made_up import registry

GIVEN = ["national_id", "first_name", "last_name", "date_of_birth", "email", "phone_number", "address"]


def one_by_one(tables: dict[str, pd.DataFrame]):
    """Apply every command in order; returns outcomes, people, credentials, consents, alerts and logs added."""
    cmds = tables["citizen_commands"]
    cmds = cmds[cmds.command_type.isin(citizen_feed.KINDS)].drop_duplicates("command_seq").sort_values("command_seq")
    people = {int(r.citizen_id): {k: _blank(v) for k, v in r._asdict().items()}
              for r in tables["citizens"].itertuples(index=False)}
    active = {int(r.digital_id): [int(r.citizen_id), r.is_active] for r in tables["digital_ids"].itertuples()}
    consents = {int(r.consent_id): [r.citizen_id, r.data_category_id, _blank(r.entity_type), r.consent_status]
                for r in tables["consent_records"].itertuples()}
    cats = dict(zip(tables["data_categories"].category_name, tables["data_categories"].category_id))
    next_person, next_digital = max(people) + 1, max(active) + 1
    next_consent = max(consents) + 1 if consents else 1
    limits = MAX_LENGTH["citizens"]
    out, alerts, logs = [], 0, 0
    for c in cmds.itertuples():
        who, error, result = _blank(c.citizen_id), None, [None, None, None]
        who = None if who is None else int(who)
        given = {f: _blank(getattr(c, f)) for f in GIVEN}
        broken = (any(v is not None and f in limits and len(v) > limits[f] for f, v in given.items())
                  or given["email"] is not None and not re.search(brute.EMAIL_RULE, given["email"]))
        cat = cats.get(_blank(c.category_name))
        key = [who, cat, _blank(c.entity_type), "GRANTED"]
        if c.command_type == "REGISTER":
            kind, who = _blank(c.id_type) or "NATIONAL", None
            if given["date_of_birth"] is not None and brute._whole_months(given["date_of_birth"], c.command_ts) < 216:
                error = "UNDERAGE"
            elif broken or any(given[f] is None for f in GIVEN if f in NOT_NULL["citizens"]):
                error = "INVALID_ROW"
            elif any(p["national_id"] == given["national_id"] or p["email"] == given["email"] for p in people.values()):
                error = "DUPLICATE"
            elif kind not in citizen_feed.ID_TYPES:
                error = "INVALID_ROW"
            else:
                who, result[0] = next_person, kind
                people[who] = {**given, "status": "ACTIVE", "modified_by": None}
                active[next_digital] = [who, "Y"]
                next_person, next_digital = next_person + 1, next_digital + 1
        elif c.command_type == "SET_STATUS":
            new = _blank(c.new_status)
            if new not in ("ACTIVE", "SUSPENDED", "INACTIVE"):
                error = "-20001"
            elif who not in people:
                error = "-20002"
            else:
                logs += people[who]["status"] not in (None, new)
                people[who].update(status=new, modified_by=c.actor)
                for held in active.values():
                    if held[0] == who and new != "ACTIVE":
                        held[1] = "N"
                alerts += new == "SUSPENDED"
        elif c.command_type == "UPDATE_CONTACT":
            if who not in people:
                error = "NOT_FOUND"
            elif any(given[f] is not None and len(given[f]) > limits[f] for f in ("email", "phone_number", "address")) \
                    or given["email"] is not None and not re.search(brute.EMAIL_RULE, given["email"]):
                error = "INVALID_ROW"
            elif given["email"] is not None and any(k != who and p["email"] == given["email"] for k, p in people.items()):
                error = "DUPLICATE"
            else:
                people[who].update({f: given[f] for f in ("email", "phone_number", "address") if given[f] is not None},
                                   modified_by=c.actor)
        elif c.command_type == "GRANT":
            if (_blank(c.consent_level) or "PARTIAL") not in ("FULL", "PARTIAL", "RESTRICTED"):
                error = "-20004"
            elif cat is None:
                error = "-20005"
            elif who not in people:
                error = "-20006"
            else:
                found = [k for k, v in consents.items() if v == key]
                result[1] = min(found) if found else next_consent
                consents[result[1]] = key
                next_consent += not found
        elif cat is None:
            error = "-20007"
        else:
            found = [k for k, v in consents.items() if v == key]
            for k in found:
                consents[k] = [*key[:3], "REVOKED"]
            result[2] = len(found)
        out.append((c.command_seq, c.command_type, error is None, error, who, *result))
    return out, people, active, consents, alerts, logs


def compare(spark, reg, tables, folder):
    got = citizen_feed.apply_citizen_feed(reg, out_dir=folder)
    assert got.columns == ["command_seq", "command_type", "ok", "error", "citizen_id", "id_type", "consent_id",
                           "revoked_count"]
    outcomes, people, active, consents, alerts, logs = one_by_one(tables)
    rows = sorted(map(tuple, got.collect()))
    assert [(r, w) for r, w in zip(rows, outcomes) if r != w] == [] and len(rows) == len(outcomes)
    read = lambda name: spark.read.parquet(f"{folder}/{name}")
    stored = {r[0]: list(r[1:]) for r in read("citizens").select(
        "citizen_id", "email", "phone_number", "address", "status", "modified_by").collect()}
    assert {k: [_blank(x) for x in v] for k, v in stored.items()} == {
        k: [p[f] for f in ("email", "phone_number", "address", "status", "modified_by")] for k, p in people.items()}
    assert {r[0]: list(r[1:]) for r in read("digital_ids").select("digital_id", "citizen_id", "is_active").collect()} \
        == active
    columns = ["consent_id", "citizen_id", "data_category_id", "entity_type", "consent_status"]
    assert {r[0]: [*r[1:3], _blank(r[3]), r[4]] for r in read("consent_records").select(columns).collect()} == consents
    assert read("new_alerts").count() == alerts and read("new_logs").count() == logs


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_feed_equals_one_by_one(spark, tmp_path, name):
    folder = os.path.join(data_root(), name)
    tables = {t: brute.read(folder, t) for t in ("citizen_commands", "citizens", "digital_ids", "consent_records",
                                                 "data_categories")}
    compare(spark, Registry(spark, folder), tables, str(tmp_path / "out"))


def test_effects_reach_later_commands(spark, tmp_path):
    """Made-up people who give up, take and swap e-mails, and are named right after they register."""
    noon = datetime(2025, 6, 7, 12)
    person = lambda i, mail: dict(national_id=f"{i:016d}", first_name="A", last_name="B", phone_number="1",
                                  date_of_birth=datetime(1990, 1, 1), email=f"{mail}@x.org")
    register = lambda i, mail, **more: dict(command_type="REGISTER", encryption_key="k", **person(i, mail), **more)
    contact = lambda who, mail: dict(command_type="UPDATE_CONTACT", citizen_id=who, email=f"{mail}@x.org")
    status = lambda who, new: dict(command_type="SET_STATUS", citizen_id=who, new_status=new)
    grant = lambda who, **more: dict(command_type="GRANT", citizen_id=who, category_name="HEALTH_RECORDS", **more)
    revoke = lambda who, **more: dict(command_type="REVOKE", citizen_id=who, category_name="HEALTH_RECORDS", **more)
    commands = [
        register(10, "one"), contact(1, "free"), register(10, "one"), register(11, "one"), contact(4, "later"),
        status(4, "SUSPENDED"), grant(4), register(12, "free"), contact(1, "one"), register(13, "mine", id_type="PASSPORT"),
        register(14, "odd", id_type="BADGE"), register(10, "mine", id_type="BADGE"), contact(5, "two"), contact(2, "new"),
        contact(5, "two"), register(15, "mine"), grant(5), grant(5, entity_type="BANK"), revoke(5), revoke(5),
        grant(5, expiry_months=3), status(5, "INACTIVE"), status(6, "ACTIVE"), status(5, "ACTIVE"), contact(7, "seven"),
        register(16, "seven"), contact(7, "eight"), contact(6, "seven"), register(17, "later"), grant(99), contact(3, "one")]
    reg = registry(
        spark, citizens=[dict(citizen_id=i, status="ACTIVE", **person(i, m)) for i, m in
                         ((1, "one"), (2, "two"), (3, "three"))],
        digital_ids=[dict(digital_id=i, citizen_id=i, is_active="Y") for i in (1, 2, 3)],
        data_categories=[dict(category_id=1, category_name="HEALTH_RECORDS")],
        consent_records=[dict(consent_id=1, citizen_id=1, data_category_id=1, consent_status="GRANTED")],
        citizen_commands=[dict(command_seq=i + 1, command_ts=noon + timedelta(minutes=i), actor=f"clerk{i}", **c)
                          for i, c in enumerate(commands)])
    tables = {t: reg.table(t).toPandas() for t in ("citizen_commands", "citizens", "digital_ids", "consent_records",
                                                   "data_categories")}
    compare(spark, reg, tables, str(tmp_path / "out"))
