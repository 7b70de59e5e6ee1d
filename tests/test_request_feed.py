"""The request feed as a whole equals its commands applied one by one."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pandas as pd
import pytest

import brute
from brute import _blank
from consentry.operators import request_feed
from consentry.operators.commands import commands_of_frame
from consentry.sources.registry import Registry
from folders import data_root
from made_up import registry

KINDS = ["UNAUTHORIZED_ACCESS", "CONSENT_BREACH", "TIME_VIOLATION", "DATA_MISUSE", "EXCESSIVE_ACCESS"]


def one_by_one(tables: dict[str, pd.DataFrame]):
    """Apply every command in order; returns outcomes, requests, suspended organisations and new logs."""
    cmds = tables["request_commands"]
    cmds = cmds[cmds.command_type.isin(request_feed.KINDS)].drop_duplicates("command_seq").sort_values("command_seq")
    ents = tables["authorized_entities"].copy()
    ids = tables["digital_ids"].set_index("digital_id")
    consents, cats = tables["consent_records"], tables["data_categories"]
    columns = ["request_id", "entity_id", "digital_id", "request_date", "request_status", "data_category"]
    requests = {r.request_id: r._asdict() for r in tables["access_requests"][columns].itertuples(index=False)}
    named = {int(i) for t in ("access_logs", "alerts", "violations") for i in tables[t].request_id.dropna()}
    next_id = max(requests) + 1
    next_violation = int(tables["violations"].violation_id.max()) + 1 if len(tables["violations"]) else 1
    out, logs = [], []

    def citizen(digital):
        return ids.citizen_id[digital] if digital in ids.index else None

    for c in cmds.itertuples():
        rid, eid, error = _blank(c.request_id), _blank(c.entity_id), None
        result = [None, None, None, None]
        if c.command_type == "SUBMIT":
            verdict = brute.verdict(ents, eid, c.command_ts)
            digital = _blank(c.digital_id)
            if verdict != "VALID":
                error = verdict
            elif digital not in ids.index or ids.is_active[digital] != "Y":
                error = "CREDENTIAL_INVALID"
            else:
                status = brute.consent_status(consents, cats, citizen(digital), _blank(c.data_category), c.command_ts)
                error = None if status == "GRANTED" else "CONSENT_" + (status or "")
            if not error:
                history = pd.DataFrame(requests.values(), columns=columns)
                risk = brute.risk(history, eid, digital, c.command_ts)
                status = "PENDING" if risk >= 70 else "APPROVED"
                requests[next_id] = dict(zip(columns, (next_id, eid, digital, c.command_ts, status, c.data_category)))
                named.add(next_id)
                logs.append((next_id, "ATTEMPT", "SUCCESS"))
                result = [next_id, status, risk / 100, None]
                next_id += 1
        elif c.command_type == "REVIEW":
            decision = _blank(c.decision)
            if decision not in ("APPROVED", "DENIED"):
                error = "-20009"
            elif rid not in requests:
                error = "-20010"
            elif not (ents[ents.entity_id == requests[rid]["entity_id"]].status == "ACTIVE").any():
                error = "-20011"
            else:
                r = requests[rid]
                lapsed = brute.consent_status(consents, cats, citizen(r["digital_id"]), r["data_category"],
                                              c.command_ts) == "EXPIRED"
                r["request_status"] = "DENIED" if lapsed else decision
                named.add(rid)
                logs.append((rid, "VIEW", "DENIED" if r["request_status"] == "DENIED" else "SUCCESS"))
                logs += [(rid, "ATTEMPT", "DENIED")] if lapsed else []
                result = [rid, r["request_status"], None, None]
        elif c.command_type == "REPORT_VIOLATION":
            text = _blank(c.description)
            if (_blank(c.violation_type) not in KINDS or text is None or len(text) > 500
                    or rid is not None and rid not in requests
                    or eid is not None and eid not in set(ents.entity_id)):
                error = "-20012"
            else:
                named.add(rid)
                if c.violation_type in ("UNAUTHORIZED_ACCESS", "DATA_MISUSE") and eid is not None:
                    ents.loc[ents.entity_id == eid, "status"] = "SUSPENDED"
                result = [None, None, None, next_violation]
                next_violation += 1
        elif rid not in requests:
            error = "NOT_FOUND"
        elif rid in named:
            error = "BLOCKED"
        else:
            del requests[rid]
            result = [rid, None, None, None]
        out.append((c.command_seq, c.command_type, error is None, error, *result))
    return out, requests, set(ents[ents.status == "SUSPENDED"].entity_id), logs


def compare(spark, reg, tables, folder):
    got = request_feed.apply_request_feed(reg, out_dir=folder)
    assert got.columns == ["command_seq", "command_type", "ok", "error", "request_id", "request_status",
                           "risk_score", "violation_id"]
    outcomes, requests, suspended, logs = one_by_one(tables)
    rows = sorted(map(tuple, got.collect()))
    assert [r for r, w in zip(rows, outcomes) if r != w] == [] and len(rows) == len(outcomes)
    read = lambda name: spark.read.parquet(f"{folder}/{name}")
    stored = {r[0]: r[1] for r in read("access_requests").select("request_id", "request_status").collect()}
    assert stored == {k: _blank(r["request_status"]) for k, r in requests.items()}
    ents = read("authorized_entities").where("status = 'SUSPENDED'").select("entity_id").collect()
    assert {r[0] for r in ents} == suspended
    new = read("new_logs")
    assert sorted(map(tuple, new.select("request_id", "action_type", "action_result").collect())) == sorted(logs)
    assert new.select("log_id").distinct().count() == len(logs)
    violations = [o for o in outcomes if o[1] == "REPORT_VIOLATION" and o[2]]
    assert read("violations").count() == len(tables["violations"]) + len(violations)
    assert read("new_alerts").count() == sum(o[6] is not None and o[6] >= 0.7 for o in outcomes)
    return outcomes


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_feed_equals_one_by_one(spark, tmp_path, name):
    folder = os.path.join(data_root(), name)
    tables = {t: brute.read(folder, t).replace({"": None}) for t in (
        "request_commands", "authorized_entities", "digital_ids", "consent_records", "data_categories",
        "access_requests", "access_logs", "alerts", "violations")}
    compare(spark, Registry(spark, folder), tables, str(tmp_path / "out"))


NOON = datetime(2025, 6, 7, 12)


def feed(spark, commands):
    """Three organisations, four credentials with consent and four stored requests without logs, all made up."""
    day = timedelta(days=1)
    tables = dict(
        authorized_entities=[dict(entity_id=i, entity_name=f"Office {i}", status="ACTIVE") for i in (1, 2, 3)],
        digital_ids=[dict(digital_id=i, citizen_id=i, is_active="Y") for i in range(1, 5)],
        data_categories=[dict(category_id=1, category_name="HEALTH_RECORDS")],
        consent_records=[dict(consent_id=i, citizen_id=i, data_category_id=1, consent_status="GRANTED",
                              granted_date=NOON - day, expiry_date=NOON + day if i == 4 else None)
                         for i in range(1, 5)],
        access_requests=[dict(request_id=i, entity_id=i % 3 + 1, digital_id=i, request_date=NOON - 2 * day + i * day / 4,
                              request_status="DENIED" if i == 3 else "PENDING", data_category="HEALTH_RECORDS")
                         for i in range(1, 5)],
        request_commands=[dict(command_seq=i + 1, command_ts=NOON + timedelta(minutes=i), actor="clerk",
                               data_category="HEALTH_RECORDS", description="Seen.", **c)
                          for i, c in enumerate(commands)])
    reg = registry(spark, **tables)
    frames = {t: reg.table(t).toPandas() for t in (*tables, "access_logs", "alerts", "violations")}
    return reg, frames


def test_effects_reach_later_commands(spark, tmp_path):
    submit = lambda e, d=1: dict(command_type="SUBMIT", entity_id=e, digital_id=d)
    review = lambda r, decision="DENIED": dict(command_type="REVIEW", request_id=r, decision=decision)
    report = lambda r, e=None, kind="DATA_MISUSE": dict(command_type="REPORT_VIOLATION", request_id=r, entity_id=e,
                                                        violation_type=kind)
    cancel = lambda r: dict(command_type="CANCEL", request_id=r)
    commands = [
        submit(1), submit(2), review(5), submit(1, 2), cancel(5), cancel(3), submit(1, 3), cancel(3), review(3),
        report(3, 3), submit(3), report(4, 2), submit(2), review(4), review(6), cancel(4), cancel(1), report(1, 1),
        submit(1), review(8, "APPROVED"), review(5, "APPROVED"), submit(3, 4), review(7), report(99), report(9, 3),
        submit(3, 4), cancel(None), cancel(2), cancel(2), review(2)]
    reg, frames = feed(spark, commands)
    compare(spark, reg, frames, str(tmp_path / "out"))


def test_many_commands_settle_in_few_rounds(spark):
    """Ten thousand submissions and reviews of one organisation, suspended half way."""
    commands = [dict(command_type="SUBMIT", entity_id=1, digital_id=1) if i % 2 else
                dict(command_type="REVIEW", request_id=4 + i // 2, decision="DENIED") for i in range(10_000)]
    commands[5000] = dict(command_type="REPORT_VIOLATION", entity_id=1, violation_type="DATA_MISUSE")
    reg, _ = feed(spark, commands)
    cmds = commands_of_frame(reg.request_commands)
    none = cmds.selectExpr("command_seq", "cast(null as string) AS refusal")
    outcomes, rounds = request_feed.settle(request_feed.command_facts(reg, cmds, none), 4)
    assert rounds <= 4
    assert outcomes.where("ok and command_type = 'SUBMIT'").count() == 2500
