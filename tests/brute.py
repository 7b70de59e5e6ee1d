"""Plain, row-by-row versions of the batch jobs, used as independent checks.

They read the same Parquet tables with pandas and apply commands one at a
time, exactly as the rules are written, with no attempt at efficiency.
"""

from __future__ import annotations

import math
from datetime import timedelta

import pandas as pd

DAY = timedelta(days=1)


def read(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table}.parquet")


def consent_status(consents, categories, citizen_id, category_name, at, entity_type=None):
    """Latest consent of the citizen for the category (types equal or either NULL)."""
    cat = categories[categories.category_name == category_name]
    if citizen_id is None or (isinstance(citizen_id, float) and math.isnan(citizen_id)) \
            or cat.empty:
        return "NOT_FOUND"
    rows = consents[(consents.citizen_id == citizen_id)
                    & (consents.data_category_id == cat.category_id.iloc[0])]
    if entity_type is not None:
        rows = rows[rows.entity_type.isna() | (rows.entity_type == entity_type)]
    if rows.empty:
        return "NOT_FOUND"
    rows = rows.assign(_g=rows.granted_date.fillna(pd.Timestamp.min))
    latest = rows.sort_values(["_g", "consent_id"]).iloc[-1]
    if latest.consent_status == "GRANTED" and pd.notna(latest.expiry_date) \
            and latest.expiry_date < at:
        return "EXPIRED"
    return None if pd.isna(latest.consent_status) else latest.consent_status


def verdict(entities, entity_id, at):
    row = entities[entities.entity_id == entity_id]
    if entity_id is None or pd.isna(entity_id) or row.empty:
        return "NOT_FOUND"
    row = row.iloc[0]
    if pd.notna(row.status) and row.status != "ACTIVE":
        return row.status
    if pd.notna(row.expiry_date) and row.expiry_date < at:
        return "EXPIRED"
    return "VALID"


def risk(history: pd.DataFrame, entity_id, digital_id, at) -> int:
    """The risk formula in hundredths at ``at`` over ``history`` (no upper bound)."""
    h = history
    n = int(((h.entity_id == entity_id) & (h.request_date >= at - DAY)).sum())
    d = int(((h.entity_id == entity_id) & (h.request_status == "DENIED")
             & (h.request_date >= at - 30 * DAY)).sum())
    e = h[(h.digital_id == digital_id) & (h.request_date >= at - 7 * DAY)].entity_id.nunique()
    night = 1 if at.hour <= 5 else 0
    return 3 * min(n, 10) + 6 * min(d, 5) + 20 * night + 2 * min(e, 10)


def submit_one_by_one(folder: str, match_entity_type: bool = False) -> pd.DataFrame:
    """Apply SUBMIT commands one at a time in command_seq order; with
    ``match_entity_type`` only consents for any type or the requester's type count."""
    cmds = read(folder, "request_commands")
    cmds = cmds[cmds.command_type == "SUBMIT"].drop_duplicates("command_seq") \
        .sort_values("command_seq")
    cmds = cmds.replace({"": None})
    entities = read(folder, "authorized_entities")
    ids = read(folder, "digital_ids")
    consents = read(folder, "consent_records")
    categories = read(folder, "data_categories")
    history = read(folder, "access_requests")[
        ["request_id", "entity_id", "digital_id", "request_date", "request_status"]]
    next_id = int(history.request_id.max()) + 1
    out = []
    for c in cmds.itertuples():
        at = c.command_ts
        v = verdict(entities, c.entity_id, at)
        cred = ids[ids.digital_id == c.digital_id]
        error = None
        if v != "VALID":
            error = v
        elif cred.empty or cred.is_active.iloc[0] != "Y":
            error = "CREDENTIAL_INVALID"
        else:
            rtype = None
            if match_entity_type:
                row = entities[entities.entity_id == c.entity_id]
                rtype = None if row.empty or pd.isna(row.entity_type.iloc[0]) \
                    else row.entity_type.iloc[0]
            cs = consent_status(consents, categories, cred.citizen_id.iloc[0],
                                c.data_category, at, rtype)
            if cs != "GRANTED":
                error = "CONSENT_" + (cs or "")
        if error:
            out.append((c.command_seq, False, error, None, None, None))
            continue
        score = risk(history, c.entity_id, c.digital_id, at)
        status = "PENDING" if score >= 70 else "APPROVED"
        history = pd.concat([history, pd.DataFrame([{
            "request_id": next_id, "entity_id": c.entity_id, "digital_id": c.digital_id,
            "request_date": at, "request_status": status}])], ignore_index=True)
        out.append((c.command_seq, True, None, next_id, score / 100.0, status))
        next_id += 1
    return pd.DataFrame(out, columns=["command_seq", "ok", "error", "request_id", "risk_score",
                                      "request_status"])


def add_months(ts: pd.Timestamp, months: int) -> pd.Timestamp:
    """Calendar months later, keeping the time; a month's last day maps to the
    target month's last day."""
    last_day = (ts + pd.offsets.MonthEnd(0)).day == ts.day
    shifted = ts + pd.DateOffset(months=months)
    if last_day:
        shifted = shifted + pd.offsets.MonthEnd(0)
    return shifted


def manage_consents_one_by_one(folder: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Apply a mixed GRANT / REVOKE feed (entity type NULL) one command at a time.
    Returns (outcomes, final consent_records)."""
    cmds = read(folder, "citizen_commands")
    cmds = cmds[~cmds.command_type.isin(["REGISTER", "SET_STATUS", "UPDATE_CONTACT"])]
    cmds = cmds.drop_duplicates("command_seq").sort_values("command_seq").replace({"": None})
    cats = read(folder, "data_categories").set_index("category_name").category_id.to_dict()
    citizens = set(read(folder, "citizens").citizen_id)
    consents = read(folder, "consent_records").replace({"": None})
    rows = {int(r.consent_id): r._asdict() for r in consents.itertuples(index=False)}
    next_id = max(rows) + 1 if rows else 1
    out = []
    for c in cmds.itertuples():
        level = c.consent_level if c.consent_level is not None else "PARTIAL"
        cat = cats.get(c.category_name)
        if c.command_type not in ("GRANT", "REVOKE"):
            out.append((c.command_seq, c.command_type, False, -20014, None, None))
            continue
        if c.command_type == "GRANT":
            if level not in ("FULL", "PARTIAL", "RESTRICTED"):
                code = -20004
            elif cat is None:
                code = -20005
            elif c.citizen_id not in citizens:
                code = -20006
            else:
                code = None
            if code:
                out.append((c.command_seq, "GRANT", False, code, None, None))
                continue
            match = sorted(k for k, r in rows.items()
                           if r["citizen_id"] == c.citizen_id and r["data_category_id"] == cat
                           and r["entity_type"] is None and r["consent_status"] == "GRANTED")
            if match:
                r = rows[match[0]]
                r.update(consent_level=level, granted_date=c.command_ts,
                         expiry_date=add_months(c.command_ts, 12))
                cid = match[0]
            else:
                cid = next_id
                next_id += 1
                rows[cid] = dict(consent_id=cid, citizen_id=c.citizen_id, data_category_id=cat,
                                 entity_type=None, consent_status="GRANTED",
                                 granted_date=c.command_ts,
                                 expiry_date=add_months(c.command_ts, 12), revoked_date=None,
                                 consent_level=level, created_date=c.command_ts)
            out.append((c.command_seq, "GRANT", True, None, cid, None))
        else:
            if cat is None:
                out.append((c.command_seq, "REVOKE", False, -20007, None, None))
                continue
            n = 0
            for r in rows.values():
                if r["citizen_id"] == c.citizen_id and r["data_category_id"] == cat \
                        and r["entity_type"] is None and r["consent_status"] == "GRANTED":
                    r.update(consent_status="REVOKED", revoked_date=c.command_ts)
                    n += 1
            out.append((c.command_seq, "REVOKE", True, None, None, n))
    outcomes = pd.DataFrame(out, columns=["command_seq", "action", "ok", "error_code",
                                          "consent_id", "revoked_count"])
    return outcomes, pd.DataFrame(list(rows.values()))


EMAIL_RULE = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\Z"


def contact_updates_one_by_one(folder: str, max_len: dict) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Apply UPDATE_CONTACT commands one at a time. Returns (outcomes, citizens)."""
    import re
    cmds = read(folder, "citizen_commands")
    cmds = cmds[cmds.command_type == "UPDATE_CONTACT"].drop_duplicates("command_seq") \
        .sort_values("command_seq").replace({"": None})
    people = read(folder, "citizens")
    rows = {int(r.citizen_id): r._asdict() for r in people.itertuples(index=False)}
    out = []
    for c in cmds.itertuples():
        if c.citizen_id is None or pd.isna(c.citizen_id) or int(c.citizen_id) not in rows:
            out.append((c.command_seq, "NOT_FOUND"))
            continue
        given = {f: getattr(c, f) for f in ("email", "phone_number", "address")
                 if getattr(c, f) is not None and not pd.isna(getattr(c, f))}
        if any(len(v) > max_len[f] for f, v in given.items()) or \
                ("email" in given and not re.search(EMAIL_RULE, given["email"])):
            out.append((c.command_seq, "INVALID_ROW"))
            continue
        me = int(c.citizen_id)
        if "email" in given and any(k != me and r["email"] == given["email"]
                                    for k, r in rows.items()):
            out.append((c.command_seq, "DUPLICATE"))
            continue
        rows[me].update(given)
        rows[me].update(modified_date=c.command_ts, modified_by=c.actor)
        out.append((c.command_seq, None))
    return (pd.DataFrame(out, columns=["command_seq", "error"]),
            pd.DataFrame(list(rows.values())))


def _blank(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v == "" \
        or v is pd.NaT else v


def _whole_months(start: pd.Timestamp, end: pd.Timestamp) -> int:
    """Whole calendar months from start to end (the day of month decides;
    two month-ends count as whole months)."""
    months = (end.year - start.year) * 12 + (end.month - start.month)
    start_last = (start + pd.offsets.MonthEnd(0)).day == start.day
    end_last = (end + pd.offsets.MonthEnd(0)).day == end.day
    if start.day == end.day or (start_last and end_last):
        return months
    frac = (end.day - start.day) + (end - end.normalize() - (start - start.normalize())) / DAY
    return months - 1 if frac < 0 else months


def register_one_by_one(folder: str, not_null, max_len, email_rule) -> pd.DataFrame:
    """Apply REGISTER commands one at a time."""
    import re
    cmds = read(folder, "citizen_commands")
    cmds = cmds[cmds.command_type == "REGISTER"].drop_duplicates("command_seq") \
        .sort_values("command_seq")
    people = read(folder, "citizens")
    ids = read(folder, "digital_ids")
    nids, mails = set(people.national_id.dropna()), set(people.email.dropna())
    next_c = int(people.citizen_id.max()) + 1
    next_d = int(ids.digital_id.max()) + 1
    fields = ["national_id", "first_name", "last_name", "date_of_birth", "email",
              "phone_number", "address"]
    out = []
    for c in cmds.itertuples():
        v = {f: _blank(getattr(c, f)) for f in fields}
        error = None
        if v["date_of_birth"] is not None and \
                _whole_months(v["date_of_birth"], c.command_ts) // 12 < 18:
            error = "UNDERAGE"
        elif any(v[f] is None for f in fields if f in not_null) \
                or any(v[f] is not None and len(v[f]) > n for f, n in max_len.items()
                       if f in v) \
                or (v["email"] is not None and not re.search(email_rule, v["email"])):
            error = "INVALID_ROW"
        elif v["national_id"] in nids or v["email"] in mails:
            error = "DUPLICATE"
        if error:
            out.append((c.command_seq, False, error, None, None, None))
            continue
        nids.add(v["national_id"])
        mails.add(v["email"])
        out.append((c.command_seq, True, None, next_c, next_d, "RWD" + str(next_c).zfill(12)))
        next_c += 1
        next_d += 1
    return pd.DataFrame(out, columns=["command_seq", "ok", "error", "citizen_id", "digital_id",
                                      "id_number"])


def status_one_by_one(folder: str) -> tuple[pd.DataFrame, dict, set, int, int]:
    """Apply SET_STATUS commands one at a time. Returns (outcomes, final status
    per citizen, deactivated citizens, alerts added, logs added)."""
    cmds = read(folder, "citizen_commands")
    cmds = cmds[cmds.command_type == "SET_STATUS"].drop_duplicates("command_seq") \
        .sort_values("command_seq")
    people = read(folder, "citizens")
    status = dict(zip(people.citizen_id, people.status))
    off, alerts, logs, out = set(), 0, 0, []
    for c in cmds.itertuples():
        new = _blank(c.new_status)
        if new not in ("ACTIVE", "SUSPENDED", "INACTIVE"):
            out.append((c.command_seq, False, -20001))
            continue
        if _blank(c.citizen_id) is None or c.citizen_id not in status:
            out.append((c.command_seq, False, -20002))
            continue
        old = status[c.citizen_id]
        if old is not None and not pd.isna(old) and old != new:
            logs += 1
        status[c.citizen_id] = new
        if new in ("SUSPENDED", "INACTIVE"):
            off.add(c.citizen_id)
        if new == "SUSPENDED":
            alerts += 1
        out.append((c.command_seq, True, None))
    return (pd.DataFrame(out, columns=["command_seq", "ok", "error_code"]), status, off,
            alerts, logs)


def grant_one_by_one(folder: str) -> pd.DataFrame:
    """Apply GRANT commands one at a time."""
    cmds = read(folder, "citizen_commands")
    cmds = cmds[cmds.command_type == "GRANT"].drop_duplicates("command_seq") \
        .sort_values("command_seq")
    cats = read(folder, "data_categories").set_index("category_name").category_id.to_dict()
    citizens = set(read(folder, "citizens").citizen_id)
    consents = read(folder, "consent_records")
    rows = {int(r.consent_id): r._asdict() for r in consents.itertuples(index=False)}
    next_id = max(rows) + 1
    out = []
    for c in cmds.itertuples():
        level = _blank(c.consent_level) or "PARTIAL"
        months = 12 if _blank(c.expiry_months) is None else int(c.expiry_months)
        cat = cats.get(_blank(c.category_name))
        etype = _blank(c.entity_type)
        if level not in ("FULL", "PARTIAL", "RESTRICTED"):
            out.append((c.command_seq, False, -20004, None, None))
        elif cat is None:
            out.append((c.command_seq, False, -20005, None, None))
        elif c.citizen_id not in citizens:
            out.append((c.command_seq, False, -20006, None, None))
        else:
            match = sorted(k for k, r in rows.items()
                           if r["citizen_id"] == c.citizen_id and r["data_category_id"] == cat
                           and _blank(r["entity_type"]) == etype
                           and r["consent_status"] == "GRANTED")
            if match:
                rows[match[0]].update(consent_level=level, granted_date=c.command_ts,
                                      expiry_date=add_months(c.command_ts, months))
                out.append((c.command_seq, True, None, match[0], False))
            else:
                rows[next_id] = dict(consent_id=next_id, citizen_id=c.citizen_id,
                                     data_category_id=cat, entity_type=etype,
                                     consent_status="GRANTED")
                out.append((c.command_seq, True, None, next_id, True))
                next_id += 1
    return pd.DataFrame(out, columns=["command_seq", "ok", "error_code", "consent_id",
                                      "inserted"])


def revoke_one_by_one(folder: str) -> pd.DataFrame:
    """Apply REVOKE commands one at a time."""
    cmds = read(folder, "citizen_commands")
    cmds = cmds[cmds.command_type == "REVOKE"].drop_duplicates("command_seq") \
        .sort_values("command_seq")
    cats = read(folder, "data_categories").set_index("category_name").category_id.to_dict()
    consents = read(folder, "consent_records")
    rows = {int(r.consent_id): r._asdict() for r in consents.itertuples(index=False)}
    out = []
    for c in cmds.itertuples():
        cat = cats.get(_blank(c.category_name))
        if cat is None:
            out.append((c.command_seq, False, -20007, None))
            continue
        n = 0
        for r in rows.values():
            if r["citizen_id"] == c.citizen_id and r["data_category_id"] == cat \
                    and _blank(r["entity_type"]) == _blank(c.entity_type) \
                    and r["consent_status"] == "GRANTED":
                r["consent_status"] = "REVOKED"
                n += 1
        out.append((c.command_seq, True, None, n))
    return pd.DataFrame(out, columns=["command_seq", "ok", "error_code", "revoked_count"])


def review_one_by_one(folder: str) -> pd.DataFrame:
    """Apply REVIEW commands one at a time (outcome per command)."""
    cmds = read(folder, "request_commands")
    cmds = cmds[cmds.command_type == "REVIEW"].drop_duplicates("command_seq") \
        .sort_values("command_seq")
    req = read(folder, "access_requests").set_index("request_id")
    ents = read(folder, "authorized_entities").set_index("entity_id")
    ids = read(folder, "digital_ids").set_index("digital_id")
    consents = read(folder, "consent_records")
    cats = read(folder, "data_categories")
    out = []
    for c in cmds.itertuples():
        decision = _blank(c.decision)
        if decision not in ("APPROVED", "DENIED"):
            out.append((c.command_seq, False, -20009, None))
            continue
        if _blank(c.request_id) is None or c.request_id not in req.index:
            out.append((c.command_seq, False, -20010, None))
            continue
        r = req.loc[c.request_id]
        if r.entity_id not in ents.index or ents.loc[r.entity_id, "status"] != "ACTIVE":
            out.append((c.command_seq, False, -20011, None))
            continue
        stored = decision
        if decision == "APPROVED":
            citizen = ids.loc[r.digital_id, "citizen_id"] if r.digital_id in ids.index else None
            if consent_status(consents, cats, citizen, r.data_category, c.command_ts) == "EXPIRED":
                stored = "DENIED"
        out.append((c.command_seq, True, None, stored))
    return pd.DataFrame(out, columns=["command_seq", "ok", "error_code", "stored_status"])


def violations_one_by_one(folder: str) -> pd.DataFrame:
    """Apply REPORT_VIOLATION commands one at a time (outcome per command)."""
    kinds = ("UNAUTHORIZED_ACCESS", "CONSENT_BREACH", "TIME_VIOLATION", "DATA_MISUSE",
             "EXCESSIVE_ACCESS")
    cmds = read(folder, "request_commands")
    cmds = cmds[cmds.command_type == "REPORT_VIOLATION"].drop_duplicates("command_seq") \
        .sort_values("command_seq")
    reqs = set(read(folder, "access_requests").request_id)
    ents = set(read(folder, "authorized_entities").entity_id)
    next_id = int(read(folder, "violations").violation_id.max()) + 1
    out = []
    for c in cmds.itertuples():
        desc = _blank(c.description)
        rid, eid = _blank(c.request_id), _blank(c.entity_id)
        bad = (_blank(c.violation_type) not in kinds or desc is None or len(desc) > 500
               or (rid is not None and rid not in reqs) or (eid is not None and eid not in ents))
        if bad:
            out.append((c.command_seq, False, -20012, None, False))
            continue
        out.append((c.command_seq, True, None, next_id,
                    c.violation_type in ("UNAUTHORIZED_ACCESS", "DATA_MISUSE")))
        next_id += 1
    return pd.DataFrame(out, columns=["command_seq", "ok", "error_code", "violation_id",
                                      "suspends_entity"])


def delete_inactive(folder: str) -> pd.DataFrame:
    """Delete every exactly INACTIVE citizen unless a credential of theirs has a request."""
    people = read(folder, "citizens")
    ids = read(folder, "digital_ids")
    used = set(read(folder, "access_requests").digital_id)
    consents = read(folder, "consent_records")
    alerts = read(folder, "alerts")
    out = []
    for k in sorted(set(people[people.status == "INACTIVE"].citizen_id)):
        mine = ids[ids.citizen_id == k]
        if mine.digital_id.isin(used).any():
            out.append((k, "BLOCKED", 0, 0, 0))
        else:
            out.append((k, "DELETED", len(mine), int((consents.citizen_id == k).sum()),
                        int((alerts.citizen_id == k).sum())))
    return pd.DataFrame(out, columns=["citizen_id", "outcome", "ids_removed",
                                      "consents_removed", "alerts_removed"])
