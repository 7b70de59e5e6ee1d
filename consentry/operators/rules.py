"""Policy and audit rules on streams of changes.

The registry's rules fire on every insert, update or delete.  Here each
rule is an explicit transform over a change feed (or over two snapshots of
a table, from which the feed is derived):

* calendar gates: citizen and request changes are allowed only on weekends
  that are not holidays; blocked citizen changes leave a DENIED audit log;
* derived records: the ATTEMPT log every request should have, and the
  UNUSUAL_PATTERN alert every high-risk request should raise;
* immutability guards: audit logs may never be updated or deleted, and
  violations may never be deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentry.operators.commands import conform, new_keys, output_for
from consentry.operators.lookups import (CITIZEN_HOLIDAY, CITIZEN_WEEKDAY, REQUEST_HOLIDAY,
                                         REQUEST_WEEKDAY, calendar_gate)
from consentry.operators.requests import attempt_logs, high_risk_alert_rows
from consentry.plans.common import distinct_logs, wanted
from consentry.sources.registry import Registry, registry_job

# Error codes of the rules, kept as data.
ERR_CITIZEN_WEEKDAY, ERR_CITIZEN_HOLIDAY = CITIZEN_WEEKDAY, CITIZEN_HOLIDAY
ERR_REQUEST_WEEKDAY, ERR_REQUEST_HOLIDAY = REQUEST_WEEKDAY, REQUEST_HOLIDAY
ERR_LOG_IMMUTABLE = -20104
ERR_VIOLATION_DELETE = -20106

# Command types that change each table, and the operation they are.
CITIZEN_CHANGE_OPS = {"REGISTER": "INSERT", "SET_STATUS": "UPDATE", "UPDATE_CONTACT": "UPDATE"}
REQUEST_CHANGE_OPS = {"SUBMIT": "INSERT", "REVIEW": "UPDATE", "CANCEL": "DELETE"}


def _op_of(command_type: Column, ops: dict[str, str]) -> Column:
    out = None
    for kind, op in ops.items():
        out = (F.when(command_type == kind, F.lit(op)) if out is None
               else out.when(command_type == kind, F.lit(op)))
    return out


def _feed_changes(reg: Registry, feed: str, ops: dict[str, str]) -> DataFrame:
    cmds = reg.table(feed).where(F.col("command_type").isin(*ops))
    return (cmds.select("command_seq", "command_ts", "actor", "command_type")
            .dropDuplicates(["command_seq"])
            .withColumn("op", _op_of(F.col("command_type"), ops)))


@registry_job
def gate_citizen_changes(reg: Registry, out_dir: str | None = None) -> DataFrame:
    """Allow citizen inserts and updates only on non-holiday weekends; write a
    MODIFY/DENIED log (with no request) for every blocked change."""
    out = output_for(reg, "gate_citizen_changes", out_dir)
    changes = _feed_changes(reg, "citizen_commands", CITIZEN_CHANGE_OPS)
    gated = out.write("gated", calendar_gate(reg, changes, "command_ts", ERR_CITIZEN_WEEKDAY,
                                             ERR_CITIZEN_HOLIDAY))
    blocked = gated.where(~F.col("allowed")).select(
        "command_seq", F.lit(None).cast("long").alias("request_id"),
        F.lit("MODIFY").alias("action_type"), F.col("command_ts").alias("action_timestamp"),
        F.col("actor").alias("action_by"), F.lit("DENIED").alias("action_result"),
        F.concat(F.lit("Citizen "), F.lower("op"), F.lit(" blocked: "),
                 F.when(F.col("error_code") == ERR_CITIZEN_WEEKDAY,
                        F.lit("changes are allowed only on weekends"))
                 .otherwise(F.lit("changes are not allowed on holidays")))
        .alias("denial_reason"),
        F.col("command_ts").alias("created_date"))
    out.write("new_logs", conform(new_keys(reg, blocked, "access_logs", "log_id"),
                                  "access_logs"))
    return gated.select("command_seq", "op", "allowed", "error_code")


@registry_job
def gate_request_changes(reg: Registry) -> DataFrame:
    """Allow request inserts, updates and deletes only on non-holiday weekends."""
    changes = _feed_changes(reg, "request_commands", REQUEST_CHANGE_OPS)
    return calendar_gate(reg, changes, "command_ts", ERR_REQUEST_WEEKDAY,
                         ERR_REQUEST_HOLIDAY).select("command_seq", "op", "allowed",
                                                     "error_code")


# ---------------------------------------------------------------- derived records

def keyed_attempt_logs(reg: Registry, requests: DataFrame) -> DataFrame:
    """ATTEMPT logs of some requests, as new rows of access_logs."""
    logs = attempt_logs(requests).withColumn("created_date", F.col("action_timestamp"))
    return conform(new_keys(reg, logs, "access_logs", "log_id", order_by="request_id"), "access_logs")


@registry_job
def audit_new_requests(reg: Registry, out_dir: str | None = None, append: bool = True
                       ) -> DataFrame:
    """The ATTEMPT log each stored request should have; with ``append`` the
    logs are also written with new keys after the largest stored log id."""
    logs = attempt_logs(reg.access_requests)
    if append:
        out = output_for(reg, "audit_new_requests", out_dir)
        logs = out.write("new_logs", keyed_attempt_logs(reg, reg.access_requests))
    return logs.select("request_id", "action_type", "action_timestamp", "action_by",
                       "action_result", "ip_address")


@registry_job
def reconcile_audit_trail(reg: Registry, out_dir: str | None = None) -> DataFrame:
    """Match requests with their audit logs and write the ATTEMPT logs that are missing.

    One row per request and problem: no ATTEMPT log (MISSING) or several
    (REPEATED), logs from before the request (EARLY), and logs of a request that
    is not stored (UNKNOWN_REQUEST), each with the number of logs concerned.
    Stored logs stay as they are.
    """
    out = output_for(reg, "reconcile_audit_trail", out_dir)
    logs = distinct_logs(reg, "action_type", "action_timestamp", where=F.col("request_id").isNotNull())
    requests = reg.access_requests.select("request_id", "request_date", F.lit(True).alias("stored"))
    trail = out.write("trail", logs.join(requests, "request_id", "full").groupBy("request_id").agg(
        F.max("stored").alias("stored"), F.count("log_id").alias("logs"),
        F.count_if(F.col("action_type") == "ATTEMPT").alias("attempts"),
        F.count_if(F.col("action_timestamp") < F.col("request_date")).alias("early")))
    missing = F.col("stored") & (F.col("attempts") == 0)
    out.write("new_logs", keyed_attempt_logs(reg, wanted(reg.access_requests, trail.where(missing), "request_id")))

    def problem(found, name, count):
        return F.when(found, F.struct(F.lit(name).alias("problem"), count.cast("long").alias("logs")))

    return trail.select("request_id", F.inline(F.array_compact(F.array(
        problem(missing, "MISSING", F.lit(0)),
        problem(F.col("stored") & (F.col("attempts") > 1), "REPEATED", F.col("attempts")),
        problem(F.col("stored") & (F.col("early") > 0), "EARLY", F.col("early")),
        problem(F.col("stored").isNull(), "UNKNOWN_REQUEST", F.col("logs"))))))


@registry_job
def high_risk_alerts(reg: Registry, out_dir: str | None = None, append: bool = True
                     ) -> DataFrame:
    """An UNUSUAL_PATTERN alert for every stored request with risk >= 0.70
    whose credential is known; with ``append`` also written with new keys."""
    alerts = high_risk_alert_rows(reg.access_requests, reg.digital_ids)
    if append:
        out = output_for(reg, "high_risk_alerts", out_dir)
        keyed = new_keys(reg, alerts, "alerts", "alert_id", order_by="request_id")
        alerts = out.write("new_alerts", conform(keyed, "alerts"))
    return alerts.select("request_id", "citizen_id", "alert_type", "severity", "status",
                         "alert_date", "alert_message")


# ---------------------------------------------------------------- immutability guards

def _fingerprint(df: DataFrame, key: str) -> DataFrame:
    """(key, fp): a SHA-256 of each row's other columns, so comparing two
    snapshots shuffles a key and 32 bytes per row, not whole rows (audit
    log payloads run to several KB)."""
    others = [F.unix_micros(F.col(c).cast("timestamp")).alias(c) if t.startswith("timestamp") else c
              for c, t in df.dtypes if c != key]  # JSON would cut times to milliseconds
    return df.select(key, F.unhex(F.sha2(F.to_json(F.struct(*others)), 256)).alias("fp"))


def snapshot_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """(key, op) for every key inserted, updated or deleted between two
    snapshots of a table (copies of a row count once)."""
    b = _fingerprint(before.dropDuplicates([key]), key).withColumnRenamed("fp", "_before")
    a = _fingerprint(after.dropDuplicates([key]), key).withColumnRenamed("fp", "_after")
    op = (F.when(F.col("_after").isNull(), F.lit("DELETE"))
          .when(F.col("_before").isNull(), F.lit("INSERT"))
          .when(F.col("_before") != F.col("_after"), F.lit("UPDATE")))
    return b.join(a, key, "full").select(key, op.alias("op")).where(F.col("op").isNotNull())


def guard_access_logs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every update or delete of an audit log is rejected (-20104); new logs pass."""
    changes = snapshot_changes(before, after, "log_id")
    blocked = F.col("op") != "INSERT"
    return changes.select("log_id", "op", (~blocked).alias("allowed"),
                          F.when(blocked, F.lit(ERR_LOG_IMMUTABLE)).cast("int")
                          .alias("error_code"))


def guard_violations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every deletion of a violation is rejected (-20106), whatever its age;
    updates and inserts pass."""
    changes = snapshot_changes(before, after, "violation_id")
    blocked = F.col("op") == "DELETE"
    return changes.select("violation_id", "op", (~blocked).alias("allowed"),
                          F.when(blocked, F.lit(ERR_VIOLATION_DELETE)).cast("int")
                          .alias("error_code"))
