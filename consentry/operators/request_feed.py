"""The whole request feed: submissions, reviews, violation reports and cancellations.

Each command meets the tables as all earlier commands left them: a report can
suspend an organisation, whose later submissions and reviews then fail; a review
or report names a request, which then cannot be cancelled; a cancelled request
is gone.  Commands are not applied one by one.  All of them are decided at once
against what the commands accepted so far do, and this is repeated until no
outcome changes.  An outcome depends on earlier commands only, so every round
settles at least one more link of the longest chain of commands that undo each
other's effects, and the last round equals a run in order.

Scores depend on outcomes but decide none of them, so they are worked out once,
after the rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentry.functions.columns import RISK_HIGH
from consentry.functions.keys import number_by_value
from consentry.functions.sequences import previous_value
from consentry.operators.commands import (JobOutput, commands_of_frame, conform, largest_key, new_keys,
                                          output_for, round_frame)
from consentry.operators.lookups import consent_status_of
from consentry.operators.requests import (ERR_BAD_DECISION, ERR_BAD_VIOLATION, ERR_NO_REQUEST,
                                          ERR_REVIEW_FAILED, REVIEW_DECISIONS, SUSPENDING_VIOLATIONS,
                                          admitted_request_rows, attempt_logs, gate_submissions,
                                          high_risk_alert_rows, history_for, malformed_report,
                                          review_logs, reviewed_status, score_submissions,
                                          violation_rows, with_decision, with_reviews, with_suspensions)
from consentry.plans.common import wanted
from consentry.schemas import KEY_START
from consentry.sources.registry import Registry, registry_job

SUBMIT, REVIEW, REPORT, CANCEL = KINDS = ["SUBMIT", "REVIEW", "REPORT_VIOLATION", "CANCEL"]


def _is(kind: str) -> Column:
    return F.col("command_type") == kind


def command_facts(reg: Registry, cmds: DataFrame, refusals: DataFrame) -> DataFrame:
    """What decides each command and stays true throughout the feed.

    ``fine``: no rule on the command or the stored tables refuses it; ``known``:
    its request is stored; ``named``: a stored log, alert or violation refers to
    that request; ``active``: the status of the organisation concerned is ACTIVE.
    """
    requests = wanted(reg.access_requests, cmds, "request_id").select(
        "request_id", F.col("entity_id").alias("_owner"), F.lit(True).alias("_known"))
    cancelled = cmds.where(_is(CANCEL)).select("request_id")
    refs = None
    for table in ("access_logs", "alerts", "violations"):
        rows = wanted(reg.table(table).select("request_id"), cancelled, "request_id")
        refs = rows if refs is None else refs.unionByName(rows)
    ents = reg.authorized_entities.select("entity_id", (F.col("status") == "ACTIVE").alias("_active"),
                                          F.lit(True).alias("_entity"))
    # Submissions name no request: they would all meet in one task of that join.
    named = (cmds.where(~_is(SUBMIT)).join(requests, "request_id", "left")
             .join(refs.distinct().withColumn("_named", F.lit(True)), "request_id", "left")
             .withColumn("entity_id", F.when(_is(REVIEW), F.col("_owner")).otherwise(F.col("entity_id"))))
    both = named.unionByName(cmds.where(_is(SUBMIT)), allowMissingColumns=True)
    both = both.join(ents, "entity_id", "left").join(refusals, "command_seq", "left")
    yes = lambda name: F.coalesce(F.col(name), F.lit(False))
    report_fine = ~malformed_report() & (F.col("entity_id").isNull() | yes("_entity"))
    return both.select(
        "command_seq", "command_type", "request_id", "entity_id",
        F.when(_is(SUBMIT), F.col("refusal").isNull())
        .when(_is(REVIEW), F.coalesce(F.col("decision").isin(*REVIEW_DECISIONS), F.lit(False)))
        .when(_is(REPORT), report_fine).otherwise(True).alias("fine"),
        yes("_known").alias("known"), yes("_named").alias("named"), yes("_active").alias("active"),
        yes("_entity").alias("entity_known"),
        (_is(REPORT) & F.coalesce(F.col("violation_type").isin(*SUSPENDING_VIOLATIONS), F.lit(False))
         & F.col("entity_id").isNotNull()).alias("suspends"))


def new_requests(outcomes: DataFrame, base: int) -> DataFrame:
    """Keys of admitted submissions, in command order after the largest stored one."""
    admitted = outcomes.where(_is(SUBMIT) & F.col("ok"))
    return number_by_value(admitted, "command_seq", "_n").withColumn("new_id", F.col("_n") + base).drop("_n")


def decide_again(facts: DataFrame, base: int) -> DataFrame:
    """Each command's outcome (``ok``), given what those accepted before do.

    ``there`` tells whether its request exists at its turn, ``running`` whether
    the feed has not suspended its organisation; ``before`` is the former ``ok``.
    """
    done = facts.where("ok")
    born = new_requests(facts, base).select(
        F.col("new_id").alias("request_id"), F.col("command_seq").alias("_born"),
        F.col("entity_id").alias("_owner"), F.col("active").alias("_owner_active"))
    seq = F.col("command_seq")
    touched = done.where(~_is(SUBMIT) & F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.min(F.when(_is(CANCEL), seq)).alias("_gone"), F.min(F.when(~_is(CANCEL), seq)).alias("_named_at"))
    suspended = done.where("suspends").groupBy("entity_id").agg(F.min("command_seq").alias("_suspended"))
    facts = facts.drop("there", "running", "before").withColumnRenamed("ok", "before")
    others = (facts.where(~_is(SUBMIT)).join(born, "request_id", "left").join(touched, "request_id", "left")
              .withColumn("_of", F.when(_is(REVIEW), F.coalesce("_owner", "entity_id")).otherwise(F.col("entity_id"))))
    submissions = facts.where(_is(SUBMIT)).withColumn("_of", F.col("entity_id"))
    rows = others.unionByName(submissions, allowMissingColumns=True).join(
        suspended.withColumnRenamed("entity_id", "_of"), "_of", "left")
    there = (F.col("known") & (F.col("_gone").isNull() | (F.col("_gone") >= seq))) | (F.col("_born") < seq)
    rows = rows.withColumn("there", F.coalesce(there, F.lit(False))).withColumn(
        "running", F.col("_suspended").isNull() | (F.col("_suspended") > seq))
    free = F.col("known") & ~F.col("named") & (F.col("_named_at").isNull() | (F.col("_named_at") > seq))
    ok = (F.when(_is(SUBMIT), F.col("running"))
          .when(_is(REVIEW), F.col("there") & F.coalesce("_owner_active", "active") & F.col("running"))
          .when(_is(REPORT), F.col("request_id").isNull() | F.col("there"))
          .otherwise(F.col("there") & free))
    return rows.withColumn("ok", F.col("fine") & ok).select(*facts.columns, "ok", "there", "running")


def settle(facts: DataFrame, base: int) -> tuple[DataFrame, int]:
    """Outcomes of all commands, and the rounds they took."""
    outcomes, rounds = facts.withColumn("ok", F.col("fine")), 0
    while True:
        outcomes, rounds = round_frame(decide_again(outcomes, base)), rounds + 1
        if outcomes.where("ok <> before").isEmpty():
            return outcomes, rounds


def status_changes(reviews: DataFrame, cancelled: DataFrame) -> DataFrame:
    """What reviews and cancellations do to the status of requests, in order."""
    columns = ["command_seq", "request_id", "entity_id", "digital_id", "request_date", "old_status",
               "new_status", "first"]
    steps = previous_value(reviews, ["request_id"], "command_seq", "stored_status", "_last")
    changes = steps.select(
        "command_seq", "request_id", "entity_id", "digital_id", "request_date",
        F.coalesce("_last", "request_status").alias("old_status"), F.col("stored_status").alias("new_status"),
        (F.col("_last").isNull() & ~F.col("new")).alias("first"))
    gone = cancelled.select("command_seq", "request_id", "entity_id", "digital_id", "request_date",
                            F.col("request_status").alias("old_status"),
                            F.lit(None).cast("string").alias("new_status"), F.lit(True).alias("first"))
    return changes.select(columns).unionByName(gone.select(columns))


def lapsed_consent_logs(reviews: DataFrame) -> DataFrame:
    """One DENIED log, with the reason, per review of a request whose consent had lapsed."""
    return reviews.where(F.col("consent_status") == "EXPIRED").select(
        "command_seq", "request_id", F.lit("ATTEMPT").alias("action_type"),
        F.col("command_ts").alias("action_timestamp"), F.col("actor").alias("action_by"),
        F.lit("DENIED").alias("action_result"),
        F.concat(F.lit("Consent expired for category "), F.coalesce("data_category", F.lit("")))
        .alias("denial_reason"), F.col("command_ts").alias("created_date"))


def write_logs(reg: Registry, out: JobOutput, attempts: DataFrame, reviews: DataFrame) -> None:
    """All new audit logs, with keys in the order of their commands."""
    rows = None
    for step, logs in enumerate((attempts, review_logs(reviews), lapsed_consent_logs(reviews))):
        logs = logs.withColumn("_order", F.col("command_seq") * 3 + step).drop("command_seq")
        rows = logs if rows is None else rows.unionByName(logs, allowMissingColumns=True)
    out.write("new_logs", conform(new_keys(reg, rows, "access_logs", "log_id", order_by="_order"), "access_logs"))


@registry_job
def apply_request_feed(reg: Registry, out_dir: str | None = None) -> DataFrame:
    """Apply the request feed in command order; one outcome row per command.

    Writes access_requests, authorized_entities and violations as the feed
    leaves them, and the new logs and alerts.
    """
    out = output_for(reg, "apply_request_feed", out_dir)
    cmds = out.write("commands", commands_of_frame(reg.request_commands.where(F.col("command_type").isin(*KINDS))))
    gated = out.write("gated", gate_submissions(reg, cmds.where(_is(SUBMIT))))
    refusals = gated.select("command_seq", F.col("error").alias("refusal"))
    base = largest_key(reg.access_requests, "request_id", KEY_START.get("access_requests", 1))
    facts = out.write("facts", command_facts(reg, cmds, refusals))
    outcomes, _ = settle(facts, base)

    keys = new_requests(outcomes, base).select("command_seq", F.col("new_id").alias("request_id"))
    admitted = out.write("admitted", gated.drop("request_id").join(keys, "command_seq"))
    accepted = outcomes.where("ok").select("command_seq")
    done = cmds.join(accepted, "command_seq", "left_semi")

    # Requests that commands name, stored or new, with the consent at each review.
    of_request = ["request_id", "entity_id", "digital_id", "data_category", "request_date", "request_status"]
    stored = wanted(reg.access_requests, cmds.where(~_is(SUBMIT)), "request_id").select(
        *of_request, F.lit(False).alias("new"))
    known = stored.unionByName(admitted.select(
        *of_request[:4], F.col("command_ts").alias("request_date"),
        F.lit(None).cast("string").alias("request_status"), F.lit(True).alias("new")))
    owners = reg.digital_ids.select("digital_id", "citizen_id")
    reviews = (done.where(_is(REVIEW)).select("command_seq", "command_ts", "actor", "request_id", "decision", "notes")
               .join(known, "request_id").join(owners, "digital_id", "left"))
    reviews = out.write("reviews", consent_status_of(reviews, reg, as_of=F.col("command_ts"))
                        .withColumn("stored_status", reviewed_status()))
    cancelled = out.write("cancelled", done.where(_is(CANCEL)).select("command_seq", "request_id")
                          .join(stored, "request_id"))

    changed = out.write("status_changes", status_changes(reviews, cancelled))
    scores = score_submissions(history_for(reg.access_requests, admitted), admitted, changed=changed)
    scored = out.write("scored", with_decision(
        admitted.join(scores.select("command_seq", "risk_hundredths"), "command_seq")))

    new = admitted_request_rows(scored)
    left = reg.access_requests.join(cancelled.select("request_id"), "request_id", "left_anti")
    out.write("access_requests", with_reviews(left.unionByName(conform(new, "access_requests")), reviews))
    reports = out.write("reports", new_keys(reg, done.where(_is(REPORT)), "violations", "violation_id"))
    out.write("violations", reg.violations.unionByName(violation_rows(reports)))
    out.write("authorized_entities", with_suspensions(reg, reports))
    attempts = attempt_logs(new).join(scored.select("request_id", "command_seq"), "request_id")
    write_logs(reg, out, attempts.withColumn("created_date", F.col("action_timestamp")), reviews)
    alerts = high_risk_alert_rows(new.where(F.col("risk_score") >= F.lit(RISK_HIGH)), reg.digital_ids)
    out.write("new_alerts", conform(new_keys(reg, alerts, "alerts", "alert_id", order_by="request_id"), "alerts"))

    effects = (scored.select("command_seq", "request_id", "request_status",
                             (F.col("risk_hundredths") / F.lit(100.0)).alias("risk_score"))
               .unionByName(reviews.select("command_seq", "request_id", F.col("stored_status").alias("request_status")),
                            allowMissingColumns=True)
               .unionByName(cancelled.select("command_seq", "request_id"), allowMissingColumns=True)
               .unionByName(reports.select("command_seq", "violation_id"), allowMissingColumns=True))
    code = lambda number: F.lit(str(number))
    error = (F.when(_is(SUBMIT), F.when(F.col("entity_known") & ~F.col("running"), F.lit("SUSPENDED"))
                    .otherwise(F.col("refusal")))
             .when(_is(REVIEW), F.when(~F.col("fine"), code(ERR_BAD_DECISION))
                   .when(~F.col("there"), code(ERR_NO_REQUEST)).otherwise(code(ERR_REVIEW_FAILED)))
             .when(_is(REPORT), code(ERR_BAD_VIOLATION))
             .when(F.col("there"), F.lit("BLOCKED")).otherwise(F.lit("NOT_FOUND")))
    decided = outcomes.drop("request_id").join(refusals, "command_seq", "left").join(effects, "command_seq", "left")
    return out.write("outcomes", decided.select(
        "command_seq", "command_type", "ok", F.when(~F.col("ok"), error).alias("error"), "request_id",
        "request_status", "risk_score", "violation_id"))
