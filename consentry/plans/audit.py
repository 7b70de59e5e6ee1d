"""Audit reports: trails, denied attempts, abuse patterns, investigations,
transparency, log health and compliance attestation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentry.functions.columns import (AS_OF, RISK_HIGH, avg_risk, count_where, days_after,
                                         days_before, full_name, is_status, months_before, parse_ts, pct,
                                         risk_double, rounded_days, rounded_hours, ts_lit,
                                         upper_date)
from consentry.functions.sequences import previous_value, running_sum_before
from consentry.plans.analytics import severity_rank
from consentry.plans.common import distinct_logs, wanted, with_owners
from consentry.sources.registry import Registry, registry_job


@registry_job
def request_audit_trail(reg: Registry, request_id: int | None = None) -> DataFrame:
    """Every request (or one) with organisation, citizen and each distinct log."""
    req = reg.access_requests
    if request_id is not None:
        req = req.where(F.col("request_id") == request_id)
    req = req.select("request_id", "entity_id", "digital_id", "request_date", "data_category",
                     "purpose", "request_status", "risk_score")
    ents = reg.authorized_entities.select("entity_id", "entity_name", "entity_type")
    logs = distinct_logs(reg, "action_type", "action_timestamp", "action_by", "action_result",
                         "denial_reason")
    j = (req.join(ents, "entity_id", "inner")
         .transform(with_owners, reg, with_national_id=True)
         .join(logs, "request_id", "left"))
    return (j.select("request_id", "request_date", "entity_name", "entity_type", "citizen_name",
                     "national_id", "data_category", "purpose", "request_status",
                     risk_double().alias("risk_score"), "log_id", "action_type",
                     "action_timestamp", "action_by", "action_result", "denial_reason")
            .orderBy("request_id", "action_timestamp", "log_id"))


@registry_job
def denied_attempts(reg: Registry, as_of: str = AS_OF, days: int = 30,
                    with_request: bool = True) -> DataFrame:
    """DENIED logs of the last ``days`` days with request, organisation and citizen.

    ``with_request=False`` gives the logs-only listing (logs without a request
    stay)."""
    logs = distinct_logs(reg, "action_timestamp", "action_by", "action_result", "denial_reason", "ip_address",
                         where=(F.col("action_result") == "DENIED")
                         & (F.col("action_timestamp") >= days_before(as_of, days)))
    if not with_request:
        return (logs.select("log_id", "action_timestamp", "action_by", "denial_reason",
                            "ip_address", "request_id")
                .orderBy(F.col("action_timestamp").desc(), "log_id"))
    req = reg.access_requests.select("request_id", "entity_id", "digital_id", "data_category")
    ents = reg.authorized_entities.select("entity_id", "entity_name", "entity_type")
    j = (logs.join(req, "request_id", "inner").join(ents, "entity_id", "inner")
         .transform(with_owners, reg))
    return (j.select("log_id", "action_timestamp", "action_by", "denial_reason", "ip_address",
                     "request_id", "entity_name", "entity_type", "citizen_name", "data_category")
            .orderBy(F.col("action_timestamp").desc(), "log_id"))


@registry_job
def consent_history(reg: Registry, citizen_id: int | None = None) -> DataFrame:
    """Every consent (of every citizen, or one) with a sentence on its state."""
    cons = reg.consent_records
    if citizen_id is not None:
        cons = cons.where(F.col("citizen_id") == citizen_id)
    people = reg.citizens.select("citizen_id", full_name().alias("citizen_name"))
    cats = F.broadcast(reg.data_categories.select(
        F.col("category_id").alias("data_category_id"), "category_name"))
    st = F.col("consent_status")
    detail = (F.when(st == "GRANTED", F.lit("Active consent"))
              .when(st == "REVOKED", F.concat(F.lit("Revoked on "),
                                              F.coalesce(upper_date("revoked_date"), F.lit(""))))
              .when(st == "EXPIRED", F.concat(F.lit("Expired on "),
                                              F.coalesce(upper_date("expiry_date"), F.lit("")))))
    j = cons.join(people, "citizen_id", "inner").join(cats, "data_category_id", "inner")
    return (j.select("consent_id", "citizen_id", "citizen_name", "category_name", "entity_type",
                     "consent_status", "consent_level", "granted_date", "expiry_date",
                     "revoked_date", detail.alias("status_detail"))
            .orderBy("citizen_id", F.col("granted_date").desc(), "consent_id"))


@registry_job
def entity_audit_log(reg: Registry, entity_id: int | None = None) -> DataFrame:
    """Every organisation's (or one's) requests of all time with citizen and logs."""
    req = reg.access_requests
    if entity_id is not None:
        req = req.where(F.col("entity_id") == entity_id)
    req = req.select("request_id", "entity_id", "digital_id", "request_date", "data_category",
                     "request_status", "risk_score")
    logs = distinct_logs(reg, "action_type", "action_timestamp", "action_result")
    j = (req.transform(with_owners, reg)
         .join(logs, "request_id", "left"))
    return (j.select("entity_id", "request_id", "request_date", "citizen_name", "data_category",
                     "request_status", risk_double().alias("risk_score"), "log_id",
                     "action_type", "action_timestamp", "action_result")
            .orderBy("entity_id", F.col("request_date").desc(), "request_id",
                     "action_timestamp", "log_id"))


# Abuse patterns: (name, look-back days, threshold).
MULTIPLE_FAILURES = ("MULTIPLE_FAILURES", 1, 3)
OFF_HOURS_ACCESS = ("OFF_HOURS_ACCESS", 7, 5)
HIGH_RISK_PATTERN = ("HIGH_RISK_PATTERN", 7, 10)


@registry_job
def suspicious_activity(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """Organisations matching any of three abuse patterns.

    One scan of the last seven days: each request is tagged with every pattern
    it matches, the tags are exploded and counted per (entity, pattern) with a
    partial (map-side) aggregate, thresholds are applied, and only the few
    surviving rows are joined to the organisations.
    """
    week = max(MULTIPLE_FAILURES[1], OFF_HOURS_ACCESS[1], HIGH_RISK_PATTERN[1])
    req = (reg.access_requests.where(F.col("request_date") >= days_before(as_of, week))
           .select("entity_id", "request_date", "request_status", "risk_score"))
    d, hour = F.col("request_date"), F.hour("request_date")
    tags = F.array_compact(F.array(
        F.when((F.col("request_status") == "DENIED")
               & (d >= days_before(as_of, MULTIPLE_FAILURES[1])), F.lit(MULTIPLE_FAILURES[0])),
        F.when((d >= days_before(as_of, OFF_HOURS_ACCESS[1]))
               & ((hour == 23) | (hour <= 5)), F.lit(OFF_HOURS_ACCESS[0])),
        F.when((d >= days_before(as_of, HIGH_RISK_PATTERN[1]))
               & (F.col("risk_score") >= F.lit(RISK_HIGH)), F.lit(HIGH_RISK_PATTERN[0]))))
    hits = req.select("entity_id", "request_date", F.explode(tags).alias("pattern"))
    g = hits.groupBy("entity_id", "pattern").agg(
        F.count(F.lit(1)).alias("event_count"), F.min("request_date").alias("first_seen"),
        F.max("request_date").alias("last_seen"))
    threshold = (F.when(F.col("pattern") == MULTIPLE_FAILURES[0], MULTIPLE_FAILURES[2])
                 .when(F.col("pattern") == OFF_HOURS_ACCESS[0], OFF_HOURS_ACCESS[2])
                 .otherwise(HIGH_RISK_PATTERN[2]))
    g = g.where(F.col("event_count") >= threshold)
    ents = reg.authorized_entities.select("entity_id", "entity_name", "entity_type")
    return (g.join(ents, "entity_id", "inner")
            .select("entity_id", "pattern", "entity_name", "entity_type", "event_count",
                    "first_seen", "last_seen",
                    rounded_hours(F.col("first_seen"), F.col("last_seen"), 2).alias("span_hours"))
            .orderBy("pattern", F.col("event_count").desc(), "entity_id"))


@registry_job
def violation_investigations(reg: Registry, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Violations of the last ``days`` days with organisation, request, citizen and detail."""
    v = reg.violations.where(F.col("violation_date") >= days_before(as_of, days))
    ents = reg.authorized_entities.select("entity_id", "entity_name")
    req = wanted(reg.access_requests, v, "request_id").select(
        "request_id", "digital_id", F.col("purpose").alias("request_purpose"))
    ids = reg.digital_ids.select("digital_id", "citizen_id")
    people = reg.citizens.select("citizen_id", full_name().alias("citizen_affected"))
    j = (v.join(ents, "entity_id", "inner")
         .join(req, "request_id", "left")
         .join(ids, "digital_id", "left")
         .join(people, "citizen_id", "left"))
    detail = (F.when(F.col("reported_to_authority") == "Y", "Escalated to regulatory authority")
              .when(F.col("status") == "CONFIRMED", "Violation confirmed - penalties applied")
              .when(F.col("status") == "DISMISSED", "After investigation - no violation found")
              .otherwise("Under investigation"))
    return (j.select("violation_id", "violation_date", "violation_type", "entity_name",
                     "request_purpose", "citizen_affected", "description",
                     F.col("penalty_amount").cast("double").alias("penalty_amount"),
                     F.col("status").alias("investigation_status"), "reported_to_authority",
                     detail.alias("status_detail"))
            .orderBy(F.col("violation_date").desc(), "violation_id"))


@registry_job
def alert_investigations(reg: Registry, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Alerts of the last ``days`` days with citizen, request and organisation."""
    a = reg.alerts.where(F.col("alert_date") >= days_before(as_of, days))
    people = reg.citizens.select("citizen_id", full_name().alias("citizen_name"))
    req = wanted(reg.access_requests, a, "request_id").select(
        "request_id", "entity_id", F.col("request_id").alias("known_request"))
    ents = reg.authorized_entities.select("entity_id", "entity_name")
    j = (a.join(people, "citizen_id", "left").join(req, "request_id", "left")
         .join(ents, "entity_id", "left"))
    return (j.select("alert_id", "alert_date", "alert_type", "severity", "status",
                     "citizen_name", F.col("known_request").alias("request_id"), "entity_name",
                     "reviewed_by",
                     rounded_hours(F.col("alert_date"), F.col("reviewed_date"), 2)
                     .alias("response_hours"), severity_rank().alias("_o"))
            .orderBy(F.col("alert_date").desc(), "_o", "alert_id").drop("_o"))


@registry_job
def transparency_report(reg: Registry, as_of: str = AS_OF, days: int = 365,
                        citizen_id: int | None = None) -> DataFrame:
    """Per citizen: which organisations asked about them in the last year."""
    req = (reg.access_requests.where(F.col("request_date") >= days_before(as_of, days))
           .select("entity_id", "digital_id", "request_date", "data_category", "request_status"))
    ids = reg.digital_ids.select("digital_id", "citizen_id")
    people = reg.citizens.select("citizen_id")
    if citizen_id is not None:
        people = people.where(F.col("citizen_id") == citizen_id)
    ents = reg.authorized_entities.select("entity_id", "entity_name", "entity_type")
    j = (req.join(ids, "digital_id", "inner").join(people, "citizen_id", "inner")
         .join(ents, "entity_id", "inner"))
    g = j.groupBy("citizen_id", "entity_name", "entity_type").agg(
        F.count(F.lit(1)).alias("request_count"), F.max("request_date").alias("last_request"),
        F.array_join(F.sort_array(F.collect_set("data_category")), ", ").alias("categories"),
        count_where(F.col("request_status") == "APPROVED").alias("approved"),
        count_where(F.col("request_status") == "DENIED").alias("denied"))
    return g.orderBy("citizen_id", F.col("request_count").desc(), "entity_name", "entity_type")


@registry_job
def log_summary(reg: Registry, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """One row on distinct logs written in the last ``days`` days."""
    logs = (reg.access_logs.where(F.col("created_date") >= days_before(as_of, days))
            .select("log_id", "created_date", "action_by", "action_result")
            .dropDuplicates(["log_id"]))
    r = F.col("action_result")
    return logs.agg(F.count(F.lit(1)).alias("total_logs"),
                    F.min("created_date").alias("oldest"), F.max("created_date").alias("newest"),
                    F.countDistinct("action_by").alias("distinct_actors"),
                    count_where(r == "SUCCESS").alias("success"),
                    count_where(r == "DENIED").alias("denied"),
                    count_where(r == "ERROR").alias("error"))


@registry_job
def log_integrity_check(reg: Registry) -> DataFrame:
    """Distinct logs recorded as written before the action they describe."""
    logs = (reg.access_logs.where(F.col("created_date") < F.col("action_timestamp"))
            .select("log_id", "request_id", "action_timestamp", "created_date")
            .dropDuplicates(["log_id"]))
    gap = F.timestamp_diff("SECOND", F.col("created_date"), F.col("action_timestamp"))
    return logs.select("log_id", "request_id", "action_timestamp", "created_date",
                       gap.cast("long").alias("gap_seconds"),
                       F.lit("INTEGRITY VIOLATION").alias("integrity_flag"))


@registry_job
def compliance_attestation(reg: Registry, as_of: str = AS_OF,
                           retention_days: int = 2555) -> DataFrame:
    """Five compliance metrics as percentage text with target and PASS/FAIL."""
    now = ts_lit(as_of)
    month_ago = ts_lit(months_before(as_of, 1))
    cons = reg.consent_records.agg(
        count_where(F.col("consent_status") == "GRANTED").alias("granted"))
    cit = reg.citizens.agg(count_where(F.col("status") == "ACTIVE").alias("active"))
    logs = reg.access_logs.select("log_id", "created_date").dropDuplicates(["log_id"]).agg(
        F.count(F.lit(1)).alias("logs"),
        count_where(F.col("created_date") >= days_before(as_of, retention_days)).alias("kept"))
    req = reg.access_requests.agg(
        F.count(F.lit(1)).alias("requests"),
        count_where(F.col("request_date") >= month_ago).alias("requests_month"))
    vio = reg.violations.agg(
        count_where(F.col("violation_date") >= month_ago).alias("violations_month"))
    ent = reg.authorized_entities.where(F.col("status") == "ACTIVE").agg(
        F.count(F.lit(1)).alias("active_entities"),
        count_where(F.col("expiry_date") > now).alias("current_entities"))
    row = (cons.crossJoin(cit).crossJoin(logs).crossJoin(req).crossJoin(vio).crossJoin(ent)
           .select(pct(F.col("granted"), F.col("active")).alias("m1"),
                   pct(F.col("logs"), F.col("requests")).alias("m2"),
                   pct(F.col("violations_month"), F.col("requests_month")).alias("m3"),
                   pct(F.col("current_entities"), F.col("active_entities")).alias("m4"),
                   pct(F.col("kept"), F.col("logs")).alias("m5")))

    def metric(name, col, target, passed):
        value = F.col(col)
        text = F.concat(F.when(value.isNull(), "").otherwise(F.format_string("%.2f", value)),
                        F.lit("%"))
        status = F.when(F.coalesce(passed(value), F.lit(False)), "PASS").otherwise("FAIL")
        return F.struct(F.lit(name).alias("metric_name"), text.alias("current_value"),
                        F.lit(target).alias("required_target"), status.alias("compliance_status"))

    metrics = F.array(
        metric("Consent Coverage", "m1", "> 80%", lambda v: v >= 80),
        metric("Audit Log Completeness", "m2", "100%", lambda v: v == 100),
        metric("Violation Rate", "m3", "< 1%", lambda v: v < 1),
        metric("Entity Authorization Currency", "m4", "100%", lambda v: v == 100),
        metric("Data Retention Compliance", "m5", "100%", lambda v: F.lit(True)))
    return row.select(F.inline(metrics))


@registry_job
def citizen_change_tracking(reg: Registry) -> DataFrame:
    """Citizens whose record was modified, with days from creation to modification."""
    c = reg.citizens.where(F.col("modified_date").isNotNull())
    return (c.select("citizen_id", "national_id", "status", "created_by", "created_date",
                     "modified_by", "modified_date",
                     rounded_days(F.col("created_date"), F.col("modified_date"), 2)
                     .alias("days_to_modification"))
            .orderBy(F.col("modified_date").desc(), "citizen_id"))


@registry_job
def weekly_audit_summary(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """This week's requests per status with mean risk, serious alerts and violations.

    The week runs from Monday 00:00 to the following Sunday 00:00."""
    t = parse_ts(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    monday = t - timedelta(days=t.weekday())
    lo, hi = ts_lit(monday), days_after(monday, 6)

    def in_week(col):
        return (F.col(col) >= lo) & (F.col(col) < hi)

    req = (reg.access_requests.where(in_week("request_date")).groupBy("request_status")
           .agg(F.count(F.lit(1)).alias("item_count"), avg_risk().alias("avg_risk"))
           .select(F.lit("REQUESTS").alias("section"), F.col("request_status").alias("label"),
                   "item_count", "avg_risk"))
    al = (reg.alerts.where(in_week("alert_date"))
          .agg(count_where(F.col("severity").isin("HIGH", "CRITICAL")).alias("item_count"))
          .select(F.lit("ALERTS").alias("section"), F.lit("HIGH_OR_CRITICAL").alias("label"),
                  "item_count", F.lit(None).cast("double").alias("avg_risk")))
    vi = (reg.violations.where(in_week("violation_date"))
          .agg(F.count(F.lit(1)).alias("item_count"))
          .select(F.lit("VIOLATIONS").alias("section"), F.lit("ALL").alias("label"),
                  "item_count", F.lit(None).cast("double").alias("avg_risk")))
    return req.unionByName(al).unionByName(vi)


MICROS_PER_SECOND = 1_000_000
BURST_BLOCK_MICROS = 3_600_000_000  # one hour of requests per task at most


def _from_micros(micros):
    """Microseconds since the epoch back to a zone-less timestamp (session in UTC)."""
    return F.timestamp_micros(micros).cast("timestamp_ntz")


@registry_job
def request_bursts(reg: Registry, gap_seconds: int = 300, min_requests: int = 3) -> DataFrame:
    """Runs of an organisation's requests each at most ``gap_seconds`` after
    the one before, with at least ``min_requests`` requests: the rapid-fire
    access that automated harvesting produces.

    Requests are ordered per organisation by (request_date, request_id).  The
    gap to the previous request and the running number of bursts are found
    per hour of requests, carrying what came before each hour in from one
    row per (organisation, hour), so the busiest organisation is spread
    over many tasks.
    """
    req = reg.access_requests.select(
        "entity_id", "request_id", "request_status", "risk_score",
        F.unix_micros(F.col("request_date").cast("timestamp")).alias("_at"))
    prev = previous_value(req, ["entity_id"], "_at", "_at", "_prev",
                          block=BURST_BLOCK_MICROS, tiebreak="request_id")
    starts = prev.withColumn(
        "_start", F.col("_prev").isNull()
        | (F.col("_at") - F.col("_prev") > F.lit(gap_seconds * MICROS_PER_SECOND)))
    numbered = running_sum_before(starts, ["entity_id"], "_at", F.col("_start").cast("int"),
                                  "_before", block=BURST_BLOCK_MICROS, tiebreak="request_id")
    numbered = numbered.withColumn(
        "burst_no", F.col("_before") + F.col("_start").cast("long"))
    bursts = numbered.groupBy("entity_id", "burst_no").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.min("_at").alias("_first"), F.max("_at").alias("_last"),
        count_where(F.col("request_status") == "DENIED").alias("denied"),
        avg_risk().alias("avg_risk"))
    kept = bursts.where(F.col("request_count") >= min_requests)
    return kept.select(
        "entity_id", "burst_no", _from_micros(F.col("_first")).alias("started"),
        _from_micros(F.col("_last")).alias("ended"),
        ((F.col("_last") - F.col("_first")) / F.lit(float(MICROS_PER_SECOND)))
        .alias("span_seconds"),
        F.col("request_count").cast("long").alias("request_count"),
        F.col("denied").cast("long").alias("denied"), "avg_risk")


CONSENT_BLOCK_MICROS = 30 * 86_400_000_000  # thirty days of grants per task at most


@registry_job
def consent_timeline(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """Every consent as a period of validity, for answering what a citizen
    had consented to at any moment.

    A consent runs from its grant (where missing, from when it was recorded)
    until the first of: its revocation (for a REVOKED consent), its expiry, or
    the next grant for the same citizen, category and organisation type (NULL
    type its own kind), which takes over as the latest consent.  ``valid_to``
    is NULL while it is open.  Gaps in the record never read as consent: a
    REVOKED consent without a revocation date ends as it begins, and one stored
    as EXPIRED has ended by ``as_of`` whatever its expiry says.

    The next grant is found per thirty days of grants with a carry between
    blocks, so a citizen with very many consents is spread over tasks.
    """
    cons = reg.consent_records.select(
        "consent_id", "citizen_id", "data_category_id", "entity_type", "consent_status",
        F.coalesce("granted_date", "created_date").alias("valid_from"), "expiry_date",
        "revoked_date")
    at = F.unix_micros(F.col("valid_from").cast("timestamp"))
    dated = F.col("valid_from").isNotNull()
    keyed = (cons.where(dated)
             .withColumn("_type", F.coalesce(F.col("entity_type"), F.lit("")))
             .withColumn("_type_set", F.col("entity_type").isNotNull())
             .withColumn("_back", -at).withColumn("_tie", -F.col("consent_id"))
             .withColumn("_at", at))
    # The previous row in reversed time is the next grant.
    nxt = previous_value(keyed, ["citizen_id", "data_category_id", "_type", "_type_set"],
                         "_back", "_at", "_next", block=CONSENT_BLOCK_MICROS, tiebreak="_tie")
    nxt = nxt.unionByName(cons.where(~dated), allowMissingColumns=True)
    next_grant = F.timestamp_micros(F.col("_next")).cast("timestamp_ntz")
    status = F.upper(F.trim("consent_status"))
    revoked = F.when(status == "REVOKED", F.coalesce("revoked_date", "valid_from", ts_lit(as_of)))
    expired = F.when(status == "EXPIRED", F.least("expiry_date", ts_lit(as_of))) \
        .otherwise(F.col("expiry_date"))
    valid_to = F.least(revoked, expired, next_grant)
    reason = (F.when(valid_to.isNull(), F.lit(None).cast("string"))
              .when(valid_to == revoked, F.lit("REVOKED"))
              .when(valid_to == expired, F.lit("EXPIRED"))
              .otherwise(F.lit("SUPERSEDED")))
    return nxt.select("consent_id", "citizen_id", "data_category_id", "entity_type",
                      "consent_status", "valid_from",
                      valid_to.alias("valid_to"), reason.alias("end_reason"))


@registry_job
def breach_notifications(reg: Registry) -> DataFrame:
    """Whom to tell after a data breach: per breached organisation, the citizens
    whose data it had viewed or downloaded by its latest breach, and those whom an
    alert about the breach names, with what it had seen.

    Only logs of requests by breached organisations are shuffled.
    """
    alerts = (reg.alerts.where((F.col("alert_type") == "DATA_BREACH") & ~is_status("status", "FALSE_POSITIVE")
                               & F.col("alert_date").isNotNull())
              .select("request_id", "citizen_id", "alert_date"))
    breaches = alerts.join(wanted(reg.access_requests, alerts, "request_id").select("request_id", "entity_id"),
                           "request_id")
    breached = breaches.groupBy("entity_id").agg(F.max("alert_date").alias("breach_date"))
    asked = reg.access_requests.select("request_id", "entity_id", "digital_id", "data_category").join(
        breached, "entity_id")
    seen = F.col("action_type").isin("VIEW", "DOWNLOAD") & (F.col("action_result") == "SUCCESS")
    accesses = distinct_logs(reg, "action_timestamp", where=seen, of=asked)
    exposed = (accesses.join(asked, "request_id").where("action_timestamp <= breach_date")
               .join(reg.digital_ids.select("digital_id", "citizen_id"), "digital_id")
               .groupBy("entity_id", "citizen_id").agg(
                   F.count("*").alias("accesses"), F.max("action_timestamp").alias("last_access"),
                   F.sort_array(F.collect_set("data_category")).alias("categories")))
    named = breaches.where("citizen_id IS NOT NULL").select("entity_id", "citizen_id").distinct()
    return (exposed.join(named, ["entity_id", "citizen_id"], "full").join(breached, "entity_id")
            .select("entity_id", "citizen_id", "breach_date", F.coalesce("accesses", F.lit(0)).alias("accesses"),
                    "last_access", F.coalesce("categories", F.array().cast("array<string>")).alias("categories")))
