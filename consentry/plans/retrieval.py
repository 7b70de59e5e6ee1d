"""Retrieval reports: listings of people, credentials, consents, organisations,
requests, logs, alerts, violations and holidays.

Each job takes a ``Registry`` (or ``spark, data_dir``) plus the clock
``as_of`` and returns a lazy DataFrame.  Look-backs are ``column >= as_of - N
days`` with no upper bound; the bound is a literal, so it is pushed into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentry.functions.columns import (AS_OF, avg_risk, count_where, days_after, days_before,
                                         full_name, half_away_ratio, micros_between,
                                         MICROS_PER_HOUR, parse_ts, pct, risk_band, risk_double,
                                         rounded_days, ts_lit)
from consentry.plans.common import distinct_logs, with_owners
from consentry.sources.registry import Registry, registry_job


@registry_job
def active_citizens(reg: Registry) -> DataFrame:
    """Every ACTIVE citizen (exact code) with contact details; newest registration first."""
    c = reg.citizens
    return (c.where(F.col("status") == "ACTIVE")
            .select("citizen_id", "national_id", full_name().alias("full_name"), "email",
                    "phone_number", "date_of_birth", "status", "registration_date")
            .orderBy(F.col("registration_date").desc(), "citizen_id"))


def _request_people(reg: Registry, requests: DataFrame, *entity_cols: str,
                    national_id: bool = False) -> DataFrame:
    """requests ⋈ organisations ⋈ credentials ⋈ citizens (inner joins)."""
    ents = reg.authorized_entities.select("entity_id", *entity_cols)
    return with_owners(requests.join(ents, "entity_id", "inner"), reg, national_id)


@registry_job
def recent_requests(reg: Registry, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    """Requests of the last ``days`` days with organisation, citizen and risk band."""
    req = (reg.access_requests
           .where(F.col("request_date") >= days_before(as_of, days))
           .select("request_id", "entity_id", "digital_id", "request_date", "data_category",
                   "request_status", "risk_score"))
    joined = _request_people(reg, req, "entity_name")
    return (joined.select("request_id", "request_date", "entity_name", "citizen_name",
                          "data_category", "request_status",
                          risk_double().alias("risk_score"), risk_band().alias("risk_band"))
            .orderBy(F.col("request_date").desc(), "request_id"))


@registry_job
def citizen_credentials(reg: Registry, national_id: str | None = None) -> DataFrame:
    """Citizens left-joined to their credentials, any status; optionally one national id."""
    c = reg.citizens
    if national_id is not None:
        c = c.where(F.col("national_id") == national_id)
    people = c.select("citizen_id", "national_id", full_name().alias("full_name"), "email",
                      "status")
    ids = reg.digital_ids.select("citizen_id", "digital_id", "id_number", "id_type",
                                 "issue_date", "expiry_date", "is_active")
    return (people.join(ids, "citizen_id", "left")
            .select("citizen_id", "national_id", "full_name", "email", "status", "digital_id",
                    "id_number", "id_type", "issue_date", "expiry_date", "is_active"))


def _categories(reg: Registry) -> DataFrame:
    # The category list is a fixed code table (ten rows), so it is broadcast.
    return F.broadcast(reg.data_categories.select("category_id", "category_name",
                                                  "sensitivity_level"))


@registry_job
def citizen_active_consents(reg: Registry, as_of: str = AS_OF,
                            citizen_id: int | None = None) -> DataFrame:
    """GRANTED consents with category, rounded days to expiry and expiry state."""
    cons = reg.consent_records.where(F.col("consent_status") == "GRANTED")
    if citizen_id is not None:
        cons = cons.where(F.col("citizen_id") == citizen_id)
    cats = _categories(reg).withColumnRenamed("category_id", "data_category_id")
    now = ts_lit(as_of)
    state = (F.when(F.col("expiry_date") < now, "EXPIRED")
             .when(F.col("expiry_date") < days_after(as_of, 30), "EXPIRING SOON")
             .otherwise("ACTIVE"))
    return (cons.join(cats, "data_category_id", "inner")
            .select("consent_id", "citizen_id", "category_name", "sensitivity_level",
                    "consent_level", "entity_type", "granted_date", "expiry_date",
                    rounded_days(now, F.col("expiry_date")).cast("long").alias("days_to_expiry"),
                    state.alias("expiry_state"))
            .orderBy(F.col("granted_date").desc(), "consent_id"))


@registry_job
def active_entities(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """ACTIVE organisations with licence, contact and rounded days to expiry."""
    now = ts_lit(as_of)
    return (reg.authorized_entities.where(F.col("status") == "ACTIVE")
            .select("entity_id", "entity_name", "entity_type", "license_number",
                    "contact_person", "contact_email", "authorization_level", "approved_date",
                    "expiry_date",
                    rounded_days(now, F.col("expiry_date")).cast("long").alias("days_to_expiry"))
            .orderBy("entity_name", "entity_id"))


@registry_job
def pending_requests(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """PENDING requests with organisation, citizen and hours pending; highest risk first."""
    req = (reg.access_requests.where(F.col("request_status") == "PENDING")
           .select("request_id", "entity_id", "digital_id", "request_date", "data_category",
                   "purpose", "risk_score"))
    joined = _request_people(reg, req, "entity_name")
    hours = half_away_ratio(micros_between(F.col("request_date"), ts_lit(as_of)),
                            MICROS_PER_HOUR, 1)
    return (joined.select("request_id", "request_date", "entity_name", "citizen_name",
                          "data_category", "purpose", risk_double().alias("risk_score"),
                          hours.alias("hours_pending"))
            .orderBy(F.col("risk_score").desc_nulls_first(), "request_date", "request_id"))


@registry_job
def request_logs(reg: Registry, request_id: int | None = None) -> DataFrame:
    """Distinct audit logs of every request (or one), in time order per request."""
    logs = distinct_logs(reg, "action_type", "action_timestamp", "action_by", "action_result",
                         "denial_reason", "ip_address")
    logs = logs.where(F.col("request_id").isNotNull())
    if request_id is not None:
        logs = logs.where(F.col("request_id") == request_id)
    return (logs.select("request_id", "log_id", "action_type", "action_timestamp", "action_by",
                        "action_result", "denial_reason", "ip_address")
            .orderBy("request_id", "action_timestamp", "log_id"))


@registry_job
def citizen_alerts(reg: Registry, citizen_id: int | None = None) -> DataFrame:
    """Alerts of every citizen (or one) with a readable status label; newest first."""
    a = reg.alerts.where(F.col("citizen_id").isNotNull())
    if citizen_id is not None:
        a = a.where(F.col("citizen_id") == citizen_id)
    label = (F.when(F.col("status") == "NEW", "NEW")
             .when(F.col("status") == "REVIEWED", "REVIEWED")
             .when(F.col("status") == "RESOLVED", "RESOLVED")
             .otherwise("FALSE POSITIVE"))
    return (a.select("alert_id", "citizen_id", "alert_type", "severity", "alert_message",
                     "alert_date", label.alias("status_label"), "reviewed_by", "reviewed_date",
                     "resolution_notes")
            .orderBy("citizen_id", F.col("alert_date").desc(), "alert_id"))


@registry_job
def open_violations(reg: Registry) -> DataFrame:
    """Violations under investigation with the organisation; newest first."""
    v = reg.violations.where(F.col("status") == "INVESTIGATING")
    ents = reg.authorized_entities.select("entity_id", "entity_name", "entity_type")
    return (v.join(ents, "entity_id", "inner")
            .select("violation_id", "entity_name", "entity_type", "violation_type",
                    "violation_date", "description",
                    F.col("penalty_amount").cast("double").alias("penalty_amount"),
                    "reported_to_authority")
            .orderBy(F.col("violation_date").desc(), "violation_id"))


@registry_job
def upcoming_holidays(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """Holidays at or after the clock with weekday, recurrence and rounded days away."""
    now = ts_lit(as_of)
    return (reg.holidays.where(F.col("holiday_date") >= now)
            .select("holiday_id", "holiday_name", "holiday_date",
                    F.date_format("holiday_date", "EEEE").alias("weekday"), "holiday_type",
                    F.when(F.col("is_recurring") == "Y", "Annual").otherwise("One-time")
                    .alias("recurrence"),
                    rounded_days(now, F.col("holiday_date")).cast("long").alias("days_away"))
            .orderBy("holiday_date", "holiday_id"))


@registry_job
def category_sensitivity(reg: Registry) -> DataFrame:
    """Each data category labelled by its sensitivity level."""
    lvl = F.col("sensitivity_level")
    label = (F.when(lvl == 5, "HIGHLY SENSITIVE").when(lvl == 4, "SENSITIVE")
             .when(lvl == 3, "MODERATE").when(lvl == 2, "LOW").otherwise("MINIMAL"))
    return (reg.data_categories
            .select("category_id", "category_name", "sensitivity_level",
                    label.alias("sensitivity_label"), "requires_consent")
            .orderBy(F.col("sensitivity_level").desc(), "category_name"))


@registry_job
def entity_access_history(reg: Registry, as_of: str = AS_OF, days: int = 30,
                          entity_id: int | None = None) -> DataFrame:
    """Each organisation's requests of the last ``days`` days with citizen and approver."""
    req = reg.access_requests.where(F.col("request_date") >= days_before(as_of, days))
    if entity_id is not None:
        req = req.where(F.col("entity_id") == entity_id)
    req = req.select("request_id", "entity_id", "digital_id", "request_date", "data_category",
                     "purpose", "request_status", "approved_by", "approval_date", "risk_score")
    joined = req.transform(with_owners, reg)
    return (joined.select("request_id", "entity_id", "request_date", "citizen_name",
                          "data_category", "purpose", "request_status", "approved_by",
                          "approval_date", risk_double().alias("risk_score"))
            .orderBy("entity_id", F.col("request_date").desc(), "request_id"))


@registry_job
def consent_summary_by_category(reg: Registry) -> DataFrame:
    """Per category: consents by stored status and the grant rate."""
    per_cat = (reg.consent_records
               .groupBy("data_category_id")
               .agg(F.count(F.lit(1)).alias("total"),
                    count_where(F.col("consent_status") == "GRANTED").alias("granted"),
                    count_where(F.col("consent_status") == "REVOKED").alias("revoked"),
                    count_where(F.col("consent_status") == "EXPIRED").alias("expired")))
    cats = _categories(reg).withColumnRenamed("category_id", "data_category_id")
    return (per_cat.join(cats, "data_category_id", "inner")
            .select("category_name", "total", "granted", "revoked", "expired",
                    pct(F.col("granted"), F.col("total"), 1).alias("grant_rate"))
            .orderBy(F.col("total").desc(), "category_name"))


@registry_job
def request_stats_by_status(reg: Registry) -> DataFrame:
    """Per stored request status, all time: count, mean risk, first and last request."""
    return (reg.access_requests.groupBy("request_status")
            .agg(F.count(F.lit(1)).alias("request_count"), avg_risk().alias("avg_risk"),
                 F.min("request_date").alias("earliest"), F.max("request_date").alias("latest"))
            .orderBy(F.col("request_count").desc(), "request_status"))


@registry_job
def most_accessed_citizens(reg: Registry, as_of: str = AS_OF, days: int = 90,
                           top: int = 10) -> DataFrame:
    """The ``top`` citizens most requested in the last ``days`` days."""
    req = (reg.access_requests.where(F.col("request_date") >= days_before(as_of, days))
           .select("digital_id", "request_status", "risk_score"))
    # Pre-aggregate per credential before joining to owners: the join then
    # carries one row per credential instead of one per request.
    per_id = (req.groupBy("digital_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   count_where(F.col("request_status") == "APPROVED").alias("a"),
                   count_where(F.col("request_status") == "DENIED").alias("d"),
                   F.sum((F.col("risk_score") * 100).cast("long")).alias("s"),
                   F.count("risk_score").alias("k")))
    per_cit = (per_id.transform(with_owners, reg)
               .groupBy("citizen_id", "citizen_name")
               .agg(F.sum("n").alias("request_count"), F.sum("a").alias("approved"),
                    F.sum("d").alias("denied"), F.sum("s").alias("s"), F.sum("k").alias("k")))
    return (per_cit.select("citizen_id", "citizen_name", "request_count", "approved", "denied",
                           half_away_ratio(F.col("s"), F.col("k") * 100, 3).alias("avg_risk"))
            .orderBy(F.col("request_count").desc(), "citizen_id").limit(top))


def _fanout_per_entity(req: DataFrame, viol: DataFrame):
    """Per entity: r requests (with risk sum/count) and v violations, each
    aggregated before the join so no request x violation rows are formed."""
    r = (req.groupBy("entity_id")
         .agg(F.count(F.lit(1)).alias("r"),
              count_where(F.col("request_status") == "DENIED").alias("d"),
              F.sum((F.col("risk_score") * 100).cast("long")).alias("s"),
              F.count("risk_score").alias("k")))
    v = viol.where(F.col("entity_id").isNotNull()).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("v"))
    return r, v


@registry_job
def entity_compliance_scores(reg: Registry, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Compliance grade per ACTIVE organisation name and type.

    Reproduces the counts of joining each entity's requests to its violations
    row by row (requests scale by max(v,1), violations by max(r,1)) without
    materialising that product.
    """
    since = days_before(as_of, days)
    req = reg.access_requests.where(F.col("request_date") >= since).select(
        "entity_id", "request_status", "risk_score")
    viol = reg.violations.where(F.col("violation_date") >= since).select("entity_id")
    r, v = _fanout_per_entity(req, viol)
    ents = reg.authorized_entities.where(F.col("status") == "ACTIVE").select(
        "entity_id", "entity_name", "entity_type")
    per = (ents.join(r, "entity_id", "left").join(v, "entity_id", "left")
           .select("entity_name", "entity_type",
                   F.coalesce("r", F.lit(0)).alias("r"), F.coalesce("v", F.lit(0)).alias("v"),
                   F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("k", F.lit(0)).alias("k")))
    mv = F.greatest(F.col("v"), F.lit(1))
    mr = F.greatest(F.col("r"), F.lit(1))
    g = (per.groupBy("entity_name", "entity_type")
         .agg(F.sum(F.col("r") * mv).alias("total_requests"),
              F.sum(F.col("v") * mr).alias("violations"),
              F.sum(F.col("s") * mv).alias("s"), F.sum(F.col("k") * mv).alias("k")))
    avg = half_away_ratio(F.col("s"), F.col("k") * 100, 3)
    viols = F.col("violations")
    # The exact mean s / (100 k) decides, in whole numbers: 0.3996 is still under 0.4.
    grade = (F.when((viols == 0) & (F.col("s") < F.col("k") * 40), "EXCELLENT")
             .when((viols <= 1) & (F.col("s") < F.col("k") * 50), "GOOD")
             .when(viols <= 3, "NEEDS IMPROVEMENT")
             .otherwise("CRITICAL"))
    return g.select("entity_name", "entity_type", F.col("total_requests").cast("long"),
                    F.col("violations").cast("long"), avg.alias("avg_risk"),
                    grade.alias("grade"))


@registry_job
def credential_status(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """Credentials of ACTIVE citizens with days to expiry and a state."""
    now = ts_lit(as_of)
    people = reg.citizens.where(F.col("status") == "ACTIVE").select(
        "citizen_id", full_name().alias("citizen_name"))
    ids = reg.digital_ids.select("digital_id", "citizen_id", "id_number", "id_type",
                                 "expiry_date", "is_active")
    exp = F.col("expiry_date")
    state = (F.when(exp < now, "EXPIRED").when(exp < days_after(as_of, 30), "EXPIRING SOON")
             .when(F.col("is_active") == "N", "INACTIVE").otherwise("ACTIVE"))
    return (ids.join(people, "citizen_id", "inner")
            .select("digital_id", "citizen_id", "citizen_name", "id_number", "id_type",
                    "expiry_date", rounded_days(now, exp).cast("long").alias("days_to_expiry"),
                    state.alias("credential_state"))
            .orderBy("days_to_expiry", "digital_id"))


@registry_job
def activity_today(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """Requests, new citizens, alerts and violations on the clock's calendar day."""
    day = parse_ts(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    lo, hi = ts_lit(day), days_after(day, 1)
    def count_on(df: DataFrame, col: str, metric: str) -> DataFrame:
        return (df.where((F.col(col) >= lo) & (F.col(col) < hi))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(metric).alias("metric"), "row_count"))

    parts = [count_on(reg.access_requests, "request_date", "requests"),
             count_on(reg.citizens, "registration_date", "new_citizens"),
             count_on(reg.alerts, "alert_date", "alerts"),
             count_on(reg.violations, "violation_date", "violations")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
