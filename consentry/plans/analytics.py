"""Analytics reports: headline figures, trends, distributions and scorecards.

Single-row figures are global aggregates (partial aggregation per task, one
tiny final merge) combined by cross-joining one-row frames.  Grouped reports
aggregate before any join, so joins carry one row per group, not per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consentry.functions.columns import (AS_OF, RISK_CRITICAL, RISK_HIGH, avg_risk, count_where,
                                         days_after, days_before, frac_days, half_away_ratio, hours_in_micros, hundredths,
                                         is_status, wide_sum,
                                         months_before, parse_ts, pct, risk_band, risk_double,
                                         micros_between, MICROS_PER_HOUR, ts_lit)
from consentry.operators.accesses import consent_periods, end_unknown
from consentry.plans.common import distinct_logs, with_owners
from consentry.plans.retrieval import _fanout_per_entity
from consentry.sources.registry import Registry, registry_job


def _day_bounds(as_of: str):
    day = parse_ts(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    return ts_lit(day), days_after(day, 1)


def _month_bounds(as_of: str):
    t = parse_ts(as_of)
    start = t.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    nxt = start.replace(year=start.year + (start.month == 12), month=start.month % 12 + 1)
    return start, nxt


@registry_job
def executive_kpis(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """One row: active citizens, today's and pending requests, open violations,
    seven-day mean risk and new serious alerts."""
    lo, hi = _day_bounds(as_of)
    week = days_before(as_of, 7)
    cit = reg.citizens.agg(count_where(F.col("status") == "ACTIVE").alias("active_citizens"))
    d = F.col("request_date")
    req = reg.access_requests.agg(
        count_where((d >= lo) & (d < hi)).alias("requests_today"),
        count_where(F.col("request_status") == "PENDING").alias("pending_requests"),
        half_away_ratio(F.sum(F.when(d >= week, (F.col("risk_score") * 100).cast("long"))),
                        F.count(F.when(d >= week, F.col("risk_score"))) * 100, 3)
        .alias("avg_risk_7d"))
    vio = reg.violations.agg(
        count_where(F.col("status") == "INVESTIGATING").alias("open_violations"))
    al = reg.alerts.agg(count_where((F.col("status") == "NEW")
                                    & F.col("severity").isin("HIGH", "CRITICAL"))
                        .alias("new_serious_alerts"))
    return (cit.crossJoin(req).crossJoin(vio).crossJoin(al)
            .select("active_citizens", "requests_today", "pending_requests", "open_violations",
                    "avg_risk_7d", "new_serious_alerts"))


def _outcome_aggs(risk_places: int = 3):
    s = F.col("request_status")
    return [F.count(F.lit(1)).alias("total"),
            count_where(s == "APPROVED").alias("approved"),
            count_where(s == "DENIED").alias("denied"),
            count_where(s == "PENDING").alias("pending"),
            avg_risk(places=risk_places).alias("avg_risk"),
            F.max("risk_score").cast("double").alias("max_risk")]


@registry_job
def daily_request_trends(reg: Registry, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Per day of the last ``days`` days: outcomes, mean and highest risk."""
    req = reg.access_requests.where(F.col("request_date") >= days_before(as_of, days))
    return (req.groupBy(F.to_date("request_date").alias("request_day"))
            .agg(*_outcome_aggs())
            .orderBy(F.col("request_day").desc()))


@registry_job
def risk_distribution(reg: Registry, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Requests of the last ``days`` days per risk band: count, share and mean risk."""
    req = reg.access_requests.where(F.col("request_date") >= days_before(as_of, days))
    bands = (req.groupBy(risk_band(suffix=" RISK").alias("risk_level"))
             .agg(F.count(F.lit(1)).alias("request_count"), avg_risk().alias("avg_risk")))
    # At most three rows: the share over the whole set is a window on a tiny frame.
    total = F.sum("request_count").over(Window.partitionBy())
    order = (F.when(F.col("risk_level") == "HIGH RISK", 1)
             .when(F.col("risk_level") == "MODERATE RISK", 2).otherwise(3))
    return (bands.select("risk_level", "request_count",
                         pct(F.col("request_count"), total, 2).alias("pct"), "avg_risk",
                         order.alias("_o"))
            .orderBy("_o").drop("_o"))


@registry_job
def top_entities(reg: Registry, as_of: str = AS_OF, days: int = 30, top: int = 10) -> DataFrame:
    """The ``top`` organisations by requests in the last ``days`` days."""
    req = reg.access_requests.where(F.col("request_date") >= days_before(as_of, days))
    per = req.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("request_status") == "APPROVED").alias("approved"),
        count_where(F.col("request_status") == "DENIED").alias("denied"),
        avg_risk().alias("avg_risk"))
    ents = reg.authorized_entities.select("entity_id", "entity_name", "entity_type")
    return (per.join(ents, "entity_id", "inner")
            .select("entity_id", "entity_name", "entity_type", "total", "approved", "denied",
                    "avg_risk", pct(F.col("approved"), F.col("total"), 2).alias("approval_rate"))
            .orderBy(F.col("total").desc(), "entity_id").limit(top))


@registry_job
def high_risk_review_queue(reg: Registry) -> DataFrame:
    """PENDING requests with risk >= 0.70 with organisation, citizen and priority."""
    req = (reg.access_requests
           .where((F.col("request_status") == "PENDING") & (F.col("risk_score") >= F.lit(RISK_HIGH)))
           .select("request_id", "entity_id", "digital_id", "request_date", "data_category",
                   "purpose", "risk_score"))
    ents = reg.authorized_entities.select("entity_id", "entity_name", "entity_type")
    joined = req.join(ents, "entity_id", "inner").transform(with_owners, reg, with_national_id=True)
    prio = F.when(F.col("risk_score") >= F.lit(RISK_CRITICAL), "CRITICAL").otherwise("HIGH")
    return (joined.select("request_id", "request_date", "entity_name", "entity_type",
                          "citizen_name", "national_id", "data_category", "purpose",
                          risk_double().alias("risk_score"), prio.alias("priority"))
            .orderBy(F.col("risk_score").desc(), "request_date", "request_id"))


@registry_job
def consent_coverage(reg: Registry) -> DataFrame:
    """One row on how widely ACTIVE citizens have given consent."""
    active = reg.citizens.where(F.col("status") == "ACTIVE").select("citizen_id")
    per_cit = reg.consent_records.groupBy("citizen_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("consent_status") == "GRANTED").alias("g"),
        count_where(F.col("consent_status") == "REVOKED").alias("r"),
        count_where(F.col("consent_status") == "EXPIRED").alias("e"))
    j = active.join(per_cit, "citizen_id", "left")
    agg = j.agg(F.count(F.lit(1)).alias("active_citizens"),
                count_where(F.col("n") > 0).alias("citizens_with_consent"),
                F.coalesce(F.sum("g"), F.lit(0)).cast("long").alias("total_granted"),
                F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("total_revoked"),
                F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("total_expired"))
    return agg.select(
        "active_citizens", "citizens_with_consent",
        pct(F.col("citizens_with_consent"), F.col("active_citizens"), 2).alias("coverage_pct"),
        half_away_ratio(F.col("total_granted"), F.col("active_citizens"), 2)
        .alias("avg_granted_per_citizen"),
        "total_granted", "total_revoked", "total_expired")


@registry_job
def violation_trends(reg: Registry, as_of: str = AS_OF, months: int = 12) -> DataFrame:
    """Violations of the last ``months`` calendar months per month and type."""
    since = ts_lit(months_before(as_of, months))
    v = reg.violations.where(F.col("violation_date") >= since)
    return (v.groupBy(F.trunc(F.to_date("violation_date"), "month").alias("month"),
                      "violation_type")
            .agg(F.count(F.lit(1)).alias("violation_count"),
                 F.round(F.sum("penalty_amount"), 2).cast("double").alias("total_penalty"),
                 F.round(F.try_divide(F.sum("penalty_amount"),
                                      F.count("penalty_amount").cast("decimal(20,0)")), 2)
                 .cast("double").alias("avg_penalty"),
                 F.countDistinct("entity_id").alias("distinct_entities"))
            .orderBy(F.col("month").desc(), F.col("violation_count").desc(), "violation_type"))


@registry_job
def entity_expiry_tracking(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """ACTIVE organisations with an expiry date: unrounded days left and urgency."""
    e = reg.authorized_entities.where((F.col("status") == "ACTIVE")
                                      & F.col("expiry_date").isNotNull())
    left = frac_days(ts_lit(as_of), F.col("expiry_date"))
    state = (F.when(F.col("days_left") < 0, "EXPIRED").when(F.col("days_left") <= 7, "URGENT")
             .when(F.col("days_left") <= 30, "WARNING").otherwise("OK"))
    return (e.select("entity_id", "entity_name", "entity_type", "license_number", "expiry_date",
                     left.alias("days_left"))
            .withColumn("expiry_state", state)
            .orderBy("days_left", "entity_id"))


@registry_job
def category_access_heatmap(reg: Registry, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Requests of the last ``days`` days per organisation type and category."""
    req = reg.access_requests.where(F.col("request_date") >= days_before(as_of, days))
    # Aggregate per (entity, category) first, then attach the entity type.
    per = req.groupBy("entity_id", "data_category").agg(
        F.count(F.lit(1)).alias("n"), count_where(F.col("request_status") == "DENIED").alias("d"),
        F.sum((F.col("risk_score") * 100).cast("long")).alias("s"),
        F.count("risk_score").alias("k"))
    ents = reg.authorized_entities.select("entity_id", "entity_type")
    g = (per.join(ents, "entity_id", "inner").groupBy("entity_type", "data_category")
         .agg(F.sum("n").alias("request_count"), F.sum("s").alias("s"), F.sum("k").alias("k"),
              F.sum("d").alias("denied")))
    return g.select("entity_type", "data_category", F.col("request_count").cast("long"),
                    half_away_ratio(F.col("s"), F.col("k") * 100, 3).alias("avg_risk"),
                    F.col("denied").cast("long"))


@registry_job
def hourly_access_pattern(reg: Registry, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    """Requests of the last ``days`` days per hour of day with share of the total."""
    req = reg.access_requests.where(F.col("request_date") >= days_before(as_of, days))
    per = req.groupBy(F.hour("request_date").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("request_count"), avg_risk().alias("avg_risk"),
        count_where(F.col("request_status") == "DENIED").alias("denied"))
    total = F.sum("request_count").over(Window.partitionBy())  # at most 24 rows
    return (per.select(F.col("hour_of_day").cast("int"), "request_count", "avg_risk", "denied",
                       pct(F.col("request_count"), total, 2).alias("pct"))
            .orderBy("hour_of_day"))


@registry_job
def citizen_access_history_view(reg: Registry) -> DataFrame:
    """Who asked for whose data: one row per request and log, or per unlogged request."""
    req = reg.access_requests.select("request_id", "entity_id", "digital_id", "data_category",
                                     "request_date", "request_status")
    ents = reg.authorized_entities.select("entity_id", "entity_name")
    logs = distinct_logs(reg, "action_type", "action_timestamp", "action_result")
    j = (req.transform(with_owners, reg)
         .join(ents, "entity_id", "inner")
         .join(logs, "request_id", "left"))
    outcome = (F.when(F.col("request_status") == "DENIED", "ACCESS DENIED")
               .when(F.col("request_status") == "APPROVED", "ACCESS GRANTED")
               .otherwise("PENDING REVIEW"))
    return j.select("citizen_id", "citizen_name", "request_id", "entity_name", "data_category",
                    "request_date", "request_status", outcome.alias("outcome"), "log_id",
                    "action_type", "action_timestamp", "action_result")


@registry_job
def monthly_scorecard(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """One row grading the clock's calendar month."""
    start, nxt = _month_bounds(as_of)
    lo, hi = ts_lit(start), ts_lit(nxt)

    def in_month(col):
        return (F.col(col) >= lo) & (F.col(col) < hi)

    req = reg.access_requests.where(in_month("request_date")).agg(
        F.count(F.lit(1)).alias("total_requests"),
        count_where(F.col("request_status") == "APPROVED").alias("approved"))
    vio = reg.violations.where(in_month("violation_date")).agg(
        F.count(F.lit(1)).alias("violations"))
    al = reg.alerts.where(in_month("alert_date")).agg(
        count_where(F.col("severity").isin("HIGH", "CRITICAL")).alias("serious_alerts"))
    cit = reg.citizens.agg(count_where(F.col("status") == "ACTIVE").alias("active_citizens"))
    con = reg.consent_records.agg(
        count_where(F.col("consent_status") == "GRANTED").alias("granted_consents"))
    row = req.crossJoin(vio).crossJoin(al).crossJoin(cit).crossJoin(con)
    row = row.select(
        F.lit(start.date()).alias("month"), "total_requests", "approved",
        pct(F.col("approved"), F.col("total_requests"), 2).alias("approval_rate"),
        "violations", "serious_alerts", "active_citizens", "granted_consents",
        pct(F.col("granted_consents"), F.col("active_citizens"), 2).alias("coverage"))
    v, a, c = F.col("violations"), F.col("approval_rate"), F.col("coverage")
    grade = (F.when((v == 0) & (a > 70) & (c > 80), "EXCELLENT")
             .when((v <= 2) & (a > 60) & (c > 70), "GOOD")
             .when(v <= 5, "NEEDS IMPROVEMENT").otherwise("CRITICAL"))
    return row.withColumn("grade", grade)


@registry_job
def entity_risk_matrix(reg: Registry, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Busy organisations in a volume and risk quadrant (request x violation
    join counts reproduced from per-entity aggregates)."""
    req = reg.access_requests.where(F.col("request_date") >= days_before(as_of, days)).select(
        "entity_id", "request_status", "risk_score")
    r, v = _fanout_per_entity(req, reg.violations.select("entity_id"))
    ents = reg.authorized_entities.select("entity_id", "entity_name", "entity_type")
    j = (r.join(ents, "entity_id", "inner").join(v, "entity_id", "left")
         .withColumn("v", F.coalesce("v", F.lit(0))))
    mv = F.greatest(F.col("v"), F.lit(1))
    j = j.select("entity_id", "entity_name", "entity_type", (F.col("r") * mv).alias("total_requests"),
                 (F.col("v") * F.col("r")).alias("violation_count"),
                 (F.col("d") * mv).alias("denied_count"), "s", "k")
    j = j.where(F.col("total_requests") > 10)
    # Exact test of mean > 0.5 on the unrounded mean (false when no risk is known).
    hi_mean = (F.col("k") > 0) & (F.col("s") * 2 > F.col("k") * 100)
    cat = (F.when((F.col("total_requests") > 100) & hi_mean, "HIGH RISK - HIGH VOLUME")
           .when(F.col("total_requests") > 100, "HIGH VOLUME - LOW RISK")
           .when(hi_mean, "LOW VOLUME - HIGH RISK").otherwise("LOW RISK - LOW VOLUME"))
    return j.select("entity_id", "entity_name", "entity_type",
                    F.col("total_requests").cast("long"),
                    half_away_ratio(F.col("s"), F.col("k") * 100, 3).alias("avg_risk"),
                    F.col("violation_count").cast("long"), F.col("denied_count").cast("long"),
                    cat.alias("risk_category"))


def severity_rank(col: str = "severity"):
    """CRITICAL, HIGH, MEDIUM, LOW, then anything else."""
    s = F.col(col)
    return (F.when(s == "CRITICAL", 1).when(s == "HIGH", 2).when(s == "MEDIUM", 3)
            .when(s == "LOW", 4).otherwise(5))


@registry_job
def alert_response_times(reg: Registry, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Alerts of the last ``days`` days per type and severity: totals and review hours."""
    a = reg.alerts.where(F.col("alert_date") >= days_before(as_of, days))
    micros = micros_between(F.col("alert_date"), F.col("reviewed_date"))
    g = a.groupBy("alert_type", "severity").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("status").isin("RESOLVED", "FALSE_POSITIVE")).alias("resolved"),
        wide_sum(micros).alias("_sum"), F.count(micros).alias("_n"),
        F.min(micros).alias("_min"), F.max(micros).alias("_max"))
    return (g.select("alert_type", "severity", "total", "resolved",
                     half_away_ratio(F.col("_sum"), hours_in_micros("_n"), 2)
                     .alias("avg_hours"),
                     half_away_ratio(F.col("_min"), F.lit(MICROS_PER_HOUR), 2).alias("min_hours"),
                     half_away_ratio(F.col("_max"), F.lit(MICROS_PER_HOUR), 2).alias("max_hours"),
                     severity_rank().alias("_o"))
            .orderBy("alert_type", "_o").drop("_o"))


@registry_job
def consent_expiry_forecast(reg: Registry, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """GRANTED consents expiring within ``days`` days, per month of expiry."""
    c = reg.consent_records.where((F.col("consent_status") == "GRANTED")
                                  & (F.col("expiry_date") >= ts_lit(as_of))
                                  & (F.col("expiry_date") <= days_after(as_of, days)))
    g = c.groupBy(F.trunc(F.to_date("expiry_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("expiring"), F.countDistinct("citizen_id").alias("citizens"),
        F.array_join(F.transform(F.sort_array(F.collect_set("data_category_id")),
                                 lambda x: x.cast("string")), ", ").alias("categories"))
    return g.orderBy("month")


def daily_metric_aggs() -> list:
    """Outcome counts and risk statistics of one day's requests."""
    return [*_outcome_aggs(), F.min("risk_score").cast("double").alias("min_risk")]


def daily_metrics(requests: DataFrame) -> DataFrame:
    """Per calendar day and organisation: outcomes and risk statistics."""
    return (requests.groupBy(F.to_date("request_date").alias("access_day"), "entity_id")
            .agg(*daily_metric_aggs()))


@registry_job
def daily_access_metrics(reg: Registry, out_dir: str | None = None) -> DataFrame:
    """Stored per-day, per-organisation aggregate, fully rebuilt and written
    (overwriting the table at ``out_dir``) on each run."""
    table = daily_metrics(reg.access_requests)
    path = out_dir or reg.output_dir("daily_access_metrics")
    # Stored by month: rebalancing gives each month's folder few files of useful
    # size, and splits a month that is too large for one task.
    month = F.trunc(F.col("access_day"), "month").alias("access_month")
    (table.select("*", month).hint("rebalance", "access_month").write.mode("overwrite")
     .partitionBy("access_month").parquet(path))
    return reg.spark.read.parquet(path).select(
        "access_day", "entity_id", "total", "approved", "denied", "pending", "avg_risk",
        "max_risk", "min_risk")


@registry_job
def approval_latency(reg: Registry, accuracy: int = 10_000) -> DataFrame:
    """How long reviews take: per organisation and month of request, the
    reviewed requests and the hours from request to review decision (mean,
    median and 90th percentile), plus reviews stamped before their request.

    The percentiles come from a mergeable sketch (``percentile_approx`` at
    ``accuracy``), so each task keeps a bounded summary however many
    requests one organisation has in a month; the mean is exact.
    """
    req = reg.access_requests.where(F.col("approval_date").isNotNull()).select(
        "entity_id", F.trunc(F.to_date("request_date"), "month").alias("month"),
        (F.unix_micros(F.col("approval_date").cast("timestamp"))
         - F.unix_micros(F.col("request_date").cast("timestamp"))).alias("_us"))
    waited = F.when(F.col("_us") >= 0, F.col("_us"))
    g = req.groupBy("entity_id", "month").agg(
        F.count(waited).alias("reviewed"), wide_sum(waited).alias("_sum"),
        F.percentile_approx(waited / F.lit(float(MICROS_PER_HOUR)), [0.5, 0.9], accuracy)
        .alias("_q"),
        count_where(F.col("_us") < 0).alias("reviewed_before_request"))
    return g.select("entity_id", "month", "reviewed",
                    half_away_ratio(F.col("_sum"), hours_in_micros("reviewed"), 2)
                    .alias("mean_hours"),
                    F.col("_q")[0].alias("median_hours"), F.col("_q")[1].alias("p90_hours"),
                    "reviewed_before_request")


@registry_job
def consent_cohorts(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """Of the citizens registered in each month, how many had any consent in
    force at the end of every month since (at ``as_of`` in the last one)."""
    def month_of(ts):
        return F.trunc(F.to_date(ts), "month")

    def months(first, last):
        return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month")

    now = ts_lit(as_of)
    people = (reg.citizens.where(F.col("registration_date") <= now)
              .select("citizen_id", month_of(F.col("registration_date")).alias("cohort_month")))
    last = (F.when(F.col("end").isNull() | (F.col("end") > now), month_of(now))
            .otherwise(F.add_months(month_of(F.col("end")), -1)))
    spans = (consent_periods(reg, as_of).where(F.col("start") <= now)
             .select("citizen_id", month_of(F.col("start")).alias("first"), last.alias("last")).distinct())
    consenting = (people.join(spans, "citizen_id")
                  .withColumn("first", F.greatest("first", "cohort_month")).where("first <= last")
                  .select("cohort_month", "citizen_id", months(F.col("first"), F.col("last"))).distinct()
                  .groupBy("cohort_month", "month").agg(F.count("*").alias("consenting")))
    sizes = (people.groupBy("cohort_month").agg(F.count("*").alias("citizens"))
             .select("cohort_month", months(F.col("cohort_month"), month_of(now)), "citizens"))
    return (sizes.join(consenting, ["cohort_month", "month"], "left").fillna(0, ["consenting"])
            .withColumn("consenting_pct", pct(F.col("consenting"), F.col("citizens"))))


@registry_job
def monthly_trends(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """Credentials issued and consents granted, revoked, lapsed and in force, for
    each month from the first event to that of ``as_of``.

    Consents that ended before they began, or nobody knows when, are left out.
    """
    ended = F.least("revoked_date", "expiry_date")
    revoked = F.coalesce(F.col("revoked_date") == ended, F.lit(False))
    consents = reg.consent_records.where(~end_unknown(as_of) & F.col("granted_date").isNotNull()
                                         & F.coalesce(F.col("granted_date") <= ended, F.lit(True)))

    def event(at, kind):
        return F.struct(at.alias("at"), kind.alias("kind"))

    events = (consents.select(F.inline(F.array(event(F.col("granted_date"), F.lit("granted")),
                                               event(ended, F.when(revoked, "revoked").otherwise("lapsed")))))
              .unionByName(reg.digital_ids.select(F.col("issue_date").alias("at"), F.lit("issued").alias("kind")))
              .where(F.col("at") <= ts_lit(as_of)))
    kinds = ["issued", "granted", "revoked", "lapsed"]
    counts = events.groupBy(F.trunc(F.to_date("at"), "month").alias("month")).agg(
        *(count_where(F.col("kind") == k).alias(k) for k in kinds))
    last = F.trunc(ts_lit(as_of).cast("date"), "month")
    months = (counts.agg(F.min("month").alias("first")).where("first IS NOT NULL")
              .select(F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month")))
    so_far = Window.orderBy("month")  # one row per month
    return (months.join(counts, "month", "left").fillna(0, kinds)
            .withColumn("in_force", F.sum(F.expr("granted - revoked - lapsed")).over(so_far)))


@registry_job
def risk_backtest(reg: Registry) -> DataFrame:
    """For each threshold of the risk score, in hundredths from 0 to 100: requests
    flagged, requests with a violation caught and missed, precision and recall.

    Requests are counted per score first, so the thresholds meet a hundred rows.
    """
    cases = (reg.violations.where(~is_status("status", "DISMISSED")).select("request_id").distinct()
             .withColumn("case", F.lit(1)))
    scores = (reg.access_requests.select("request_id", hundredths("risk_score").alias("risk"))
              .join(cases, "request_id", "left")
              .groupBy("risk").agg(F.count("*").alias("requests"), F.count("case").alias("cases")))
    flagged = F.coalesce(F.col("risk") >= F.col("threshold"), F.lit(False))
    counts = (scores.withColumn("threshold", F.explode(F.sequence(F.lit(0), F.lit(100))))
              .groupBy("threshold").agg(F.sum(F.when(flagged, F.col("requests"))).alias("flagged"),
                                        F.sum(F.when(flagged, F.col("cases"))).alias("caught"),
                                        F.sum("cases").alias("all")))
    every = reg.spark.range(101).select(F.col("id").cast("int").alias("threshold"))
    return (every.join(counts, "threshold", "left").fillna(0, ["flagged", "caught", "all"])
            .select("threshold", "flagged", "caught", (F.col("all") - F.col("caught")).alias("missed"),
                    F.try_divide("caught", "flagged").alias("precision"),
                    F.try_divide("caught", "all").alias("recall")))
