"""Packaged reports: profile lookups, queues, period reports and listings that
an operator pulls for one citizen, organisation or period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consentry.functions.keys import global_position
from consentry.functions.columns import (AS_OF, RISK_HIGH, count_where, days_before,
                                         full_name, half_away_ratio, parse_ts, risk_double,
                                         ts_lit)
from consentry.plans.common import distinct_logs
from consentry.sources.registry import Registry, registry_job


@registry_job
def citizen_info(reg: Registry, citizen_id: int | None = None) -> DataFrame:
    """Profile of every citizen (or one) with each credential number and flag."""
    c = reg.citizens
    if citizen_id is not None:
        c = c.where(F.col("citizen_id") == citizen_id)
    people = c.select("citizen_id", full_name().alias("full_name"), "national_id", "email",
                      "phone_number", "status")
    ids = reg.digital_ids.select("citizen_id", "digital_id", "id_number", "is_active")
    return people.join(ids, "citizen_id", "left").select(
        "citizen_id", "full_name", "national_id", "email", "phone_number", "status",
        "digital_id", "id_number", "is_active")


@registry_job
def count_active_citizens(reg: Registry) -> DataFrame:
    """Number of citizens whose status is exactly ACTIVE."""
    return reg.citizens.agg(count_where(F.col("status") == "ACTIVE").alias("active_citizens"))


@registry_job
def pending_request_queue(reg: Registry, limit: int = 100) -> DataFrame:
    """The first ``limit`` PENDING requests: highest risk first (unscored on
    top), then oldest, then lowest key."""
    req = (reg.access_requests.where(F.col("request_status") == "PENDING")
           .select("request_id", "entity_id", "data_category", "request_date", "risk_score"))
    ents = reg.authorized_entities.select("entity_id", "entity_name")
    order = [F.col("risk_score").desc_nulls_first(), F.col("request_date").asc(),
             F.col("request_id").asc()]
    # A distributed top-k (per-task top ``limit``, then one small merge).
    top = req.join(ents, "entity_id", "inner").orderBy(*order).limit(limit)
    pos = F.row_number().over(Window.orderBy(*order))  # numbers at most ``limit`` rows
    return top.select(pos.cast("int").alias("queue_position"), "request_id", "entity_name",
                      "data_category", "request_date", risk_double().alias("risk_score"))


@registry_job
def high_risk_requests(reg: Registry) -> DataFrame:
    """Requests of any status with risk >= 0.70 with the organisation."""
    req = reg.access_requests.where(F.col("risk_score") >= F.lit(RISK_HIGH)).select(
        "request_id", "entity_id", "data_category", "request_date", "request_status",
        "risk_score")
    ents = reg.authorized_entities.select("entity_id", "entity_name", "entity_type")
    return (req.join(ents, "entity_id", "inner")
            .select("request_id", "entity_name", "entity_type", "data_category", "request_date",
                    "request_status", risk_double().alias("risk_score"))
            .orderBy(F.col("risk_score").desc(), F.col("request_date").desc(), "request_id"))


@registry_job
def access_report(reg: Registry, start: str = "2025-12-01 00:00:00",
                  end: str = AS_OF, entity_id: int | None = None) -> DataFrame:
    """Requests in ``[start, end]`` per organisation name and status with mean risk."""
    req = reg.access_requests.where(F.col("request_date").between(ts_lit(start), ts_lit(end)))
    if entity_id is not None:
        req = req.where(F.col("entity_id") == entity_id)
    per = req.groupBy("entity_id", "request_status").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("risk_score") * 100).cast("long")).alias("s"),
        F.count("risk_score").alias("k"))
    ents = reg.authorized_entities.select("entity_id", "entity_name")
    g = (per.join(ents, "entity_id", "inner").groupBy("entity_name", "request_status")
         .agg(F.sum("n").alias("request_count"), F.sum("s").alias("s"), F.sum("k").alias("k")))
    return (g.select("entity_name", "request_status", F.col("request_count").cast("long"),
                     half_away_ratio(F.col("s"), F.col("k") * 100, 2).alias("avg_risk"))
            .orderBy("entity_name", "request_status"))


@registry_job
def violation_report(reg: Registry, start: str = "2025-01-01 00:00:00",
                     end: str = AS_OF) -> DataFrame:
    """Violations in ``[start, end]`` per type with count and total penalty."""
    v = reg.violations.where(F.col("violation_date").between(ts_lit(start), ts_lit(end)))
    return (v.groupBy("violation_type")
            .agg(F.count(F.lit(1)).alias("violation_count"),
                 F.sum("penalty_amount").cast("double").alias("total_penalty"))
            .orderBy(F.col("violation_count").desc(), "violation_type"))


@registry_job
def citizen_access_history(reg: Registry, as_of: str = AS_OF, days_back: int = 30,
                           citizen_id: int | None = None) -> DataFrame:
    """For every citizen (or one): requests for their data in the last
    ``days_back`` days with organisation and logs, newest first."""
    req = (reg.access_requests.where(F.col("request_date") >= days_before(as_of, days_back))
           .select("request_id", "entity_id", "digital_id", "request_date", "data_category",
                   "request_status"))
    ids = reg.digital_ids.select("digital_id", "citizen_id")
    if citizen_id is not None:
        ids = ids.where(F.col("citizen_id") == citizen_id)
    ents = reg.authorized_entities.select("entity_id", "entity_name")
    logs = distinct_logs(reg, "action_type", "action_timestamp", "action_result", of=req)
    j = (req.join(ids, "digital_id", "inner").join(ents, "entity_id", "inner")
         .join(logs, "request_id", "left"))
    return (j.select("citizen_id", "request_id", "request_date", "entity_name", "data_category",
                     "request_status", "log_id", "action_type", "action_timestamp",
                     "action_result")
            .orderBy("citizen_id", F.col("request_date").desc(), "request_id", "log_id"))


@registry_job
def entity_activity(reg: Registry, as_of: str = AS_OF, days_back: int = 30,
                    entity_id: int | None = None) -> DataFrame:
    """For every organisation (or one): requests of the last ``days_back`` days
    with their logs, newest first; no entity lookup, so unknown ones stay."""
    req = reg.access_requests.where(F.col("request_date") >= days_before(as_of, days_back))
    if entity_id is not None:
        req = req.where(F.col("entity_id") == entity_id)
    req = req.select("entity_id", "request_id", "request_date", "data_category",
                     "request_status", "risk_score")
    logs = distinct_logs(reg, "action_type", "action_timestamp", "action_result", of=req)
    j = req.join(logs, "request_id", "left")
    return (j.select("entity_id", "request_id", "request_date", "data_category",
                     "request_status", risk_double().alias("risk_score"), "log_id",
                     "action_type", "action_timestamp", "action_result")
            .orderBy("entity_id", F.col("request_date").desc(), "request_id", "log_id"))


@registry_job
def entity_requests_by_status(reg: Registry, entity_id: int | None = None,
                              status: str | None = None) -> DataFrame:
    """Every request with its position inside (entity, stored status), newest first.

    ``entity_id`` and ``status`` narrow the listing to one organisation, one
    stored status, or both; only those requests are then read and ordered.

    Positions come from one global order over (entity, status, newest first):
    range partitioning spreads even the busiest organisation's group over
    many tasks, and a request's position in its group is its global position
    minus the group's first one (a partial aggregate per group).
    """
    req = reg.access_requests.select("entity_id", "request_status", "request_id",
                                     "request_date", "data_category", "risk_score")
    if entity_id is not None:
        req = req.where(F.col("entity_id") == entity_id)
    if status is not None:
        req = req.where(F.col("request_status") == status)
    order = [F.col("entity_id").asc_nulls_first(), F.col("request_status").asc_nulls_first(),
             F.col("request_date").desc(), F.col("request_id").desc()]
    placed = global_position(req, order, "_g")
    key = ["entity_id", "request_status"]
    starts = placed.groupBy(*key).agg(F.min("_g").alias("_start"))
    s = starts.select(*[F.col(c).alias("s_" + c) for c in key], "_start")
    # A NULL status is a group of its own, so the join on it is NULL-safe.
    cond = ((placed["entity_id"].eqNullSafe(s["s_entity_id"]))
            & (placed["request_status"].eqNullSafe(s["s_request_status"])))
    out = placed.join(s, cond, "inner")
    return out.select("entity_id", "request_status",
                      (F.col("_g") - F.col("_start") + 1).cast("int").alias("position"),
                      "request_id", "request_date", "data_category",
                      risk_double().alias("risk_score"))


@registry_job
def high_risk_batch(reg: Registry, limit: int = 100) -> DataFrame:
    """Up to ``limit`` PENDING requests with risk >= 0.70, lowest keys first."""
    req = reg.access_requests.where((F.col("request_status") == "PENDING")
                                    & (F.col("risk_score") >= F.lit(RISK_HIGH)))
    return (req.select("request_id", "entity_id", "digital_id", "request_date",
                       risk_double().alias("risk_score"))
            .orderBy("request_id").limit(limit))


@registry_job
def monthly_compliance_report(reg: Registry, month: int | None = None, year: int | None = None,
                              as_of: str = AS_OF) -> DataFrame:
    """Requests of one calendar month per organisation name and type, plus a
    grand-total row (name and type NULL)."""
    t = parse_ts(as_of)
    month = month or t.month
    year = year or t.year
    start = t.replace(year=year, month=month, day=1, hour=0, minute=0, second=0, microsecond=0)
    nxt = start.replace(year=year + (month == 12), month=month % 12 + 1)
    req = reg.access_requests.where((F.col("request_date") >= ts_lit(start))
                                    & (F.col("request_date") < ts_lit(nxt)))
    per_ent = req.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(F.col("request_status") == "APPROVED").alias("approved"),
        count_where(F.col("request_status") == "DENIED").alias("denied"),
        F.sum((F.col("risk_score") * 100).cast("long")).alias("s"),
        F.count("risk_score").alias("k"))
    ents = reg.authorized_entities.select("entity_id", "entity_name", "entity_type")
    sums = [F.sum(c).alias(c) for c in ("total", "approved", "denied", "s", "k")]
    groups = (per_ent.join(ents, "entity_id", "inner")
              .groupBy("entity_name", "entity_type").agg(*sums))
    # The grand total is summed from the per-group rows (one row per group).
    grand = groups.agg(*sums).select(F.lit(None).cast("string").alias("entity_name"),
                                     F.lit(None).cast("string").alias("entity_type"),
                                     "total", "approved", "denied", "s", "k")
    both = groups.unionByName(grand)
    return (both.select("entity_name", "entity_type",
                        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"),
                        F.coalesce(F.col("approved"), F.lit(0)).cast("long").alias("approved"),
                        F.coalesce(F.col("denied"), F.lit(0)).cast("long").alias("denied"),
                        half_away_ratio(F.col("s"), F.col("k") * 100, 2).alias("avg_risk"))
            .orderBy(F.col("total").desc(), F.col("entity_name").asc_nulls_last(),
                     "entity_type"))
