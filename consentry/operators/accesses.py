"""Data accesses held against the rules: approval, access window and consent.

Whether a person had consented at some moment is a count of consents begun
minus consents ended up to then.  It is summed per day and carried from day to
day, so neither a person with many consents nor one whose data everybody asks
for fills a task, and no access is joined to every consent of its person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consentry.functions.columns import AS_OF, MICROS_PER_DAY, ts_lit
from consentry.functions.sequences import running_max_before
from consentry.operators.commands import conform, new_keys, output_for
from consentry.sources.registry import Registry, registry_job

BREACHES = ["UNAUTHORIZED_ACCESS", "TIME_VIOLATION", "CONSENT_BREACH"]


def end_unknown(as_of: str) -> Column:
    """Whether a consent is stored as ended without saying when: REVOKED without a
    revocation date, or EXPIRED with its expiry missing or still to come."""
    return F.coalesce(((F.col("consent_status") == "REVOKED") & F.col("revoked_date").isNull())
                      | ((F.col("consent_status") == "EXPIRED")
                         & (F.col("expiry_date").isNull() | (F.col("expiry_date") > ts_lit(as_of)))), F.lit(False))


def consent_periods(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """When each consent was in force: from ``start`` until just before ``end``
    (NULL: still open), per citizen and category.

    Left out, as they never count: consents without a grant date and those that
    ended nobody knows when."""
    after_expiry = F.timestamp_add("MICROSECOND", F.lit(1), F.col("expiry_date"))
    return (reg.consent_records.where(~end_unknown(as_of))
            .select("citizen_id", "data_category_id", F.col("granted_date").alias("start"),
                    F.least(after_expiry, F.col("revoked_date")).alias("end"))
            .where("start IS NOT NULL AND (end IS NULL OR end > start)"))


def with_consent(accesses: DataFrame, reg: Registry, as_of: str) -> DataFrame:
    """Add ``consented``: a consent of citizen_id for data_category was in force
    at ``at``.  ``accesses`` must not hold NULL log ids."""
    names = reg.data_categories.select(F.col("category_id").alias("data_category_id"),
                                       F.col("category_name").alias("data_category"))
    changes = (consent_periods(reg, as_of).join(names, "data_category_id")
               .select("citizen_id", "data_category",
                       F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
               .where("at IS NOT NULL"))
    rows = (accesses.withColumn("change", F.lit(0)).unionByName(changes, allowMissingColumns=True)
            .withColumn("day", F.to_date("at")))
    key = ["citizen_id", "data_category"]
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*key, "day").agg(F.sum("change").alias("net"))
               .select(*key, "day", F.sum("net").over(before).alias("carried")))
    so_far = F.sum("change").over(Window.partitionBy(*key, "day").orderBy("at"))
    return (rows.withColumn("today", so_far).where("log_id IS NOT NULL")
            .join(carried, [*key, "day"], "left")
            .withColumn("consented", F.coalesce("carried", F.lit(0)) + F.col("today") > 0)
            .drop("change", "day", "today", "carried"))


@registry_job
def detect_access_violations(reg: Registry, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Requests whose data was viewed or downloaded against the rules, one row
    per request and kind of breach; those not yet on record are added to the
    written violations as INVESTIGATING."""
    out = output_for(reg, "detect_access_violations", out_dir)
    logs = (reg.access_logs.where(F.col("action_type").isin("VIEW", "DOWNLOAD") & (F.col("action_result") == "SUCCESS"))
            .select("log_id", "request_id", F.col("action_timestamp").alias("at")).dropDuplicates(["log_id"]))
    requests = reg.access_requests.select("request_id", "entity_id", "digital_id", "data_category", "request_status",
                                          "access_start_time", "access_end_time")
    accesses = out.write("accesses", logs.join(requests, "request_id").join(
        reg.digital_ids.select("digital_id", "citizen_id"), "digital_id", "left"))
    broken = [~F.col("request_status").eqNullSafe("APPROVED"),
              (F.col("at") < F.col("access_start_time")) | (F.col("at") > F.col("access_end_time")),
              ~F.col("consented")]
    kinds = F.array_compact(F.array(*(F.when(cond, F.lit(kind)) for kind, cond in zip(BREACHES, broken))))
    recorded = (reg.violations.select("request_id", "violation_type").distinct()
                .withColumn("recorded", F.lit(True)))
    found = (with_consent(accesses, reg, as_of)
             .select("request_id", "entity_id", "at", F.explode(kinds).alias("violation_type"))
             .groupBy("request_id", "violation_type", "entity_id")
             .agg(F.count("*").alias("accesses"), F.min("at").alias("first_access"), F.max("at").alias("last_access"))
             .join(recorded, ["request_id", "violation_type"], "left").fillna(False, ["recorded"]))
    found = out.write("found", found)
    place = F.array_position(F.array(*map(F.lit, BREACHES)), F.col("violation_type"))
    fresh = new_keys(reg, found.where("NOT recorded").withColumn("order", F.col("request_id") * 4 + place),
                     "violations", "violation_id", order_by="order")
    fresh = fresh.select(
        "violation_id", "request_id", "entity_id", "violation_type", F.col("first_access").alias("violation_date"),
        F.format_string("%d accesses against the rules", "accesses").alias("description"),
        F.lit("N").alias("reported_to_authority"), F.lit("INVESTIGATING").alias("status"),
        ts_lit(as_of).alias("created_date"))
    out.write("violations", reg.violations.unionByName(conform(fresh, "violations")))
    return found.select("request_id", "violation_type", "entity_id", "accesses", "first_access", "last_access",
                        "recorded")


@registry_job
def replay_strict_policy(reg: Registry, as_of: str = AS_OF, days_at_once: int = 30) -> DataFrame:
    """Which past requests stricter admission rules would have let through.

    Per request, at its own time: was the credential valid, did the citizen's
    latest consent for the category hold, and did the latest of those given to
    this type of organisation, or to any, hold?

    Each request looks back along its citizen's consents, sorted by time.  They
    are read in stretches of ``days_at_once`` with the latest consent carried
    over, so a citizen whom everybody asks about does not fill a task.
    """
    given_to = F.concat(F.lit("type "), F.col("entity_type"))
    consents = reg.consent_records.where("granted_date IS NOT NULL").select(
        "citizen_id", F.col("data_category_id").alias("category_id"),
        (F.unix_micros(F.col("granted_date").cast("timestamp")) * 2).alias("moment"),
        F.struct("granted_date", "consent_id", "expiry_date", "revoked_date",
                 end_unknown(as_of).alias("unclear")).alias("consent"),
        F.explode(F.array(F.lit("all"), F.coalesce(given_to, F.lit("untyped")))).alias("scope"))
    at = F.col("request_date")
    valid = F.coalesce(at.between(F.col("issue_date"), F.col("expiry_date")), F.lit(False))
    known = F.col("citizen_id").isNotNull() & F.col("category_id").isNotNull()
    scopes = (F.when(known, F.array_compact(F.array(F.lit("all"), F.lit("untyped"), given_to)))
              .otherwise(F.array(F.lit("none"))))  # nobody's consent: looks back on nothing
    asked = (reg.access_requests.select("request_id", "entity_id", "digital_id", "data_category", "request_date")
             .join(reg.digital_ids.select("digital_id", "citizen_id", "issue_date", "expiry_date"), "digital_id", "left")
             .join(reg.authorized_entities.select("entity_id", "entity_type"), "entity_id", "left")
             .join(reg.data_categories.select("category_id", F.col("category_name").alias("data_category")),
                   "data_category", "left")
             .select("request_id", "request_date", valid.alias("credential_valid"),
                     F.coalesce("citizen_id", "request_id").alias("citizen_id"),
                     F.coalesce("category_id", F.lit(0)).alias("category_id"),
                     (F.unix_micros(at.cast("timestamp")) * 2 + 1).alias("moment"), F.explode(scopes).alias("scope")))
    latest = running_max_before(consents.unionByName(asked, allowMissingColumns=True),
                                ["citizen_id", "category_id", "scope"], "moment", F.col("consent"), "latest",
                                block=2 * MICROS_PER_DAY * days_at_once).where("request_id IS NOT NULL")

    def holds(consent: str) -> Column:
        ended = ((F.col(f"{consent}.expiry_date") < at) | (F.col(f"{consent}.revoked_date") <= at)
                 | F.col(f"{consent}.unclear"))
        return F.col(consent).isNotNull() & ~F.coalesce(ended, F.lit(False))

    for_all = F.col("scope") == "all"
    return (latest.groupBy("request_id", "request_date", "credential_valid")
            .agg(F.max(F.when(for_all, F.col("latest"))).alias("any"),
                 F.max(F.when(~for_all, F.col("latest"))).alias("own"))
            .select("request_id", "credential_valid", holds("any").alias("consent_any_type"),
                    holds("own").alias("consent_own_type")))
