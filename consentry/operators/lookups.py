"""Policy lookups and risk scoring, answered for a whole DataFrame of probes.

Each lookup is a join of the probes against a pre-reduced side: the latest
consent per (citizen, category), request counts per organisation, the
ACTIVE holders per national id.  The side is reduced *before* the join, so
a citizen with many consents or a credential asked for everywhere never
multiplies rows.  Code tables with a fixed, small row count (data
categories, holidays) are broadcast.

Risk, in hundredths, is 3*min(n,10) + 6*min(d,5) + 20*night + 2*min(e,10):
n = the organisation's requests in the last day, d = its DENIED requests in
the last 30 days, night = hour 0 to 5, e = distinct organisations that asked
for the credential in the last 7 days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentry.functions.columns import AS_OF, clock, days_before, parse_ts
from consentry.operators.history import count_in_lookback, distinct_in_lookback
from consentry.sources.registry import Registry, registry_job

# Risk formula weights and caps, in hundredths.
RECENT_DAYS, DENIED_DAYS, ENTITY_DAYS = 1, 30, 7
RECENT_WEIGHT, RECENT_CAP = 3, 10
DENIED_WEIGHT, DENIED_CAP = 6, 5
NIGHT_WEIGHT, NIGHT_LAST_HOUR = 20, 5
ENTITY_WEIGHT, ENTITY_CAP = 2, 10


def risk_hundredths(n: Column, d: Column, night: Column, e: Column) -> Column:
    """The risk formula in integer hundredths (0 to 100)."""
    return (F.lit(RECENT_WEIGHT) * F.least(n, F.lit(RECENT_CAP))
            + F.lit(DENIED_WEIGHT) * F.least(d, F.lit(DENIED_CAP))
            + F.lit(NIGHT_WEIGHT) * F.when(night, 1).otherwise(0)
            + F.lit(ENTITY_WEIGHT) * F.least(e, F.lit(ENTITY_CAP)))


def risk_decimal(hundredths: Column) -> Column:
    """Hundredths as the stored risk type decimal(3,2)."""
    return (hundredths.cast("decimal(5,0)") / F.lit(100)).cast("decimal(3,2)")


def is_night(ts: Column) -> Column:
    return F.hour(ts) <= F.lit(NIGHT_LAST_HOUR)


# ---------------------------------------------------------------- consent

def latest_consents(consents: DataFrame, entity_type: str | None = None) -> DataFrame:
    """(citizen_id, data_category_id, consent_status, expiry_date) of the latest
    consent per citizen and category among those matching ``entity_type``
    (types match when equal or when either is NULL).  Latest: greatest
    granted_date (NULL lowest), then greatest consent_id."""
    c = consents
    if entity_type is not None:
        c = c.where(F.col("entity_type").isNull() | (F.col("entity_type") == entity_type))
    order = F.struct(F.col("granted_date"), F.col("consent_id"))
    return (c.groupBy("citizen_id", "data_category_id")
            .agg(F.max_by(F.struct("consent_status", "expiry_date"), order).alias("latest"))
            .select("citizen_id", "data_category_id",
                    F.col("latest.consent_status").alias("consent_status"),
                    F.col("latest.expiry_date").alias("expiry_date")))


def effective_status(status: Column, expiry: Column, as_of: str) -> Column:
    """Stored status, except GRANTED past its expiry reads EXPIRED."""
    lapsed = (status == "GRANTED") & expiry.isNotNull() & (expiry < clock(as_of))
    return F.when(lapsed, F.lit("EXPIRED")).otherwise(status)


def consent_status_of(probes: DataFrame, reg: Registry, as_of: str = AS_OF,
                      entity_type: str | None = None, category_col: str = "data_category",
                      citizen_col: str = "citizen_id") -> DataFrame:
    """Add ``consent_status`` to probes that carry a citizen and a category name."""
    cats = F.broadcast(reg.data_categories.select(
        F.col("category_name").alias(category_col), F.col("category_id").alias("_cat")))
    latest = (latest_consents(reg.consent_records, entity_type)
              .withColumnsRenamed({"citizen_id": citizen_col, "data_category_id": "_cat"})
              .withColumn("_found", F.lit(True)))
    joined = (probes.join(cats, category_col, "left")
              .join(latest, [citizen_col, "_cat"], "left"))
    return joined.withColumn(
        "consent_status",
        F.when(F.col("_found").isNull(), F.lit("NOT_FOUND"))
        .otherwise(effective_status(F.col("consent_status"), F.col("expiry_date"), as_of))
    ).drop("_cat", "expiry_date", "_found")


def consent_status_for_type(probes: DataFrame, reg: Registry, as_of, type_col: str,
                            category_col: str = "data_category",
                            citizen_col: str = "citizen_id") -> DataFrame:
    """Add ``consent_status`` for probes that each carry their own requester
    type in ``type_col``: the latest consent whose type is NULL or equal to
    it (a NULL requester type matches every consent).

    The latest consent of a citizen and category per stored type is reduced
    first; a probe then takes the later of its type's latest and the
    any-type latest, so no probe meets more than three rows.
    """
    cats = F.broadcast(reg.data_categories.select(
        F.col("category_name").alias(category_col), F.col("category_id").alias("_cat")))
    order = F.struct(F.col("granted_date"), F.col("consent_id"))
    per_type = (reg.consent_records
                .groupBy(F.col("citizen_id").alias(citizen_col),
                         F.col("data_category_id").alias("_cat"), "entity_type")
                .agg(F.max_by(F.struct(order.alias("o"), F.col("consent_status"),
                                       F.col("expiry_date")), order).alias("_latest")))
    overall = (per_type.groupBy(citizen_col, "_cat")
               .agg(F.max_by(F.col("_latest"), F.col("_latest.o")).alias("_all")))
    any_type = per_type.where(F.col("entity_type").isNull()).select(
        citizen_col, "_cat", F.col("_latest").alias("_any"))
    same_type = per_type.where(F.col("entity_type").isNotNull()).select(
        citizen_col, "_cat", F.col("entity_type").alias(type_col), F.col("_latest").alias("_own"))
    joined = (probes.join(cats, category_col, "left")
              .join(any_type, [citizen_col, "_cat"], "left")
              .join(same_type, [citizen_col, "_cat", type_col], "left")
              .join(overall, [citizen_col, "_cat"], "left"))
    later = F.when(F.col("_own").isNull(), F.col("_any")) \
        .when(F.col("_any").isNull(), F.col("_own")) \
        .when(F.col("_own.o") > F.col("_any.o"), F.col("_own")).otherwise(F.col("_any"))
    chosen = F.when(F.col(type_col).isNull(), F.col("_all")).otherwise(later)
    picked = joined.withColumn("_pick", chosen)
    return picked.withColumn(
        "consent_status",
        F.when(F.col("_pick").isNull(), F.lit("NOT_FOUND"))
        .otherwise(effective_status(F.col("_pick.consent_status"), F.col("_pick.expiry_date"),
                                    as_of))
    ).drop("_cat", "_any", "_own", "_all", "_pick")


@registry_job
def check_consent(reg: Registry, as_of: str = AS_OF, entity_type: str | None = None) -> DataFrame:
    """For every request, the status of the latest matching consent of its citizen."""
    req = reg.access_requests.select("request_id", "digital_id", "data_category")
    owners = reg.digital_ids.select("digital_id", "citizen_id")
    probes = req.join(owners, "digital_id", "left")
    return consent_status_of(probes, reg, as_of, entity_type).select(
        "request_id", "consent_status")


# ---------------------------------------------------------------- calendar

def weekday_flag(ts: Column) -> Column:
    """True Monday to Friday (dayofweek: 1 = Sunday, 7 = Saturday)."""
    return F.dayofweek(ts).between(2, 6)


def holiday_days(reg: Registry) -> DataFrame:
    """Distinct calendar days of the listed holidays (a fixed, small code table)."""
    return F.broadcast(reg.holidays.select(F.to_date("holiday_date").alias("_day")).distinct())


def with_holiday_flag(df: DataFrame, reg: Registry, ts: str, name: str = "is_holiday") -> DataFrame:
    days = holiday_days(reg).withColumn(name, F.lit(True))
    return (df.withColumn("_day", F.to_date(F.col(ts)))
            .join(days, "_day", "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))).drop("_day"))


# Error codes of the weekend-only calendar rule, kept as data.
CITIZEN_WEEKDAY, CITIZEN_HOLIDAY = -20100, -20101
REQUEST_WEEKDAY, REQUEST_HOLIDAY = -20102, -20103


def calendar_gate(reg: Registry, changes: DataFrame, ts: str, weekday_code: int,
                  holiday_code: int) -> DataFrame:
    """Add ``error_code`` (weekday first, then holiday) and ``allowed``: changes
    pass only on weekends that are not holidays."""
    flagged = with_holiday_flag(changes, reg, ts, "_holiday")
    code = (F.when(weekday_flag(F.col(ts)), F.lit(weekday_code))
            .when(F.col("_holiday"), F.lit(holiday_code)).cast("int"))
    return (flagged.withColumn("error_code", code)
            .withColumn("allowed", F.col("error_code").isNull()).drop("_holiday"))


def split_by_calendar(reg: Registry, cmds: DataFrame, weekday_code: int, holiday_code: int
                      ) -> tuple[DataFrame, DataFrame]:
    """(allowed commands, blocked (command_seq, error_code, error)) by command_ts."""
    gated = calendar_gate(reg, cmds, "command_ts", weekday_code, holiday_code)
    blocked = gated.where(~F.col("allowed")).select(
        "command_seq", "error_code",
        F.when(F.col("error_code") == weekday_code, F.lit("CHANGE_ON_WEEKDAY"))
        .otherwise(F.lit("CHANGE_ON_HOLIDAY")).alias("error"))
    return gated.where(F.col("allowed")).drop("allowed", "error_code"), blocked


@registry_job
def tag_weekdays(reg: Registry) -> DataFrame:
    """Every request with whether its calendar day is Monday to Friday."""
    return reg.access_requests.select("request_id",
                                      weekday_flag(F.col("request_date")).alias("is_weekday"))


@registry_job
def tag_holidays(reg: Registry) -> DataFrame:
    """Every request with whether its calendar day is a listed holiday."""
    req = reg.access_requests.select("request_id", "request_date")
    return with_holiday_flag(req, reg, "request_date").select("request_id", "is_holiday")


# ---------------------------------------------------------------- risk

def risk_inputs_at(requests: DataFrame, as_of: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-organisation n and d, per-credential e, all at the moment ``as_of``.

    Three partial aggregates with literal look-back bounds (pushed into the
    scan); each output row is one organisation or one credential.
    """
    recent = (requests.where(F.col("request_date") >= days_before(as_of, RECENT_DAYS))
              .groupBy("entity_id").agg(F.count(F.lit(1)).alias("n")))
    denied = (requests.where((F.col("request_date") >= days_before(as_of, DENIED_DAYS))
                             & (F.col("request_status") == "DENIED"))
              .groupBy("entity_id").agg(F.count(F.lit(1)).alias("d")))
    entities = (requests.where(F.col("request_date") >= days_before(as_of, ENTITY_DAYS))
                .select("digital_id", "entity_id").distinct()
                .groupBy("digital_id").agg(F.count(F.lit(1)).alias("e")))
    return recent, denied, entities


def score_pairs_at(pairs: DataFrame, requests: DataFrame, as_of: str) -> DataFrame:
    """Add ``risk_hundredths`` for (entity_id, digital_id) probes at ``as_of``."""
    recent, denied, entities = risk_inputs_at(requests, as_of)
    night = parse_ts(as_of).hour <= NIGHT_LAST_HOUR
    joined = (pairs.join(recent, "entity_id", "left").join(denied, "entity_id", "left")
              .join(entities, "digital_id", "left"))
    return joined.withColumn("risk_hundredths", risk_hundredths(
        F.coalesce("n", F.lit(0)), F.coalesce("d", F.lit(0)), F.lit(night),
        F.coalesce("e", F.lit(0)))).drop("n", "d", "e")


@registry_job
def risk_scores(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """Risk at ``as_of`` for every (organisation, credential) pair seen in requests."""
    req = reg.access_requests.select("entity_id", "digital_id", "request_date", "request_status")
    pairs = req.select("entity_id", "digital_id").distinct()
    return score_pairs_at(pairs, req, as_of).select(
        "entity_id", "digital_id", (F.col("risk_hundredths") / F.lit(100.0)).alias("risk_score"))


def point_in_time_inputs(requests: DataFrame) -> DataFrame:
    """(request_id, n_recent, n_denied, n_entities) for every request, counting
    only requests strictly before it in (request_date, request_id) order.

    ``requests`` needs request_id, entity_id, digital_id, request_date and
    request_status.
    """
    req = requests.select("request_id", "entity_id", "digital_id", "request_date",
                          "request_status")
    n = count_in_lookback(req, "entity_id", "request_date", "request_id", RECENT_DAYS) \
        .withColumnRenamed("count", "n_recent")
    d = count_in_lookback(req, "entity_id", "request_date", "request_id", DENIED_DAYS,
                          weight=F.when(F.col("request_status") == "DENIED", 1).otherwise(0)) \
        .withColumnRenamed("count", "n_denied")
    e = distinct_in_lookback(req, "digital_id", "entity_id", "request_date", "request_id",
                             ENTITY_DAYS).withColumnRenamed("count", "n_entities")
    return n.join(d, "request_id", "inner").join(e, "request_id", "inner")


def score_history(requests: DataFrame) -> DataFrame:
    """Every request scored at its own time on the requests before it."""
    counts = point_in_time_inputs(requests)
    times = requests.select("request_id", is_night(F.col("request_date")).alias("is_night"))
    scored = counts.join(times, "request_id", "inner")
    return scored.withColumn("risk_hundredths", risk_hundredths(
        F.col("n_recent"), F.col("n_denied"), F.col("is_night"), F.col("n_entities")))


@registry_job
def rescore_request_history(reg: Registry) -> DataFrame:
    """Score every stored request by the risk formula at its own request time."""
    scored = score_history(reg.access_requests)
    return scored.select("request_id", "n_recent", "n_denied", "is_night", "n_entities",
                         (F.col("risk_hundredths") / F.lit(100.0)).alias("risk_score"))


# ---------------------------------------------------------------- organisations

@registry_job
def access_counts(reg: Registry, as_of: str = AS_OF, days_back: int = 30,
                  status: str | None = None) -> DataFrame:
    """Requests per organisation in the last ``days_back`` days, 0 when none."""
    req = reg.access_requests.where(F.col("request_date") >= days_before(as_of, days_back))
    if status is not None:
        req = req.where(F.col("request_status") == status)
    counts = req.groupBy("entity_id").agg(F.count(F.lit(1)).alias("access_count"))
    return (reg.authorized_entities.select("entity_id").join(counts, "entity_id", "left")
            .select("entity_id", F.coalesce("access_count", F.lit(0)).cast("long")
                    .alias("access_count")))


def authorization_verdict(status: Column, expiry: Column, found: Column, as_of: str) -> Column:
    """NOT_FOUND, the status when not ACTIVE, EXPIRED, else VALID (first that applies)."""
    return (F.when(~found, F.lit("NOT_FOUND"))
            .when(status.isNotNull() & (status != "ACTIVE"), status)
            .when(expiry.isNotNull() & (expiry < clock(as_of)), F.lit("EXPIRED"))
            .otherwise(F.lit("VALID")))


def with_verdict(df: DataFrame, reg: Registry, as_of: str, name: str = "verdict") -> DataFrame:
    """Add the authorization verdict of ``entity_id``."""
    ents = reg.authorized_entities.select(
        "entity_id", F.col("status").alias("_status"), F.col("expiry_date").alias("_expiry"),
        F.lit(True).alias("_found"))
    return (df.join(ents, "entity_id", "left")
            .withColumn(name, authorization_verdict(F.col("_status"), F.col("_expiry"),
                                                    F.coalesce("_found", F.lit(False)), as_of))
            .drop("_status", "_expiry", "_found"))


@registry_job
def entity_authorization(reg: Registry, as_of: str = AS_OF) -> DataFrame:
    """Verdict for every organisation named in the request command feed."""
    named = reg.request_commands.where(F.col("entity_id").isNotNull()) \
        .select("entity_id").distinct()
    return with_verdict(named, reg, as_of).select("entity_id", "verdict")


# ---------------------------------------------------------------- citizens

def active_holders(citizens: DataFrame) -> DataFrame:
    """(national_id, holder): the ACTIVE citizen key, -1 when several hold it."""
    return (citizens.where(F.col("status") == "ACTIVE")
            .groupBy("national_id")
            .agg(F.when(F.count(F.lit(1)) > 1, F.lit(-1).cast("long"))
                 .otherwise(F.min("citizen_id")).alias("holder")))


@registry_job
def resolve_citizens(reg: Registry) -> DataFrame:
    """Each national id in the citizen command feed mapped to its one ACTIVE holder."""
    ids = reg.citizen_commands.where(F.col("national_id").isNotNull()) \
        .select("national_id").distinct()
    return (ids.join(active_holders(reg.citizens), "national_id", "left")
            .select("national_id", F.col("holder").cast("long").alias("citizen_id")))
