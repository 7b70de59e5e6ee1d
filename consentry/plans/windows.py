"""Window analytics: rankings, neighbour comparisons, running totals and tiles.

Reports that return only the first N rows of an ordering take a distributed
top-k first and apply the window to those rows: a prefix of the global order
carries everything the window needs (a predecessor is always earlier in the
order), so no full partition of a busy organisation is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consentry.functions.columns import (AS_OF, count_where, days_before, full_name,
                                         half_away_ratio, risk_band, risk_double)
from consentry.functions.keys import global_position
from consentry.sources.registry import Registry, registry_job


@registry_job
def pending_risk_rank(reg: Registry, top: int = 20) -> DataFrame:
    """Number each organisation's PENDING requests by risk (NULL first), newest
    first, lowest key; return the first ``top`` rows by organisation and rank."""
    req = reg.access_requests.where(F.col("request_status") == "PENDING").select(
        "entity_id", "request_id", "request_date", "risk_score")
    within = [F.col("risk_score").desc_nulls_first(), F.col("request_date").desc(),
              F.col("request_id").asc()]
    head = req.orderBy(F.col("entity_id").asc(), *within).limit(top)
    rank = F.row_number().over(Window.partitionBy("entity_id").orderBy(*within))
    return (head.select("entity_id", rank.cast("int").alias("risk_rank"), "request_id",
                        "request_date", risk_double().alias("risk_score"))
            .orderBy("entity_id", "risk_rank"))


@registry_job
def entity_risk_ranking(reg: Registry, as_of: str = AS_OF, days: int = 30,
                        top: int = 10) -> DataFrame:
    """Organisations ranked by mean risk of their last-``days``-day requests."""
    req = reg.access_requests.where(F.col("request_date") >= days_before(as_of, days))
    per = req.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum((F.col("risk_score") * 100).cast("long")).alias("s"),
        F.count("risk_score").alias("k"), F.max("risk_score").cast("double").alias("max_risk"))
    mean = (F.col("s") / (F.col("k") * 100)).cast("double")
    per = per.withColumn("_mean", F.when(F.col("k") > 0, mean))
    order = [F.col("_mean").desc_nulls_last(), F.col("entity_id").asc()]
    # The first ``top`` rows carry every row ranked above them, so ranks over
    # this prefix equal ranks over all organisations.
    head = per.orderBy(*order).limit(top)
    w = Window.orderBy(F.col("_mean").desc_nulls_last())
    return (head.select("entity_id", "request_count",
                        half_away_ratio(F.col("s"), F.col("k") * 100, 3).alias("avg_risk"),
                        "max_risk", F.rank().over(w).cast("int").alias("risk_rank"),
                        F.dense_rank().over(w).cast("int").alias("dense_risk_rank"))
            .where(F.col("risk_rank") <= top)
            .orderBy("risk_rank", "entity_id"))


@registry_job
def risk_changes(reg: Registry, as_of: str = AS_OF, days: int = 7, top: int = 20) -> DataFrame:
    """Per organisation in time order: previous and next risk and the increase;
    the first ``top`` rows by organisation, time and key."""
    req = (reg.access_requests.where(F.col("request_date") >= days_before(as_of, days))
           .select("entity_id", "request_id", "request_date", "risk_score"))
    order = [F.col("entity_id"), F.col("request_date"), F.col("request_id")]
    # One row past the prefix supplies the last row's successor.
    head = req.orderBy(*order).limit(top + 1)
    w = Window.partitionBy("entity_id").orderBy("request_date", "request_id")
    first = F.row_number().over(w) == 1
    before = F.lag("risk_score", 1).over(w)
    # The difference of the stored decimals is exact, that of doubles is not.
    rise = F.col("risk_score") - F.when(first, F.lit(0).cast("decimal(3,2)")).otherwise(before)
    out = head.select("entity_id", "request_id", "request_date", risk_double().alias("risk_score"),
                      before.cast("double").alias("prev_risk"),
                      F.lead("risk_score", 1).over(w).cast("double").alias("next_risk"),
                      rise.cast("double").alias("risk_increase"))
    return out.orderBy(*order).limit(top)


@registry_job
def request_running_totals(reg: Registry, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Daily counts of the last ``days`` days with running total and 7-row mean."""
    req = reg.access_requests.where(F.col("request_date") >= days_before(as_of, days))
    daily = req.groupBy(F.to_date("request_date").alias("request_day")).agg(
        F.count(F.lit(1)).alias("daily_requests"))
    # At most days + 1 rows, so a window over all of them is cheap.
    w = Window.orderBy("request_day")
    return (daily.select(
        "request_day", "daily_requests",
        F.sum("daily_requests").over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("long").alias("cumulative_requests"),
        F.avg("daily_requests").over(w.rowsBetween(-6, 0)).alias("moving_avg_7days"))
        .orderBy(F.col("request_day").desc()))


QUARTILE_LABELS = {4: "HIGH RISK", 3: "MODERATE RISK", 2: "LOW RISK", 1: "MINIMAL RISK"}


@registry_job
def citizen_risk_quartiles(reg: Registry, as_of: str = AS_OF, days: int = 90,
                           top: int = 30) -> DataFrame:
    """Citizens requested in the last ``days`` days in quartiles of mean risk.

    The quartile is computed from each citizen's global position (range
    partitioned, numbered per partition, shifted by earlier partitions) and
    the total count, so no window holds all citizens in one task.
    """
    req = (reg.access_requests.where(F.col("request_date") >= days_before(as_of, days))
           .select("digital_id", "risk_score"))
    per_id = req.groupBy("digital_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("risk_score") * 100).cast("long")).alias("s"),
        F.count("risk_score").alias("k"))
    ids = reg.digital_ids.select("digital_id", "citizen_id")
    people = reg.citizens.select("citizen_id", full_name().alias("citizen_name"))
    per = (per_id.join(ids, "digital_id", "inner").groupBy("citizen_id")
           .agg(F.sum("n").alias("total_access_requests"), F.sum("s").alias("s"),
                F.sum("k").alias("k"))
           .join(people, "citizen_id", "inner"))
    per = per.withColumn("_mean", F.when(F.col("k") > 0, F.col("s") / (F.col("k") * 100.0)))
    n = per.agg(F.count(F.lit(1)).alias("_total"))
    pos = global_position(per, [F.col("_mean").asc_nulls_last(), F.col("citizen_id").asc()],
                          name="_p")
    pos = pos.crossJoin(n)
    q = F.expr("_total div 4")
    r = F.col("_total") % 4
    p = F.col("_p")
    big = q + 1
    tile = F.when(p <= r * big, F.expr("(_p - 1) div (_total div 4 + 1)") + 1) \
            .otherwise(r + F.expr("(_p - (_total % 4) * (_total div 4 + 1) - 1) div greatest(_total div 4, 1)") + 1)
    label = F.create_map(*[x for k, v in QUARTILE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    out = pos.select("citizen_id", "citizen_name", F.col("total_access_requests").cast("long"),
                     half_away_ratio(F.col("s"), F.col("k") * 100, 3).alias("avg_risk"),
                     tile.cast("int").alias("risk_quartile"), "_mean")
    out = out.withColumn("risk_category", label[F.col("risk_quartile")])
    return (out.orderBy(F.col("risk_quartile").desc(), F.col("_mean").desc_nulls_first(),
                        "citizen_id")
            .limit(top)
            .select("citizen_id", "citizen_name", "total_access_requests", "avg_risk",
                    "risk_quartile", "risk_category"))


@registry_job
def entity_daily_patterns(reg: Registry, as_of: str = AS_OF, days: int = 30,
                          top: int = 50) -> DataFrame:
    """Per organisation and day: counts, risk, running figures and rank of the
    day's mean within the organisation's period."""
    req = reg.access_requests.where(F.col("request_date") >= days_before(as_of, days))
    daily = req.groupBy(F.to_date("request_date").alias("activity_date"), "entity_id").agg(
        F.count(F.lit(1)).alias("daily_requests"),
        F.sum((F.col("risk_score") * 100).cast("long")).alias("s"),
        F.count("risk_score").alias("k"),
        F.max("risk_score").cast("double").alias("max_risk"),
        count_where(F.col("request_status") == "DENIED").alias("denied_count"))
    daily = daily.withColumn("_mean", F.when(F.col("k") > 0, F.col("s") / (F.col("k") * 100.0)))
    # Windows run per organisation over at most days + 1 daily rows.
    w = Window.partitionBy("entity_id").orderBy("activity_date")
    out = daily.select(
        "activity_date", "entity_id", "daily_requests",
        half_away_ratio(F.col("s"), F.col("k") * 100, 3).alias("avg_risk"),
        F.round(F.col("max_risk"), 3).alias("max_risk"), "denied_count",
        F.sum("daily_requests").over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("long").alias("cumulative_requests"),
        F.round(F.avg("_mean").over(w.rowsBetween(-6, 0)), 3).alias("moving_avg_risk_7d"),
        (F.col("_mean") - F.lag("_mean", 1).over(w)).alias("risk_change_from_prev_day"),
        F.rank().over(Window.partitionBy("entity_id").orderBy(F.col("_mean").desc_nulls_first()))
        .cast("int").alias("risk_rank_in_history"))
    return out.orderBy(F.col("activity_date").desc(), "entity_id").limit(top)


@registry_job
def top_risky_requests(reg: Registry, as_of: str = AS_OF, days: int = 7,
                       top: int = 10) -> DataFrame:
    """The ``top`` requests of the last ``days`` days by risk (NULL first)."""
    req = (reg.access_requests.where(F.col("request_date") >= days_before(as_of, days))
           .select("request_id", "entity_id", "request_date", "risk_score"))
    order = [F.col("risk_score").desc_nulls_first(), F.col("request_id").asc()]
    head = req.orderBy(*order).limit(top)
    return (head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_num"),
                        F.rank().over(Window.orderBy(F.col("risk_score").desc_nulls_first()))
                        .cast("int").alias("risk_rank"),
                        "request_id", "entity_id", "request_date",
                        risk_double().alias("risk_score"), risk_band().alias("risk_band"))
            .orderBy("row_num"))
