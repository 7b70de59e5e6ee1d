"""Stored summaries that dashboards read in place of the requests themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentry.functions.columns import frac_hours
from consentry.operators.commands import output_for
from consentry.operators.lookups import weekday_flag, with_holiday_flag
from consentry.plans.common import distinct_logs
from consentry.sources.registry import Registry, registry_job

# 2^12 registers: a standard error of 1.6 percent, at most 4 KB a sketch.
SKETCH_BITS = 12


def cleaned(text: Column | str) -> Column:
    """Text in upper case without spaces around it; NULL if nothing is left."""
    bare = F.upper(F.trim(text))
    return F.when(bare != "", bare)


def request_facts(reg: Registry) -> DataFrame:
    """One wide row per request, with what other tables know about it."""
    entities = reg.authorized_entities.select("entity_id", cleaned("entity_type").alias("entity_type"))
    owners = reg.digital_ids.select("digital_id", "citizen_id")
    categories = (reg.data_categories.groupBy(cleaned("category_name").alias("category"))
                  .agg(F.min("category_id").alias("category_id")))
    facts = (reg.access_requests
             .select("request_id", "entity_id", "digital_id", "request_date", "approval_date",
                     cleaned("data_category").alias("category"), cleaned("request_status").alias("request_status"),
                     F.col("risk_score").cast("double").alias("risk_score"))
             .join(entities, "entity_id", "left").join(owners, "digital_id", "left")
             .join(categories, "category", "left"))
    mentions = {"logs": distinct_logs(reg, where=F.col("request_id").isNotNull()), "alerts": reg.alerts, "violations": reg.violations}
    for name, rows in mentions.items():
        facts = facts.join(rows.groupBy("request_id").agg(F.count("*").alias(name)), "request_id", "left")
    waited = F.when(F.col("approval_date") >= F.col("request_date"), frac_hours("request_date", "approval_date"))
    return facts.fillna(0, list(mentions)).select(
        "request_id", F.to_date("request_date").alias("access_day"), "entity_id", "entity_type", "citizen_id",
        "category_id", "request_status", "risk_score", waited.alias("hours_to_review"), *mentions)


def calendar_days(reg: Registry) -> DataFrame:
    """Every day from the first request to the last, with weekends and holidays marked."""
    span = reg.access_requests.agg(F.to_date(F.min("request_date")).alias("first"),
                                   F.to_date(F.max("request_date")).alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    return with_holiday_flag(days, reg, "day").withColumn("is_weekend", ~weekday_flag(F.col("day")))


@registry_job
def build_access_mart(reg: Registry, out_dir: str | None = None) -> DataFrame:
    """Write the dashboards' tables and return the one of requests.

    ``requests`` holds one clean, wide row per request, in a folder per month;
    ``days``, ``organisations`` and ``categories`` are there to join it with.
    """
    out = output_for(reg, "build_access_mart", out_dir)
    out.write("days", calendar_days(reg))
    out.write("organisations", reg.authorized_entities.select(
        "entity_id", F.trim("entity_name").alias("entity_name"), cleaned("entity_type").alias("entity_type"),
        cleaned("status").alias("status"), "authorization_level", "approved_date", "expiry_date"))
    out.write("categories", reg.data_categories.select(
        "category_id", cleaned("category_name").alias("category_name"), "sensitivity_level",
        cleaned("requires_consent").alias("requires_consent")))
    facts = request_facts(reg)
    by_month = facts.withColumn("access_month", F.trunc("access_day", "month")).hint("rebalance", "access_month")
    return out.write("requests", by_month, ["access_month"]).select(*facts.columns)


def add_to_reach(requests: DataFrame, digital_ids: DataFrame, path: str) -> None:
    """Add requests to the daily summary at ``path``: per day and organisation
    their number and a sketch of the citizens asked about.

    Files are only ever added.  Late requests of an earlier day add a second row
    for that day, which counts together with the first, so each request must be
    added once.  Requests without a date are left out.
    """
    asked = (requests.where("request_date IS NOT NULL")
             .select(F.to_date("request_date").alias("day"), "entity_id", "digital_id")
             .join(digital_ids.select("digital_id", "citizen_id"), "digital_id", "left"))
    summary = asked.groupBy("day", "entity_id").agg(
        F.count("*").alias("requests"), F.hll_sketch_agg("citizen_id", SKETCH_BITS).alias("citizens"))
    month = F.trunc("day", "month").alias("month")
    (summary.select("*", month).hint("rebalance", "month")
     .write.mode("append").partitionBy("month").parquet(path))


def reach_between(summary: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Requests and different citizens per organisation from ``first_day`` to
    ``last_day``, from the daily summary alone."""
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    days = summary.where(F.col("month").between(F.trunc(first, "month"), last) & F.col("day").between(first, last))
    return days.groupBy("entity_id").agg(
        F.sum("requests").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("citizens")).cast("double").alias("citizens"))


@registry_job
def entity_reach(reg: Registry, first_day: str = "2025-10-01", last_day: str = "2025-12-31",
                 out_dir: str | None = None) -> DataFrame:
    """How many different citizens each organisation asked about in a period.

    Writes the daily summary of all requests and answers from it; any other
    period needs only ``reach_between`` on the written table.
    """
    path = out_dir or reg.output_dir("entity_reach")
    add_to_reach(reg.access_requests, reg.digital_ids, path)
    return reach_between(reg.spark.read.parquet(path), first_day, last_day)
