"""Who stands behind the rows: people registered twice, and copies of the
registry that do not tell who anybody is."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentry.functions.components import connected_components
from consentry.operators.commands import conform, output_for
from consentry.schemas import EMAIL_PATTERN
from consentry.sources.registry import Registry, registry_job


def same_person_links(citizens: DataFrame) -> DataFrame:
    """Links (a, b) from each citizen to the smallest citizen_id with the same
    national id, and with the same e-mail: one per row, however many share it."""
    email = F.lower(F.trim("email"))
    marks = citizens.select("citizen_id", F.explode(F.array_compact(F.array(
        F.when(F.trim("national_id") != "", F.concat(F.lit("id "), F.trim("national_id"))),
        F.when(email.rlike(EMAIL_PATTERN), F.concat(F.lit("e-mail "), email))))).alias("mark"))
    first = marks.groupBy("mark").agg(F.min("citizen_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return marks.join(first, "mark").select(F.col("citizen_id").alias("a"), "b")


@registry_job
def merge_duplicate_citizens(reg: Registry, out_dir: str | None = None) -> DataFrame:
    """Find people registered more than once, by shared national id or e-mail,
    directly or through further rows, and name one citizen for each person: the
    smallest ACTIVE one, else the smallest.  Citizens are written with that row
    only; credentials, consents and alerts move to it."""
    out = output_for(reg, "merge_duplicate_citizens", out_dir)
    groups = connected_components(same_person_links(reg.citizens))
    members = (reg.citizens.select("citizen_id", "status")
               .join(groups.withColumnRenamed("node", "citizen_id"), "citizen_id")
               .select("citizen_id", "status", "component"))
    people = members.groupBy("component").agg(
        F.coalesce(F.min(F.when(F.col("status") == "ACTIVE", F.col("citizen_id"))), F.min("citizen_id")).alias("person_id"),
        F.count("*").alias("records"))
    merged = out.write("merged", members.join(people, "component").select("citizen_id", "person_id", "records"))
    gone = merged.where("citizen_id <> person_id").select("citizen_id", "person_id")
    out.write("citizens", reg.citizens.join(gone, "citizen_id", "left_anti"))
    for table in ("digital_ids", "consent_records", "alerts"):
        moved = reg.table(table).join(gone, "citizen_id", "left").withColumn(
            "citizen_id", F.coalesce("person_id", "citizen_id"))
        out.write(table, conform(moved, table))
    return reg.citizens.select("citizen_id").join(merged, "citizen_id", "left").select(
        "citizen_id", F.coalesce("person_id", "citizen_id").alias("person_id"),
        F.coalesce("records", F.lit(1)).cast("long").alias("records"))


def keyed_token(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a value under a secret, as hex text (NULL stays NULL)."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    first = F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))
    return F.sha2(F.concat(outer, first), 256)


@registry_job
def mask_registry(reg: Registry, secret: str = "open", out_dir: str | None = None) -> DataFrame:
    """Write citizens, credentials, consents and requests for analysts: a token
    stands for each citizen, the same in all tables, and nothing else tells who
    anybody is.  Returns the masked requests.

    Tokens can't be traced back without ``secret``; its default protects nobody."""
    out = output_for(reg, "mask_registry", out_dir)
    token = keyed_token(F.col("citizen_id"), secret).alias("citizen_token")
    birth_year = F.year("date_of_birth").alias("birth_year")
    out.write("citizens", reg.citizens.select(token, birth_year, "registration_date", "status"))
    out.write("digital_ids", reg.digital_ids.select(
        token, "issue_date", "expiry_date", "id_type", "security_level", "is_active"))
    out.write("consent_records", reg.consent_records.select(
        "consent_id", token, "data_category_id", "entity_type", "consent_status", "granted_date", "expiry_date",
        "revoked_date", "consent_level"))
    owners = reg.digital_ids.select("digital_id", "citizen_id")
    masked = (reg.access_requests.join(owners, "digital_id", "left")
              .join(reg.citizens.select("citizen_id", birth_year), "citizen_id", "left")
              .select("request_id", token, "birth_year", "entity_id", "request_date", "data_category", "request_status",
                      F.col("risk_score").cast("double").alias("risk_score"), "approval_date", "access_start_time",
                      "access_end_time"))
    return out.write("access_requests", masked).drop("approval_date", "access_start_time", "access_end_time")
