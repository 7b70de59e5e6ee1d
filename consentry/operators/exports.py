"""Answer people's right to see what is held about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentry.operators.commands import output_for
from consentry.schemas import key_column
from consentry.sources.registry import Registry, registry_job

SECRET_COLUMNS = ["biometric_hash", "encryption_key"]
LISTS = {"credentials": "digital_ids", "consents": "consent_records", "requests": "access_requests",
         "logs": "access_logs", "alerts": "alerts", "violations": "violations"}


def rows_about(reg: Registry, owners: DataFrame) -> dict[str, DataFrame]:
    """For each list of a citizen's file, its rows with the citizen they belong to.
    ``owners`` names the citizen of each request."""
    entities = reg.authorized_entities.select("entity_id", "entity_name")
    categories = reg.data_categories.select(F.col("category_id").alias("data_category_id"), "category_name")
    named, unnamed = reg.alerts.where("citizen_id IS NOT NULL"), reg.alerts.where("citizen_id IS NULL")
    return {
        "credentials": reg.digital_ids,
        "consents": reg.consent_records.join(categories, "data_category_id", "left"),
        "requests": reg.access_requests.join(entities, "entity_id", "left").join(owners, "request_id"),
        "logs": reg.access_logs.join(owners, "request_id").dropDuplicates(["citizen_id", "log_id"]),
        "alerts": named.unionByName(unnamed.drop("citizen_id").join(owners, "request_id")),
        "violations": reg.violations.join(entities, "entity_id", "left").join(owners, "request_id"),
    }


@registry_job
def export_citizen_files(reg: Registry, out_dir: str | None = None) -> DataFrame:
    """Write one nested document per citizen with every row about them, and
    return the keys of the rows in each.

    An alert about somebody else stays out, even where it names one of the
    citizen's requests.  Credentials go without their secrets.
    """
    out = output_for(reg, "export_citizen_files", out_dir)
    owners = out.write("request_owners", reg.access_requests.select("request_id", "digital_id").join(
        reg.digital_ids.select("digital_id", "citizen_id"), "digital_id").drop("digital_id"))
    files = reg.citizens
    for name, rows in rows_about(reg, owners).items():
        key = key_column(LISTS[name])
        others = [c for c in rows.columns if c not in (key, "citizen_id", *SECRET_COLUMNS)]
        lists = rows.groupBy("citizen_id").agg(F.sort_array(F.collect_list(F.struct(key, *others))).alias(name))
        none = F.array().cast(lists.schema[name].dataType)
        files = files.join(lists, "citizen_id", "left").withColumn(name, F.coalesce(name, none))
    return out.write("citizen_files", files).select(
        "citizen_id", *(F.col(f"{name}.{key_column(table)}").alias(name) for name, table in LISTS.items()))
