"""The whole citizen feed: registrations, status and contact changes, grants and revocations.

Each command meets the registry as all earlier commands left it.  Registrations
and contact changes compete for national ids and e-mails and are settled
together, group by group.  All other commands need only know whether their
citizen exists at their turn.  A command can name a person whom the feed itself
registers; such a person's key depends on how many registrations before were
accepted, so the settling is repeated until those keys stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consentry.functions.keys import number_by_value
from consentry.operators.addresses import settle_addresses
from consentry.operators.citizen_changes import (CITIZEN_STATUSES, CONTACT_FIELDS, contact_rule_broken,
                                                 registration_checks, apply_consents, consent_commands,
                                                 first_credentials, registered_people, registration_keys,
                                                 registration_requests, status_change_logs, status_log_rows,
                                                 status_transitions, suspension_alerts)
from consentry.operators.commands import commands_of_frame, conform, largest_key, output_for
from consentry.plans.common import wanted
from consentry.schemas import KEY_START
from consentry.sources.registry import Registry, registry_job, stored

REGISTER, SET_STATUS, UPDATE_CONTACT, GRANT, REVOKE = KINDS = [
    "REGISTER", "SET_STATUS", "UPDATE_CONTACT", "GRANT", "REVOKE"]
ID_TYPES = ["NATIONAL", "PASSPORT", "REFUGEE"]


def _is(*kinds: str) -> Column:
    return F.col("command_type").isin(*kinds)


def registrations(cmds: DataFrame) -> DataFrame:
    """Registrations with the errors that no other row can change, and whether
    the credential asked for is of a known type."""
    checked = registration_checks(cmds.where(_is(REGISTER)))
    checked = checked.withColumn("id_type", F.coalesce("id_type", F.lit("NATIONAL")))
    return checked.withColumn("takes", F.col("id_type").isin(*ID_TYPES))


def born_by(named: DataFrame, accepted: DataFrame, base: int) -> DataFrame:
    """For commands that name a person registered before them, the command that
    registered the person."""
    keys = number_by_value(accepted.select(F.col("command_seq").alias("registered_by")), "registered_by", "_n")
    keys = keys.select("registered_by", (F.col("_n") + base).alias("citizen_id"))
    return named.join(keys, "citizen_id").where("registered_by < command_seq").select("command_seq", "registered_by")


def settle_people(reg: Registry, regs: DataFrame, others: DataFrame, base: int) -> tuple[DataFrame, DataFrame]:
    """(command_seq, error) of registrations and contact changes that compete for
    ids and e-mails, and who of the named people the feed registers before."""
    fine = regs.where("error IS NULL")
    asked = registration_requests(fine).drop("takes").join(fine.select("command_seq", "takes"), "command_seq")
    moves = others.where(_is(UPDATE_CONTACT) & F.col("email").isNotNull() & ~contact_rule_broken())
    named = stored(others.where(~F.col("known") & (F.col("citizen_id") > base)).select("command_seq", "citizen_id"),
                   "named")
    born = stored(born_by(named, fine.where("takes"), base), "born")
    while True:
        person = F.when(F.col("known"), F.col("citizen_id")).otherwise(-F.col("registered_by"))
        contacts = moves.join(born, "command_seq", "left").select(
            "command_seq", person.alias("person"), F.lit(None).cast("string").alias("national_id"), "email",
            F.lit(True).alias("takes")).where("person IS NOT NULL")
        settled = stored(settle_addresses(reg.citizens, asked.unionByName(contacts)), "people")
        accepted = fine.where("takes").join(settled.where("error IS NULL"), "command_seq", "left_semi")
        now = stored(born_by(named, accepted, base), "born")
        if now.exceptAll(born).isEmpty() and born.exceptAll(now).isEmpty():
            return settled, born
        born = now


def with_changes(people: DataFrame, accepted: DataFrame) -> DataFrame:
    """citizens with accepted status and contact commands applied: the last value
    given for each field, and the stamps of the last command."""
    seq = F.col("command_seq")
    fields = {"status": F.when(_is(SET_STATUS), F.col("new_status"))}
    fields |= {c: F.when(_is(UPDATE_CONTACT), F.col(c)) for c in CONTACT_FIELDS}
    last = accepted.groupBy("citizen_id").agg(
        *(F.max_by(value, F.when(value.isNotNull(), seq)).alias(f"_{name}") for name, value in fields.items()),
        F.max_by("command_ts", seq).alias("_modified_date"), F.max_by("actor", seq).alias("_modified_by"))
    joined = people.join(last, "citizen_id", "left")
    changed = [*fields, "modified_date", "modified_by"]
    return joined.select(*(F.coalesce(f"_{c}", c).alias(c) if c in changed else c for c in people.columns))


@registry_job
def apply_citizen_feed(reg: Registry, out_dir: str | None = None) -> DataFrame:
    """Apply the citizen feed in command order; one outcome row per command.

    Writes citizens, digital_ids and consent_records as the feed leaves them,
    and the new alerts and logs.
    """
    out = output_for(reg, "apply_citizen_feed", out_dir)
    cmds = commands_of_frame(reg.citizen_commands.where(_is(*KINDS)))
    known = wanted(reg.citizens, cmds, "citizen_id").select("citizen_id", F.lit(True).alias("_known"))
    cmds = out.write("commands", cmds.join(known, "citizen_id", "left")
                     .withColumn("known", F.coalesce("_known", F.lit(False))).drop("_known"))
    regs, others = out.write("registrations", registrations(cmds)), cmds.where(~_is(REGISTER))
    base = largest_key(reg.citizens, "citizen_id", KEY_START.get("citizens", 1))
    settled, born = settle_people(reg, regs, others, base)
    settled = settled.withColumnRenamed("error", "_settled")

    refused = F.coalesce("error", "_settled", F.when(~F.col("takes"), F.lit("INVALID_ROW")))
    regs = out.write("checked_registrations", regs.join(settled, "command_seq", "left").withColumn("error", refused))
    others = (others.join(settled, "command_seq", "left").join(born, "command_seq", "left")
              .withColumn("there", F.col("known") | F.col("registered_by").isNotNull()))
    consents = consent_commands(reg, others.where(_is(GRANT, REVOKE)), F.col("there"))
    status_code = F.when(~F.coalesce(F.col("new_status").isin(*CITIZEN_STATUSES), F.lit(False)), F.lit("-20001")) \
        .when(~F.col("there"), F.lit("-20002"))
    contact_error = F.when(~F.col("there"), F.lit("NOT_FOUND")) \
        .when(contact_rule_broken(), F.lit("INVALID_ROW")).otherwise(F.col("_settled"))
    changes = out.write("checked_changes", others.where(_is(SET_STATUS, UPDATE_CONTACT)).withColumn(
        "error", F.when(_is(SET_STATUS), status_code).otherwise(contact_error)))
    consents = out.write("checked_consents", consents.withColumn("error", F.col("error_code").cast("string")))

    keyed = out.write("registered", registration_keys(reg, regs.where("error IS NULL")))
    accepted = changes.where("error IS NULL")
    people = reg.citizens.unionByName(registered_people(keyed))
    out.write("citizens", with_changes(people, accepted))
    statuses = accepted.where(_is(SET_STATUS))
    off = statuses.where("new_status <> 'ACTIVE'").select("citizen_id").distinct().withColumn("_off", F.lit("N"))
    ids = reg.digital_ids.unionByName(first_credentials(keyed, F.col("id_type")))
    out.write("digital_ids", conform(ids.join(off, "citizen_id", "left").withColumn(
        "is_active", F.coalesce("_off", "is_active")), "digital_ids"))
    moves = status_transitions(reg.with_tables(citizens=people), statuses.withColumn(
        "error_code", F.lit(None).cast("int")))
    out.write("new_logs", status_log_rows(reg, status_change_logs(moves)))
    out.write("new_alerts", suspension_alerts(reg, statuses))
    granted = apply_consents(reg, out, consents.where("error IS NULL"))

    every = ["command_seq", "command_type", "error", "citizen_id"]
    new = regs.drop("citizen_id", "id_type").join(keyed.select("command_seq", "citizen_id", "id_type"),
                                                  "command_seq", "left").select(*every, "id_type")
    outcomes = new.unionByName(changes.select(every), allowMissingColumns=True).unionByName(
        consents.join(granted, "command_seq", "left").select(*every, "consent_id", "revoked_count"),
        allowMissingColumns=True)
    return out.write("outcomes", outcomes.select(
        "command_seq", "command_type", F.col("error").isNull().alias("ok"), "error", "citizen_id", "id_type",
        "consent_id", "revoked_count"))
