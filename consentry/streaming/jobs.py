"""Structured Streaming jobs over arriving requests and submission commands.

* ``start_audit_and_alerts``: for every arriving request, the ATTEMPT audit
  log and, at risk >= 0.70, the UNUSUAL_PATTERN alert.  Stateless, so no
  row is ever late; the alert branch is a stream-static join to the
  credentials.  Two file sinks, each with its own checkpoint, give
  exactly-once output across restarts.
* ``start_daily_metrics``: the per-day, per-organisation request aggregate,
  as a one-day tumbling window per organisation with a one-day watermark.
  ``reconcile_daily_metrics`` recomputes from the table only the days whose
  streamed totals disagree with it (rows that came behind the watermark,
  windows still open), so the result equals a full rebuild.
* ``start_request_admission``: submission commands admitted, scored and
  decided micro-batch by micro-batch.  History is the stored requests plus
  the requests admitted by earlier micro-batches; each micro-batch writes
  its outputs under its own batch id, overwriting them on a replay, so a
  replayed batch leaves one copy and never sees its own output as history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from consentry.functions.keys import assign_new_keys
from consentry.operators.commands import conform
from consentry.operators.history import DEFAULT_BLOCK_SEQS
from consentry.operators.requests import (SUBMIT_FIELDS, admitted_request_rows, attempt_logs,
                                          decide_submissions, high_risk_alert_rows,
                                          submission_outcomes)
from consentry.plans.analytics import daily_metric_aggs, daily_metrics
from consentry.schemas import KEY_START, SCHEMAS
from consentry.sources.registry import Registry, blanks_to_null, shared_folder

WATERMARK = "1 day"


def read_stream(spark: SparkSession, source: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _writer(df: DataFrame, checkpoint: str, available_now: bool, mode: str = "append"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


def _read_sink(spark: SparkSession, path: str, table: str | None = None) -> DataFrame | None:
    """A file sink (or batch-id partitioned folder) read in batch; None when absent."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


# ---------------------------------------------------------------- audit and alerts

def start_audit_and_alerts(spark: SparkSession, source: str, digital_ids: DataFrame,
                           folder: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the log and alert streams over requests arriving in ``source``.

    Logs go to ``folder/logs`` and alerts to ``folder/alerts``; checkpoints
    to ``folder/_checkpoints``.  Log and alert keys are handed out when the
    sinks are merged into the stored tables.
    """
    requests = read_stream(spark, source, "access_requests")
    logs = attempt_logs(requests)
    alerts = high_risk_alert_rows(requests, digital_ids)
    return [
        _writer(logs, f"{folder}/_checkpoints/logs", available_now)
        .format("parquet").start(f"{folder}/logs"),
        _writer(alerts, f"{folder}/_checkpoints/alerts", available_now)
        .format("parquet").start(f"{folder}/alerts"),
    ]


def audit_and_alerts_result(spark: SparkSession, folder: str) -> DataFrame:
    """One row per logged request: its ATTEMPT log and alert severity (NULL
    when it raised none), read back from the two sinks."""
    logs = spark.read.parquet(f"{folder}/logs")
    alerts = _read_sink(spark, f"{folder}/alerts")
    if alerts is None:
        alerts = spark.createDataFrame([], "request_id long, severity string")
    return logs.join(alerts.select("request_id", F.col("severity").alias("alert_severity")),
                     "request_id", "left").select(
        "request_id", "action_type", "action_timestamp", "action_by", "action_result",
        "alert_severity")


# ---------------------------------------------------------------- daily metrics

def streaming_daily_metrics(requests: DataFrame) -> DataFrame:
    """The daily aggregate over a request stream: one-day tumbling windows
    per organisation, closed one day behind the latest request seen."""
    timed = (requests.withColumn("_event_time", F.col("request_date").cast("timestamp"))
             .withWatermark("_event_time", WATERMARK))
    daily = timed.groupBy(F.window("_event_time", "1 day").alias("_window"), "entity_id") \
        .agg(*daily_metric_aggs())
    return daily.select(F.to_date(F.col("_window.start")).alias("access_day"), "entity_id",
                        "total", "approved", "denied", "pending", "avg_risk", "max_risk",
                        "min_risk")


def start_daily_metrics(spark: SparkSession, source: str, folder: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the daily aggregate stream; closed windows are appended to
    ``folder/daily``."""
    requests = read_stream(spark, source, "access_requests")
    return (_writer(streaming_daily_metrics(requests), f"{folder}/_checkpoints/daily",
                    available_now).format("parquet").start(f"{folder}/daily"))


def reconcile_daily_metrics(requests: DataFrame, streamed: DataFrame | None) -> DataFrame:
    """The daily aggregate of ``requests``: the streamed rows of every day
    whose requests they account for in full, by number and status; recomputed
    rows for the other days (late rows dropped behind the watermark, open
    windows, requests reviewed since)."""
    if streamed is None:
        return daily_metrics(requests)
    status = F.col("request_status")
    per_day = requests.groupBy(F.to_date("request_date").alias("access_day")).agg(F.struct(
        F.count(F.lit(1)), *(F.count_if(status == s) for s in ("APPROVED", "DENIED", "PENDING")))
        .alias("_now"))
    seen = streamed.groupBy("access_day").agg(F.struct(
        *(F.sum(c) for c in ("total", "approved", "denied", "pending"))).alias("_seen"))
    stale = (per_day.join(seen, "access_day", "full")
             .where(~F.to_json("_now").eqNullSafe(F.to_json("_seen")))
             .select("access_day"))
    recomputed = daily_metrics(requests.join(
        stale.withColumnRenamed("access_day", "_day"),
        F.to_date("request_date") == F.col("_day"), "left_semi"))
    kept = streamed.join(stale, "access_day", "left_anti")
    cols = ["access_day", "entity_id", "total", "approved", "denied", "pending", "avg_risk",
            "max_risk", "min_risk"]
    return kept.select(*cols).unionByName(recomputed.select(*cols))


# ---------------------------------------------------------------- request admission

def _batches_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    df = _read_sink(spark, path)
    return None if df is None else df.where(F.col("batch_id") < batch_id)


def admit_batch(reg: Registry, batch: DataFrame, batch_id: int, folder: str,
                block_seqs: int = DEFAULT_BLOCK_SEQS, match_entity_type: bool = False) -> None:
    """Admit, score and decide the SUBMIT commands of one micro-batch.

    Commands already decided by an earlier micro-batch (resent copies) are
    skipped.  Outputs are written to ``<folder>/<output>/batch_id=<id>``
    with overwrite, so a replay of the same batch replaces its own rows.
    """
    spark = batch.sparkSession
    cmds = (blanks_to_null(batch.where(F.col("command_type") == "SUBMIT"))
            .dropDuplicates(["command_seq"]).select(*SUBMIT_FIELDS))
    decided_before = _batches_before(spark, f"{folder}/outcomes", batch_id)
    if decided_before is not None:
        # Only outcomes in this batch's range of numbers are read again.
        low, high = cmds.agg(F.min("command_seq"), F.max("command_seq")).first()
        decided_before = decided_before.where(F.col("command_seq").between(low, high))
        cmds = cmds.join(decided_before.select("command_seq"), "command_seq", "left_anti")
    admitted_before = _batches_before(spark, f"{folder}/requests", batch_id)
    hist_cols = ["request_id", "entity_id", "digital_id", "request_date", "request_status"]
    history = reg.access_requests.select(*hist_cols)
    if admitted_before is not None:
        history = history.unionByName(admitted_before.select(*hist_cols))

    # Decide once (reliable checkpoint) so that every output agrees.
    shared_folder(spark)
    decided = decide_submissions(reg, cmds, history, block_seqs,
                                 match_entity_type).checkpoint(eager=True)
    top = history.agg(F.max("request_id")).first()[0]
    base = int(top) if top is not None else KEY_START["access_requests"] - 1
    keyed = assign_new_keys(decided.where(F.col("error").isNull()).select("command_seq"),
                            "command_seq", base, "request_id")
    decided = decided.join(keyed, "command_seq", "left")

    def put(name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{folder}/{name}/batch_id={batch_id}")

    requests = admitted_request_rows(decided)
    put("requests", conform(requests, "access_requests"))
    put("logs", attempt_logs(requests))
    put("alerts", high_risk_alert_rows(requests, reg.digital_ids))
    put("outcomes", submission_outcomes(decided))


def start_request_admission(reg: Registry, source: str, folder: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                            block_seqs: int = DEFAULT_BLOCK_SEQS,
                            match_entity_type: bool = False) -> StreamingQuery:
    """Start admitting submission commands arriving in ``source``, one
    micro-batch at a time in arrival order."""
    commands = read_stream(reg.spark, source, "request_commands", max_files_per_trigger)

    def run(batch: DataFrame, batch_id: int) -> None:
        admit_batch(reg, batch, batch_id, folder, block_seqs, match_entity_type)

    w = commands.writeStream.foreachBatch(run).option("checkpointLocation",
                                                     f"{folder}/_checkpoints/admission")
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def admission_result(spark: SparkSession, folder: str) -> DataFrame:
    """Every decided submission, read back from the outcome folders."""
    return spark.read.parquet(f"{folder}/outcomes").select(
        "command_seq", "ok", "error", "request_id", "risk_score", "request_status")
