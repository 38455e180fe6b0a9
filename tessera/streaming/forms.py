"""Install-request form submissions: validation, due-date routing and the stream workflow.

A submission needs an email and a real ``yyyy-MM-dd`` install date.  Valid
ones whose date is at most a week after ``now`` (past dates too) get a
scheduling message in the outbox; the rest of the valid ones wait, and
rejects go to a quarantine table with their reason.  As a stream, a
redelivered submission id is dropped against the ids seen in all earlier
batches (checkpointed state), and outputs are written per batch idempotently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalar import strip
from tessera.session import save_table, source_tag
from tessera.operators.text import render
from tessera.sources.tables import SCHEMAS
from tessera.streaming.sinks import read_batches, register, run_available, stream_dirs, stream_source, write_batch

FORM_SCHEMA = SCHEMAS["install_requests"]

# The scheduling message; {email} and {install_date} are filled per submission.
NOTICE_TEMPLATE = ("your installation will be scheduled on the preferred installation date\n"
                   "Contact: {email}\npreferred installation date:{install_date}")

VALIDATED_SCHEMA = T.StructType([
    T.StructField("submission_id", T.StringType()), T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("email", T.StringType()), T.StructField("install_date", T.DateType()),
    T.StructField("status", T.StringType()), T.StructField("reason", T.StringType())])
NOTICE_SCHEMA = T.StructType([
    T.StructField("submission_id", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("install_date", T.DateType()), T.StructField("message", T.StringType())])


def parse_install_date(c: Column) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd`` (after trimming), else null."""
    t = strip(c)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def rejection() -> Column:
    """Why a submission is rejected; null for a valid one."""
    email, raw_date = strip(F.col("email_address")), F.col("preferred_install_date")
    return (F.when(email.isNull() | (email == ""), F.lit("missing email"))
            .when(raw_date.isNull() | (strip(raw_date) == ""), F.lit("missing install date"))
            .when(parse_install_date(raw_date).isNull(), F.lit("bad install date")))


def validate(forms: DataFrame) -> DataFrame:
    """Status and reason for every submission (no de-duplication here)."""
    return (forms.select("submission_id", "submitted_at", strip("email_address").alias("email"),
                         parse_install_date(F.col("preferred_install_date")).alias("install_date"),
                         rejection().alias("reason"))
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit("valid"))
                        .otherwise(F.lit("rejected")))
            .select("submission_id", "submitted_at", "email", "install_date", "status", "reason"))


def due_notices(validated: DataFrame, now: dt.datetime, days: int = 7) -> DataFrame:
    """Scheduling messages for valid submissions due within ``days`` of ``now`` (past included)."""
    limit = F.lit((now + dt.timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    due = validated.filter((F.col("status") == "valid")
                           & (F.col("install_date").cast("timestamp_ntz") <= limit))
    message = render(NOTICE_TEMPLATE, {"email": F.col("email"),
                                       "install_date": F.date_format("install_date", "yyyy-MM-dd")})
    return due.select("submission_id", "email", "install_date", message.alias("message"))


def unique_submissions(forms: DataFrame) -> DataFrame:
    """One row per submission id (redeliveries are identical copies)."""
    return forms.dropDuplicates(["submission_id"])


def notice_stream(spark: SparkSession, source: str, now: dt.datetime,
                  outbox: str = "install_outbox", quarantine: str = "install_quarantine",
                  max_files_per_trigger: int | None = None, fail_after_batch=None) -> DataFrame:
    """The whole form workflow over a stream; returns the outbox table.

    ``dropDuplicates`` keeps the submission ids seen so far in the
    checkpointed state store, so a redelivery in any later batch is dropped.
    Which notices are due depends on ``now``, so each ``now`` has a checkpoint
    and an outbox of its own.
    """
    moment = f"{now:%Y%m%dT%H%M%S}"
    checkpoint, out = stream_dirs(spark, f"install_notices_{moment}", source)
    outbox_dir, quarantine_dir = out + "/outbox", out + "/quarantine"
    forms = unique_submissions(stream_source(spark, source, FORM_SCHEMA, max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate(batch).persist()
        write_batch(due_notices(checked, now), outbox_dir, batch_id)
        write_batch(checked.filter(F.col("status") == "rejected"), quarantine_dir, batch_id)
        checked.unpersist()
        if fail_after_batch is not None and batch_id == fail_after_batch:
            raise RuntimeError(f"stopped after writing batch {batch_id}")

    run_available(forms, checkpoint, handle)
    tag = f"{source_tag(source)}_{moment}"
    register(spark, f"{quarantine}_{tag}", quarantine_dir, VALIDATED_SCHEMA)
    return register(spark, f"{outbox}_{tag}", outbox_dir, NOTICE_SCHEMA)


SEEN_SCHEMA = T.StructType([
    T.StructField("submission_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("form_mode", T.StringType()), T.StructField("is_valid", T.BooleanType()),
    T.StructField("batch_id", T.LongType())])


def daily_counts_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid and rejected submissions per day and form mode, each submission counted once.

    A batch writes the submissions that no earlier batch has seen, and only
    reads what batches before it wrote, so a replayed batch gives the same.
    The watermark reports how far the stream has come; no operator drops rows
    behind it, so late submissions correct their day.
    """
    checkpoint, out = stream_dirs(spark, "install_daily_counts", source)
    forms = (stream_source(spark, source, FORM_SCHEMA, max_files_per_trigger)
             .withColumn("event_time", F.col("submitted_at").cast("timestamp"))  # watermarks need a time with a zone
             .withWatermark("event_time", "1 day"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = read_batches(batch.sparkSession, out, SEEN_SCHEMA).filter(F.col("batch_id") < batch_id)
        fresh = (unique_submissions(batch)
                 .join(seen.select(F.col("submission_id").alias("old")),
                       F.col("submission_id").eqNullSafe(F.col("old")), "left_anti"))
        write_batch(fresh.select("submission_id", F.col("submitted_at").cast("date").alias("day"), "form_mode",
                                 rejection().isNull().alias("is_valid")), out, batch_id)

    run_available(forms, checkpoint, handle)
    counts = read_batches(spark, out, SEEN_SCHEMA).groupBy("day", "form_mode").agg(
        F.count_if("is_valid").alias("valid"), F.count_if(~F.col("is_valid")).alias("rejected"))
    return save_table(counts, f"install_daily_counts_{source_tag(source)}")
