"""Streaming jobs over the arriving prompt log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptlens.functions.expr import epoch_micros, flag, from_epoch_micros, instant_to_wall, micros_between, nan_to_null
from promptlens.operators.metrics import is_successful
from promptlens.schema import STORED_LOG_SCHEMA
from promptlens.session import new_work_dir
from promptlens.sources.tables import table_path
from promptlens.streaming.common import (
    COMPACT_EVERY, WATERMARK_DELAY, latest_by, not_seen_before, read_changelog, run_to_end, table_stream,
    with_event_time, write_batch_compacting,
    write_batch,
)

US_PER_MINUTE = 60_000_000

# ---------------------------------------------------------------- sessions

ACTIVE_MINUTES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("minute", T.LongType()),
    T.StructField("first_us", T.LongType()),
    T.StructField("last_us", T.LongType()),
    T.StructField("events", T.LongType()),
])


def active_minutes(rows: DataFrame) -> DataFrame:
    """First and last time and number of prompts of every user and minute."""
    us = epoch_micros("timestamp")
    return (rows.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
            .groupBy("user_id", F.floor(us / US_PER_MINUTE).alias("minute"))
            .agg(F.min(us).alias("first_us"), F.max(us).alias("last_us"), F.count(F.lit(1)).alias("events")))


def merge_minutes(log: DataFrame) -> DataFrame:
    """One row per user and minute from those of several batches."""
    return log.groupBy("user_id", "minute").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("events").alias("events"),
        F.max("batch_id").alias("batch_id"))


def sessions_view(minutes: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of merged minutes; with a gap of a minute or more, none starts inside a minute."""
    gap = gap_minutes * US_PER_MINUTE
    w = Window.partitionBy("user_id").orderBy("minute")
    since = F.col("first_us") - F.lag("last_us").over(w)
    numbered = minutes.withColumn("_n", F.sum(flag(since.isNull() | (since > gap))).over(w))
    s = numbered.groupBy("user_id", "_n").agg(F.min("first_us").alias("start_us"), F.max("last_us").alias("last_us"),
                                              F.sum("events").alias("events"))
    return s.select(
        "user_id", from_epoch_micros(F.col("start_us")).alias("session_start"),
        from_epoch_micros(F.col("last_us")).alias("last_event_at"),
        from_epoch_micros(F.col("last_us") + F.lit(gap)).alias("window_end"), "events")


def run_stream_sessions(spark: SparkSession, source: str, work: str,
                        max_files_per_trigger: int | None = None,
                        compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Sessions of all prompts that have arrived, however late.

    What is kept between batches and runs is a table of active minutes. Each batch is
    summed up before anything is stored, so that a user with most of the rows costs no
    task more than others, and no row goes through Python.
    """
    out = os.path.join(work, "active_minutes")
    stream = table_stream(spark, source, STORED_LOG_SCHEMA, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(
        lambda df, b: write_batch_compacting(active_minutes(df), out, b, ACTIVE_MINUTES, merge_minutes, compact_every)),
        os.path.join(work, "checkpoint"))
    return sessions_view(merge_minutes(read_changelog(spark, out, ACTIVE_MINUTES)))


def stream_sessions(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Event-time sessions (30-minute gap) built from the arriving prompt stream.

    A run with the ``work_dir`` of an earlier one goes on where that stopped.
    """
    return run_stream_sessions(spark, table_path(data_dir, "prompt_logs"),
                               work_dir or new_work_dir(spark, "stream_sessions"))


# ---------------------------------------------------------------- hourly KPIs

PAIR_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("events", T.LongType()),
    T.StructField("ok", T.LongType()),
    T.StructField("r_sum", T.DoubleType()),
    T.StructField("r_n", T.LongType()),
])


def hourly_pairs(stream: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Running (clock hour, user) partial KPIs; update mode emits the changed pairs."""
    rows = with_event_time(stream.where(F.col("timestamp").isNotNull()))
    rows = rows.withWatermark("event_time", delay)
    r = nan_to_null("feedback_rating")
    return (rows.groupBy(F.window("event_time", "1 hour").start.alias("window_start"), "user_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(is_successful(F.col("completion_status"))).cast("long").alias("ok"),
                 F.sum(r).alias("r_sum"), F.count(r).alias("r_n")))


def hourly_from_pairs(pairs: DataFrame) -> DataFrame:
    """Hourly KPIs from the latest (hour, user) partials; distinct users are exact."""
    g = pairs.groupBy("window_start").agg(
        F.sum("events").alias("events"), F.count("user_id").alias("users"),
        F.sum("ok").alias("_ok"), F.sum("r_sum").alias("_r"), F.sum("r_n").alias("_rn"))
    return g.select(
        instant_to_wall("window_start").alias("window_start"),
        instant_to_wall(F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "events", "users", (F.col("_ok") / F.col("events")).alias("success_rate"),
        F.when(F.col("_rn") > 0, F.col("_r") / F.col("_rn")).alias("avg_rating"))


def run_stream_hourly_kpis(spark: SparkSession, source: str, work: str,
                           max_files_per_trigger: int | None = None,
                           compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Each batch re-derives only the hours it touched from the newest pair partials;
    periodic compaction keeps that read to one snapshot plus recent batches."""
    pairs_path = os.path.join(work, "pairs")
    results_path = os.path.join(work, "hourly")

    def newest(log: DataFrame) -> DataFrame:
        return latest_by(log, ["window_start", "user_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice, but the state behind it runs once
        write_batch_compacting(batch, pairs_path, batch_id, PAIR_SCHEMA, newest, compact_every)
        touched = batch.select("window_start").distinct()
        current = latest_by(read_changelog(spark, pairs_path, PAIR_SCHEMA).join(touched, "window_start", "left_semi"),
                            ["window_start", "user_id"])
        write_batch(hourly_from_pairs(current), results_path, batch_id)
        batch.unpersist()

    pairs = hourly_pairs(table_stream(spark, source, STORED_LOG_SCHEMA, max_files_per_trigger))
    run_to_end(pairs.writeStream.outputMode("update").foreachBatch(sink),
               os.path.join(work, "checkpoint"))
    results = spark.read.parquet(results_path)
    return latest_by(results, ["window_start"]).drop("batch_id")


def stream_hourly_kpis(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Event-time clock-hour KPIs, re-emitted for every hour that receives rows.

    A run with the ``work_dir`` of an earlier one goes on where that stopped.
    """
    return run_stream_hourly_kpis(spark, table_path(data_dir, "prompt_logs"),
                                  work_dir or new_work_dir(spark, "stream_hourly_kpis"))


# ---------------------------------------------------------------- running A/B


def ab_running(stream: DataFrame) -> DataFrame:
    """Running counts and raw means for v1 and v2 (state: two groups)."""
    rows = stream.where(F.col("prompt_version").isin("v1", "v2"))
    return rows.groupBy("prompt_version").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(is_successful(F.col("completion_status"))).alias("success_rate"),
        F.avg(nan_to_null("feedback_rating")).alias("avg_rating"),
        F.avg(nan_to_null("response_time")).alias("avg_response_time"))


def run_stream_ab(spark: SparkSession, source: str, work: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    out = os.path.join(work, "ab")
    ab = ab_running(table_stream(spark, source, STORED_LOG_SCHEMA, max_files_per_trigger))
    run_to_end(ab.writeStream.outputMode("complete").foreachBatch(
        lambda df, b: write_batch(df, out, b)), os.path.join(work, "checkpoint"))
    res = spark.read.parquet(out)
    last = res.agg(F.max("batch_id")).scalar()
    return res.where(F.col("batch_id") == last).drop("batch_id")


def stream_ab_running(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Continuously updated v1/v2 counts and raw means over the prompt stream.

    A run with the ``work_dir`` of an earlier one goes on where that stopped.
    """
    return run_stream_ab(spark, table_path(data_dir, "prompt_logs"),
                         work_dir or new_work_dir(spark, "stream_ab_running"))


# ---------------------------------------------------------------- de-duplication

def first_arrivals(rows: DataFrame) -> DataFrame:
    """The earliest-received row of each prompt id; rows without one are dropped."""
    arrival = Window.partitionBy("prompt_id").orderBy("received_at")
    return (rows.where(F.col("prompt_id").isNotNull()).withColumn("_arrival", F.row_number().over(arrival))
            .where("_arrival = 1").drop("_arrival"))


def run_stream_dedupe(spark: SparkSession, source: str, work: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """First arrivals of all prompt ids; the stored table itself tells which ids earlier batches have seen."""
    out = os.path.join(work, "first_arrivals")
    stream = table_stream(spark, source, STORED_LOG_SCHEMA, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(
        lambda df, b: write_batch(first_arrivals(not_seen_before(df, out, b, ["prompt_id"])), out, b)),
        os.path.join(work, "checkpoint"))
    return read_changelog(spark, out, STORED_LOG_SCHEMA).drop("batch_id")


def stream_dedupe_prompts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The first arrival of each prompt id, appended exactly once to a stored table.

    A run with the ``work_dir`` of an earlier one goes on where that stopped.
    """
    return run_stream_dedupe(spark, table_path(data_dir, "prompt_logs"),
                             work_dir or new_work_dir(spark, "stream_dedupe_prompts"))


# ---------------------------------------------------------------- late rows

LATE_OUT = T.StructType([
    T.StructField("prompt_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("watermark", T.TimestampNTZType()),
])
ARRIVALS = T.StructType([T.StructField("hour", T.TimestampNTZType()), T.StructField("newest", T.TimestampNTZType())])


def run_stream_late_rows(spark: SparkSession, source: str, work: str, delay: str = "1 hour",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows older than the newest event of all earlier arrival hours, less ``delay``.

    The newest event of each arrival hour is kept between batches, so that the
    result does not depend on how the input falls into files or batches.
    """
    out, seen = os.path.join(work, "late_rows"), os.path.join(work, "arrivals")

    def report(df: DataFrame, batch: int) -> None:
        rows = df.where(F.col("timestamp").isNotNull()).withColumn(
            "hour", F.date_trunc("hour", "received_at").cast("timestamp_ntz"))
        now = rows.groupBy("hour").agg(F.max("timestamp").alias("newest"))
        write_batch(now, seen, batch)
        # One small row per hour of operation.
        hours = (read_changelog(spark, seen, ARRIVALS).where(F.col("batch_id") <= batch)
                 .groupBy("hour").agg(F.max("newest").alias("newest")))
        earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
        marks = hours.select("hour", (F.max("newest").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark"))
        late = rows.join(marks, "hour").where(F.col("timestamp") < F.col("watermark"))
        write_batch(late.select(*LATE_OUT.fieldNames()), out, batch)

    stream = table_stream(spark, source, STORED_LOG_SCHEMA, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(report), os.path.join(work, "checkpoint"))
    res = read_changelog(spark, out, LATE_OUT)
    return res.select("prompt_id", "user_id", "timestamp", "received_at", "watermark",
                      (micros_between(F.col("timestamp"), F.col("watermark")) / F.lit(6e7))
                      .alias("minutes_behind_watermark"), "batch_id")


def stream_late_rows(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows arriving behind a one-hour event-time watermark, as windowed dashboards drop them.

    A run with the ``work_dir`` of an earlier one goes on where that stopped.
    """
    return run_stream_late_rows(spark, table_path(data_dir, "prompt_logs"),
                                work_dir or new_work_dir(spark, "stream_late_rows"))
