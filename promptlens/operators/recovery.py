"""What users do after a failed prompt: try on until it works, or leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptlens.functions.expr import epoch_micros, flag
from promptlens.operators.sessions import SESSION_GAP_MINUTES, US_PER_MINUTE


def recovery_by_error(logs: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per error description: failures, how many a success follows in the same session, and how soon.

    A failure is a prompt whose status is not ``Success``; a missing description
    counts as ``No Error``. Only strictly later prompts follow. ``abandoned`` counts
    failures after which the session has no further prompt.

    Rows are ordered only among those of the same user and minute. What comes in later minutes
    is read from a table with one row per user and active minute, so that a
    user with most of the rows is spread over many tasks.
    """
    if gap_minutes < 1:
        raise ValueError("sessions are found by minutes, so the gap must be at least one")
    gap = int(gap_minutes * US_PER_MINUTE)
    ok = F.col("completion_status").eqNullSafe("Success")
    rows = (logs.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
            .select("user_id", F.coalesce("error_description", F.lit("No Error")).alias("error_description"),
                    ok.alias("ok"), epoch_micros("timestamp").alias("us"))
            .withColumn("minute", F.floor(F.col("us") / US_PER_MINUTE))
            .withColumn("success", F.when(F.col("ok"), F.col("us"))))

    user = Window.partitionBy("user_id").orderBy("minute")
    since = F.col("first") - F.lag("last").over(user)
    later = (Window.partitionBy("user_id", "session").orderBy(F.col("minute").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    minutes = (rows.groupBy("user_id", "minute")
               .agg(F.min("us").alias("first"), F.max("us").alias("last"), F.min("success").alias("success"))
               .withColumn("session", F.sum(flag(since.isNull() | (since > gap))).over(user))
               .select("user_id", "minute", F.min("success").over(later).alias("later_success"),
                       F.max("last").over(Window.partitionBy("user_id", "session")).alias("session_end")))

    same_minute = (Window.partitionBy("user_id", "minute").orderBy(F.col("us").desc())
                   .rangeBetween(Window.unboundedPreceding, -1))
    failed = (rows.withColumn("next_success", F.min("success").over(same_minute)).where("NOT ok")
              .join(minutes, ["user_id", "minute"]))
    wait = F.coalesce("next_success", "later_success") - F.col("us")
    return (failed.groupBy("error_description")
            .agg(F.count(F.lit(1)).alias("failures"), F.count(wait).alias("recovered"), F.sum(wait).alias("_wait"),
                 F.count_if(F.col("us") == F.col("session_end")).alias("abandoned"))
            .select("error_description", "failures", "recovered", (F.col("recovered") / F.col("failures")).alias("recovery_rate"),
                    F.when(F.col("recovered") > 0, F.col("_wait") / F.col("recovered") / F.lit(float(US_PER_MINUTE)))
                    .alias("avg_minutes_to_recovery"), "abandoned"))
