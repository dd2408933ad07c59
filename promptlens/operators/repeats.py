"""Prompts that a user asks again at once, in nearly the same words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptlens.functions.expr import epoch_micros, export_string, normalize_text
from promptlens.operators.sessions import SESSION_GAP_MINUTES, US_PER_MINUTE
from promptlens.session import new_work_dir


def word_set(text: str | Column) -> Column:
    """The distinct words of a text, whatever their case and white space; none for an empty text."""
    return F.array_distinct(F.array_remove(F.split(normalize_text(text), " "), ""))


def next_prompt_times(rows: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES) -> DataFrame:
    """Add ``next_us``: the next later time of the same user in ``us``, or null if the session ends before it.

    Rows are ordered only within a minute; a table with one row per user and
    active minute tells when the next one starts.
    """
    rows = rows.withColumn("_minute", F.floor(F.col("us") / US_PER_MINUTE))
    minutes = (rows.groupBy("user_id", "_minute").agg(F.min("us").alias("_first"))
               .select("user_id", "_minute", F.lead("_first").over(Window.partitionBy("user_id").orderBy("_minute")).alias("_following")))
    later = Window.partitionBy("user_id", "_minute").orderBy(F.col("us").desc()).rangeBetween(Window.unboundedPreceding, -1)
    following = F.coalesce("_next", "_following")
    in_session = following - F.col("us") <= int(gap_minutes * US_PER_MINUTE)
    return (rows.withColumn("_next", F.min("us").over(later)).join(minutes, ["user_id", "_minute"])
            .withColumn("next_us", F.when(in_session, following)).drop("_minute", "_next", "_following"))


def asked_again(logs: DataFrame, share: tuple[int, int] = (1, 3)) -> DataFrame:
    """Per prompt version: prompts, and how many the user asked again at the next time in the session.

    Two texts are similar if their common words are at least ``share`` (a
    fraction) of all their words. Prompts without a user are left out; those without
    a timestamp count, but nothing follows them. ``successful_asked_again`` counts
    those that had been answered with success. The words of all prompts are stored, since
    later steps read them more than once, and travel as one text, which is much smaller than an array.
    """
    part, whole = share
    stored = new_work_dir(logs.sparkSession, "asked_again")
    (logs.where("user_id IS NOT NULL").select(
        "user_id", export_string("prompt_version").alias("prompt_version"), epoch_micros("timestamp").alias("us"),
        F.col("completion_status").eqNullSafe("Success").alias("ok"), F.array_join(word_set("prompt_text"), " ").alias("words"))
     .write.parquet(stored))
    rows = logs.sparkSession.read.parquet(stored)
    texts = rows.where("us IS NOT NULL AND words != ''")
    after = texts.select(F.col("user_id").alias("_user"), F.col("us").alias("_us"), F.col("words").alias("_words")).distinct()
    # only prompts that something follows have a time to join on
    asked = next_prompt_times(rows.where("us IS NOT NULL")).where("next_us IS NOT NULL AND words != ''")
    one, other = F.split("words", " "), F.split("_words", " ")
    common = F.size(F.array_intersect(one, other))
    similar = whole * common >= part * (F.size(one) + F.size(other) - common)
    again = (asked.join(after, (F.col("user_id") == F.col("_user")) & (F.col("next_us") == F.col("_us")) & similar, "left_semi")
             .groupBy(F.col("prompt_version").alias("_version"))
             .agg(F.count(F.lit(1)).alias("_again"), F.count_if("ok").alias("_ok")))
    return (rows.groupBy("prompt_version").agg(F.count(F.lit(1)).alias("prompts"))
            .join(again, F.col("prompt_version") == F.col("_version"), "left")
            .select("prompt_version", "prompts", F.coalesce("_again", F.lit(0)).alias("asked_again"),
                    (F.coalesce("_again", F.lit(0)) / F.col("prompts")).alias("asked_again_rate"),
                    F.coalesce("_ok", F.lit(0)).alias("successful_asked_again")))
