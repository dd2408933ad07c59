"""Sequences of prompt categories that many sessions go through."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlens.operators.sessions import sessionize
from promptlens.session import cut_lineage

ANY_LENGTH = (1 << 31) - 1


def session_paths(logs: DataFrame) -> DataFrame:
    """``path`` of every session: its known categories in order of time, then of name.

    Categories are short, and those of one session must fit a task.
    """
    rows = sessionize(logs.where("user_id IS NOT NULL").select("prompt_id", "user_id", "timestamp", "received_at", "prompt_type"))
    step = F.when(F.col("prompt_type").isNotNull(), F.struct("timestamp", "prompt_type"))
    return (rows.groupBy("user_id", "session_number").agg(F.sort_array(F.collect_list(step)).alias("steps"))
            .select("user_id", "session_number", F.col("steps.prompt_type").alias("path")))


def path_patterns(paths: DataFrame, percent: int = 1) -> DataFrame:
    """All lists of two or more categories that at least ``percent`` of all paths hold in this order, gaps allowed.

    Spark's PrefixSpan finds them: it extends frequent patterns one category at a
    time and looks only at what follows them in each path.
    """
    paths = cut_lineage(paths.select("path"))
    long = paths.where(F.size("path") > 1)
    total, candidates = paths.count(), long.count()
    least = max(1, -(-total * percent // 100))
    if candidates < least:
        return paths.sparkSession.createDataFrame([], "pattern string, length int, sessions bigint, share double")
    # half a path less, as the search rounds the share of paths up to a count
    found = PrefixSpan(minSupport=(least - 0.5) / candidates, maxPatternLength=ANY_LENGTH).findFrequentSequentialPatterns(
        long.select(F.transform("path", lambda c: F.array(c)).alias("sequence")))
    # a category is a step of its own, so that steps hold one each
    return found.where(F.size("sequence") > 1).select(
        F.array_join(F.flatten("sequence"), " > ").alias("pattern"), F.size("sequence").alias("length"),
        F.col("freq").alias("sessions"), (F.col("freq") / F.lit(total)).alias("share"))
