"""Late rating updates: pick each prompt's winning update and merge it in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlens.operators.spread import SPREAD, spread_left_join


def winning_updates(updates: DataFrame) -> DataFrame:
    """One row per prompt id: the update with the latest ``rated_at``, ties to the largest id.

    Identical update rows count once. ``max`` over a (rated_at, update_id,
    ...) struct is a partial aggregate, so a prompt with many updates
    costs one small record per task.
    """
    u = updates.distinct()
    best = F.max(F.struct("rated_at", "update_id", "feedback_rating", "source")).alias("w")
    return (u.groupBy("prompt_id")
            .agg(best, F.count_distinct("update_id").alias("updates"))
            .select("prompt_id", "w.update_id", "w.rated_at", "w.feedback_rating", "w.source",
                    "updates"))


def merge_ratings(logs: DataFrame, updates: DataFrame) -> DataFrame:
    """Every log row; where its prompt id has a winning update, that update's rating.

    A withdrawn rating (NULL) also replaces the logged one. ``rating_updated``
    marks the rows that had a winner. Rows of ``spread_by_id`` that already lie together by prompt id
    are not shuffled again.
    """
    w = winning_updates(updates).select(
        "prompt_id", F.col("feedback_rating").alias("_new_rating"), F.lit(True).alias("_hit"))
    if SPREAD in logs.columns:
        j = logs.join(w.withColumn(SPREAD, F.xxhash64("prompt_id")), ["prompt_id", SPREAD], "left")
    else:
        j = spread_left_join(logs, w, "prompt_id", parts=4)
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = j.withColumns({
        "feedback_rating": F.when(hit, F.col("_new_rating")).otherwise(F.col("feedback_rating")),
        "rating_updated": hit,
    })
    return out.select(*logs.columns, "rating_updated")


def orphan_updates(logs: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct updates whose prompt id matches no logged prompt."""
    ids = logs.where(F.col("prompt_id").isNotNull()).select("prompt_id").distinct()
    return updates.distinct().join(ids, "prompt_id", "left_anti")


def update_summary(updates: DataFrame, logs: DataFrame) -> DataFrame:
    """Per source: updates, prompts, withdrawals, mean new rating and orphan updates."""
    ids = (logs.where(F.col("prompt_id").isNotNull()).select("prompt_id").distinct()
           .withColumn("_known", F.lit(True)))
    u = updates.distinct().join(ids, "prompt_id", "left")
    r = F.col("feedback_rating")
    return u.groupBy("source").agg(
        F.count_distinct("update_id").alias("updates"),
        F.count_distinct("prompt_id").alias("prompts"),
        F.count_distinct(F.when(r.isNull(), F.col("update_id"))).alias("withdrawn"),
        F.avg(r).alias("avg_rating"),
        F.count_distinct(F.when(F.col("_known").isNull(), F.col("update_id")))
        .alias("orphan_updates"))
