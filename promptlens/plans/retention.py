"""Which users will come back, learnt from how they behaved before an earlier date."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.operators.metrics import is_successful
from promptlens.session import cut_lineage, new_work_dir
from promptlens.sources.tables import prompt_logs

HORIZON_DAYS = 28
RECENT_DAYS = (7, 14, 28)
FEATURES = ["prompts", "active_days", "days_since_last", "days_since_first", "days_per_visit", "success_rate",
            *[f"{what}_{n}" for what in ("prompts", "days") for n in RECENT_DAYS]]


def daily_activity(logs: DataFrame) -> DataFrame:
    """Prompts and successes of every user and day; rows without a user or a time are left out."""
    return (logs.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
            .groupBy("user_id", F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(is_successful(F.col("completion_status"))).alias("ok")))


def activity_before(daily: DataFrame, cutoff: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row per user seen before ``cutoff``: model inputs from those days, and ``returned``.

    ``returned`` tells whether the user has a row in the ``horizon`` days from the
    cutoff on. Counts are on a log scale.
    """
    day, at = F.col("date"), F.lit(cutoff)
    old = day < at
    recent = {n: old & (day >= F.date_sub(at, n)) for n in RECENT_DAYS}
    users = daily.where(day < F.date_add(at, horizon)).groupBy("user_id").agg(
        F.sum(F.when(old, F.col("n"))).alias("prompts"), F.count_if(old).alias("active_days"),
        F.date_diff(at, F.max(F.when(old, day))).alias("days_since_last"),
        F.date_diff(at, F.min(F.when(old, day))).alias("days_since_first"),
        F.sum(F.when(old, F.col("ok"))).alias("ok"), F.max(day >= at).alias("returned"),
        *[F.coalesce(F.sum(F.when(recent[n], F.col("n"))), F.lit(0)).alias(f"prompts_{n}") for n in RECENT_DAYS],
        *[F.count_if(recent[n]).alias(f"days_{n}") for n in RECENT_DAYS]).where("active_days > 0")
    users = users.withColumns({"success_rate": F.col("ok") / F.col("prompts"),
                               "days_per_visit": F.col("days_since_first") / F.col("active_days")})
    return users.select("user_id", "returned", *[
        (F.col(c) if c == "success_rate" else F.log1p(F.col(c).cast("double"))).alias(c) for c in FEATURES])


def train_return_model(daily: DataFrame, cutoff: dt.date, path: str, horizon: int = HORIZON_DAYS) -> bool:
    """Fit on the cutoff one horizon earlier, so that nothing from ``cutoff`` on is seen, and save to ``path``.

    False, and nothing is saved, if no user was active before that earlier cutoff.
    """
    examples = activity_before(daily.where(F.col("date") < F.lit(cutoff)), cutoff - dt.timedelta(horizon), horizon)
    examples = cut_lineage(examples.withColumn("label", F.col("returned").cast("double")))
    if examples.isEmpty():
        return False
    Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        LogisticRegression(maxIter=50, regParam=0.01),
    ]).fit(examples).write().overwrite().save(path)
    return True


def user_return_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every user's chance to come back within the last 28 days of the log, and whether they did.

    The model sees only earlier days. It is saved as ``model`` in ``out_dir``, by
    default a new folder, for scoring later logs. If the log is too short to
    learn from, the chance rises with the number of prompts.
    """
    daily = cut_lineage(daily_activity(prompt_logs(spark, data_dir)))
    latest = daily.agg(F.max("date")).first()[0]
    cutoff = (latest or dt.date(1970, 1, 1)) - dt.timedelta(HORIZON_DAYS - 1)
    path = os.path.join(out_dir or new_work_dir(spark, "user_return_model"), "model")
    users = activity_before(daily, cutoff)
    if train_return_model(daily, cutoff, path):
        users = PipelineModel.load(path).transform(users)
        chance = vector_to_array("probability")[1]
    else:
        chance = F.col("prompts") / (1 + F.col("prompts"))
    return users.select("user_id", "returned", chance.alias("return_probability"))
