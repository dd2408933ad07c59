"""Keeping the BI export up to date while log rows, late ones included, keep arriving.

What is costly is done once per row (text features) or once per user with new
rows (sessions), and stored. A batch stores all rows of the users it touches, and
a user's rows are those of their latest batch, which a small table of users names. Ratings are stored as given, and
each session's ratings as a sum and two counts, since a new row can move the
median that stands for missing ones. Median, A/B values and flags are worked out
when the export is written.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.functions.expr import nan_to_null
from promptlens.operators.cleaning import impute_rating, rating_median
from promptlens.operators.experiments import ab_variant_stats
from promptlens.operators.export import tidy_in_order
from promptlens.operators.sessions import sessionize
from promptlens.plans.pipeline import BI_DATASET_BUILD_SQL, count_texts, describe, describe_in_log
from promptlens.session import new_work_dir
from promptlens.sources.sinks import read_export, write_export
from promptlens.sources.tables import prompt_logs
from promptlens.streaming.common import finished_parts

SESSION_STATE = ["session_number", "prompts_in_session", "session_duration_minutes", "session_rating", "session_ratings",
                 "session_rows", "user_prompts"]


def _batch_path(work: str, batch: str) -> str:
    return os.path.join(work, "rows", f"batch={batch}")


def _users_path(work: str, batch: str) -> str:
    return os.path.join(work, "users", f"batch={batch}")


def _all_rows(spark: SparkSession, work: str, batches: Sequence[str]) -> DataFrame:
    """Every version of every row, with the ``batch`` that stored it."""
    parts = [spark.read.parquet(_batch_path(work, b)).withColumn("batch", F.lit(b)) for b in batches]
    return reduce(DataFrame.union, parts)


def arrived_rows(spark: SparkSession, work: str, batches: Sequence[str]) -> DataFrame:
    """Every log row once, as it arrived: enough for what does not depend on users, without looking for latest versions."""
    return _all_rows(spark, work, batches).where("is_new")


def stored_rows(spark: SparkSession, work: str, batches: Sequence[str]) -> DataFrame:
    """The latest state of all rows that ``batches`` have stored, with their sessions.

    The last batch's table of users, a small one, tells which versions count.
    """
    users = spark.read.parquet(_users_path(work, batches[-1])).select("user_id", "latest")
    return (_all_rows(spark, work, batches).join(users, "user_id", "left")
            .where("user_id IS NULL OR batch = latest").drop("batch", "latest"))


def _store_users(spark: SparkSession, new: DataFrame, work: str, batch: str, last: str | None) -> DataFrame:
    """Store, for every user so far, the ``latest`` batch with their rows and the one ``before`` it."""
    users = new.where("user_id IS NOT NULL").select("user_id").distinct().withColumn("_now", F.lit(batch))
    if last is None:
        users = users.withColumn("_known", F.lit(None).cast("string")).withColumn("_before", F.col("_known"))
    else:
        known = spark.read.parquet(_users_path(work, last)).select(
            "user_id", F.col("latest").alias("_known"), F.col("before").alias("_before"))
        users = known.join(users, "user_id", "full_outer")
    (users.select("user_id", F.coalesce("_now", "_known").alias("latest"),
                  F.when(F.col("_now").isNotNull(), F.col("_known")).otherwise(F.col("_before")).alias("before"))
     .write.mode("overwrite").parquet(_users_path(work, batch)))
    return spark.read.parquet(_users_path(work, batch))


def add_batch(spark: SparkSession, new: DataFrame, work: str, batch: str) -> None:
    """Store the rows of ``new`` together with all earlier rows of the same users.

    Batches are told apart by name and follow each other in the order of their names. One that is
    already stored is left as it is; one that was cut off is stored anew.
    """
    done = finished_parts(spark, os.path.join(work, "rows"), "batch")
    if batch in done:
        return
    if done and batch < done[-1]:
        raise ValueError(f"batch {batch!r} comes after {done[-1]!r}, but its name does not")
    rows = count_texts(new).withColumns({"feedback_rating": nan_to_null("feedback_rating"), "is_new": F.lit(True)})
    users = _store_users(spark, new, work, batch, done[-1] if done else None)
    if done:
        again = users.where((F.col("latest") == batch) & F.col("before").isNotNull()).select("user_id", F.col("before").alias("batch"))
        before = _all_rows(spark, work, done).join(again, ["user_id", "batch"], "left_semi")
        rows = rows.unionByName(before.withColumn("is_new", F.lit(False)).select(*rows.columns))
    (sessionize(rows, rating="feedback_rating").select(*rows.columns, *SESSION_STATE)
     .write.mode("overwrite").parquet(_batch_path(work, batch)))


def dataset_of(rows: DataFrame, arrived: DataFrame) -> DataFrame:
    """The 53-column BI dataset of stored rows in time order: all that depends on the log as a whole, and cheap columns.

    Median and A/B values are read from ``arrived``, which has each log row once without its sessions.
    """
    median = rating_median(arrived)
    stats = ab_variant_stats(describe(impute_rating(arrived, median)))

    def derive(df: DataFrame) -> DataFrame:
        df = df.withColumn("_median", median)
        missing = F.col("session_rows") - F.col("session_ratings")
        total = F.coalesce("session_rating", F.lit(0.0)) + F.coalesce(missing * F.col("_median"), F.lit(0.0))
        counted = F.when(F.col("_median").isNotNull(), F.col("session_rows"))
        df = df.withColumn("avg_session_rating", total / counted)
        return describe_in_log(impute_rating(df, F.col("_median")), stats)

    return tidy_in_order(rows, derive)


def update_export(spark: SparkSession, new: DataFrame, work: str, batch: str) -> DataFrame:
    """Add one batch of log rows and bring the CSV export in ``work`` up to date; returns the export.

    The export equals one built from all rows so far. Applying a batch again, also
    after a stop part way, changes nothing.
    """
    add_batch(spark, new, work, batch)
    done = finished_parts(spark, os.path.join(work, "rows"), "batch")
    dataset = dataset_of(stored_rows(spark, work, done), arrived_rows(spark, work, done))
    path = os.path.join(work, "bi_dataset")
    write_export(dataset, path)
    return read_export(spark, path, dataset.schema)


def bi_dataset_increment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The BI export after the log has arrived month by month.

    With the ``out_dir`` of an earlier run, months that it holds are not added again.
    """
    work = out_dir or new_work_dir(spark, "bi_increment")
    logs = prompt_logs(spark, data_dir)
    month = F.date_format(F.to_date("received_at"), "yyyy-MM")
    months = sorted(r.month for r in logs.select(month.alias("month")).distinct().collect())
    export = None
    for name in months or ["none"]:
        export = update_export(spark, logs.where(month == name), work, name)
    return export


BI_DATASET_INCREMENT_SQL = BI_DATASET_BUILD_SQL
