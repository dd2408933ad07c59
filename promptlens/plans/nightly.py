"""The nightly job: every source of the prompt log joined into one clean log, exported and summed up."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.operators.quality import dedupe_logs
from promptlens.operators.ratings import merge_ratings
from promptlens.operators.spread import spread_by_id
from promptlens.operators.text import add_text_features
from promptlens.plans.pipeline import TEXTS, export_counted
from promptlens.session import new_work_dir
from promptlens.sources.csv_logs import first_deliveries, parse_records, type_records
from promptlens.sources.tables import log_files, prompt_logs, rating_updates


def delivered_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(log rows, quarantined records) of each file's first delivery; a row was received when its file was."""
    keep = ["file_id", "delivered_at"]
    good, bad = type_records(parse_records(first_deliveries(files), keep=keep), keep=keep)
    return good.withColumnRenamed("delivered_at", "received_at").drop("file_id", "record_no"), bad


def refresh_all(logs: DataFrame, files: DataFrame, updates: DataFrame, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the BI export of stored log, delivered files and late ratings to ``work_dir``; return it and its KPI row.

    Records with an invalid timestamp go to ``quarantine``. Repeats and retries
    are resolved over all sources together, and the latest rating of a prompt counts
    wherever its row came from. Each step replaces its own output with the same
    result, so that a run can stop anywhere and start again. The parsed records and
    the clean log are stored, since later steps read them more than once. The clean log holds
    the features of texts in place of the texts, and repeated prompts are told by their digests.
    """
    spark = logs.sparkSession
    at = {name: os.path.join(work_dir, name) for name in ("records", "quarantine", "clean_log", "export")}
    good, bad = delivered_records(files)
    good.write.mode("overwrite").parquet(at["records"])
    bad.write.mode("overwrite").parquet(at["quarantine"])
    every = logs.unionByName(spark.read.parquet(at["records"]).select(logs.columns))
    digest = F.unhex(F.sha2(F.col("prompt_text").cast("binary"), 256))
    counted = spread_by_id(add_text_features(every).withColumn("prompt_text", digest).drop("prompt_text_clean"))
    clean = merge_ratings(dedupe_logs(counted), updates).drop("rating_updated", "_spread", *TEXTS)
    clean.write.mode("overwrite").parquet(at["clean_log"])
    return export_counted(spark.read.parquet(at["clean_log"]), at["export"])


def nightly_refresh_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """KPI row of the export that joins stored log, delivered CSV files and late ratings.

    A rerun with the same ``out_dir`` replaces its export, KPI row and quarantine.
    """
    _, kpis = refresh_all(prompt_logs(spark, data_dir), log_files(spark, data_dir), rating_updates(spark, data_dir),
                          out_dir or new_work_dir(spark, "nightly_refresh"))
    return kpis
