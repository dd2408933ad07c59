"""Raw CSV deliveries: ingest, daily delivery report and the end-to-end refresh job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptlens.plans.pipeline import build_bi_export
from promptlens.session import new_work_dir
from promptlens.sources.csv_logs import (
    first_deliveries, parse_log_files, parse_records, timestamp_is_valid,
)
from promptlens.sources.tables import log_files


def log_files_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed prompt records of every delivered file (re-deliveries included).

    Records with an invalid timestamp are stored as ``quarantine`` in ``out_dir``
    (by default a new folder), with file_id, record_no and the raw timestamp.
    """
    good, bad = parse_log_files(log_files(spark, data_dir))
    bad.write.mode("overwrite").parquet(os.path.join(out_dir or new_work_dir(spark, "ingest"), "quarantine"))
    return good


def refresh_export(spark: SparkSession, files: DataFrame, work_dir: str,
                   export_path: str) -> tuple[DataFrame, DataFrame]:
    """Whole job: first deliveries -> parsed records -> BI export at ``export_path``.

    Every step fully overwrites its own output with a deterministic result
    (staged records, quarantine, export), so a run that stops part way,
    or a second run, ends with exactly the same export. Staging the parsed
    records as Parquet also keeps the CSV parse from running again for
    each branch of the BI plan. Returns (export rows, KPI summary row).
    """
    kept = first_deliveries(files)
    good, bad = parse_log_files(kept)
    records_path = os.path.join(work_dir, "records")
    quarantine_path = os.path.join(work_dir, "quarantine")
    good.write.mode("overwrite").parquet(records_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    records = spark.read.parquet(records_path).drop("file_id", "record_no")
    return build_bi_export(records, export_path)


def log_files_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivered raw CSV files to the written 53-column BI export (rows as written).

    A rerun with the same ``out_dir`` replaces its export, KPI row and quarantine.
    """
    work = out_dir or new_work_dir(spark, "log_files_refresh")
    written, _ = refresh_export(spark, log_files(spark, data_dir), work,
                                os.path.join(work, "export"))
    return written


def log_file_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery date: files, re-deliveries, header-only files, records, bad timestamps."""
    files = log_files(spark, data_dir)
    w = Window.partitionBy("file_name").orderBy("delivered_at", "file_id")
    raw = parse_records(files, keep=["file_id"])
    files = files.select("file_id", "delivered_at", (F.row_number().over(w) > 1).alias("_redelivered"))
    per_file = raw.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_records"),
        F.count(F.when(~timestamp_is_valid(F.col("timestamp")), 1)).alias("_invalid"))
    f = files.select("file_id", "delivered_at", "_redelivered").join(per_file, "file_id", "left")
    fresh = ~F.col("_redelivered")
    return f.groupBy(F.to_date("delivered_at").alias("date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("_redelivered"), 1)).alias("redelivered_files"),
        F.count(F.when(F.coalesce(F.col("_records"), F.lit(0)) == 0, 1)).alias("header_only_files"),
        F.coalesce(F.sum(F.when(fresh, F.col("_records"))), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.sum(F.when(fresh, F.col("_invalid"))), F.lit(0)).cast("long")
        .alias("invalid_timestamp_records"))
