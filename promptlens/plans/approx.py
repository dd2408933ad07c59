"""Approximate dashboard queries (sketches instead of exact distincts and ranks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.functions.expr import export_string, nan_to_null, normalize_text
from promptlens.operators.approx import misra_gries
from promptlens.sources.tables import prompt_logs

DISTINCT_RSD = 0.005        # HLL++ relative standard deviation
QUANTILE_ACCURACY = 10_000  # GK: rank error about n / accuracy
HEAVY_SHARE = 0.001         # report texts with at least 0.1% of rows
SLACK_SHARE = 0.0005        # ... and none below 0.05%
MG_COUNTERS = 4_000         # Misra-Gries error N / 4001 < 0.05% of N


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and HyperLogLog distinct users per calendar date."""
    f = prompt_logs(spark, data_dir).where(F.col("timestamp").isNotNull())
    return f.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("approx_users"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 response time per device (values of the data)."""
    f = prompt_logs(spark, data_dir)
    rt = nan_to_null("response_time")
    q = F.percentile_approx(rt, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = f.groupBy(export_string("device_type").alias("device_type")).agg(
        F.count(rt).alias("responses"), q.alias("_q"))
    return g.select("device_type", "responses", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows; approximate distinct users, prompt ids and normalised texts."""
    f = prompt_logs(spark, data_dir)
    text = normalize_text("prompt_text")
    return f.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).alias("approx_users"),
        F.approx_count_distinct("prompt_id", DISTINCT_RSD).alias("approx_prompt_ids"),
        F.approx_count_distinct(F.when(text != "", text), DISTINCT_RSD).alias("approx_texts"))


def approx_frequent_prompt_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised texts with at least 0.1% of all rows, with under-estimated counts."""
    f = prompt_logs(spark, data_dir)
    n = f.select(F.count(F.lit(1))).scalar()
    texts = f.select(normalize_text("prompt_text").alias("prompt_text_clean")).where(
        F.col("prompt_text_clean") != "")
    hh = misra_gries(texts, "prompt_text_clean", MG_COUNTERS)
    return hh.where(F.col("approx_count") >= F.lit(SLACK_SHARE) * n).select(
        "prompt_text_clean", F.col("approx_count").alias("approx_events"))
