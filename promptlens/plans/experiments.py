"""A/B queries: overall, per group, cumulative by day, against the version
catalog, plus sentiment and rating mixes per version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptlens.functions.expr import export_string, nan_to_null
from promptlens.operators import experiments as ab
from promptlens.operators.cleaning import impute_rating
from promptlens.operators.metrics import is_successful, sentiment_category
from promptlens.plans import sql_parts as q
from promptlens.plans.features import engagement_frame
from promptlens.sources.tables import prompt_logs, prompt_versions


def _rated_ok(logs: DataFrame) -> DataFrame:
    return impute_rating(logs).withColumn("is_successful", is_successful(F.col("completion_status")))


def ab_variant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """v1 against v2 on rating, success, latency and engagement, with lifts and verdict."""
    return ab.ab_variant_stats(engagement_frame(prompt_logs(spark, data_dir)))


def ab_significance_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is v2's success rate different from v1's? Two-proportion z-test with a 95% interval."""
    logs = prompt_logs(spark, data_dir)
    return ab.success_rate_test(logs.select(
        "prompt_version", is_successful(F.col("completion_status")).alias("is_successful")))


def ab_stats_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """v1 against v2 inside each declared user segment."""
    return ab.ab_stats_by(_rated_ok(prompt_logs(spark, data_dir)), "user_segment")


def ab_stats_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """v1 against v2 inside each device type."""
    return ab.ab_stats_by(_rated_ok(prompt_logs(spark, data_dir)), "device_type")


def ab_stats_by_prompt_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """v1 against v2 inside each prompt category."""
    return ab.ab_stats_by(_rated_ok(prompt_logs(spark, data_dir)), "prompt_type")


def ab_cumulative_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running v1 against v2 comparison over all prompts up to each date."""
    return ab.ab_cumulative_daily(_rated_ok(prompt_logs(spark, data_dir)))


def ab_versions_vs_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live treatment of the version catalog against control, in its live window."""
    return ab.versions_vs_control(_rated_ok(prompt_logs(spark, data_dir)),
                                  prompt_versions(spark, data_dir))


def sentiment_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean rating* and success rate per (version, sentiment class)."""
    rows = _rated_ok(prompt_logs(spark, data_dir))
    return (rows.groupBy(export_string("prompt_version").alias("prompt_version"),
                         sentiment_category(F.col("sentiment_score")).alias("sentiment_category"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.avg("feedback_rating").alias("avg_rating"),
                 F.avg("is_successful").alias("success_rate")))


def rating_distribution_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rating distribution (missing included) per exported version."""
    rows = prompt_logs(spark, data_dir)
    counts = (rows.groupBy(export_string("prompt_version").alias("prompt_version"),
                           nan_to_null("feedback_rating").alias("rating"))
              .agg(F.count(F.lit(1)).alias("events")))
    total = F.sum("events").over(Window.partitionBy("prompt_version"))
    return counts.withColumn("share", F.col("events") / total)


AB_VARIANT_STATS_SQL = f"""WITH {q.FEATURED},
s AS (SELECT {q.version_sums('v1', 'v1', True)}, {q.version_sums('v2', 'v2', True)} FROM featured),
m AS (SELECT {q.version_means(True)} FROM s)
SELECT v1_avg_rating, v2_avg_rating, v1_success_rate, v2_success_rate,
       v1_avg_response_time, v2_avg_response_time, v1_avg_engagement, v2_avg_engagement,
       {q.lifts()} AS ab_test_result
FROM m"""


def _ab_by_sql(dim: str) -> str:
    return f"""WITH {q.RATED},
s AS (SELECT {q.exported(dim)} AS {dim}, {q.version_sums('v1', 'v1')}, {q.version_sums('v2', 'v2')}
      FROM rated GROUP BY 1),
m AS (SELECT {dim}, v1_events, v2_events, {q.version_means()} FROM s)
SELECT {dim}, v1_events, v2_events, v1_avg_rating, v2_avg_rating, v1_success_rate, v2_success_rate,
       {q.lifts()} AS ab_test_result
FROM m"""


AB_STATS_BY_SEGMENT_SQL = _ab_by_sql("user_segment")
AB_STATS_BY_DEVICE_SQL = _ab_by_sql("device_type")
AB_STATS_BY_PROMPT_TYPE_SQL = _ab_by_sql("prompt_type")

AB_CUMULATIVE_DAILY_SQL = f"""WITH {q.RATED},
d AS (SELECT CAST(timestamp AS DATE) AS date, {q.version_sums('v1', 'v1')},
             {q.version_sums('v2', 'v2')}
      FROM rated WHERE timestamp IS NOT NULL GROUP BY 1),
c AS (SELECT date,
             sum(v1_events) OVER w AS v1_events, sum(v1_r_sum) OVER w AS v1_r_sum,
             sum(v1_r_n) OVER w AS v1_r_n, sum(v1_s_sum) OVER w AS v1_s_sum,
             sum(v2_events) OVER w AS v2_events, sum(v2_r_sum) OVER w AS v2_r_sum,
             sum(v2_r_n) OVER w AS v2_r_n, sum(v2_s_sum) OVER w AS v2_s_sum
      FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (SELECT date, v1_events, v2_events, {q.version_means()} FROM c)
SELECT date, CAST(v1_events AS BIGINT) AS v1_events, CAST(v2_events AS BIGINT) AS v2_events,
       v1_avg_rating, v2_avg_rating, v1_success_rate, v2_success_rate,
       {q.lifts()} AS ab_test_result
FROM m"""

AB_VERSIONS_VS_CONTROL_SQL = f"""WITH {q.RATED},
c AS (SELECT min(prompt_version) AS control_version FROM prompt_versions WHERE arm = 'control'),
t AS (SELECT v.prompt_version, c.control_version, v.launched_at, v.retired_at
      FROM prompt_versions v, c WHERE v.arm = 'treatment'),
s AS (SELECT t.prompt_version, t.control_version,
             count(*) FILTER (WHERE r.prompt_version = t.prompt_version) AS events,
             count(*) FILTER (WHERE r.prompt_version = t.control_version) AS control_events,
             sum(r.rating) FILTER (WHERE r.prompt_version = t.prompt_version) AS t_r,
             count(r.rating) FILTER (WHERE r.prompt_version = t.prompt_version) AS t_rn,
             sum(r.ok) FILTER (WHERE r.prompt_version = t.prompt_version) AS t_s,
             sum(r.rating) FILTER (WHERE r.prompt_version = t.control_version) AS c_r,
             count(r.rating) FILTER (WHERE r.prompt_version = t.control_version) AS c_rn,
             sum(r.ok) FILTER (WHERE r.prompt_version = t.control_version) AS c_s
      FROM t LEFT JOIN rated r
        ON (r.prompt_version = t.prompt_version OR r.prompt_version = t.control_version)
       AND r.timestamp >= t.launched_at AND (t.retired_at IS NULL OR r.timestamp < t.retired_at)
      GROUP BY t.prompt_version, t.control_version),
m AS (SELECT prompt_version, control_version, events, control_events,
             {q.mean_round('t_r', 't_rn')} AS avg_rating, {q.mean_round('c_r', 'c_rn')} AS control_avg_rating,
             {q.mean_round('t_s', 'events')} AS success_rate,
             {q.mean_round('c_s', 'control_events')} AS control_success_rate
      FROM s)
SELECT prompt_version, control_version, events, control_events, avg_rating, control_avg_rating,
       success_rate, control_success_rate,
       {q.lifts('avg_rating', 'control_avg_rating', 'success_rate', 'control_success_rate',
                'Treatment Wins', 'Control Wins')} AS verdict
FROM m"""

SENTIMENT_BY_VERSION_SQL = f"""WITH {q.RATED}
SELECT {q.exported('prompt_version')} AS prompt_version,
       CASE WHEN {q.nn('sentiment_score')} > 0.1 THEN 'Positive'
            WHEN {q.nn('sentiment_score')} < -0.1 THEN 'Negative' ELSE 'Neutral' END
           AS sentiment_category,
       count(*) AS events, avg(rating) AS avg_rating, avg(ok) AS success_rate
FROM rated GROUP BY 1, 2"""

RATING_DISTRIBUTION_BY_VERSION_SQL = f"""WITH c AS (
    SELECT {q.exported('prompt_version')} AS prompt_version, {q.nn('feedback_rating')} AS rating,
           count(*) AS events
    FROM prompt_logs GROUP BY 1, 2)
SELECT prompt_version, rating, events,
       events / sum(events) OVER (PARTITION BY prompt_version) AS share
FROM c"""
