"""Reports that go beyond counting: mergeable summaries, anomalies, paths and an adjusted A/B effect."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.functions.expr import nan_to_null
from promptlens.operators.adjustment import adjusted_effect
from promptlens.operators.anomalies import anomalies, hourly_metrics
from promptlens.operators.paths import path_patterns, session_paths
from promptlens.operators.quality import dedupe_logs
from promptlens.operators.sketches import daily_summaries, range_kpis
from promptlens.plans import sql_parts as q
from promptlens.plans.features import engagement_frame
from promptlens.session import new_work_dir
from promptlens.sources.tables import prompt_logs


def kpi_sketches_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """KPIs of every date range, answered from one stored summary per day.

    The summaries are written as ``daily_summaries`` to ``out_dir``, replacing earlier ones, or else to a new folder.
    """
    path = os.path.join(out_dir or new_work_dir(spark, "kpi_sketches"), "daily_summaries")
    daily_summaries(prompt_logs(spark, data_dir)).write.mode("overwrite").parquet(path)
    return range_kpis(spark.read.parquet(path))


def kpi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour's traffic, success and latency against the usual weekly rhythm."""
    return anomalies(hourly_metrics(prompt_logs(spark, data_dir)))


def session_path_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of prompt categories that at least 1% of all sessions go through."""
    return path_patterns(session_paths(dedupe_logs(prompt_logs(spark, data_dir))))


def ab_adjusted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """v2 against v1 with what each user's earlier behaviour predicts taken out."""
    rows = engagement_frame(prompt_logs(spark, data_dir)).select(
        "user_id", "timestamp", "prompt_version", F.col("feedback_rating").alias("rating"), F.col("is_successful").alias("success"),
        nan_to_null("response_time").alias("response_time"), F.col("engagement_score").alias("engagement"))
    return adjusted_effect(rows, ["rating", "success", "response_time", "engagement"])


KPI_ANOMALIES_SQL = f"""WITH r AS (SELECT date_trunc('hour', timestamp) AS h, CASE WHEN completion_status = 'Success' THEN 1 ELSE 0 END AS ok,
                  {q.nn('response_time')} AS seconds FROM prompt_logs WHERE timestamp IS NOT NULL),
hours AS (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM r),
v AS (SELECT hours.h, 'events' AS metric, CAST(count(r.h) AS DOUBLE) AS value FROM hours LEFT JOIN r ON hours.h = r.h GROUP BY 1
      UNION ALL SELECT h, 'success_rate', avg(ok) FROM r GROUP BY 1
      UNION ALL SELECT h, 'response_time', median(seconds) FROM r WHERE seconds IS NOT NULL GROUP BY 1),
e AS (SELECT *, median(value) OVER (PARTITION BY metric, isodow(h), hour(h)) AS expected FROM v),
d AS (SELECT *, median(abs(value - expected)) OVER w AS mid, avg(abs(value - expected)) OVER w AS mean
      FROM e WINDOW w AS (PARTITION BY metric, isodow(h), hour(h))),
s AS (SELECT *, CASE WHEN mid > 0 THEN 1.4826 * mid ELSE 1.2533 * mean END AS spread FROM d),
z AS (SELECT *, CASE WHEN spread > 0 THEN (value - expected) / spread ELSE 0 END AS score FROM s)
SELECT CAST(h AS TIMESTAMP) AS window_start, metric, value, expected, spread, score, abs(score) > 3.5 AS is_anomaly FROM z"""

AB_ADJUSTED_EFFECT_SQL = f"""WITH {q.FEATURED},
v AS (SELECT user_id, prompt_version, epoch_us(timestamp) AS us, unnest([
        {{'metric': 'rating', 'x': CAST(rating AS DOUBLE)}}, {{'metric': 'success', 'x': CAST(ok AS DOUBLE)}},
        {{'metric': 'response_time', 'x': {q.nn('response_time')}}},
        {{'metric': 'engagement', 'x': CAST(engagement AS DOUBLE)}}], recursive := true)
      FROM featured WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
h AS (SELECT *, avg(x) OVER (PARTITION BY metric, user_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS history
      FROM v),
p AS (SELECT * FROM h WHERE prompt_version IN ('v1', 'v2') AND x IS NOT NULL),
line AS (SELECT metric, coalesce(covar_pop(x, history) / nullif(var_pop(history) FILTER (WHERE history IS NOT NULL), 0), 0) AS slope,
                avg(history) AS centre FROM p GROUP BY 1),
a AS (SELECT p.*, x - coalesce(slope * (history - centre), 0) AS adj FROM p JOIN line USING (metric)),
s AS (SELECT metric, prompt_version AS v, count(*) AS n, avg(x) AS m, var_samp(x) / count(*) AS e,
             avg(adj) AS am, var_samp(adj) / count(*) AS ae FROM a GROUP BY 1, 2)
SELECT metric, coalesce(s1.n, 0) AS v1_events, coalesce(s2.n, 0) AS v2_events, s2.m - s1.m AS difference, sqrt(s1.e + s2.e) AS std_error,
       s2.am - s1.am AS adjusted_difference, sqrt(s1.ae + s2.ae) AS adjusted_std_error
FROM (SELECT unnest(['rating', 'success', 'response_time', 'engagement']) AS metric)
LEFT JOIN (SELECT * FROM s WHERE v = 'v1') s1 USING (metric) LEFT JOIN (SELECT * FROM s WHERE v = 'v2') s2 USING (metric)"""
