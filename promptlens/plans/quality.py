"""Data-quality and correction queries over the raw prompt log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.operators import quality as dq
from promptlens.operators import ratings
from promptlens.plans import sql_parts as q
from promptlens.session import new_work_dir
from promptlens.sources.tables import prompt_logs, prompt_versions, rating_updates

ROW = ("prompt_id, user_id, timestamp, prompt_text, error_description, feedback_rating, "
       "completion_status, response_time, is_premium_user, prompt_version, sentiment_score, "
       "user_segment, prompt_type, device_type, location, received_at")


def dedupe_prompt_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact repeats and keep each prompt id's latest logged version."""
    return dq.dedupe_logs(prompt_logs(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each of ten data rules, with their share of all rows."""
    return dq.quality_report(prompt_logs(spark, data_dir), prompt_versions(spark, data_dir))


def quarantine_invalid_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows a downstream build cannot trust, each with its reasons, stored as their own table."""
    bad = dq.quarantine(prompt_logs(spark, data_dir))
    path = os.path.join(new_work_dir(spark, "quarantine"), "quarantined_prompts")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_prompt_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt ids logged more than once, with rows, distinct rows and statuses."""
    return dq.duplicate_ids(prompt_logs(spark, data_dir))


def rating_updates_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The prompt log with each prompt's latest rating update applied, stored as a new version.

    Writes ``prompts`` (Parquet cannot be rewritten while it is read) and
    ``unmatched``, the number of updates whose prompt id is not in the log, to
    ``out_dir``, replacing earlier ones, or else to a new folder.
    """
    logs, updates = prompt_logs(spark, data_dir), rating_updates(spark, data_dir)
    out = out_dir or new_work_dir(spark, "rating_updates_merge")
    ratings.merge_ratings(logs, updates).write.mode("overwrite").parquet(os.path.join(out, "prompts"))
    (ratings.orphan_updates(logs, updates).agg(F.count("*").alias("updates"))
     .write.mode("overwrite").parquet(os.path.join(out, "unmatched")))
    return spark.read.parquet(os.path.join(out, "prompts"))


def rating_update_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: updates, prompts, withdrawals, mean rating and unmatched updates."""
    return ratings.update_summary(rating_updates(spark, data_dir), prompt_logs(spark, data_dir))


DEDUPE_PROMPT_LOGS_SQL = f"""WITH d AS (SELECT DISTINCT * FROM prompt_logs),
m AS (SELECT prompt_id, max(received_at) AS mx FROM d WHERE prompt_id IS NOT NULL GROUP BY 1)
SELECT {ROW} FROM d WHERE prompt_id IS NULL
UNION ALL
SELECT d.* FROM d JOIN m ON d.prompt_id = m.prompt_id AND d.received_at = m.mx"""

_BAD_RATING = "coalesce(isnan(feedback_rating) OR feedback_rating < 1 OR feedback_rating > 5, false)"
_BAD_RT = "coalesce(isnan(response_time) OR response_time < 0, false)"

DATA_QUALITY_REPORT_SQL = f"""WITH n AS (SELECT count(*) AS rows FROM prompt_logs),
ids AS (SELECT prompt_id, count(*) AS c FROM prompt_logs WHERE prompt_id IS NOT NULL GROUP BY 1),
v AS (SELECT DISTINCT prompt_version FROM prompt_versions),
r AS (
    SELECT 'null_prompt_id' AS rule, count(*) FILTER (WHERE prompt_id IS NULL) AS violations FROM prompt_logs
    UNION ALL SELECT 'null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM prompt_logs
    UNION ALL SELECT 'null_timestamp', count(*) FILTER (WHERE timestamp IS NULL) FROM prompt_logs
    UNION ALL SELECT 'repeated_prompt_id', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM ids
    UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM prompt_logs)
                                     - (SELECT count(*) FROM (SELECT DISTINCT * FROM prompt_logs))
    UNION ALL SELECT 'bad_rating', count(*) FILTER (WHERE {_BAD_RATING}) FROM prompt_logs
    UNION ALL SELECT 'bad_status', count(*) FILTER (WHERE completion_status IS NOT NULL AND
        completion_status NOT IN ('Success', 'Error', 'Timeout', 'Cancelled')) FROM prompt_logs
    UNION ALL SELECT 'unknown_version', count(*) FILTER (WHERE prompt_version IS NULL OR
        prompt_version NOT IN (SELECT prompt_version FROM v)) FROM prompt_logs
    UNION ALL SELECT 'bad_response_time', count(*) FILTER (WHERE {_BAD_RT}) FROM prompt_logs
    UNION ALL SELECT 'late_arrival', count(*) FILTER (WHERE
        epoch_us(received_at) - epoch_us(timestamp) > 86400000000) FROM prompt_logs)
SELECT rule, CAST(violations AS BIGINT) AS violations,
       CASE WHEN n.rows > 0 THEN violations / n.rows END AS share
FROM r, n"""

QUARANTINE_INVALID_PROMPTS_SQL = f"""WITH x AS (
    SELECT {ROW}, list_filter([
        CASE WHEN {_BAD_RATING} THEN 'bad_rating' END,
        CASE WHEN {_BAD_RT} THEN 'bad_response_time' END,
        CASE WHEN prompt_id IS NULL THEN 'null_prompt_id' END,
        CASE WHEN timestamp IS NULL THEN 'null_timestamp' END,
        CASE WHEN user_id IS NULL THEN 'null_user_id' END], lambda r: r IS NOT NULL) AS reasons
    FROM prompt_logs)
SELECT * FROM x WHERE len(reasons) > 0"""

DUPLICATE_PROMPT_REPORT_SQL = """WITH k AS (SELECT * FROM prompt_logs WHERE prompt_id IS NOT NULL),
a AS (SELECT prompt_id, count(*) AS rows, min(received_at) AS first_received_at,
             max(received_at) AS last_received_at,
             list_sort(list_distinct(list(completion_status))) AS statuses
      FROM k GROUP BY 1 HAVING count(*) > 1),
d AS (SELECT prompt_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM k) GROUP BY 1)
SELECT a.prompt_id, rows, distinct_rows, first_received_at, last_received_at, statuses
FROM a JOIN d ON a.prompt_id = d.prompt_id"""

RATING_UPDATES_MERGE_SQL = f"""WITH u AS (SELECT DISTINCT * FROM rating_updates),
w AS (SELECT prompt_id, arg_max_null(feedback_rating, (rated_at, update_id)) AS r
      FROM u GROUP BY 1)
SELECT p.prompt_id, p.user_id, p.timestamp, p.prompt_text, p.error_description,
       CASE WHEN w.prompt_id IS NOT NULL THEN w.r ELSE p.feedback_rating END AS feedback_rating,
       p.completion_status, p.response_time, p.is_premium_user, p.prompt_version,
       p.sentiment_score, p.user_segment, p.prompt_type, p.device_type, p.location,
       p.received_at, w.prompt_id IS NOT NULL AS rating_updated
FROM prompt_logs p LEFT JOIN w ON p.prompt_id = w.prompt_id"""

RATING_UPDATE_SUMMARY_SQL = """WITH u AS (SELECT DISTINCT * FROM rating_updates),
ids AS (SELECT DISTINCT prompt_id FROM prompt_logs WHERE prompt_id IS NOT NULL)
SELECT source, count(DISTINCT update_id) AS updates, count(DISTINCT u.prompt_id) AS prompts,
       count(DISTINCT update_id) FILTER (WHERE feedback_rating IS NULL) AS withdrawn,
       avg(feedback_rating) AS avg_rating,
       count(DISTINCT update_id) FILTER (WHERE ids.prompt_id IS NULL) AS orphan_updates
FROM u LEFT JOIN ids ON u.prompt_id = ids.prompt_id GROUP BY source"""
