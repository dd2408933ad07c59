"""Reports on what happens after the fact: recovery from errors, repeated questions and restated KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptlens.operators.quality import dedupe_logs
from promptlens.operators.recovery import recovery_by_error
from promptlens.operators.repeats import asked_again
from promptlens.operators.restatement import kpi_restatement
from promptlens.plans import sql_parts as q
from promptlens.sources.tables import prompt_logs, rating_updates


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind of error: how often users still succeed in the same session, how fast, and how often they leave."""
    return recovery_by_error(prompt_logs(spark, data_dir))


def prompts_asked_again(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prompt version: how often users ask nearly the same again at once, a sign of a poor answer."""
    return asked_again(dedupe_logs(prompt_logs(spark, data_dir)))


def daily_kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far late rows, retries and late ratings move each day's first published KPIs."""
    return kpi_restatement(prompt_logs(spark, data_dir), rating_updates(spark, data_dir))


FAILURE_RECOVERY_SQL = f"""WITH {q.SESSIONIZED},
t AS (SELECT user_id, session_number, epoch_us(timestamp) AS us, ok = 1 AS ok,
             coalesce(error_description, 'No Error') AS error_description
      FROM sess WHERE timestamp IS NOT NULL),
f AS (SELECT *, (SELECT min(us) FROM t x WHERE x.user_id = t.user_id AND x.session_number = t.session_number
                 AND x.ok AND x.us > t.us) AS next_us,
             (SELECT max(us) FROM t x WHERE x.user_id = t.user_id AND x.session_number = t.session_number) AS end_us
      FROM t WHERE NOT ok)
SELECT error_description, count(*) AS failures, count(next_us) AS recovered,
       count(next_us) / count(*) AS recovery_rate, avg(next_us - us) / 60000000.0 AS avg_minutes_to_recovery,
       count(*) FILTER (WHERE us = end_us) AS abandoned
FROM f GROUP BY 1"""

PROMPTS_ASKED_AGAIN_SQL = f"""WITH d AS (SELECT DISTINCT * FROM prompt_logs),
latest AS (SELECT * FROM d QUALIFY prompt_id IS NULL OR received_at = max(received_at) OVER (PARTITION BY prompt_id)),
t AS (SELECT row_number() OVER () AS id, user_id, epoch_us(timestamp) AS us, {q.exported('prompt_version')} AS prompt_version,
             coalesce(completion_status = 'Success', false) AS ok,
             list_distinct(list_filter(string_split({q.clean_text()}, ' '), lambda w: w <> '')) AS words
      FROM latest WHERE user_id IS NOT NULL),
n AS (SELECT *, min(us) OVER (PARTITION BY user_id ORDER BY us RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_us
      FROM t WHERE us IS NOT NULL),
again AS (SELECT DISTINCT n.id FROM n JOIN t ON n.user_id = t.user_id AND n.next_us = t.us
          WHERE n.next_us - n.us <= {q.GAP_US} AND len(n.words) > 0 AND len(t.words) > 0
          AND 3 * len(list_intersect(n.words, t.words)) >= len(list_distinct(list_concat(n.words, t.words))))
SELECT prompt_version, count(*) AS prompts, count(again.id) AS asked_again, count(again.id) / count(*) AS asked_again_rate,
       count(again.id) FILTER (WHERE ok) AS successful_asked_again
FROM t LEFT JOIN again ON t.id = again.id GROUP BY 1"""

# Each date's reading is made from the whole log, one after the other.
DAILY_KPI_RESTATEMENT_SQL = """WITH log AS (SELECT DISTINCT * FROM prompt_logs),
dates AS (SELECT DISTINCT CAST(timestamp AS DATE) AS date FROM log WHERE timestamp IS NOT NULL),
readings AS (SELECT date, 1 AS reading, date + INTERVAL 2 DAY AS until FROM dates
             UNION ALL SELECT date, 2, TIMESTAMP '9999-01-01' FROM dates),
known AS (SELECT date, reading, until, log.* FROM readings JOIN log ON received_at < until
          QUALIFY prompt_id IS NULL OR received_at = max(received_at) OVER (PARTITION BY date, reading, prompt_id)),
rated AS (SELECT date, reading, prompt_id, arg_max_null(feedback_rating, (rated_at, update_id)) AS new_rating
          FROM readings JOIN rating_updates ON rated_at < until GROUP BY 1, 2, 3),
seen AS (SELECT k.date, k.reading, CASE WHEN completion_status = 'Success' THEN 1 ELSE 0 END AS ok,
                CASE WHEN r.prompt_id IS NOT NULL THEN new_rating WHEN NOT isnan(feedback_rating) THEN feedback_rating END AS rating
         FROM known k LEFT JOIN rated r ON k.date = r.date AND k.reading = r.reading AND k.prompt_id = r.prompt_id
         WHERE CAST(timestamp AS DATE) = k.date)
SELECT date, count(*) FILTER (WHERE reading = 1) AS first_events, count(*) FILTER (WHERE reading = 2) AS final_events,
       avg(ok) FILTER (WHERE reading = 1) AS first_success_rate, avg(ok) FILTER (WHERE reading = 2) AS final_success_rate,
       avg(rating) FILTER (WHERE reading = 1) AS first_avg_rating, avg(rating) FILTER (WHERE reading = 2) AS final_avg_rating
FROM seen GROUP BY 1"""
