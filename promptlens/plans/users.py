"""User queries: profiles, user types, segment and premium changes, activity span."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptlens.operators import users as u
from promptlens.plans import sql_parts as q
from promptlens.plans.features import engagement_frame
from promptlens.plans.sessions import sessions_of
from promptlens.sources.tables import prompt_logs


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: prompts, success, rating, engagement, session size, first segment/premium, type."""
    logs = prompt_logs(spark, data_dir)
    return u.user_stats(engagement_frame(logs), sessions_of(logs))


def user_type_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prompt row with its user's type and the power/regular flags."""
    logs = prompt_logs(spark, data_dir).select("prompt_id", "user_id")
    return u.attach_user_type(logs).select("prompt_id", "user_id", "user_type",
                                           "is_power_user", "is_regular_user")


def user_type_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and mean prompt count per (first declared segment, user type)."""
    logs = prompt_logs(spark, data_dir).where(F.col("user_id").isNotNull())
    per_user = (logs.groupBy("user_id")
                .agg(F.count("prompt_id").alias("prompt_count"),
                     u.first_value("user_segment").alias("first_segment")))
    return (per_user.groupBy("first_segment",
                             u.user_type(F.col("prompt_count")).alias("user_type"))
            .agg(F.count(F.lit(1)).alias("users"),
                 F.avg("prompt_count").alias("avg_prompt_count")))


def segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose declared segment changes, with all segments and the first and last.

    The set of a user's segments is bounded by the handful of segment
    labels, so collecting it per user is safe at any row count.
    """
    logs = prompt_logs(spark, data_dir).where(F.col("user_id").isNotNull())
    per_user = (logs.groupBy("user_id")
                .agg(F.array_sort(F.collect_set("user_segment")).alias("segments"),
                     u.first_value("user_segment").alias("first_segment"),
                     u.last_value("user_segment").alias("last_segment"),
                     F.count("user_segment").alias("segment_rows")))
    return per_user.where(F.size("segments") > 1)


def premium_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users seen both as premium and as free, with first/last flag and first upgrade."""
    logs = prompt_logs(spark, data_dir).where(F.col("user_id").isNotNull())
    prem = F.col("is_premium_user")
    per_user = (logs.groupBy("user_id")
                .agg(F.count(F.when(prem, 1)).alias("true_rows"),
                     F.count(F.when(~prem, 1)).alias("false_rows"),
                     u.first_value("is_premium_user").alias("first_premium"),
                     u.last_value("is_premium_user").alias("last_premium"),
                     F.min(F.when(prem, F.col("timestamp"))).alias("first_true_at")))
    return per_user.where((F.col("true_rows") > 0) & (F.col("false_rows") > 0))


def user_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows, distinct active dates, first and last date and the span in days."""
    logs = prompt_logs(spark, data_dir).where(F.col("user_id").isNotNull())
    d = F.to_date("timestamp")
    per_user = (logs.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("prompts"),
                     F.count_distinct(d).alias("active_days"),
                     F.min(d).alias("first_date"), F.max(d).alias("last_date")))
    return per_user.withColumn(
        "span_days", (F.datediff("last_date", "first_date") + F.lit(1)).cast("int"))


USER_STATS_SQL = f"""WITH {q.FEATURED},
{q.SESSIONS},
ps AS (SELECT user_id, sum(rows_in_session * prompts_in_session) AS ps_sum,
              sum(rows_in_session) AS ps_rows FROM sessions GROUP BY user_id),
x AS (SELECT user_id, count(prompt_id) AS prompt_count, count(*) AS n, sum(ok) AS s_sum,
             sum(rating) AS r_sum, count(rating) AS r_n,
             sum(CAST(round_even(engagement * 100, 0) AS BIGINT)) AS e_sum,
             count(engagement) AS e_n,
             {q.first_of('user_segment')} AS first_segment,
             {q.first_of('is_premium_user')} AS first_premium
      FROM featured WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT x.user_id, prompt_count, {q.mean_round('s_sum', 'n')} AS success_rate,
       {q.mean_round('r_sum', 'r_n')} AS avg_rating,
       (CASE WHEN e_n > 0 THEN round_even(e_sum * 10.0 / e_n, 0) / 1000.0 END) AS avg_engagement,
       {q.mean_round('ps_sum', 'ps_rows')} AS avg_prompts_in_session,
       first_segment, first_premium,
       CASE WHEN prompt_count >= 10 THEN 'Power User' WHEN prompt_count >= 3 THEN 'Regular User'
            ELSE 'Casual User' END AS user_type
FROM x LEFT JOIN ps ON x.user_id = ps.user_id"""

USER_TYPE_FLAGS_SQL = """WITH c AS (SELECT user_id, count(prompt_id) AS n FROM prompt_logs
                WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT p.prompt_id, p.user_id,
             CASE WHEN c.n >= 10 THEN 'Power User' WHEN c.n >= 3 THEN 'Regular User'
                  WHEN c.n IS NOT NULL THEN 'Casual User' END AS user_type
      FROM prompt_logs p LEFT JOIN c ON p.user_id = c.user_id)
SELECT prompt_id, user_id, user_type,
       CASE WHEN user_type = 'Power User' THEN 1 ELSE 0 END AS is_power_user,
       CASE WHEN user_type = 'Regular User' THEN 1 ELSE 0 END AS is_regular_user
FROM t"""

USER_TYPE_BY_SEGMENT_SQL = f"""WITH x AS (
    SELECT user_id, count(prompt_id) AS prompt_count, {q.first_of('user_segment')} AS first_segment
    FROM prompt_logs WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT first_segment,
       CASE WHEN prompt_count >= 10 THEN 'Power User' WHEN prompt_count >= 3 THEN 'Regular User'
            ELSE 'Casual User' END AS user_type,
       count(*) AS users, avg(prompt_count) AS avg_prompt_count
FROM x GROUP BY 1, 2"""

SEGMENT_CHANGES_SQL = f"""WITH x AS (
    SELECT user_id, list_sort(list_distinct(list(user_segment))) AS segments,
           {q.first_of('user_segment')} AS first_segment,
           {q.first_of('user_segment', desc=True)} AS last_segment,
           count(user_segment) AS segment_rows
    FROM prompt_logs WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT * FROM x WHERE len(segments) > 1"""

PREMIUM_STATUS_CHANGES_SQL = f"""WITH x AS (
    SELECT user_id, count(*) FILTER (WHERE is_premium_user) AS true_rows,
           count(*) FILTER (WHERE NOT is_premium_user) AS false_rows,
           {q.first_of('is_premium_user')} AS first_premium,
           {q.first_of('is_premium_user', desc=True)} AS last_premium,
           min(timestamp) FILTER (WHERE is_premium_user) AS first_true_at
    FROM prompt_logs WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT * FROM x WHERE true_rows > 0 AND false_rows > 0"""

USER_ACTIVE_DAYS_SQL = """SELECT user_id, count(*) AS prompts,
       count(DISTINCT CAST(timestamp AS DATE)) AS active_days,
       min(CAST(timestamp AS DATE)) AS first_date, max(CAST(timestamp AS DATE)) AS last_date,
       CAST(date_diff('day', min(CAST(timestamp AS DATE)), max(CAST(timestamp AS DATE))) + 1
            AS INTEGER) AS span_days
FROM prompt_logs WHERE user_id IS NOT NULL GROUP BY user_id"""
