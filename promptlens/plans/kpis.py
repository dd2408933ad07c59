"""Dashboard reports: KPIs by dimension and over time, latency, errors, text mix,
activity and retention. Each is one or two grouped aggregations with
partial (map-side) aggregation; none collects a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptlens.functions.expr import (
    day_name, export_string, flag, hundredths, micros_between, month_name, nan_to_null,
)
from promptlens.operators.calendar import time_period, week_start
from promptlens.operators.cleaning import impute_rating
from promptlens.operators.metrics import is_successful
from promptlens.operators.quantiles import exact_percentiles
from promptlens.operators.summary import kpi_columns, kpis_by
from promptlens.plans import sql_parts as q
from promptlens.plans.features import engagement_frame
from promptlens.sources.tables import prompt_logs

TOP_N = 100


def rated(logs: DataFrame) -> DataFrame:
    return impute_rating(logs).withColumn("is_successful", is_successful(F.col("completion_status")))


def _mean_engagement() -> Column:
    """Mean engagement from exact hundredths, so the sum order does not matter."""
    return (F.sum(hundredths("engagement_score")) / F.count("engagement_score") / F.lit(100.0))


def _avg_response() -> Column:
    return F.avg(nan_to_null("response_time"))


def _kpis_by_export(spark: SparkSession, data_dir: str, dim: str) -> DataFrame:
    return kpis_by(rated(prompt_logs(spark, data_dir)), export_string(dim).alias(dim))


def kpis_by_prompt_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per prompt category."""
    return _kpis_by_export(spark, data_dir, "prompt_type")


def kpis_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per device."""
    return _kpis_by_export(spark, data_dir, "device_type")


def kpis_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per country."""
    return _kpis_by_export(spark, data_dir, "location")


def kpis_by_user_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per declared segment (the row's own segment)."""
    return _kpis_by_export(spark, data_dir, "user_segment")


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prompts, users, success, rating, engagement and latency."""
    f = engagement_frame(prompt_logs(spark, data_dir)).where(F.col("timestamp").isNotNull())
    return f.groupBy(F.to_date("timestamp").alias("date")).agg(
        *kpi_columns(), _mean_engagement().alias("avg_engagement"),
        _avg_response().alias("avg_response_time"))


def hourly_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, users and success per (weekday, hour)."""
    f = rated(prompt_logs(spark, data_dir)).where(F.col("timestamp").isNotNull())
    g = (f.groupBy(F.weekday("timestamp").alias("day_of_week"), F.hour("timestamp").alias("hour"))
         .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
              F.avg("is_successful").alias("success_rate")))
    return g.select("day_of_week", "hour", day_name(F.col("day_of_week")).alias("day_name"),
                    "events", "users", "success_rate")


def time_period_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per part of the day (NULL timestamps fall in 'Late Night')."""
    f = rated(prompt_logs(spark, data_dir))
    return f.groupBy(time_period(F.hour("timestamp")).alias("time_period")).agg(
        *kpi_columns(), _avg_response().alias("avg_response_time"))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per calendar month."""
    f = rated(prompt_logs(spark, data_dir)).where(F.col("timestamp").isNotNull())
    g = f.groupBy(F.year("timestamp").alias("year"), F.month("timestamp").alias("month")).agg(
        *kpi_columns())
    return g.select("year", "month", month_name(F.col("month")).alias("month_name"),
                    "events", "users", "success_rate", "avg_rating", "high_rating_share")


def weekend_business_hours_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs for weekend against weekday and inside against outside business hours."""
    f = rated(prompt_logs(spark, data_dir))
    wk = F.coalesce(F.weekday("timestamp").isin(5, 6), F.lit(False)).alias("is_weekend")
    bh = F.coalesce(F.hour("timestamp").between(9, 17), F.lit(False)).alias("is_business_hours")
    return kpis_by(f, wk, bh)


def premium_vs_free_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium against free usage: rows, users, success, rating, engagement, latency."""
    f = engagement_frame(prompt_logs(spark, data_dir))
    return f.groupBy(flag(F.col("is_premium_user")).alias("is_premium")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.avg("is_successful").alias("success_rate"), F.avg("feedback_rating").alias("avg_rating"),
        _mean_engagement().alias("avg_engagement"), _avg_response().alias("avg_response_time"))


PERCENTS = {"p50": 50, "p90": 90, "p99": 99}


def latency_percentiles_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median, p90 and p99 response time per device."""
    logs = prompt_logs(spark, data_dir).withColumn("device_type", export_string("device_type"))
    values = logs.where(nan_to_null("response_time").isNotNull()).select(
        "device_type", "response_time")
    pct = exact_percentiles(values, ["device_type"], "response_time", PERCENTS)
    groups = logs.select("device_type").distinct()
    out = groups.join(pct, "device_type", "left")
    return out.select("device_type", F.coalesce("n", F.lit(0)).cast("long").alias("responses"),
                      "p50", "p90", "p99")


def error_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and timeout rates and mean latency per hour of the day."""
    f = prompt_logs(spark, data_dir).where(F.col("timestamp").isNotNull())
    st = F.col("completion_status")
    return f.groupBy(F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(1 - is_successful(st)).alias("error_rate"),
        F.avg(flag(st == "Timeout")).alias("timeout_share"),
        _avg_response().alias("avg_response_time"))


def error_description_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences, users and first/last sighting of each error description."""
    e = F.col("error_description")
    f = prompt_logs(spark, data_dir).where(e.isNotNull() & (e != ""))
    return f.groupBy("error_description").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))


def keyword_mix_by_prompt_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of code, help, creative and question prompts and mean length per category."""
    from promptlens.operators.text import add_text_features
    f = add_text_features(prompt_logs(spark, data_dir))
    share = lambda c: F.avg(F.col(c).cast("int"))
    return f.groupBy(export_string("prompt_type").alias("prompt_type")).agg(
        F.count(F.lit(1)).alias("events"),
        share("has_code_keywords").alias("code_share"),
        share("is_help_request").alias("help_share"),
        share("is_creative_request").alias("creative_share"),
        share("has_question").alias("question_share"),
        F.avg("word_count").alias("avg_word_count"),
        F.avg("char_count").alias("avg_char_count"))


# Word-count bands: label, order, inclusive upper bound (None: no bound).
LENGTH_BANDS = [("0", 1, 0), ("1-5", 2, 5), ("6-20", 3, 20), ("21-40", 4, 40), ("41+", 5, None)]


def text_length_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating, success and engagement by prompt word-count band."""
    f = engagement_frame(prompt_logs(spark, data_dir))
    wc = F.col("word_count")
    label = order = None
    for name, rank, hi in LENGTH_BANDS:
        cond = wc <= hi if hi is not None else F.lit(True)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        order = F.when(cond, F.lit(rank)) if order is None else order.when(cond, F.lit(rank))
    return f.groupBy(label.alias("band"), order.alias("band_order")).agg(
        F.count(F.lit(1)).alias("events"), F.avg("feedback_rating").alias("avg_rating"),
        F.avg("is_successful").alias("success_rate"), _mean_engagement().alias("avg_engagement"))


def repeated_prompt_texts(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most frequent normalised prompt texts with their user counts."""
    from promptlens.operators.cleaning import add_clean_text
    f = add_clean_text(prompt_logs(spark, data_dir)).where(F.col("prompt_text_clean") != "")
    g = f.groupBy("prompt_text_clean").agg(F.count(F.lit(1)).alias("events"),
                                           F.count_distinct("user_id").alias("users"))
    top = g.orderBy(F.col("events").desc(), F.col("prompt_text_clean").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("prompt_text_clean")))
    return top.select("prompt_text_clean", rank.cast("int").alias("rank"), "events", "users")


DAY_US = 86_400_000_000


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: rows, rows logged over a day late, their share, worst delay in hours."""
    f = prompt_logs(spark, data_dir).where(F.col("timestamp").isNotNull())
    delay = micros_between(F.col("timestamp"), F.col("received_at"))
    g = f.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(delay > DAY_US, 1)).alias("late_events"),
        F.max(delay).alias("_max_us"))
    return g.select("date", "events", "late_events",
                    (F.col("late_events") / F.col("events")).alias("late_share"),
                    (F.col("_max_us") / F.lit(3.6e9)).alias("max_delay_hours"))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, active users and rows per active user for each Monday-based week."""
    f = prompt_logs(spark, data_dir).where(F.col("timestamp").isNotNull())
    g = f.groupBy(week_start(F.col("timestamp")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("active_users"),
        F.count("user_id").alias("_with_user"))
    return g.select("week_start", "events", "active_users",
                    F.when(F.col("active_users") > 0,
                           F.col("_with_user") / F.col("active_users")).alias("events_per_user"))


def user_weeks(logs: DataFrame) -> DataFrame:
    """Distinct (user, week) pairs with each user's first week as ``cohort_week``.

    The window runs over a user's active weeks only (a few dozen rows a
    year), so even the heaviest user is cheap here.
    """
    f = logs.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    pairs = f.select("user_id", week_start(F.col("timestamp")).alias("week_start")).distinct()
    return pairs.withColumn("cohort_week",
                            F.min("week_start").over(Window.partitionBy("user_id")))


def user_first_seen_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """New against returning active users per week."""
    p = user_weeks(prompt_logs(spark, data_dir))
    new = F.col("week_start") == F.col("cohort_week")
    return p.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count(F.when(new, 1)).alias("new_users"),
        F.count(F.when(~new, 1)).alias("returning_users"))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users first seen in a week, how many are active each later week."""
    p = user_weeks(prompt_logs(spark, data_dir)).withColumn(
        "week_offset", (F.datediff("week_start", "cohort_week") / 7).cast("int"))
    g = p.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_week"))
    g = g.withColumn("cohort_size", size)
    return g.select("cohort_week", "week_offset", "cohort_size", "active_users",
                    (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def _kpi_sql(dim: str) -> str:
    return f"""WITH {q.RATED}
SELECT {q.exported(dim)} AS {dim}, {q.kpis()} FROM rated GROUP BY 1"""


KPIS_BY_PROMPT_TYPE_SQL = _kpi_sql("prompt_type")
KPIS_BY_DEVICE_TYPE_SQL = _kpi_sql("device_type")
KPIS_BY_LOCATION_SQL = _kpi_sql("location")
KPIS_BY_USER_SEGMENT_SQL = _kpi_sql("user_segment")

_ENG = "sum(CAST(round_even(engagement * 100, 0) AS BIGINT)) / count(engagement) / 100.0"
_RT = f"avg({q.nn('response_time')})"

DAILY_KPIS_SQL = f"""WITH {q.FEATURED}
SELECT CAST(timestamp AS DATE) AS date, {q.kpis()}, {_ENG} AS avg_engagement,
       {_RT} AS avg_response_time
FROM featured WHERE timestamp IS NOT NULL GROUP BY 1"""

HOURLY_WEEKDAY_HEATMAP_SQL = f"""WITH {q.RATED}
SELECT CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week, CAST(hour(timestamp) AS INTEGER) AS hour,
       dayname(timestamp) AS day_name, count(*) AS events, count(DISTINCT user_id) AS users,
       avg(ok) AS success_rate
FROM rated WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3"""

_PERIOD = """CASE WHEN hour(timestamp) BETWEEN 0 AND 5 THEN 'Night'
            WHEN hour(timestamp) BETWEEN 6 AND 11 THEN 'Morning'
            WHEN hour(timestamp) BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN hour(timestamp) BETWEEN 18 AND 21 THEN 'Evening' ELSE 'Late Night' END"""

TIME_PERIOD_KPIS_SQL = f"""WITH {q.RATED}
SELECT {_PERIOD} AS time_period, {q.kpis()}, {_RT} AS avg_response_time FROM rated GROUP BY 1"""

MONTHLY_KPIS_SQL = f"""WITH {q.RATED}
SELECT CAST(year(timestamp) AS INTEGER) AS year, CAST(month(timestamp) AS INTEGER) AS month,
       monthname(timestamp) AS month_name, {q.kpis()}
FROM rated WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3"""

WEEKEND_BUSINESS_HOURS_KPIS_SQL = f"""WITH {q.RATED}
SELECT coalesce(isodow(timestamp) IN (6, 7), false) AS is_weekend,
       coalesce(hour(timestamp) BETWEEN 9 AND 17, false) AS is_business_hours, {q.kpis()}
FROM rated GROUP BY 1, 2"""

PREMIUM_VS_FREE_KPIS_SQL = f"""WITH {q.FEATURED}
SELECT CASE WHEN is_premium_user THEN 1 ELSE 0 END AS is_premium, count(*) AS events,
       count(DISTINCT user_id) AS users, avg(ok) AS success_rate, avg(rating) AS avg_rating,
       {_ENG} AS avg_engagement, {_RT} AS avg_response_time
FROM featured GROUP BY 1"""

LATENCY_PERCENTILES_BY_DEVICE_SQL = f"""WITH d AS (
    SELECT {q.exported('device_type')} AS device_type, {q.nn('response_time')} AS v FROM prompt_logs),
c AS (SELECT device_type, v, count(*) AS c FROM d WHERE v IS NOT NULL GROUP BY 1, 2),
r AS (SELECT device_type, v, sum(c) OVER (PARTITION BY device_type ORDER BY v
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(c) OVER (PARTITION BY device_type) AS n FROM c),
p AS (SELECT device_type, max(n) AS n,
             min(v) FILTER (WHERE cum * 100 >= 50 * n) AS p50,
             min(v) FILTER (WHERE cum * 100 >= 90 * n) AS p90,
             min(v) FILTER (WHERE cum * 100 >= 99 * n) AS p99 FROM r GROUP BY 1),
g AS (SELECT DISTINCT device_type FROM d)
SELECT g.device_type, CAST(coalesce(p.n, 0) AS BIGINT) AS responses, p50, p90, p99
FROM g LEFT JOIN p ON g.device_type = p.device_type"""

ERROR_RATE_BY_HOUR_SQL = f"""SELECT CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS events,
       avg(CASE WHEN completion_status = 'Success' THEN 0 ELSE 1 END) AS error_rate,
       avg(CASE WHEN completion_status = 'Timeout' THEN 1 ELSE 0 END) AS timeout_share,
       {_RT} AS avg_response_time
FROM prompt_logs WHERE timestamp IS NOT NULL GROUP BY 1"""

ERROR_DESCRIPTION_COUNTS_SQL = """SELECT error_description, count(*) AS events,
       count(DISTINCT user_id) AS users, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM prompt_logs WHERE error_description IS NOT NULL AND error_description <> ''
GROUP BY 1"""

_C = q.clean_text()
KEYWORD_MIX_BY_PROMPT_TYPE_SQL = f"""WITH t AS (
    SELECT {q.exported('prompt_type')} AS prompt_type, {_C} AS c FROM prompt_logs)
SELECT prompt_type, count(*) AS events,
       avg(CASE WHEN regexp_matches(c, '(?i)function|class|import|return|python|javascript|sql|code')
           THEN 1 ELSE 0 END) AS code_share,
       avg(CASE WHEN regexp_matches(c, '(?i)help|explain|how to|what is|guide|tutorial')
           THEN 1 ELSE 0 END) AS help_share,
       avg(CASE WHEN regexp_matches(c, '(?i)write|create|generate|make|design|story')
           THEN 1 ELSE 0 END) AS creative_share,
       avg(CASE WHEN contains(c, '?') THEN 1 ELSE 0 END) AS question_share,
       avg(CASE WHEN c = '' THEN 0 ELSE length(c) - length(replace(c, ' ', '')) + 1 END)
           AS avg_word_count,
       avg(length(c)) AS avg_char_count
FROM t GROUP BY 1"""

TEXT_LENGTH_BANDS_SQL = f"""WITH {q.FEATURED}
SELECT CASE WHEN words = 0 THEN '0' WHEN words <= 5 THEN '1-5' WHEN words <= 20 THEN '6-20'
            WHEN words <= 40 THEN '21-40' ELSE '41+' END AS band,
       CASE WHEN words = 0 THEN 1 WHEN words <= 5 THEN 2 WHEN words <= 20 THEN 3
            WHEN words <= 40 THEN 4 ELSE 5 END AS band_order,
       count(*) AS events, avg(rating) AS avg_rating, avg(ok) AS success_rate,
       {_ENG} AS avg_engagement
FROM featured GROUP BY 1, 2"""

REPEATED_PROMPT_TEXTS_SQL = f"""WITH t AS (SELECT {_C} AS c, user_id FROM prompt_logs),
g AS (SELECT c AS prompt_text_clean, count(*) AS events, count(DISTINCT user_id) AS users
      FROM t WHERE c <> '' GROUP BY 1)
SELECT prompt_text_clean,
       CAST(row_number() OVER (ORDER BY events DESC, prompt_text_clean) AS INTEGER) AS rank,
       events, users
FROM g ORDER BY events DESC, prompt_text_clean LIMIT 100"""

LATE_ARRIVAL_REPORT_SQL = """WITH d AS (SELECT CAST(timestamp AS DATE) AS date,
                  epoch_us(received_at) - epoch_us(timestamp) AS us
           FROM prompt_logs WHERE timestamp IS NOT NULL)
SELECT date, count(*) AS events, count(*) FILTER (WHERE us > 86400000000) AS late_events,
       count(*) FILTER (WHERE us > 86400000000) / count(*) AS late_share,
       max(us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1"""

_WEEK = "CAST(CAST(timestamp AS DATE) - (isodow(timestamp) - 1) * INTERVAL 1 DAY AS DATE)"

WEEKLY_ACTIVE_USERS_SQL = f"""SELECT {_WEEK} AS week_start, count(*) AS events,
       count(DISTINCT user_id) AS active_users,
       CASE WHEN count(DISTINCT user_id) > 0 THEN count(user_id) / count(DISTINCT user_id) END
           AS events_per_user
FROM prompt_logs WHERE timestamp IS NOT NULL GROUP BY 1"""

_PAIRS = f"""p AS (SELECT DISTINCT user_id, {_WEEK} AS week_start FROM prompt_logs
           WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
c AS (SELECT *, min(week_start) OVER (PARTITION BY user_id) AS cohort_week FROM p)"""

USER_FIRST_SEEN_WEEKLY_SQL = f"""WITH {_PAIRS}
SELECT week_start, count(*) AS active_users,
       count(*) FILTER (WHERE week_start = cohort_week) AS new_users,
       count(*) FILTER (WHERE week_start <> cohort_week) AS returning_users
FROM c GROUP BY 1"""

WEEKLY_RETENTION_COHORTS_SQL = f"""WITH {_PAIRS},
g AS (SELECT cohort_week, CAST(date_diff('day', cohort_week, week_start) / 7 AS INTEGER) AS week_offset,
             count(*) AS active_users FROM c GROUP BY 1, 2),
s AS (SELECT cohort_week, active_users AS cohort_size FROM g WHERE week_offset = 0)
SELECT g.cohort_week, g.week_offset, s.cohort_size, g.active_users,
       g.active_users / s.cohort_size AS retention
FROM g JOIN s ON g.cohort_week = s.cohort_week"""
