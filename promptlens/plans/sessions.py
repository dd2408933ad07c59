"""Session queries: gaps, sessions, per-row session fields and session reports.

Reports about sessions aggregate the scan with ``summarise_sessions``; queries
that need every row's place in its session use ``sessionize``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptlens.functions.expr import epoch_micros, flag
from promptlens.operators.cleaning import impute_rating
from promptlens.operators.metrics import is_successful
from promptlens.operators.sessions import (
    SESSION_FIELDS,
    US_PER_MINUTE,
    neighbour_gaps,
    session_view,
    sessionize,
    summarise_sessions,
)
from promptlens.plans import sql_parts as q
from promptlens.schema import with_optional_columns
from promptlens.sources.tables import prompt_logs

SESSION_INPUT = ["prompt_id", "user_id", "timestamp", "received_at"]


def rated_rows(logs: DataFrame) -> DataFrame:
    """Key columns plus rating* and the success flag: all a session needs."""
    rated = impute_rating(logs.select(*SESSION_INPUT, "feedback_rating", "completion_status"))
    return rated.withColumn("is_successful", is_successful(F.col("completion_status"))) \
                .drop("completion_status")


def sessions_of(logs: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """The per-session table of a prompt log."""
    return summarise_sessions(rated_rows(logs), gap_minutes)


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes since the user's previous prompt, session starts and session ids."""
    s = sessionize(prompt_logs(spark, data_dir).select(*SESSION_INPUT))
    return s.select("prompt_id", "user_id", "timestamp", "time_diff_minutes",
                    "is_new_session", "session_number", "session_id")


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, start, end, duration, mean rating, success rate and type per session."""
    return session_view(sessions_of(prompt_logs(spark, data_dir)))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prompt row with its own session's size, duration, type and mean rating."""
    s = sessionize(rated_rows(prompt_logs(spark, data_dir)), rating="feedback_rating")
    return s.select("prompt_id", "user_id", "session_id", *SESSION_FIELDS)


def session_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, prompts, mean size, duration, rating and success per session type."""
    s = sessions_of(prompt_logs(spark, data_dir))
    return (s.groupBy("session_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum("prompts_in_session").alias("prompts"),
                 (F.sum("session_duration_us") / F.count(F.lit(1)) / F.lit(6e7))
                 .alias("avg_duration_minutes"),
                 F.avg("avg_session_rating").alias("avg_session_rating"),
                 F.avg("session_success_rate").alias("avg_success_rate"))
            .select("session_type", "sessions", "prompts",
                    (F.col("prompts") / F.col("sessions")).alias("avg_prompts"),
                    "avg_duration_minutes", "avg_session_rating", "avg_success_rate"))


def daily_session_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start date: sessions, their users, single-query sessions, size and length."""
    s = sessions_of(prompt_logs(spark, data_dir)).where(F.col("session_start").isNotNull())
    return (s.groupBy(F.to_date("session_start").alias("date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_distinct("user_id").alias("users"),
                 F.count(F.when(F.col("session_type") == "Single Query", 1))
                 .alias("single_query_sessions"),
                 F.avg("prompts_in_session").alias("avg_prompts_per_session"),
                 (F.sum("session_duration_us") / F.count(F.lit(1)) / F.lit(6e7))
                 .alias("avg_duration_minutes")))


def _with_share(counts: DataFrame, count_col: str) -> DataFrame:
    """Add count / total; the grouped input is tiny, so one window suffices."""
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn("share", F.col(count_col) / total)


def session_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of sessions of each size."""
    s = sessions_of(prompt_logs(spark, data_dir))
    counts = s.groupBy("prompts_in_session").agg(F.count(F.lit(1)).alias("sessions"))
    return _with_share(counts, "sessions")


# Gap bands in minutes: label, order, and the predicate on the gap g.
GAP_BANDS = [
    ("[0,1)", 1, lambda g: g < 1),
    ("[1,5)", 2, lambda g: g < 5),
    ("[5,15)", 3, lambda g: g < 15),
    ("[15,30]", 4, lambda g: g <= 30),
    ("(30,60]", 5, lambda g: g <= 60),
    ("(60,1440]", 6, lambda g: g <= 1440),
]


def inter_prompt_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of gaps between a user's consecutive prompts, in minute bands."""
    s = sessionize(prompt_logs(spark, data_dir).select(*SESSION_INPUT))
    g = F.col("time_diff_minutes")
    label = order = None
    for name, rank, pred in GAP_BANDS:
        label = F.when(pred(g), F.lit(name)) if label is None else label.when(pred(g), F.lit(name))
        order = F.when(pred(g), F.lit(rank)) if order is None else order.when(pred(g), F.lit(rank))
    gaps = s.where(g.isNotNull()).select(label.otherwise(F.lit(">1440")).alias("band"),
                                         order.otherwise(F.lit(7)).alias("band_order"))
    counts = gaps.groupBy("band", "band_order").agg(F.count(F.lit(1)).alias("gaps"))
    return _with_share(counts, "gaps")


SENSITIVITY_GAPS = [5, 15, 30, 60, 120]


def session_gap_sensitivity(spark: SparkSession, data_dir: str,
                            gaps: list[int] = SENSITIVITY_GAPS) -> DataFrame:
    """Session count, mean rows and single-row sessions for several gap thresholds.

    One pass for all thresholds. No gap inside a span as long as the smallest
    threshold can end a session, so the scan is summed up per user and span, and
    only the gaps between those sums are compared. Each row without a
    timestamp is a session by itself.
    """
    us = epoch_micros("timestamp")
    span = F.floor(us / F.lit(int(min(gaps) * US_PER_MINUTE)))
    spans = (prompt_logs(spark, data_dir).where(F.col("user_id").isNotNull()).groupBy("user_id", span.alias("span"))
             .agg(F.count(F.lit(1)).alias("rows"), F.min(us).alias("first"), F.max(us).alias("last")))
    in_order = Window.partitionBy("user_id").orderBy("span")
    spans = spans.withColumns({"before": F.col("first") - F.lag("last").over(in_order),
                               "after": F.lead("first").over(in_order) - F.col("last")})
    aggs = [F.sum("rows").alias("rows")]
    for i, gap in enumerate(gaps):
        limit = int(round(gap * US_PER_MINUTE))
        start = F.col("before").isNull() | (F.col("before") > limit)
        alone = start & (F.col("rows") == 1) & (F.col("after").isNull() | (F.col("after") > limit))
        aggs += [F.sum(F.when(F.col("span").isNull(), F.col("rows")).otherwise(flag(c))).alias(f"{name}{i}")
                 for name, c in (("sessions", start), ("alone", alone))]
    per_gap = F.explode(F.array(*[
        F.struct(F.lit(gap).alias("gap_minutes"), F.coalesce(f"sessions{i}", F.lit(0)).alias("sessions"),
                 F.coalesce(f"alone{i}", F.lit(0)).alias("single_row_sessions")) for i, gap in enumerate(gaps)])).alias("r")
    return spans.agg(*aggs).select("rows", per_gap).select(
        "r.gap_minutes", "r.sessions", F.try_divide("rows", "r.sessions").alias("avg_rows"), "r.single_row_sessions")


def prompt_type_transitions(logs: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """How sessions move between prompt categories, as a Markov chain with start and end.

    Every prompt of a known user is one step into its ``prompt_type``: from
    the previous prompt's type when it continues a session, else from the
    session start (``from_start``, ``from_prompt_type`` NULL). A prompt that
    ends its session adds one step to the session end (``to_end``,
    ``to_prompt_type`` NULL). ``share`` is the step's part of all steps
    leaving the same state. Prompts sharing timestamp and id are ordered by
    arrival, then type. The previous prompt's type arrives with the
    neighbour gaps, so the rows are shuffled once on (user, hour) and the
    result is a tiny (types + 1)^2 table.
    """
    thr = F.lit(int(round(gap_minutes * US_PER_MINUTE)))
    rows = logs.where(F.col("user_id").isNotNull()).select(*SESSION_INPUT, "prompt_type")
    g = neighbour_gaps(rows, carry=["prompt_type"], tiebreak=["received_at", "prompt_type"])
    prev_, next_ = F.col("gap_prev_us"), F.col("gap_next_us")
    starts = prev_.isNull() | (prev_ > thr)
    ends = next_.isNull() | (next_ > thr)
    into = g.select(starts.alias("from_start"),
                    F.when(~starts, F.col("prev_prompt_type")).alias("from_prompt_type"),
                    F.lit(False).alias("to_end"), F.col("prompt_type").alias("to_prompt_type"))
    out_of = g.where(ends).select(F.lit(False).alias("from_start"),
                                  F.col("prompt_type").alias("from_prompt_type"),
                                  F.lit(True).alias("to_end"),
                                  F.lit(None).cast("string").alias("to_prompt_type"))
    steps = (into.unionByName(out_of)
             .groupBy("from_start", "from_prompt_type", "to_end", "to_prompt_type")
             .agg(F.count(F.lit(1)).alias("transitions")))
    leaving = F.sum("transitions").over(Window.partitionBy("from_start", "from_prompt_type"))
    return steps.withColumn("share", F.col("transitions") / leaving)


def session_funnel_by_prompt_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prompt-category transitions inside 30-minute sessions, with session starts and ends."""
    return prompt_type_transitions(with_optional_columns(prompt_logs(spark, data_dir)))


SESSION_FUNNEL_BY_PROMPT_TYPE_SQL = """WITH r AS (
    SELECT prompt_id, user_id, timestamp, received_at, prompt_type FROM prompt_logs
    WHERE user_id IS NOT NULL),
w AS (SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER o) AS gp,
             epoch_us(lead(timestamp) OVER o) - epoch_us(timestamp) AS gn,
             lag(prompt_type) OVER o AS pt
      FROM r WINDOW o AS (PARTITION BY user_id ORDER BY timestamp ASC NULLS LAST,
                          prompt_id ASC NULLS LAST, received_at ASC NULLS LAST,
                          prompt_type ASC NULLS LAST)),
f AS (SELECT *, (gp IS NULL OR gp > 1800000000) AS st, (gn IS NULL OR gn > 1800000000) AS en FROM w),
s AS (SELECT st AS from_start, CASE WHEN NOT st THEN pt END AS from_prompt_type,
             false AS to_end, prompt_type AS to_prompt_type FROM f
      UNION ALL
      SELECT false, prompt_type, true, CAST(NULL AS VARCHAR) FROM f WHERE en),
g AS (SELECT from_start, from_prompt_type, to_end, to_prompt_type, count(*) AS transitions
      FROM s GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_start, from_prompt_type) AS share
FROM g"""


def user_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: sessions, mean size, total and longest duration, first start, last end."""
    s = sessions_of(prompt_logs(spark, data_dir))
    return (s.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.avg("prompts_in_session").alias("avg_prompts_per_session"),
                 (F.sum("session_duration_us") / F.lit(6e7)).alias("total_session_minutes"),
                 F.max("session_duration_minutes").alias("longest_session_minutes"),
                 F.min("session_start").alias("first_session_start"),
                 F.max("session_end").alias("last_session_end")))


TOP_N = 100


def top_users_by_prompts(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most active users with their session count and active span.

    The ranking is a per-task top-n merged once (TakeOrderedAndProject);
    only the chosen users' rows are then sessionized, found through a
    broadcast semi-join on at most ``n`` ids.
    """
    logs = prompt_logs(spark, data_dir).where(F.col("user_id").isNotNull())
    per_user = (logs.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("prompts"),
                     F.min("timestamp").alias("first_seen"),
                     F.max("timestamp").alias("last_seen")))
    top = per_user.orderBy(F.col("prompts").desc(), F.col("user_id").asc()).limit(n)
    chosen = logs.select(*SESSION_INPUT).join(F.broadcast(top.select("user_id")), "user_id",
                                              "left_semi")
    none = F.lit(None).cast("double")
    sessions = (summarise_sessions(chosen.withColumns({"feedback_rating": none, "is_successful": none})).groupBy("user_id")
                .agg(F.max("session_number").alias("sessions")))
    ranked = top.join(sessions, "user_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("prompts").desc(), F.col("user_id"))))
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "prompts",
                         "sessions", "first_seen", "last_seen")


EVENT_GAPS_SQL = f"""WITH {q.SESSIONIZED}
SELECT prompt_id, user_id, timestamp, gap_us / 60000000.0 AS time_diff_minutes,
       (gap_us IS NULL OR gap_us > {q.GAP_US}) AS is_new_session,
       CAST(session_number AS BIGINT) AS session_number,
       user_id || '_session_' || CAST(session_number AS VARCHAR) AS session_id
FROM sess
UNION ALL
SELECT prompt_id, user_id, timestamp, NULL, true, NULL, NULL FROM prompt_logs WHERE user_id IS NULL"""

SESSION_STATS_SQL = f"""WITH {q.SESSIONIZED}
SELECT session_id, user_id, CAST(session_number AS BIGINT) AS session_number, prompts_in_session,
       session_start, session_end, session_duration_minutes, avg_session_rating,
       session_success_rate, session_type
FROM sessions"""

SESSION_FEATURES_SQL = f"""WITH {q.SESSIONIZED}
SELECT s.prompt_id, s.user_id, x.session_id, x.prompts_in_session, x.session_duration_minutes,
       x.session_type, x.avg_session_rating
FROM sess s JOIN sessions x ON s.user_id = x.user_id AND s.session_number = x.session_number
UNION ALL
SELECT prompt_id, user_id, NULL, 1, 0.0, 'Single Query', rating FROM rated WHERE user_id IS NULL"""

SESSION_TYPE_MIX_SQL = f"""WITH {q.SESSIONIZED}
SELECT session_type, count(*) AS sessions, sum(prompts_in_session) AS prompts,
       sum(prompts_in_session) / count(*) AS avg_prompts,
       sum(duration_us) / count(*) / 60000000.0 AS avg_duration_minutes,
       avg(avg_session_rating) AS avg_session_rating,
       avg(session_success_rate) AS avg_success_rate
FROM sessions GROUP BY session_type"""

DAILY_SESSION_KPIS_SQL = f"""WITH {q.SESSIONIZED}
SELECT CAST(session_start AS DATE) AS date, count(*) AS sessions,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE session_type = 'Single Query') AS single_query_sessions,
       avg(prompts_in_session) AS avg_prompts_per_session,
       sum(duration_us) / count(*) / 60000000.0 AS avg_duration_minutes
FROM sessions WHERE session_start IS NOT NULL GROUP BY 1"""

SESSION_SIZE_HISTOGRAM_SQL = f"""WITH {q.SESSIONIZED}
SELECT prompts_in_session, count(*) AS sessions,
       count(*) / sum(count(*)) OVER () AS share
FROM sessions GROUP BY prompts_in_session"""

INTER_PROMPT_GAP_HISTOGRAM_SQL = f"""WITH {q.SESSIONIZED},
g AS (SELECT gap_us / 60000000.0 AS m FROM sess WHERE gap_us IS NOT NULL),
b AS (SELECT CASE WHEN m < 1 THEN '[0,1)' WHEN m < 5 THEN '[1,5)' WHEN m < 15 THEN '[5,15)'
                  WHEN m <= 30 THEN '[15,30]' WHEN m <= 60 THEN '(30,60]'
                  WHEN m <= 1440 THEN '(60,1440]' ELSE '>1440' END AS band,
             CASE WHEN m < 1 THEN 1 WHEN m < 5 THEN 2 WHEN m < 15 THEN 3 WHEN m <= 30 THEN 4
                  WHEN m <= 60 THEN 5 WHEN m <= 1440 THEN 6 ELSE 7 END AS band_order FROM g)
SELECT band, band_order, count(*) AS gaps, count(*) / sum(count(*)) OVER () AS share
FROM b GROUP BY band, band_order"""

SESSION_GAP_SENSITIVITY_SQL = """WITH g AS (SELECT unnest([5, 15, 30, 60, 120]) AS gap_minutes),
x AS (SELECT g.gap_minutes, p.user_id, p.timestamp, p.prompt_id,
             epoch_us(p.timestamp) - epoch_us(lag(p.timestamp) OVER (
                 PARTITION BY g.gap_minutes, p.user_id
                 ORDER BY p.timestamp ASC NULLS LAST, p.prompt_id ASC NULLS LAST)) AS gap_us
      FROM prompt_logs p, g WHERE p.user_id IS NOT NULL),
s AS (SELECT gap_minutes, user_id,
             sum(CASE WHEN gap_us IS NULL OR gap_us > CAST(gap_minutes AS BIGINT) * 60000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY gap_minutes, user_id
                       ORDER BY timestamp ASC NULLS LAST, prompt_id ASC NULLS LAST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn
      FROM x),
z AS (SELECT gap_minutes, user_id, sn, count(*) AS n FROM s GROUP BY ALL)
SELECT CAST(gap_minutes AS INTEGER) AS gap_minutes, count(*) AS sessions,
       sum(n) / count(*) AS avg_rows, count(*) FILTER (WHERE n = 1) AS single_row_sessions
FROM z GROUP BY gap_minutes"""

USER_SESSION_SUMMARY_SQL = f"""WITH {q.SESSIONIZED}
SELECT user_id, count(*) AS sessions, avg(prompts_in_session) AS avg_prompts_per_session,
       sum(duration_us) / 60000000.0 AS total_session_minutes,
       max(session_duration_minutes) AS longest_session_minutes,
       min(session_start) AS first_session_start, max(session_end) AS last_session_end
FROM sessions GROUP BY user_id"""

TOP_USERS_BY_PROMPTS_SQL = f"""WITH {q.SESSIONIZED},
u AS (SELECT user_id, count(*) AS prompts, max(session_number) AS sessions,
             min(timestamp) AS first_seen, max(timestamp) AS last_seen
      FROM sess GROUP BY user_id)
SELECT user_id, CAST(row_number() OVER (ORDER BY prompts DESC, user_id) AS INTEGER) AS rank,
       prompts, CAST(sessions AS BIGINT) AS sessions, first_seen, last_seen
FROM u ORDER BY prompts DESC, user_id LIMIT 100"""
