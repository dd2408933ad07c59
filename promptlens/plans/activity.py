"""User activity and prompt reports that need exact counts over overlapping groups:
rolling active users, open sessions, user history, paired A/B effects, words and the KPI cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptlens.functions.expr import epoch_micros, export_string, flag, from_epoch_micros, nan_to_null, normalize_text
from promptlens.operators.metrics import is_successful
from promptlens.operators.spread import tasks_for
from promptlens.plans import sql_parts as q
from promptlens.plans.features import engagement_frame
from promptlens.plans.kpis import rated
from promptlens.plans.sessions import sessions_of
from promptlens.sources.tables import prompt_logs

SLICERS = ["prompt_version", "user_segment", "prompt_type", "device_type", "location"]
US_PER_MINUTE, US_PER_HOUR = 60_000_000, 3_600_000_000
BUSY_USER_ROWS = 20_000


def dashboard_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs for every combination of the dashboard's slicers; null stands for all values.

    The log is first reduced to one row per user and combination. All rows of a user
    then lie together, so that the 32-fold expansion for the subtotals, in which each user counts
    once, is never shuffled.
    """
    r = F.col("feedback_rating")
    logs = prompt_logs(spark, data_dir)
    sums = ["n", "ok", "rating", "ratings", "high"]
    per_user = (rated(logs)
                .groupBy(*[export_string(c).alias(c) for c in SLICERS], "user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("is_successful").alias("ok"), F.sum(r).alias("rating"),
                     F.count(r).alias("ratings"), F.sum(flag(r >= 4)).alias("high")))
    subsets = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(SLICERS) - 1)))
    once = (per_user.repartition(tasks_for(logs), "user_id").withColumn("_subset", subsets)
            .withColumns({c: F.when(F.col("_subset").bitwiseAND(1 << i) == 0, F.col(c)) for i, c in enumerate(SLICERS)})
            .groupBy("_subset", *SLICERS, "user_id").agg(*[F.sum(c).alias(c) for c in sums]))
    return once.groupBy("_subset", *SLICERS).agg(
        F.sum("n").alias("events"), F.count("user_id").alias("users"),
        (F.sum("ok") / F.sum("n")).alias("success_rate"),
        F.try_divide(F.sum("rating"), F.sum("ratings")).alias("avg_rating"),
        (F.sum("high") / F.sum("n")).alias("high_rating_share")).drop("_subset")


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact active users of each date and of the 7 and 30 days up to it, with stickiness.

    An active day keeps a user active for a span that ends early where the next
    active day takes over. Spans of one user never overlap, so their starts
    and ends add up to the number of users, without repeating any row per day.
    """
    days = (prompt_logs(spark, data_dir).where("user_id IS NOT NULL AND timestamp IS NOT NULL")
            .select("user_id", F.to_date("timestamp").alias("date")).distinct())
    following = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    spans = {"users_1d": 1, "users_7d": 7, "users_30d": 30}
    change = lambda at, step, names: F.struct(at.alias("date"), *[
        F.lit(step if name in names else 0).alias(name) for name in spans])
    changes = days.withColumn("_next", following).select(F.explode(F.array(
        change(F.col("date"), 1, spans),
        *[change(F.least(F.date_add("date", n), "_next"), -1, [name]) for name, n in spans.items()])).alias("c"))
    # one row per calendar date from here on
    daily = changes.select("c.*").groupBy("date").agg(*[F.sum(name).alias(name) for name in spans])
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.select("date", *[F.sum(name).over(so_far).alias(name) for name in spans])
            .where("users_1d > 0").withColumn("stickiness", F.col("users_1d") / F.col("users_30d")))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: sessions open on it, the most at one instant, and when that was first reached.

    Openings and closings are counted per instant. Each minute starts from the
    balance of the minutes before it, so that no task sorts a whole day.
    """
    s = sessions_of(prompt_logs(spark, data_dir)).where("session_start IS NOT NULL").select(
        "session_start", "session_end",
        F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end"))).alias("date"))
    opened = epoch_micros(F.greatest("session_start", F.col("date").cast("timestamp_ntz")))
    closed = F.when(F.to_date("session_end") == F.col("date"), epoch_micros("session_end"))
    instants = (s.select("date", F.explode(F.array(
        F.struct(opened.alias("at"), F.lit(1).alias("opens"), F.lit(0).alias("closes")),
        F.struct(closed.alias("at"), F.lit(0).alias("opens"), F.lit(1).alias("closes")))).alias("e"))
        .where("e.at IS NOT NULL").groupBy("date", "e.at")
        .agg(F.sum("e.opens").alias("opens"), F.sum("e.closes").alias("closes"))
        .withColumn("minute", F.floor(F.col("at") / US_PER_MINUTE)))
    earlier = Window.partitionBy("date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = (instants.groupBy("date", "minute").agg(F.sum(F.col("opens") - F.col("closes")).alias("net"))
               .select("date", "minute", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried")))
    within = Window.partitionBy("date", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # a session that closes at an instant is still open at it
    still_open = (F.col("carried") + F.sum("opens").over(within) - F.sum("closes").over(within) + F.col("closes"))
    return (instants.join(carried, ["date", "minute"]).withColumn("open", still_open)
            .groupBy("date").agg(F.sum("opens").alias("sessions"),
                                 F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak"))
            .select("date", "sessions", F.col("peak.open").alias("peak_sessions"),
                    from_epoch_micros(-F.col("peak.before")).alias("peak_at")))


def user_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each period in which a user's segment and premium status stayed the same.

    Values are carried forward within each hour of a user, starting from the last
    ones known before it, so that a busy user is spread over many tasks.
    """
    values = ["user_segment", "is_premium_user"]
    moments = (prompt_logs(spark, data_dir).where("user_id IS NOT NULL AND timestamp IS NOT NULL")
               .groupBy("user_id", "timestamp")
               .agg(*[F.max(c).alias(c) for c in values], F.count(F.lit(1)).alias("events"))
               .withColumn("hour", F.floor(epoch_micros("timestamp") / US_PER_HOUR)))
    by_hour = Window.partitionBy("user_id").orderBy("hour")
    before = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    hours = (moments.groupBy("user_id", "hour")
             .agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("timestamp"))).alias(c) for c in values])
             .select("user_id", "hour", (F.row_number().over(by_hour) == 1).alias("first_hour"),
                     *[F.last(c, ignorenulls=True).over(before).alias(f"old_{c}") for c in values]))
    in_hour = Window.partitionBy("user_id", "hour").orderBy("timestamp")
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = moments.join(hours, ["user_id", "hour"]).withColumns({
        c: F.coalesce(F.last(c, ignorenulls=True).over(so_far), f"old_{c}") for c in values})
    place = F.row_number().over(in_hour)
    same = [F.col(c).eqNullSafe(F.when(place == 1, F.col(f"old_{c}")).otherwise(F.lag(c).over(in_hour))) for c in values]
    runs = (known.withColumn("starts", flag((F.col("first_hour") & (place == 1)) | ~(same[0] & same[1])))
            .withColumn("run", F.sum("starts").over(so_far))
            .groupBy("user_id", "hour", "run", *values)
            .agg(F.min("timestamp").alias("valid_from"), F.max("starts").alias("starts"), F.sum("events").alias("events")))
    in_time = Window.partitionBy("user_id").orderBy("valid_from")
    periods = (runs.withColumn("period_no", F.sum("starts").over(in_time))
               .groupBy("user_id", "period_no", *values)
               .agg(F.min("valid_from").alias("valid_from"), F.sum("events").alias("events")))
    valid_to = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("period_no"))
    return (periods.withColumn("valid_to", valid_to)
            .select("user_id", "period_no", *values, "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "events"))


def ab_within_user_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How v2 differs from v1 within users who saw both, each user weighing once."""
    metrics = {"rating": F.col("feedback_rating"), "success": F.col("is_successful"),
               "response_time": nan_to_null("response_time"), "engagement": F.col("engagement_score")}
    rows = engagement_frame(prompt_logs(spark, data_dir)).where(
        F.col("user_id").isNotNull() & F.col("prompt_version").isin("v1", "v2"))
    mean = lambda value, version: F.avg(F.when(F.col("prompt_version") == version, value))
    users = rows.groupBy("user_id").agg(*[(mean(v, "v2") - mean(v, "v1")).alias(m) for m, v in metrics.items()])
    found = users.agg(*[F.struct(F.lit(m).alias("metric"), F.count(m).alias("users"), F.avg(m).alias("mean_difference"),
                                 (F.stddev_samp(m) / F.sqrt(F.count(m))).alias("std_error")).alias(m) for m in metrics])
    margin = F.col("std_error") * 1.96
    return found.select(F.explode(F.array(*metrics)).alias("m")).select(
        "m.*").withColumns({"ci_low": F.col("mean_difference") - margin, "ci_high": F.col("mean_difference") + margin})


def prompt_word_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success and rating of the prompts that hold a word, against all other prompts.

    The prompts of a user lie together before they are split into words, so that pairs of word and
    user are counted where they arise, a bounded number in each task. Only the pairs of busy
    users, whose prompts are shared by several tasks, are shuffled.
    """
    sums = ["events", "ok", "rating", "ratings"]
    rows = prompt_logs(spark, data_dir).select(
        "user_id", "prompt_text", F.lit(1).alias("events"), is_successful(F.col("completion_status")).alias("ok"),
        nan_to_null("feedback_rating").alias("rating")).withColumn("ratings", flag(F.col("rating").isNotNull()))
    total = rows.agg(F.struct(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]).alias("t")).scalar()
    words = F.array_distinct(F.split(normalize_text(F.coalesce("prompt_text", F.lit(""))), " "))
    tasks = tasks_for(rows)
    busy = (rows.where("user_id IS NOT NULL").groupBy(F.col("user_id").alias("_busy")).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > BUSY_USER_ROWS).select("_busy"))
    # at most one busy user per BUSY_USER_ROWS rows
    rows = rows.join(F.broadcast(busy), F.col("user_id") == F.col("_busy"), "left")
    alone = F.col("user_id").isNotNull() & F.col("_busy").isNull()
    parts = [rows.where(alone).repartition(tasks, "user_id"), rows.where(~alone).repartition(tasks, "user_id", "prompt_text")]
    per_user = [part.withColumn("word", F.explode(words)).where("word != ''")
                .groupBy("word", "user_id").agg(*[F.sum(c).alias(c) for c in sums]) for part in parts]
    found = per_user[0].unionByName(per_user[1]).groupBy("word").agg(F.count("user_id").alias("users"), *[F.sum(c).alias(c) for c in sums])
    mean = lambda value, n: F.try_divide(F.col(value), F.col(n))
    others = lambda value, n: F.try_divide(F.col(f"t.{value}") - F.coalesce(value, F.lit(0)), F.col(f"t.{n}") - F.col(n))
    return found.withColumn("t", total).select(
        "word", "events", "users", mean("ok", "events").alias("success_rate"), mean("rating", "ratings").alias("avg_rating"),
        (mean("ok", "events") - others("ok", "events")).alias("success_difference"),
        (mean("rating", "ratings") - others("rating", "ratings")).alias("rating_difference"))


DASHBOARD_KPI_CUBE_SQL = f"""WITH {q.RATED},
d AS (SELECT * REPLACE ({', '.join(f'{q.exported(c)} AS {c}' for c in SLICERS)}) FROM rated)
SELECT {', '.join(SLICERS)}, {q.kpis()} FROM d GROUP BY CUBE ({', '.join(SLICERS)})"""

ROLLING_ACTIVE_USERS_SQL = """WITH a AS (SELECT DISTINCT user_id, CAST(timestamp AS DATE) AS date FROM prompt_logs
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
d AS (SELECT DISTINCT date FROM a)
SELECT d.date, count(DISTINCT user_id) FILTER (WHERE a.date = d.date) AS users_1d,
       count(DISTINCT user_id) FILTER (WHERE a.date > d.date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       count(DISTINCT user_id) FILTER (WHERE a.date = d.date) / count(DISTINCT user_id) AS stickiness
FROM d JOIN a ON a.date BETWEEN d.date - 29 AND d.date GROUP BY d.date"""

PEAK_CONCURRENT_SESSIONS_SQL = f"""WITH {q.SESSIONIZED},
s AS (SELECT CAST(unnest(generate_series(CAST(session_start AS DATE), CAST(session_end AS DATE), INTERVAL 1 DAY))
             AS DATE) AS date, session_start, session_end FROM sessions WHERE session_start IS NOT NULL),
o AS (SELECT date, greatest(session_start, CAST(date AS TIMESTAMP)) AS moment, session_end FROM s),
n AS (SELECT t.date, t.moment, (SELECT count(*) FROM o WHERE o.date = t.date AND o.moment <= t.moment AND o.session_end >= t.moment) AS n
      FROM (SELECT DISTINCT date, moment FROM o) t)
SELECT date, (SELECT count(*) FROM o WHERE o.date = n.date) AS sessions, max(n) AS peak_sessions,
       arg_max(moment, (n, -epoch_us(moment))) AS peak_at
FROM n GROUP BY date"""

USER_ATTRIBUTE_HISTORY_SQL = """WITH m AS (
    SELECT user_id, timestamp, max(user_segment) AS s, max(is_premium_user) AS p, count(*) AS n
    FROM prompt_logs WHERE user_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
f AS (SELECT user_id, timestamp, n, last_value(s IGNORE NULLS) OVER w AS s, last_value(p IGNORE NULLS) OVER w AS p
      FROM m WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)),
c AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR s IS DISTINCT FROM lag(s) OVER w
                       OR p IS DISTINCT FROM lag(p) OVER w THEN 1 ELSE 0 END AS starts
      FROM f WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY timestamp) AS period_no FROM c),
g AS (SELECT user_id, period_no, any_value(s) AS user_segment, any_value(p) AS is_premium_user,
             min(timestamp) AS valid_from, sum(n) AS events FROM r GROUP BY user_id, period_no)
SELECT user_id, period_no, user_segment, is_premium_user, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current, events
FROM g WINDOW w AS (PARTITION BY user_id ORDER BY period_no)"""

AB_WITHIN_USER_EFFECT_SQL = f"""WITH {q.FEATURED},
v AS (SELECT user_id, prompt_version, unnest([
        {{'metric': 'rating', 'x': CAST(rating AS DOUBLE)}}, {{'metric': 'success', 'x': CAST(ok AS DOUBLE)}},
        {{'metric': 'response_time', 'x': {q.nn('response_time')}}},
        {{'metric': 'engagement', 'x': CAST(engagement AS DOUBLE)}}], recursive := true)
      FROM featured WHERE user_id IS NOT NULL AND prompt_version IN ('v1', 'v2')),
u AS (SELECT metric, user_id, avg(x) FILTER (WHERE prompt_version = 'v2')
             - avg(x) FILTER (WHERE prompt_version = 'v1') AS d FROM v GROUP BY metric, user_id),
e AS (SELECT metric, count(d) AS users, avg(d) AS mean_difference, stddev_samp(d) / sqrt(count(d)) AS std_error
      FROM u GROUP BY metric)
SELECT *, mean_difference - 1.96 * std_error AS ci_low, mean_difference + 1.96 * std_error AS ci_high FROM e"""

PROMPT_WORD_OUTCOMES_SQL = f"""WITH r AS (
    SELECT user_id, CASE WHEN completion_status = 'Success' THEN 1 ELSE 0 END AS ok,
           {q.nn('feedback_rating')} AS rating, list_distinct(string_split({q.clean_text()}, ' ')) AS words
    FROM prompt_logs),
t AS (SELECT count(*) AS n, sum(ok) AS ok, sum(rating) AS rating, count(rating) AS ratings FROM r),
w AS (SELECT word, count(*) AS events, count(DISTINCT user_id) AS users, avg(ok) AS success_rate,
             avg(rating) AS avg_rating, sum(ok) AS ok, coalesce(sum(rating), 0) AS rating, count(rating) AS ratings
      FROM (SELECT *, unnest(words) AS word FROM r) WHERE word != '' GROUP BY word)
SELECT word, events, users, success_rate, avg_rating,
       success_rate - (t.ok - w.ok) / nullif(t.n - w.events, 0) AS success_difference,
       avg_rating - (t.rating - w.rating) / nullif(t.ratings - w.ratings, 0) AS rating_difference
FROM w, t"""
