"""User sessions: gaps between a user's prompts, session numbers and stats.

A session is a maximal run of a user's prompts, in (timestamp, prompt_id)
order, in which no gap exceeds ``gap_minutes``; a gap of exactly the
threshold continues the session. A prompt without a timestamp sorts last
and is a session by itself. Prompts without a user belong to no session.

Scale design
------------
A naive ``Window.partitionBy("user_id")`` puts each user in one task, so
one heavy user (an API integration can send a third of all rows) becomes
one huge sort. Time is cut into stretches as wide as the gap, though, and a session can
start only at the first row of a stretch. So the scan is first summed up per user and
stretch, and only these small rows are put in order per user: they tell each
stretch's session and all that is known about it. The log rows join them on
(user, stretch), which is their one shuffle, and are ordered only within a stretch.

Rows without a timestamp are sessions by themselves. They are ranked by prompt id
in groups of ids that start alike, and the groups are ordered like stretches. Rows
without a user match nothing.

Reports about whole sessions need no rows at all: ``summarise_sessions``
reads them from sums of the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptlens.functions.expr import epoch_micros, flag, micros_between

SESSION_GAP_MINUTES = 30
BUCKET_UNITS = ("day", "hour", "minute")
US_PER_MINUTE = 60_000_000

# Where rows without a timestamp come among a user's stretches of time.
LAST_MINUTE = (1 << 63) - 1

_B = "_bucket"
_WORKING = {"_minute", "_ids", "_before", "_starts", "_number", "_session_us", "_session_prompts", "_session_rating",
            "_session_ratings", "_session_rows", "_rank", "_since"}


def session_type(prompts: Column) -> Column:
    """Exactly 1 prompt, up to 3 (0 included), up to 6, or more."""
    return (F.when(prompts == 1, F.lit("Single Query"))
            .when(prompts <= 3, F.lit("Short Session"))
            .when(prompts <= 6, F.lit("Medium Session"))
            .otherwise(F.lit("Long Session")))


def bucket_key(df: DataFrame, user: str, ts: str, pid: str, unit: str = "minute") -> Column:
    """A string whose order agrees with (timestamp NULLS LAST, prompt_id NULLS LAST)."""
    if unit not in BUCKET_UNITS:
        raise ValueError(f"unit must be one of {BUCKET_UNITS}, not {unit!r}")
    t = F.col(ts)
    parts = [F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t)][:BUCKET_UNITS.index(unit) + 3]
    ident = [c for c in (pid, ts, "received_at", "prompt_text") if c in df.columns]
    spread = F.xxhash64(*[F.col(c) for c in ident]).cast("string")
    return (F.when(F.col(user).isNull(), F.concat(F.lit("9"), spread))
            .when(t.isNotNull(), F.format_string("0%04d" + "%02d" * (len(parts) - 1), *parts))
            .when(F.col(pid).isNotNull(), F.concat(F.lit("1"), F.col(pid)))
            .otherwise(F.lit("2")))


# Rows without a timestamp are grouped by so many first characters of their prompt id.
ID_GROUP_CHARS = 6
_PLACE = ["_minute", "_ids"]


def _id_group(pid: str) -> Column:
    """Text whose order agrees with that of prompt ids, null last, with far fewer values."""
    return F.when(F.col(pid).isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.substring(pid, 1, ID_GROUP_CHARS)))


def session_name(user: Column, number: Column) -> Column:
    return F.concat(user, F.lit("_session_"), number)


def _in_sessions(df: DataFrame, gap_minutes: float, user: str, ts: str, pid: str, rating: str | None) -> DataFrame:
    """Every row with the place of its stretch of minutes among the user's sessions, and totals of session and user."""
    if gap_minutes < 1:
        raise ValueError("sessions are found by minutes, so the gap must be at least one")
    gap = int(round(gap_minutes * US_PER_MINUTE))
    t = F.col(ts)
    us = epoch_micros(t)
    untimed = F.col("_minute") == LAST_MINUTE
    rows = df.withColumns({"_minute": F.coalesce(F.floor(us / gap), F.lit(LAST_MINUTE)),
                           "_ids": F.when(t.isNull(), _id_group(pid)).otherwise("")})
    value = F.col(rating).cast("double") if rating else F.lit(None).cast("double")
    minutes = (rows.where(F.col(user).isNotNull()).groupBy(F.col(user).alias("_user"), *_PLACE)
               .agg(F.min(us).alias("_from"), F.max(us).alias("_to"), F.count(pid).alias("_prompts"),
                    F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_rating"), F.count(value).alias("_ratings")))
    in_order = Window.partitionBy("_user").orderBy(*_PLACE)
    before = F.lag("_to").over(in_order)
    starts = F.when(untimed, F.col("_rows")).otherwise(flag(before.isNull() | (F.col("_from") - before > gap)))
    session, whole_user = Window.partitionBy("_user", "_number"), Window.partitionBy("_user")
    minutes = (minutes.withColumns({"_before": before, "_starts": starts})
               .withColumn("_number", F.sum("_starts").over(in_order))
               .withColumns({"_session_us": F.max("_to").over(session) - F.min("_from").over(session),
                             "_session_prompts": F.sum("_prompts").over(session),
                             "_session_rating": F.sum("_rating").over(session),
                             "_session_ratings": F.sum("_ratings").over(session),
                             "_session_rows": F.sum("_rows").over(session),
                             "user_prompts": F.sum("_prompts").over(whole_user)})
               .withColumnsRenamed({c: f"_of{c}" for c in _PLACE})
               .drop("_from", "_to", "_prompts", "_rows", "_rating", "_ratings"))
    return rows.join(minutes, (F.col(user) == F.col("_user")) & (F.col("_minute") == F.col("_of_minute"))
                     & (F.col("_ids") == F.col("_of_ids")), "left").drop("_user", "_of_minute", "_of_ids")


def sessionize(df: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES, *, user: str = "user_id", ts: str = "timestamp",
               pid: str = "prompt_id", rating: str | None = None) -> DataFrame:
    """Add ``time_diff_minutes``, ``is_new_session``, ``session_number`` and ``session_id``.

    Keeps every input row; rows of a user that share time and id follow in order of ``received_at``,
    if there is one. With ``rating``, the name of a column, each row also gets its
    session's ``prompts_in_session``, ``session_duration_minutes``, ``session_type`` and
    ``avg_session_rating``, the sums behind the last one (``session_rating``, ``session_ratings``,
    ``session_rows``), and ``user_prompts``. A row without a user gets those of a session of one
    prompt, as does a row without a timestamp, apart from the count of a missing prompt id.
    """
    u, t = F.col(user), F.col(ts)
    placed = _in_sessions(df, gap_minutes, user, ts, pid, rating)
    ties = [F.col("received_at")] if "received_at" in df.columns else []
    w = Window.partitionBy(user, *_PLACE).orderBy(t.asc_nulls_last(), F.col(pid).asc_nulls_last(), *ties)
    first, has_user, timed = F.col("_rank") == 1, u.isNotNull(), t.isNotNull()
    number = F.when(timed, F.col("_number")).otherwise(F.col("_number") - F.col("_starts") + F.col("_rank"))
    since = F.when(first, epoch_micros(t) - F.col("_before")).otherwise(F.col("_since"))
    out = placed.withColumns({"_rank": F.row_number().over(w), "_since": micros_between(F.lag(t).over(w), t)}).withColumns({
        "time_diff_minutes": F.when(has_user & timed, since / F.lit(float(US_PER_MINUTE))),
        "is_new_session": ~has_user | ~timed | (first & (F.col("_starts") == 1)),
        "session_number": F.when(has_user, number).cast("long"),
    })
    out = out.withColumn("session_id", session_name(u, F.col("session_number")))
    if rating:
        whole = has_user & timed
        own = F.col(rating).cast("double")
        out = out.withColumns({
            "prompts_in_session": F.when(whole, F.col("_session_prompts"))
            .otherwise(flag(~has_user | F.col(pid).isNotNull()).cast("long")),
            "session_duration_minutes": F.when(whole, F.col("_session_us") / F.lit(float(US_PER_MINUTE))).otherwise(0.0),
            "session_rating": F.when(whole, F.col("_session_rating")).otherwise(own),
            "session_ratings": F.when(whole, F.col("_session_ratings")).otherwise(flag(own.isNotNull()).cast("long")),
            "session_rows": F.when(whole, F.col("_session_rows")).otherwise(F.lit(1).cast("long")),
        }).withColumns({
            "session_type": session_type(F.col("prompts_in_session")),
            "avg_session_rating": F.when(F.col("session_ratings") > 0, F.col("session_rating") / F.col("session_ratings")),
        })
    else:
        out = out.drop("user_prompts")
    return out.drop(*[c for c in out.columns if c in _WORKING])


def neighbour_gaps(df: DataFrame, *, user: str = "user_id", ts: str = "timestamp",
                   pid: str = "prompt_id", unit: str = "minute",
                   carry: list[str] | None = None,
                   tiebreak: list[str] | None = None) -> DataFrame:
    """Add ``gap_prev_us`` and ``gap_next_us``: microseconds to the user's previous
    and next prompt in (timestamp NULLS LAST, prompt_id) order.

    NULL where there is no such neighbour or either timestamp is missing,
    i.e. where a session boundary falls under every threshold. Gaps do not
    depend on the threshold, so one pass serves any number of thresholds.
    Uses the same (user, bucket) layout as :func:`sessionize`: rows are
    windowed per bucket, and the neighbours across bucket edges come from a
    per-bucket (first, last) summary windowed per user and joined back on
    the rows' own partitioning. Each column in ``carry`` comes back as
    ``prev_<name>``: its value on the user's previous prompt (NULL if none).
    ``tiebreak`` columns (NULLS LAST) order prompts that share timestamp and
    id, so that "previous" is well defined when carried values differ.
    """
    carry, tiebreak = carry or [], tiebreak or []
    t, p = F.col(ts), F.col(pid)
    rows = df.withColumn(_B, bucket_key(df, user, ts, pid, unit))
    order = [t.asc_nulls_last(), p.asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(user, _B).orderBy(*order)
    rows = rows.withColumns({
        "_first": F.row_number().over(w) == 1,
        "_last": F.lead(F.lit(1)).over(w).isNull(),
        "_prev_ts": F.lag(t).over(w),
        "_next_ts": F.lead(t).over(w),
        **{f"_lag_{c}": F.lag(c).over(w) for c in carry},
    })
    last_vals = []
    if carry:
        # The bucket's last row in the window's order (each key NULLS LAST).
        key_cols = [t, p] + [F.col(c) for c in tiebreak]
        last_key = F.struct(*[x for c in key_cols for x in (c.isNull(), c)])
        last_vals = [F.max_by(F.struct(*carry), last_key).alias("_b_vals")]
    buckets = (rows.where(F.col(user).isNotNull())
               .groupBy(user, _B)
               .agg(F.min(ts).alias("_b_first"), F.max(ts).alias("_b_last"), *last_vals))
    wb = Window.partitionBy(user).orderBy(_B)
    buckets = buckets.select(user, _B,
                             F.lag("_b_last").over(wb).alias("_prev_last"),
                             F.lead("_b_first").over(wb).alias("_next_first"),
                             *([F.lag("_b_vals").over(wb).alias("_prev_vals")] if carry else []))
    out = rows.join(buckets, [user, _B], "left")
    out = out.withColumns({
        f"prev_{c}": F.when(F.col("_first"), F.col("_prev_vals")[c]).otherwise(F.col(f"_lag_{c}"))
        for c in carry})
    out = out.withColumns({
        "gap_prev_us": F.when(F.col("_first"), micros_between(F.col("_prev_last"), t))
        .otherwise(micros_between(F.col("_prev_ts"), t)),
        "gap_next_us": F.when(F.col("_last"), micros_between(t, F.col("_next_first")))
        .otherwise(micros_between(t, F.col("_next_ts"))),
    })
    drop = [_B, "_first", "_last", "_prev_ts", "_next_ts", "_prev_last", "_next_first"]
    if carry:
        drop += ["_prev_vals"] + [f"_lag_{c}" for c in carry]
    return out.drop(*drop)


def session_stats(sessionized: DataFrame, rating: str = "feedback_rating",
                  success: str = "is_successful") -> DataFrame:
    """One row per session of a non-null user.

    ``session_duration_us`` keeps the exact length in microseconds, so sums
    and means over sessions do not depend on the order Spark adds them in.

    Partial aggregation runs before the shuffle, so even a session holding
    a large share of all rows sends one small record per task.
    """
    s = (sessionized.where(F.col("user_id").isNotNull())
         .groupBy("user_id", "session_number")
         .agg(F.count("prompt_id").alias("prompts_in_session"),
              F.count(F.lit(1)).alias("rows_in_session"),
              F.min("timestamp").alias("session_start"),
              F.max("timestamp").alias("session_end"),
              F.avg(rating).alias("avg_session_rating"),
              F.avg(success).alias("session_success_rate"),
              F.first("session_id").alias("session_id")))
    return _with_duration(s)


def summarise_sessions(rows: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES,
                       rating: str = "feedback_rating", success: str = "is_successful") -> DataFrame:
    """The table of :func:`session_stats` straight from log rows.

    The scan is aggregated by (user, bucket of the gap's width) with partial
    sums, and only these small rows are ordered per user. Rows without a
    timestamp are sessions by themselves, numbered after the others by prompt id.
    """
    gap = int(round(gap_minutes * US_PER_MINUTE))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    known = rows.where(F.col("user_id").isNotNull()).select(
        "user_id", "prompt_id", F.col("timestamp").cast("timestamp_ntz").alias("_t"),
        F.col(rating).alias("_rating"), F.col(success).alias("_success"))
    sums = [F.count("prompt_id").alias("prompts_in_session"), F.count(F.lit(1)).alias("rows_in_session"),
            F.min("_t").alias("session_start"), F.max("_t").alias("session_end"),
            F.sum("_rating").alias("_rating"), F.count("_rating").alias("_ratings"),
            F.sum("_success").alias("_success"), F.count("_success").alias("_successes")]
    merged = [F.sum(c).alias(c) for c in ("prompts_in_session", "rows_in_session", "_rating", "_ratings",
                                          "_success", "_successes")]
    buckets = known.where("_t IS NOT NULL").groupBy(
        "user_id", F.floor(micros_between(epoch, F.col("_t")) / F.lit(gap)).alias(_B)).agg(*sums)
    w = Window.partitionBy("user_id").orderBy(_B)
    since = micros_between(F.lag("session_end").over(w), F.col("session_start"))
    timed = (buckets.withColumn("_start", flag(since.isNull() | (since > gap)))
             .withColumn("session_number", F.sum("_start").over(w))
             .groupBy("user_id", "session_number")
             .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *merged))
    before = timed.groupBy("user_id").agg(F.max("session_number").alias("_before"))
    single_rows = known.where("_t IS NULL").withColumn("_ids", _id_group("prompt_id"))
    earlier = Window.partitionBy("user_id").orderBy("_ids").rowsBetween(Window.unboundedPreceding, -1)
    groups = (single_rows.groupBy("user_id", "_ids").agg(F.count(F.lit(1)).alias("_n"))
              .select("user_id", "_ids", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier")))
    place = F.col("_earlier") + F.row_number().over(
        Window.partitionBy("user_id", "_ids").orderBy(F.col("prompt_id").asc_nulls_last()))
    single = flag(F.col("prompt_id").isNotNull()).cast("long")
    untimed = (single_rows.join(groups, ["user_id", "_ids"]).withColumn("_place", place).join(before, "user_id", "left")
               .select("user_id", (F.coalesce("_before", F.lit(0)) + F.col("_place")).alias("session_number"),
                       F.col("_t").alias("session_start"), F.col("_t").alias("session_end"),
                       single.alias("prompts_in_session"), F.lit(1).cast("long").alias("rows_in_session"),
                       "_rating", flag(F.col("_rating").isNotNull()).cast("long").alias("_ratings"),
                       F.col("_success").cast("long").alias("_success"),
                       flag(F.col("_success").isNotNull()).cast("long").alias("_successes")))
    mean = lambda total, n: F.when(F.col(n) > 0, F.col(total) / F.col(n))
    return _with_duration(timed.unionByName(untimed).select(
        "user_id", "session_number", "prompts_in_session", "rows_in_session", "session_start", "session_end",
        mean("_rating", "_ratings").alias("avg_session_rating"),
        mean("_success", "_successes").alias("session_success_rate"),
        F.concat("user_id", F.lit("_session_"), "session_number").alias("session_id")))


def _with_duration(s: DataFrame) -> DataFrame:
    """Length and type of every session."""
    s = s.withColumn("session_duration_us", F.coalesce(
        micros_between(F.col("session_start"), F.col("session_end")), F.lit(0).cast("long")))
    return s.withColumns({
        "session_duration_minutes": F.col("session_duration_us") / F.lit(float(US_PER_MINUTE)),
        "session_type": session_type(F.col("prompts_in_session")),
    })


SESSION_FIELDS = ["prompts_in_session", "session_duration_minutes", "session_type",
                  "avg_session_rating"]


def session_view(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "session_id", "user_id", "session_number", "prompts_in_session", "session_start",
        "session_end", "session_duration_minutes", "avg_session_rating",
        "session_success_rate", "session_type")
