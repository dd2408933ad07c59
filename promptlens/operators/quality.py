"""Data-quality operators: de-duplication, rule checks and quarantine.

Rows are returned by value (``distinct`` treats NULLs as equal). Reports that
only count repeated rows compare long texts by their SHA-256 digests, so that
the texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promptlens.functions.expr import micros_between
from promptlens.operators.spread import SPREAD, spread_by_id

# The statuses a well-formed row may carry.
KNOWN_STATUSES = ["Success", "Error", "Timeout", "Cancelled"]
RATING_RANGE = (1, 5)
DAY_US = 86_400_000_000


def bad_rating(r: Column) -> Column:
    return F.coalesce(F.isnan(r) | (r < RATING_RANGE[0]) | (r > RATING_RANGE[1]), F.lit(False))


def bad_response_time(t: Column) -> Column:
    return F.coalesce(F.isnan(t) | (t < 0), F.lit(False))


def dedupe_logs(logs: DataFrame) -> DataFrame:
    """Drop exact repeats, then keep only the latest ``received_at`` of each prompt id.

    Rows with a NULL prompt id survive the first step only. Whole rows are shuffled
    once, by prompt id (those without one by a hash of the row), and equal rows then
    already lie together. Rows of ``spread_by_id`` stay where this puts them.
    """
    rows = logs if SPREAD in logs.columns else spread_by_id(logs)
    latest = F.max("received_at").over(Window.partitionBy("prompt_id", SPREAD))
    return (rows.withColumn("_latest", latest)
            .where(F.col("prompt_id").isNull() | (F.col("received_at") == F.col("_latest")))
            .drop("_latest").distinct().select(*logs.columns))


def digested(logs: DataFrame) -> DataFrame:
    """The log with a digest in place of each long text; equal rows stay equal."""
    return logs.withColumns({c: F.unhex(F.sha2(F.col(c).cast("binary"), 256))
                             for c in ("prompt_text", "error_description") if c in logs.columns})


def row_rules() -> dict[str, Column]:
    """Per-row rules a downstream build relies on, by name."""
    return {
        "null_prompt_id": F.col("prompt_id").isNull(),
        "null_user_id": F.col("user_id").isNull(),
        "null_timestamp": F.col("timestamp").isNull(),
        "bad_rating": bad_rating(F.col("feedback_rating")),
        "bad_response_time": bad_response_time(F.col("response_time")),
    }


def quarantine(logs: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, each with its sorted list of rule names."""
    rules = row_rules()
    names = sorted(rules)
    reasons = F.filter(F.array(*[F.when(rules[n], F.lit(n)) for n in names]),
                       lambda x: x.isNotNull())
    out = logs.withColumn("reasons", reasons)
    return out.where(F.size("reasons") > 0)


def quality_report(logs: DataFrame, versions: DataFrame) -> DataFrame:
    """Violations and share of rows for each of the ten data rules (one pass + two joins)."""
    rules = row_rules()
    st = F.col("completion_status")
    known = F.col("_known_version")
    late = micros_between(F.col("timestamp"), F.col("received_at")) > DAY_US
    labels = versions.select(F.col("prompt_version").alias("_v")).distinct().withColumn(
        "_known_version", F.lit(True))
    rows = logs.join(labels, logs["prompt_version"] == labels["_v"], "left")
    per_id = (logs.where(F.col("prompt_id").isNotNull()).groupBy("prompt_id")
              .agg(F.count(F.lit(1)).alias("_n")))
    repeated = per_id.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                          .alias("repeated_prompt_id"))
    counts = rows.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(rules[n], 1)).alias(n) for n in
          ("null_prompt_id", "null_user_id", "null_timestamp", "bad_rating", "bad_response_time")],
        F.count(F.when(st.isNotNull() & ~st.isin(*KNOWN_STATUSES), 1)).alias("bad_status"),
        F.count(F.when(known.isNull(), 1)).alias("unknown_version"),
        F.count(F.when(F.coalesce(late, F.lit(False)), 1)).alias("late_arrival"))
    n_rows = F.col("_rows")
    distinct_rows = digested(logs).distinct().select(F.count(F.lit(1))).scalar()
    repeated_ids = repeated.select("repeated_prompt_id").scalar()
    order = ["null_prompt_id", "null_user_id", "null_timestamp", "repeated_prompt_id",
             "exact_repeat", "bad_rating", "bad_status", "unknown_version",
             "bad_response_time", "late_arrival"]
    counts = counts.withColumns({"repeated_prompt_id": repeated_ids,
                                 "exact_repeat": n_rows - distinct_rows})
    stack = F.stack(F.lit(len(order)), *[x for n in order for x in (F.lit(n), F.col(n).cast("long"))])
    long = counts.select(n_rows, stack.alias("rule", "violations"))
    return long.select("rule", "violations",
                       F.when(n_rows > 0, F.col("violations") / n_rows).alias("share"))


def duplicate_ids(logs: DataFrame) -> DataFrame:
    """Prompt ids logged more than once, with row, distinct-row and status summaries."""
    rows = (digested(logs.where(F.col("prompt_id").isNotNull()))
            .groupBy(*logs.columns).agg(F.count(F.lit(1)).alias("_n")))
    return rows.groupBy("prompt_id").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.array_sort(F.collect_set("completion_status")).alias("statuses")).where(F.col("rows") > 1)
