"""Hours that break with the usual rhythm of their weekday and time of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptlens.functions.expr import epoch_micros, from_epoch_micros, nan_to_null
from promptlens.operators.metrics import is_successful
from promptlens.operators.quantiles import exact_percentiles

US_PER_HOUR = 3_600_000_000
#: Robust standard deviations from the median beyond which an hour stands out.
LIMIT = 3.5
#: What makes the median and the mean distance of normal values their standard deviation.
MEDIAN_SCALE, MEAN_SCALE = 1.4826, 1.2533


def hourly_metrics(logs: DataFrame) -> DataFrame:
    """``window_start``, ``metric`` and ``value`` of all clock hours from the first to the last, empty ones included.

    'events' is 0 in an empty hour; 'success_rate' and 'response_time' (median) have no row without values.
    """
    rows = logs.where("timestamp IS NOT NULL").select(
        from_epoch_micros(F.floor(epoch_micros("timestamp") / US_PER_HOUR) * US_PER_HOUR).alias("window_start"),
        is_successful(F.col("completion_status")).alias("ok"), nan_to_null("response_time").alias("seconds"))
    counts = rows.groupBy("window_start").agg(F.count(F.lit(1)).alias("n"), F.avg("ok").alias("ok"))
    ends = counts.agg(F.min("window_start").alias("a"), F.max("window_start").alias("b")).where("a IS NOT NULL")
    hours = ends.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 HOUR"))).alias("window_start"))
    events = hours.join(counts, "window_start", "left").select(
        "window_start", F.lit("events").alias("metric"), F.coalesce("n", F.lit(0)).cast("double").alias("value"))
    success = counts.select("window_start", F.lit("success_rate"), "ok")
    # the middle two of an even count: the lower one, and the lower one from the other end
    timed = rows.where("seconds IS NOT NULL").select("window_start", "seconds", (-F.col("seconds")).alias("minus"))
    low = exact_percentiles(timed, ["window_start"], "seconds", {"low": 50}).drop("n")
    high = exact_percentiles(timed, ["window_start"], "minus", {"high": 50}).drop("n")
    latency = low.join(high, "window_start").select(
        "window_start", F.lit("response_time"), ((F.col("low") - F.col("high")) / 2))
    return events.union(success).union(latency)


def anomalies(values: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Each hour's score against the same weekday and hour in all weeks: distance from the median in robust deviations.

    A group has one row per week, so its medians are cheap however large the log is.
    """
    rhythm = ["metric", "weekday", "hour"]
    df = values.withColumns({"weekday": F.weekday("window_start"), "hour": F.hour("window_start")})
    usual = Window.partitionBy(*rhythm)
    df = df.withColumn("expected", F.median("value").over(usual))
    df = df.withColumn("_off", F.abs(F.col("value") - F.col("expected")))
    middle = F.median("_off").over(usual)
    df = df.withColumn("spread", F.when(middle > 0, middle * MEDIAN_SCALE).otherwise(F.avg("_off").over(usual) * MEAN_SCALE))
    score = F.when(F.col("spread") > 0, (F.col("value") - F.col("expected")) / F.col("spread")).otherwise(0.0)
    return df.withColumn("score", score).select("window_start", "metric", "value", "expected", "spread", "score",
                                                (F.abs("score") > limit).alias("is_anomaly"))
