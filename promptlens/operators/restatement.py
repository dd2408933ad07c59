"""How daily KPIs looked when they were first published, and what they are now."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlens.functions.expr import nan_to_null
from promptlens.operators.metrics import is_successful
from promptlens.operators.quality import digested

#: Days from a date to 00:00 of the day on which its KPIs are first read.
FIRST_READING_DAYS = 2


def kpi_restatement(logs: DataFrame, updates: DataFrame, days: int = FIRST_READING_DAYS) -> DataFrame:
    """Per event date: events, success rate and mean rating at the first reading and at the end.

    A reading at some time knows the log rows received and the ratings given before it.
    Of each prompt id it keeps the rows received last, with the rating given last.

    All readings are at midnight, so that one row per prompt id serves them all:
    a list of the days on which something came in, each with the last arrival and the last rating of that day.
    Rows are compared with this list once, whatever the number of dates.
    """
    seen = logs.where("prompt_id IS NOT NULL").select(
        "prompt_id", F.to_date("received_at").alias("day"), "received_at", F.lit(None).cast("struct<at:timestamp_ntz,id:bigint,rating:double>").alias("rated"))
    rated = updates.where("prompt_id IS NOT NULL").select(
        "prompt_id", F.to_date("rated_at").alias("day"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.struct(F.col("rated_at").alias("at"), F.col("update_id").alias("id"), F.col("feedback_rating").alias("rating")).alias("rated"))
    history = (seen.unionByName(rated).groupBy("prompt_id", "day")
               .agg(F.max("received_at").alias("received_at"), F.max("rated").alias("rated"))
               .groupBy("prompt_id").agg(F.sort_array(F.collect_list(F.struct("day", "received_at", "rated"))).alias("days")))

    date = F.to_date("timestamp")
    rows = (digested(logs).where("timestamp IS NOT NULL").distinct()
            .select("prompt_id", "received_at", date.alias("date"), is_successful(F.col("completion_status")).alias("ok"),
                    F.col("feedback_rating").alias("rating")))
    rows = rows.join(history, "prompt_id", "left")

    def reading(known: Column, days_: Column) -> list[Column]:
        """Success and rating of a row as one reading sees it; null where it doesn't."""
        last_arrival = F.array_max(F.transform(days_, lambda d: d["received_at"]))
        last_rating = F.array_max(F.transform(days_, lambda d: d["rated"]))
        shown = known & (F.col("prompt_id").isNull() | (F.col("received_at") == last_arrival))
        rating = F.when(last_rating.isNotNull(), last_rating["rating"]).otherwise(F.col("rating"))
        return [F.when(shown, F.col("ok")), F.when(shown, nan_to_null(rating))]

    until = F.date_add("date", days)
    first = reading(F.to_date("received_at") < until, F.filter("days", lambda d: d["day"] < until))
    final = reading(F.lit(True), F.col("days"))
    values = rows.select("date", *[c.alias(n) for c, n in zip([*first, *final], ("ok_1", "rating_1", "ok_2", "rating_2"))])
    return (values.where("ok_1 IS NOT NULL OR ok_2 IS NOT NULL").groupBy("date")
            .agg(F.count("ok_1").alias("first_events"), F.count("ok_2").alias("final_events"),
                 F.avg("ok_1").alias("first_success_rate"), F.avg("ok_2").alias("final_success_rate"),
                 F.avg("rating_1").alias("first_avg_rating"), F.avg("rating_2").alias("final_avg_rating")))
