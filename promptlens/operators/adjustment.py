"""Comparing two prompt versions after taking out what earlier behaviour predicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptlens.functions.expr import epoch_micros
from promptlens.operators.sessions import US_PER_MINUTE
from promptlens.session import cut_lineage


def with_history(rows: DataFrame, metrics: list[str]) -> DataFrame:
    """Each row's ``values``: per metric its name, value and ``history``, the mean of the user's strictly earlier values.

    Rows are ordered only within a user's minute; sums of all earlier minutes come
    from a table with one row per user and active minute.
    """
    us = epoch_micros("timestamp")
    rows = cut_lineage(rows.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
                       .select("user_id", "prompt_version", us.alias("us"), F.floor(us / US_PER_MINUTE).alias("minute"),
                               *[F.col(m).cast("double").alias(m) for m in metrics]))
    sums = [f(m).alias(f"{name}_{m}") for m in metrics for name, f in (("sum", F.sum), ("n", F.count))]
    earlier = Window.partitionBy("user_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = rows.groupBy("user_id", "minute").agg(*sums).select("user_id", "minute", *[
        F.coalesce(F.sum(f"{name}_{m}").over(earlier), F.lit(0)).alias(f"{name}_{m}") for m in metrics for name in ("sum", "n")])
    before = Window.partitionBy("user_id", "minute").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"in_{name}_{m}": F.coalesce(f(m).over(before), F.lit(0))
                             for m in metrics for name, f in (("sum", F.sum), ("n", F.count))})
    total = lambda name, m: F.col(f"{name}_{m}") + F.col(f"in_{name}_{m}")
    return rows.join(minutes, ["user_id", "minute"]).select("user_id", "prompt_version", F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"),
                 F.when(total("n", m) > 0, total("sum", m) / total("n", m)).alias("history")) for m in metrics]).alias("values"))


def adjusted_effect(rows: DataFrame, metrics: list[str], control: str = "v1", treatment: str = "v2") -> DataFrame:
    """Per metric, treatment minus control with its standard error, plain and adjusted for each user's history.

    The adjustment subtracts from a value what a straight line through all (history, value)
    pairs of both versions predicts, relative to the mean history. It leaves the expected difference as it is
    and removes variance between users. Rows without a history stay as they are.
    Every metric has a row, also without any value.
    """
    found = cut_lineage(with_history(rows, metrics).where(F.col("prompt_version").isin(control, treatment))
                        .select("prompt_version", F.explode("values").alias("v")).select("prompt_version", "v.*")
                        .where("value IS NOT NULL"))
    paired = F.when(F.col("history").isNotNull(), F.col("value"))
    lines = found.groupBy("metric").agg(
        F.avg("history").alias("centre"),
        F.coalesce(F.try_divide(F.covar_pop(paired, "history"), F.var_pop("history")), F.lit(0.0)).alias("slope"))
    adjusted = F.col("value") - F.coalesce(F.col("slope") * (F.col("history") - F.col("centre")), F.lit(0.0))
    stats = [f(F.when(F.col("prompt_version") == version, value)).alias(f"{name}_{kind}_{side}")
             for side, version in (("a", control), ("b", treatment)) for kind, value in (("raw", F.col("value")), ("adj", adjusted))
             for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp))]
    sums = found.join(lines, "metric").groupBy("metric").agg(*stats)
    every = rows.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")

    def error(kind: str):
        parts = [F.when(F.col(f"n_{kind}_{s}") > 1, F.col(f"var_{kind}_{s}") / F.col(f"n_{kind}_{s}")) for s in "ab"]
        return F.sqrt(parts[0] + parts[1])

    return every.join(sums, "metric", "left").select(
        "metric", F.coalesce("n_raw_a", F.lit(0)).alias(f"{control}_events"), F.coalesce("n_raw_b", F.lit(0)).alias(f"{treatment}_events"),
        (F.col("mean_raw_b") - F.col("mean_raw_a")).alias("difference"), error("raw").alias("std_error"),
        (F.col("mean_adj_b") - F.col("mean_adj_a")).alias("adjusted_difference"), error("adj").alias("adjusted_std_error"))
