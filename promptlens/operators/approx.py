"""Approximate aggregates for cheap dashboards over very large logs.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) with a chosen
  relative standard deviation;
* quantiles: Greenwald-Khanna (``percentile_approx``), whose answers are
  always values of the data with a bounded rank error;
* heavy hitters: a mergeable Misra-Gries summary. Each partition counts
  its own values (vectorised in pandas) and, whenever it holds too many
  counters and at its end, keeps the top ``k`` and subtracts the (k+1)-th count; Spark sums the partial summaries per value and the
  same reduction is applied once more. Estimates never exceed the true
  count and are at most N / (k + 1) below it, while only
  partitions x k rows cross the network.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptlens.session import cut_lineage


#: Counters a task may hold between batches, as a multiple of those it returns.
SLACK = 8


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction of exact counts to at most ``k`` positive counters."""
    if len(counts) <= k:
        return counts
    top = counts.nlargest(k + 1)
    cut = top.iloc[-1]
    kept = top.iloc[:-1] - cut
    return kept[kept > 0]


def add_counts(total: pd.Series | None, values: pd.Series, k: int) -> pd.Series:
    """``total`` plus the counts of ``values``, reduced once it exceeds ``SLACK * k`` counters."""
    counts = values.value_counts()
    total = counts if total is None else total.add(counts, fill_value=0).astype("int64")
    return _reduce(total, k) if len(total) > SLACK * k else total


def misra_gries(df: DataFrame, value: str, k: int) -> DataFrame:
    """(value, approx_count) with approx_count <= true count <= approx_count + N/(k+1)."""
    schema = T.StructType([T.StructField(value, df.schema[value].dataType),
                           T.StructField("approx_count", T.LongType())])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for b in batches:
            total = add_counts(total, b[value], k)
        if total is not None and len(total):
            s = _reduce(total, k)
            yield pd.DataFrame({value: s.index, "approx_count": s.values.astype("int64")})

    partial = df.select(value).mapInPandas(summarise, schema)
    merged = partial.groupBy(value).agg(F.sum("approx_count").alias("approx_count"))
    # Global reduction: subtract the (k+1)-th largest merged counter. Only
    # the k+1 largest matter; limit() after orderBy() takes them as a
    # per-partition top-(k+1) merged once, so the ranking window below
    # sees at most k+1 rows however many tasks contributed summaries.
    # The k+1 rows are checkpointed (to the shared checkpoint folder), so the
    # summary pass over the data runs once rather than once per use of ``top``.
    order = [F.col("approx_count").desc(), F.col(value)]
    top = cut_lineage(merged.orderBy(*order).limit(k + 1))
    ranked = top.withColumn("_r", F.row_number().over(Window.orderBy(*order)))
    cut = F.coalesce(
        ranked.where(F.col("_r") == k + 1).select(F.max("approx_count")).scalar(), F.lit(0))
    return (ranked.where(F.col("_r") <= k)
            .select(value, (F.col("approx_count") - cut).alias("approx_count"))
            .where(F.col("approx_count") > 0))
