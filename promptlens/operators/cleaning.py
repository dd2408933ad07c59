"""Cleaning: fill gaps, impute ratings, normalise prompt text.

The rating median is an exact, global statistic. It is planned as a
scalar subquery: Spark computes one partial aggregate per scan task,
merges the (value -> count) maps once and inlines the single number into
every row's expression. No cross join, no driver round trip, and the
operator stays lazy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlens.functions.expr import nan_to_null, normalize_text

RATING = "feedback_rating"


def rating_median(df: DataFrame, rating_col: str = RATING) -> Column:
    """Exact median of the non-null, non-NaN ratings of ``df`` as a scalar column.

    Mean of the two middle values for an even count, NULL when there are
    none. The exact percentile keeps one counter per distinct value, which
    stays tiny for a 1-5 rating scale whatever the row count.
    """
    return df.select(F.median(nan_to_null(rating_col)).alias("median")).scalar()


def impute_rating(df: DataFrame, median: Column | None = None,
                  rating_col: str = RATING) -> DataFrame:
    """Replace NULL and NaN ratings by the global median (``rating*``)."""
    median = rating_median(df, rating_col) if median is None else median
    return df.withColumn(rating_col, F.coalesce(nan_to_null(rating_col), median))


def rated_logs(logs: DataFrame) -> DataFrame:
    """The log with ``feedback_rating`` replaced by ``rating*``."""
    return impute_rating(logs)


def fill_missing(df: DataFrame, text_default: str = "",
                 error_default: str = "No Error") -> DataFrame:
    return df.withColumns({
        "prompt_text": F.coalesce(F.col("prompt_text"), F.lit(text_default)),
        "error_description": F.coalesce(F.col("error_description"), F.lit(error_default)),
    })


def add_clean_text(df: DataFrame, text_col: str = "prompt_text",
                   out_col: str = "prompt_text_clean") -> DataFrame:
    return df.withColumn(out_col, normalize_text(text_col))


def parse_timestamp(c: str | Column, fmt: str | None = None) -> Column:
    """Parse an ISO-8601 (or ``fmt``) string into a wall-clock timestamp.

    Invalid input raises under ANSI mode, as the original job did.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.to_timestamp_ntz(c, F.lit(fmt)) if fmt else F.to_timestamp_ntz(c)


def clean_logs(logs: DataFrame) -> DataFrame:
    """Fill text and errors, impute ratings and add ``prompt_text_clean``."""
    return add_clean_text(fill_missing(impute_rating(logs)))


def clean_prompt_logs_view(logs: DataFrame) -> DataFrame:
    return clean_logs(logs).select(
        "prompt_id", "user_id", "timestamp", "received_at", "prompt_text",
        "error_description", RATING, "prompt_text_clean")
