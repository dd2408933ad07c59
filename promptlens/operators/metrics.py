"""Business indicators and the engagement score of each prompt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlens.functions.expr import flag, nan_to_null, rnd

SUCCESS = "Success"
HIGH_RATING, LOW_RATING = 4, 2
FAST_SECONDS, SLOW_SECONDS = 3, 10
SENTIMENT_BAND = 0.1


def is_successful(status: Column) -> Column:
    return flag(status == F.lit(SUCCESS))


def sentiment_category(score: Column) -> Column:
    s = nan_to_null(score)
    return (F.when(s > SENTIMENT_BAND, F.lit("Positive"))
            .when(s < -SENTIMENT_BAND, F.lit("Negative"))
            .otherwise(F.lit("Neutral")))


def add_business_flags(df: DataFrame) -> DataFrame:
    """Flags read ``feedback_rating`` as given; impute it first for ``rating*``."""
    r = nan_to_null("feedback_rating")
    rt = nan_to_null("response_time")
    df = df.withColumns({
        "is_successful": is_successful(F.col("completion_status")),
        "is_high_rating": flag(r >= HIGH_RATING),
        "is_low_rating": flag(r <= LOW_RATING),
        "is_fast_response": flag(rt <= FAST_SECONDS),
        "is_slow_response": flag(rt > SLOW_SECONDS),
        "is_premium": flag(F.col("is_premium_user")),
        "is_version_v1": flag(F.col("prompt_version") == F.lit("v1")),
        "is_version_v2": flag(F.col("prompt_version") == F.lit("v2")),
        "sentiment_category": sentiment_category(F.col("sentiment_score")),
    })
    return df.withColumns({
        "has_error": F.lit(1) - F.col("is_successful"),
        "is_positive_sentiment": flag(F.col("sentiment_category") == F.lit("Positive")),
    })


def engagement_score(rating: Column, successful: Column, word_count: Column) -> Column:
    """rating*0.4 + success*2*0.3 + min(words/20, 2)*0.3, to 2 decimals (half even).

    The operation order is kept on purpose: folding the constants changes
    the last bit of the double and with it some rounding ties.
    """
    length_term = F.least(F.greatest(word_count / F.lit(20), F.lit(0.0)), F.lit(2.0))
    x = rating * F.lit(0.4) + successful * F.lit(2) * F.lit(0.3) + length_term * F.lit(0.3)
    return rnd(x, 2)


def add_engagement(df: DataFrame) -> DataFrame:
    return df.withColumn("engagement_score", engagement_score(
        F.col("feedback_rating"), F.col("is_successful"), F.col("word_count")))


def business_flags_view(rated: DataFrame) -> DataFrame:
    return add_business_flags(rated).select(
        "prompt_id", "feedback_rating", "is_successful", "has_error", "is_high_rating",
        "is_low_rating", "is_fast_response", "is_slow_response", "is_premium",
        "is_version_v1", "is_version_v2", "sentiment_category", "is_positive_sentiment")
