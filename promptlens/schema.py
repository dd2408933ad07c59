"""Column names and types of the prompt log and its derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Input columns of a logged prompt, in the order of a CSV export.
LOG_COLUMNS = [
    "prompt_id", "user_id", "timestamp", "prompt_text", "error_description",
    "feedback_rating", "completion_status", "response_time", "is_premium_user",
    "prompt_version", "sentiment_score", "user_segment", "prompt_type",
    "device_type", "location",
]
OPTIONAL_COLUMNS = ["prompt_type", "device_type", "location"]
REQUIRED_COLUMNS = [c for c in LOG_COLUMNS if c not in OPTIONAL_COLUMNS]

LOG_TYPES = {
    "prompt_id": T.StringType(),
    "user_id": T.StringType(),
    "timestamp": T.TimestampNTZType(),
    "prompt_text": T.StringType(),
    "error_description": T.StringType(),
    "feedback_rating": T.DoubleType(),
    "completion_status": T.StringType(),
    "response_time": T.DoubleType(),
    "is_premium_user": T.BooleanType(),
    "prompt_version": T.StringType(),
    "sentiment_score": T.DoubleType(),
    "user_segment": T.StringType(),
    "prompt_type": T.StringType(),
    "device_type": T.StringType(),
    "location": T.StringType(),
    "received_at": T.TimestampNTZType(),
}

LOG_SCHEMA = T.StructType([T.StructField(c, LOG_TYPES[c]) for c in LOG_COLUMNS])
STORED_LOG_SCHEMA = T.StructType(
    [T.StructField(c, LOG_TYPES[c]) for c in LOG_COLUMNS + ["received_at"]])

# The 53 columns of the BI export, in order.
EXPORT_COLUMNS = [
    "prompt_id", "user_id", "session_id", "timestamp", "date",
    "prompt_type", "user_segment", "prompt_version", "device_type", "location",
    "is_premium_user", "user_type",
    "feedback_rating", "response_time", "completion_status",
    "is_successful", "has_error", "is_high_rating", "is_fast_response",
    "hour", "day_of_week", "day_name", "month", "month_name",
    "time_period", "is_weekend", "is_business_hours",
    "word_count", "char_count", "has_question", "question_count",
    "has_code_keywords", "is_help_request", "is_creative_request",
    "sentiment_score", "sentiment_category", "is_positive_sentiment",
    "engagement_score", "is_premium", "is_power_user",
    "prompts_in_session", "session_duration_minutes", "session_type", "avg_session_rating",
    "is_version_v1", "is_version_v2", "ab_test_result",
    "v1_avg_rating", "v2_avg_rating", "rating_improvement_pct",
    "v1_success_rate", "v2_success_rate", "success_improvement_pct",
]


class MissingColumnsError(ValueError):
    """Raised before any work when an input lacks required columns."""


def require_columns(df: DataFrame, columns: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail fast, before planning any work, if required columns are absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"input lacks required columns: {missing}")
    return df


def with_optional_columns(logs: DataFrame) -> DataFrame:
    """Add absent pass-through columns as NULL so every step sees them."""
    missing = {c: F.lit(None).cast(LOG_TYPES[c]) for c in OPTIONAL_COLUMNS if c not in logs.columns}
    return logs.withColumns(missing) if missing else logs
