"""Text features of the normalised prompt text.

Keyword tests are substring matches with no word boundary, case-
insensitive under Unicode case folding, exactly like the original job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlens.operators.cleaning import add_clean_text

# Keyword lists of the three request classes.
CODE_KEYWORDS = ["function", "class", "import", "return", "python", "javascript", "sql", "code"]
HELP_KEYWORDS = ["help", "explain", "how to", "what is", "guide", "tutorial"]
CREATIVE_KEYWORDS = ["write", "create", "generate", "make", "design", "story"]


# Lower-case letters that match an ASCII letter under case-insensitive
# matching but are not lowered to it: long s and dotless i.
FOLD_FROM, FOLD_TO = "ſı", "si"


def folded(text: Column) -> Column:
    """Already lower-cased text with the remaining case-fold look-alikes mapped to ASCII.

    On such text a case-insensitive keyword search is a plain substring
    search, which is far cheaper than a Unicode case-insensitive regex.
    The look-alikes are rare, so only rows holding one pay for translate().
    """
    rare = None
    for ch in FOLD_FROM:
        rare = text.contains(ch) if rare is None else rare | text.contains(ch)
    return F.when(rare, F.translate(text, FOLD_FROM, FOLD_TO)).otherwise(text)


def contains_any(text: Column, words: list[str]) -> Column:
    """Any keyword as a substring of lower-cased ``text`` (no word boundaries)."""
    t = folded(text)
    hit = None
    for w in words:
        c = t.contains(w)
        hit = c if hit is None else hit | c
    return F.coalesce(hit, F.lit(False))


def count_char(text: Column, ch: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))).cast("int")


def add_text_features(df: DataFrame, clean_col: str = "prompt_text_clean") -> DataFrame:
    if clean_col not in df.columns:
        df = add_clean_text(df, out_col=clean_col)
    t = F.col(clean_col)
    return df.withColumns({
        "word_count": F.when(t == F.lit(""), F.lit(0)).otherwise(count_char(t, " ") + F.lit(1)),
        "char_count": F.length(t),
        "has_question": t.contains("?"),
        "question_count": count_char(t, "?"),
        "has_code_keywords": contains_any(t, CODE_KEYWORDS),
        "is_help_request": contains_any(t, HELP_KEYWORDS),
        "is_creative_request": contains_any(t, CREATIVE_KEYWORDS),
    })


def text_features_view(logs: DataFrame) -> DataFrame:
    return add_text_features(logs).select(
        "prompt_id", "prompt_text_clean", "word_count", "char_count", "has_question",
        "question_count", "has_code_keywords", "is_help_request", "is_creative_request")
