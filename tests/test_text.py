"""Keyword flags follow Python's case-insensitive matching, checked row by row."""

import re

from pyspark.sql import functions as F

from promptlens.operators.text import (
    CODE_KEYWORDS, CREATIVE_KEYWORDS, HELP_KEYWORDS, add_text_features)


def test_keyword_flags_match_python_ignorecase(spark):
    texts = [
        "Write a ſtory", "hıstory of SQL", "HOW TO  fix", "barcode scanner",
        "", None, "what is this?", "nothing here", "ſql and ıMPORT", "explaın",
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, prompt_text string")
    got = {r.id: (r.has_code_keywords, r.is_help_request, r.is_creative_request)
           for r in add_text_features(df).select(
               "id", "has_code_keywords", "is_help_request", "is_creative_request").collect()}

    def clean(t):
        return " ".join((t or "").lower().split())

    def hit(words, t):
        return re.search("|".join(words), clean(t), re.IGNORECASE) is not None

    want = {i: (hit(CODE_KEYWORDS, t), hit(HELP_KEYWORDS, t), hit(CREATIVE_KEYWORDS, t))
            for i, t in enumerate(texts)}
    assert got == want
    assert add_text_features(df).where(F.col("prompt_text_clean").isNull()).count() == 0
