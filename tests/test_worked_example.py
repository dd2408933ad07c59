"""A prompt log of six rows, made up for this test, with every value worked out by hand."""

import pytest
from pyspark.sql import functions as F

from promptlens.operators.metrics import engagement_score

LOG = '''prompt_id,user_id,timestamp,prompt_text,error_description,feedback_rating,completion_status,response_time,is_premium_user,prompt_version,sentiment_score,user_segment,prompt_type,device_type,location
p1,u1,2024-01-05 09:00:00,"  Explain   SQL joins? ",,5,Success,3.0,True,v1,0.1,Student,Coding,Desktop,FRANCE
p2,u1,2024-01-05 09:30:00,write a story,,4,Success,10.0,True,v2,0.11,Student,Creative," Mobile ",FRANCE
p3,u1,2024-01-05 10:00:01,,upstream failure,,Error,10.5,True,v1,-0.1,Student,Other,Desktop,
p4,u2,2024-01-06 17:59:59,history,,1,Success,2.0,False,v2,-0.5,,Other,Tablet,PERU
p5,u2,2024-01-06 18:00:00,What is this??,timed out,2,Timeout,,False,v1,,Teacher,Other,Tablet,PERU
p6,u3,2024-01-07 22:00:00,barcode,,5,Success,4.0,False,v2,0.9,Analyst,Coding,Desktop,JAPAN
'''
WANT = {
    "feedback_rating": [5, 4, 4, 1, 2, 5],
    "word_count": [3, 3, 0, 1, 3, 1],
    "char_count": [18, 13, 0, 7, 14, 7],
    "question_count": [1, 0, 0, 0, 2, 0],
    "has_code_keywords": [True, False, False, False, False, True],
    "is_help_request": [True, False, False, False, True, False],
    "is_creative_request": [False, True, False, True, False, False],
    "day_of_week": [4, 4, 4, 5, 5, 6],
    "time_period": ["Morning", "Morning", "Morning", "Afternoon", "Evening", "Late Night"],
    "is_business_hours": [True, True, True, True, False, False],
    "is_fast_response": [1, 0, 0, 1, 0, 0],
    "sentiment_category": ["Neutral", "Positive", "Neutral", "Negative", "Neutral", "Positive"],
    "engagement_score": [2.64, 2.24, 1.6, 1.01, 0.85, 2.62],
    "session_id": ["u1_session_1", "u1_session_1", "u1_session_2", "u2_session_1", "u2_session_1", "u3_session_1"],
    "prompts_in_session": [2, 2, 1, 2, 2, 1],
    "session_duration_minutes": [30, 30, 0, 0.017, 0.017, 0],
    "user_type": ["Regular User"] * 3 + ["Casual User"] * 3,
    "device_type": ["Desktop", "Mobile", "Desktop", "Tablet", "Tablet", "Desktop"],
    "location": ["FRANCE", "FRANCE", "", "PERU", "PERU", "JAPAN"],
}


def test_engagement_grows_with_words_up_to_forty(spark):
    words = spark.createDataFrame([(1,), (17,), (33,), (40,), (80,)], "words int")
    score = engagement_score(F.lit(1.0), F.lit(1), F.col("words"))
    assert [r[0] for r in words.orderBy("words").select(score).collect()] == [1.01, 1.25, 1.5, 1.6, 1.6]
