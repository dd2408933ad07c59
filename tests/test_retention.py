"""The return model ranks users at least about as well as their prompt counts do."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from promptlens.plans.retention import activity_before, daily_activity, train_return_model, user_return_model


def right_pairs(scores, returned):
    """Share of (returning, gone) pairs in which the returning user scores higher; ties count half."""
    yes = [s for s, r in zip(scores, returned) if r]
    no = [s for s, r in zip(scores, returned) if not r]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_ranks_users_by_their_return(spark, data_root, tmp_path):
    found = user_return_model(spark, os.path.join(data_root, "sf0.01"), str(tmp_path)).collect()
    logs = spark.read.parquet(os.path.join(data_root, "sf0.01", "prompt_logs.parquet")).where(
        "user_id IS NOT NULL AND timestamp IS NOT NULL")
    cutoff = logs.agg(F.date_sub(F.to_date(F.max("timestamp")), 27)).first()[0]
    plain = {r.user_id: (r.n, r.back) for r in logs.groupBy("user_id").agg(
        F.count_if(F.to_date("timestamp") < cutoff).alias("n"), F.max(F.to_date("timestamp") >= cutoff).alias("back")).where("n > 0").collect()}
    assert {r.user_id: r.returned for r in found} == {u: back for u, (_, back) in plain.items()}
    assert all(0 <= r.return_probability <= 1 for r in found)
    model = right_pairs([r.return_probability for r in found], [r.returned for r in found])
    assert model >= right_pairs(*zip(*plain.values())) - 0.05
    assert PipelineModel.load(str(tmp_path / "model")).stages


@pytest.mark.parametrize("days", [0, 1, 40])
def test_short_logs_teach_nothing(spark, tmp_path, days):
    import datetime as dt
    start = dt.datetime(2024, 5, 1)
    rows = [("a", start + dt.timedelta(d), "Success") for d in range(days)] + [(None, start, "Error"), ("b", None, None)]
    daily = daily_activity(spark.createDataFrame(rows, "user_id string, timestamp timestamp_ntz, completion_status string"))
    cutoff = dt.date(2024, 5, 13)
    assert not train_return_model(daily, cutoff, str(tmp_path / "model"))
    assert [r.returned for r in activity_before(daily, cutoff).collect()] == [days > 12] * (days > 0)
