"""Reports and the export do not repeat, widen or gather more than the log itself as it grows."""

import os
import re

import pytest

from compare import diff, duck
from promptlens.functions.expr import WS_CHARS, strip_ws
from promptlens.operators import repeats
from promptlens.operators.quality import dedupe_logs
from promptlens.operators.ratings import merge_ratings
from promptlens.operators.spread import spread_by_id
from promptlens.plans import activity, increment


def plan_of(df, which="executedPlan"):
    return getattr(df._jdf.queryExecution(), which)().toString()


def test_white_space_is_stripped_at_both_ends_only(spark):
    texts = [f"{a}x{b}y{a}{b}" for a in WS_CHARS + " " for b in ("\n", " ", "")] + [WS_CHARS, "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_ws("t").alias("s"))
    assert all(r.s == (None if r.t is None else r.t.strip()) for r in df.collect())
    assert "regexp_replace" not in plan_of(df)


def test_cube_does_not_shuffle_its_expansion_by_user(spark, data_root):
    found = activity.dashboard_kpi_cube(spark, os.path.join(data_root, "sf0.001"))
    assert not re.search(r"hashpartitioning\((?=[^\n]*prompt_version)(?=[^\n]*spark_grouping_id|[^\n]*_subset)[^\n]*user_id", plan_of(found))


def test_word_outcomes_of_busy_and_other_users(spark, data_root, monkeypatch):
    data = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(activity, "BUSY_USER_ROWS", 50)
    assert diff(activity.prompt_word_outcomes(spark, data), duck(data), activity.PROMPT_WORD_OUTCOMES_SQL) is None


def test_words_of_repeated_prompts_travel_as_text(spark, data_root, tmp_path, monkeypatch):
    """A shuffled array takes 16 bytes or more for each short word."""
    monkeypatch.setattr(repeats, "new_work_dir", lambda *_: str(tmp_path / "words"))
    repeats.asked_again(spark.read.parquet(os.path.join(data_root, "sf0.001", "prompt_logs.parquet")))
    stored = spark.read.parquet(str(tmp_path / "words"))
    assert stored.schema["words"].dataType.simpleString() == "string"


def test_repeats_and_ratings_share_one_shuffle_of_the_rows(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    logs, updates = (spark.read.parquet(os.path.join(data, f"{t}.parquet")) for t in ("prompt_logs", "rating_updates"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        together = merge_ratings(dedupe_logs(spread_by_id(logs)), updates).drop("_spread")
        lines = plan_of(together).splitlines()
        apart = merge_ratings(dedupe_logs(logs), updates)
        assert together.exceptAll(apart).isEmpty() and apart.exceptAll(together).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum("Exchange hashpartitioning" in line and "device_type" in below for line, below in zip(lines, lines[1:])) == 1


def test_stored_rows_of_an_export_are_not_shuffled_to_find_their_latest_version(spark, data_root, tmp_path):
    logs = spark.read.parquet(os.path.join(data_root, "sf0.001", "prompt_logs.parquet"))
    increment.add_batch(spark, logs.where("day(received_at) <= 15"), str(tmp_path), "a")
    increment.add_batch(spark, logs.where("day(received_at) > 15"), str(tmp_path), "b")
    rows = increment.stored_rows(spark, str(tmp_path), ["a", "b"])
    assert rows.count() == logs.count() and "Exchange hashpartitioning" not in plan_of(rows)
