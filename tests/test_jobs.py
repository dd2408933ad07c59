"""Batch jobs store what they promise; joins and sketches stay bounded under hot keys."""

import os
from collections import Counter

import pandas as pd
import pytest

from csv_reference import parse_file
from promptlens.operators.approx import SLACK, add_counts
from promptlens.operators.quality import dedupe_logs
from promptlens.operators.spread import spread_left_join
from promptlens.plans import ingest, quality
from promptlens.sources.csv_logs import read_logs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_hot_and_missing_keys_are_joined_in_parts(spark):
    rows = spark.range(3000).selectExpr("CASE WHEN id % 3 < 2 THEN 'hot' END AS user_id",
                                        "CAST(id AS string) AS prompt_id")
    table = spark.createDataFrame([("hot", 1), ("other", 2), (None, 3)], "user_id string, v int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = spread_left_join(rows, table, "user_id").selectExpr(
            "user_id", "v", "prompt_id", "spark_partition_id() AS task").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r.prompt_id for r in got}) == len(got) == 3000
    assert all(r.v == (1 if r.user_id else None) for r in got)
    for key in ("hot", None):
        tasks = Counter(r.task for r in got if r.user_id == key)
        assert len(tasks) >= 4 and max(tasks.values()) < 0.5 * sum(tasks.values())


def test_whole_rows_are_shuffled_once_to_drop_repeats(spark, small):
    logs = spark.read.parquet(os.path.join(small, "prompt_logs.parquet"))
    plan = dedupe_logs(logs)._jdf.queryExecution().executedPlan().toString()
    wide = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "prompt_text" in line]
    assert len(wide) <= 1


def test_counters_stay_few_over_many_batches():
    k, total, true = 10, None, Counter()
    for batch in range(200):
        values = [f"new {batch} {i}" for i in range(50)] + ["often"] * 20
        true.update(values)
        total = add_counts(total, pd.Series(values), k)
        assert len(total) <= SLACK * k
    assert true["often"] - sum(true.values()) / (k + 1) <= total["often"] <= true["often"]


def test_export_files_are_read_by_column_name(spark, small, tmp_path):
    want = []
    for r in spark.read.parquet(os.path.join(small, "log_files.parquet")).collect():
        good, invalid = parse_file(r["file_id"], r["csv_text"])
        if not invalid:
            (tmp_path / f"file {r['file_id']}.csv").write_bytes(r["csv_text"].encode())
            want += [str(tuple(x)[2:]) for x in good]
    assert sorted(str(tuple(r)) for r in read_logs(spark, str(tmp_path)).collect()) == sorted(want)


def test_ingest_stores_its_quarantine(spark, small, tmp_path):
    ingest.log_files_ingest(spark, small, str(tmp_path))
    want = [tuple(b) for r in spark.read.parquet(os.path.join(small, "log_files.parquet")).collect()
            for b in parse_file(r["file_id"], r["csv_text"])[1]]
    got = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_merged_ratings_are_stored_with_the_number_unmatched(spark, small, tmp_path):
    rows = quality.rating_updates_merge(spark, small, str(tmp_path))
    logs = spark.read.parquet(os.path.join(small, "prompt_logs.parquet"))
    assert rows.count() == logs.count()
    known = {r[0] for r in logs.select("prompt_id").collect()} - {None}
    updates = {tuple(r) for r in spark.read.parquet(os.path.join(small, "rating_updates.parquet")).collect()}
    assert spark.read.parquet(str(tmp_path / "unmatched")).first()[0] == sum(u[1] not in known for u in updates)


@pytest.mark.parametrize("stamp", ["not a date", "2026-02-30 10:00:00"])
def test_an_invalid_timestamp_is_an_error(spark, tmp_path, stamp):
    (tmp_path / "a.csv").write_text(f"timestamp,prompt_id\n2026-02-03 10:00:00,p1\n{stamp},p2\n")
    with pytest.raises(Exception, match="invalid timestamp"):
        read_logs(spark, str(tmp_path)).collect()


def test_a_missing_folder_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_logs(spark, str(tmp_path / "nothing"))
