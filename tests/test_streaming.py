"""Streaming jobs: fed in several micro-batches, stopped and restarted half way,
their final tables equal the batch answers."""

import datetime as dt
import functools
import math
import os
import time

import pytest
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from compare import diff, duck
from csv_reference import parse_file
from promptlens.streaming import files as sfiles
from promptlens.streaming import prompts as sp
from promptlens.streaming import rated_prompts as rated
from promptlens.streaming import ratings as sr
from promptlens.streaming.common import COMPACT_EVERY, latest_snapshot


def stage(df, folder, order_col, chunks):
    """Write ``df`` as ``chunks`` files in ``order_col`` order, one write per file."""
    ranked = df.withColumn("_c", F.ntile(chunks).over(
        Window.orderBy(order_col)))
    parts = []
    for i in range(1, chunks + 1):
        p = os.path.join(folder, f"c{i:03d}")
        ranked.where(F.col("_c") == i).drop("_c").coalesce(1).write.parquet(p)
        parts.append(p)
        time.sleep(0.05)
    return parts


def run_in_two_phases(spark, tmp_path, table_df, order_col, runner):
    """Stage 4 chunks, expose 2, run; expose the rest, run again on the same checkpoint."""
    staged = str(tmp_path / "staged")
    src = str(tmp_path / "src")
    os.makedirs(src)
    parts = stage(table_df, staged, order_col, 4)
    work = str(tmp_path / "work")
    for p in parts[:2]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    runner(spark, src, work, max_files_per_trigger=1)
    for p in parts[2:]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    return runner(spark, src, work, max_files_per_trigger=1)


def _n(v):
    return None if isinstance(v, float) and math.isnan(v) else (round(v, 9) if isinstance(v, float) else v)


def rows(df):
    return sorted((tuple(_n(x) for x in r) for r in df.collect()), key=str)


@pytest.fixture()
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


# Four files, one per micro-batch (plus any no-data batches that move the
# watermark): with a 3-batch cadence reads merge a snapshot with newer
# batches; the default cadence is exercised uncompacted.
COMPACTION = pytest.mark.parametrize("every", [COMPACT_EVERY, 3])


def compacted(tmp_path, table, every):
    """The snapshot batch id of ``table`` in the run's work folder, checked against ``every``."""
    spark = SparkSession.getActiveSession()
    upto = latest_snapshot(spark, str(tmp_path / "work" / table))
    if every == 3:
        assert upto is not None and (upto + 1) % 3 == 0


@COMPACTION
def test_sessions_survive_restart(spark, sf, tmp_path, every):
    logs = spark.read.parquet(os.path.join(sf, "prompt_logs.parquet"))
    got = run_in_two_phases(spark, tmp_path, logs, "received_at",
                            functools.partial(sp.run_stream_sessions, compact_every=every))
    compacted(tmp_path, "active_minutes", every)
    want = duck(sf).execute("""
        WITH r AS (SELECT user_id, timestamp FROM prompt_logs
                   WHERE user_id IS NOT NULL AND timestamp IS NOT NULL),
        g AS (SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER (
                  PARTITION BY user_id ORDER BY timestamp)) AS gap FROM r),
        s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END) OVER (
                  PARTITION BY user_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS sn FROM g)
        SELECT user_id, min(timestamp), max(timestamp), max(timestamp) + INTERVAL 30 MINUTE,
               count(*) FROM s GROUP BY user_id, sn""").fetchall()
    assert rows(got) == sorted((tuple(_n(x) for x in r) for r in want), key=str)


@COMPACTION
def test_hourly_kpis_survive_restart(spark, sf, tmp_path, every):
    logs = spark.read.parquet(os.path.join(sf, "prompt_logs.parquet"))
    got = run_in_two_phases(spark, tmp_path, logs, "received_at",
                            functools.partial(sp.run_stream_hourly_kpis, compact_every=every))
    compacted(tmp_path, "pairs", every)
    want = duck(sf).execute("""
        SELECT date_trunc('hour', timestamp), date_trunc('hour', timestamp) + INTERVAL 1 HOUR,
               count(*), count(DISTINCT user_id),
               avg(CASE WHEN completion_status = 'Success' THEN 1 ELSE 0 END),
               avg(CASE WHEN isnan(feedback_rating) THEN NULL ELSE feedback_rating END)
        FROM prompt_logs WHERE timestamp IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert rows(got) == sorted((tuple(_n(x) for x in r) for r in want), key=str)


def test_ab_running_survives_restart(spark, sf, tmp_path):
    logs = spark.read.parquet(os.path.join(sf, "prompt_logs.parquet"))
    got = run_in_two_phases(spark, tmp_path, logs, "received_at", sp.run_stream_ab)
    want = duck(sf).execute("""
        SELECT prompt_version, count(*), avg(CASE WHEN completion_status = 'Success' THEN 1 ELSE 0 END),
               avg(CASE WHEN isnan(feedback_rating) THEN NULL ELSE feedback_rating END),
               avg(CASE WHEN isnan(response_time) THEN NULL ELSE response_time END)
        FROM prompt_logs WHERE prompt_version IN ('v1', 'v2') GROUP BY 1""").fetchall()
    assert rows(got) == sorted((tuple(_n(x) for x in r) for r in want), key=str)


def test_dedupe_emits_each_id_once_with_first_arrival(spark, sf, tmp_path):
    logs = spark.read.parquet(os.path.join(sf, "prompt_logs.parquet"))
    got = run_in_two_phases(spark, tmp_path, logs, "received_at", sp.run_stream_dedupe)
    firsts = dict(duck(sf).execute("""SELECT prompt_id, min(received_at) FROM prompt_logs
                                      WHERE prompt_id IS NOT NULL GROUP BY 1""").fetchall())
    out = got.collect()
    assert len(out) == len(firsts)
    assert {r["prompt_id"]: r["received_at"] for r in out} == firsts
    assert got.exceptAll(logs.select(*got.columns)).count() == 0


@COMPACTION
def test_rating_upserts_survive_restart(spark, sf, tmp_path, every):
    ups = spark.read.parquet(os.path.join(sf, "rating_updates.parquet"))
    got = run_in_two_phases(spark, tmp_path, ups, "rated_at",
                            functools.partial(sr.run_stream_rating_upserts, compact_every=every))
    compacted(tmp_path, "current_ratings", every)
    want = duck(sf).execute("""
        WITH u AS (SELECT DISTINCT * FROM rating_updates)
        SELECT prompt_id, arg_max(update_id, (rated_at, update_id)),
               arg_max(rated_at, (rated_at, update_id)),
               arg_max_null(feedback_rating, (rated_at, update_id)),
               arg_max(source, (rated_at, update_id)), count(DISTINCT update_id)
        FROM u GROUP BY 1""").fetchall()
    assert rows(got) == sorted((tuple(_n(x) for x in r) for r in want), key=str)


def test_file_stream_ingest_matches_batch_parse(spark, sf, tmp_path):
    files = spark.read.parquet(os.path.join(sf, "log_files.parquet"))
    good, bad = run_in_two_phases(spark, tmp_path, files, "delivered_at", sfiles.run_stream_ingest)
    kept = sorted(files.collect(), key=lambda r: (r["delivered_at"], r["file_id"]))
    seen, want_good, want_bad = set(), [], []
    for r in kept:
        if r["file_name"] in seen:
            continue
        seen.add(r["file_name"])
        g, b = parse_file(r["file_id"], r["csv_text"])
        want_good += g
        want_bad += b
    assert rows(good) == sorted((tuple(_n(x) for x in r) for r in want_good), key=str)
    assert sorted(map(tuple, bad.collect())) == sorted(want_bad)


def test_late_rows_are_the_ones_behind_the_watermark(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 2, 8, 0)
    schema = sp.STORED_LOG_SCHEMA

    def row(pid, hours, received_hours):
        vals = {f.name: None for f in schema.fields}
        vals.update(prompt_id=pid, user_id="u1", timestamp=t0 + dt.timedelta(hours=hours),
                    received_at=t0 + dt.timedelta(hours=received_hours))
        return tuple(vals[f.name] for f in schema.fields)

    # made-up arrivals: the third file carries one row ten hours behind
    batches = [[row("a", 0, 0), row("b", 5, 5)], [row("c", 10, 10)],
               [row("late", 0, 11), row("fine", 9.5, 11)]]
    src = str(tmp_path / "src")
    for i, b in enumerate(batches):
        spark.createDataFrame(b, schema).coalesce(1).write.parquet(os.path.join(src, f"c{i:03d}"))
        time.sleep(0.05)
    got = sp.run_stream_late_rows(spark, src, str(tmp_path / "work"), "1 hour",
                                  max_files_per_trigger=1).collect()
    assert [r["prompt_id"] for r in got] == ["late"]
    assert got[0]["minutes_behind_watermark"] == pytest.approx(9 * 60)


def test_late_rows_of_one_file(spark, sf, tmp_path):
    logs = spark.read.parquet(os.path.join(sf, "prompt_logs.parquet")).select("timestamp", "received_at").collect()
    newest, late, before = None, 0, {}
    for r in logs:
        if r.timestamp:
            hour = r.received_at.replace(minute=0, second=0, microsecond=0)
            before[hour] = max(before.get(hour, r.timestamp), r.timestamp)
    marks = {}
    for hour in sorted(before):
        marks[hour] = newest
        newest = max(newest or before[hour], before[hour])
    for r in logs:
        mark = r.timestamp and marks[r.received_at.replace(minute=0, second=0, microsecond=0)]
        late += bool(mark and r.timestamp < mark - dt.timedelta(hours=1))
    assert late > 0
    assert sp.stream_late_rows(spark, sf).count() == late


def test_ratings_find_their_prompts_once_across_a_restart(spark, sf, tmp_path):
    """Half of all ratings come before any of the prompts they judge."""
    work, folders = str(tmp_path / "work"), {}
    for table, order in (("prompt_logs", "received_at"), ("rating_updates", "rated_at")):
        folders[table] = str(tmp_path / table)
        os.makedirs(folders[table])
        folders[f"{table}_parts"] = stage(spark.read.parquet(os.path.join(sf, f"{table}.parquet")), str(tmp_path / f"{table}_staged"), order, 4)

    def run(prompts, ratings):
        for table, parts in (("prompt_logs", prompts), ("rating_updates", ratings)):
            for i in parts:
                part = folders[f"{table}_parts"][i]
                os.rename(part, os.path.join(folders[table], os.path.basename(part)))
        return rated.run_stream_rated_prompts(spark, folders["prompt_logs"], folders["rating_updates"], work, 1)

    run([2], [0, 1])
    found = run([0, 1, 3], [2, 3])
    assert diff(found, duck(sf), rated.STREAM_RATED_PROMPTS_SQL) is None
    assert diff(run([], []), duck(sf), rated.STREAM_RATED_PROMPTS_SQL) is None


def test_stored_streams_keep_to_their_rows_when_a_batch_comes_twice(spark, tmp_path):
    """A stop after the tables are written, but before the batch counts as done, repeats the batch."""
    at = dt.datetime(2026, 3, 2, 8, 0)
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    # made-up ratings: the second file repeats an update of the first and brings a newer one
    for i, found in enumerate([[(1, "a", at, 2.0, "stars")], [(1, "a", at, 2.0, "stars"), (2, "a", at, math.nan, "survey")]]):
        spark.createDataFrame(found, sr.UPDATE_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"c{i}"))
        time.sleep(0.05)
        got = sr.run_stream_rating_upserts(spark, src, work, compact_every=1)
    want = [("a", 2, at, None, "survey", 2)]
    assert rows(got) == want
    os.remove(os.path.join(work, "checkpoint", "commits", "1"))
    os.remove(os.path.join(work, "checkpoint", "commits", ".1.crc"))
    assert rows(sr.run_stream_rating_upserts(spark, src, work, compact_every=1)) == want


def test_streams_run_no_python_per_prompt(spark, tmp_path):
    """Prompts are far too many for a Python call and a piece of state for each."""
    src = str(tmp_path / "src")
    spark.createDataFrame([], sp.STORED_LOG_SCHEMA).write.parquet(os.path.join(src, "prompt_logs.parquet"))
    spark.createDataFrame([], sr.UPDATE_SCHEMA).write.parquet(os.path.join(src, "rating_updates.parquet"))
    for run in (sp.stream_dedupe_prompts, sr.stream_rating_upserts):
        work = str(tmp_path / run.__name__)
        assert run(spark, src, work).count() == 0
        assert not os.path.exists(os.path.join(work, "checkpoint", "state"))
