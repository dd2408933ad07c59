"""Summaries within their error, patterns by brute force, planted outages and a planted effect."""

import bisect
import datetime as dt
import itertools
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from promptlens.operators.adjustment import adjusted_effect
from promptlens.operators.anomalies import anomalies, hourly_metrics
from promptlens.operators.paths import path_patterns
from promptlens.plans.insights import kpi_sketches_by_day

START = dt.datetime(2024, 3, 4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_range_is_within_its_error(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    days = defaultdict(list)
    for r in spark.read.parquet(os.path.join(data, "prompt_logs.parquet")).where("timestamp IS NOT NULL").select(
            F.to_date("timestamp"), "user_id", "response_time", F.col("completion_status").eqNullSafe("Success")).collect():
        days[r[0]].append(r[1:])
    found = {(r.first_date, r.last_date): r for r in kpi_sketches_by_day(spark, data).collect()}
    assert len(found) == len(days) * (len(days) + 1) // 2
    for (first, last), r in random.Random(1).sample(sorted(found.items()), 400):
        rows = [x for d in days if first <= d <= last for x in days[d]]
        users = len({u for u, _, _ in rows} - {None})
        times = sorted(t for _, t, _ in rows if t is not None and t == t)
        assert r.events == len(rows) and abs(r.success_rate - sum(ok for *_, ok in rows) / len(rows)) < 1e-9
        assert abs(r.approx_users - users) <= 0.05 * users
        p90 = r.approx_p90_response_time
        assert (p90 is None) == (not times)
        if times:
            assert p90 in times and bisect.bisect_right(times, p90) >= 0.88 * len(times)
            assert len(times) - bisect.bisect_left(times, p90) >= 0.08 * len(times)


def test_patterns_match_all_subsequences(spark):
    rng = random.Random(2)
    paths = [rng.choices("ABCD", [5, 3, 1, 1], k=rng.choice([0, 1, 2, 3, 5, 8])) for _ in range(300)]
    counts = defaultdict(int)
    for path in paths:
        for pattern in {p for n in range(2, len(path) + 1) for p in itertools.combinations(path, n)}:
            counts[pattern] += 1
    df = spark.createDataFrame([(p,) for p in paths], "path array<string>")
    for percent in (1, 7):
        got = sorted((r.pattern, r.length, r.sessions) for r in path_patterns(df, percent).collect())
        assert got == sorted((" > ".join(p), len(p), n) for p, n in counts.items() if 100 * n >= percent * len(paths))
    assert path_patterns(df.where("size(path) < 2")).collect() == path_patterns(df.limit(0)).collect() == []


def test_outages_stand_out_and_the_weekly_rhythm_does_not(spark):
    """Made-up traffic: busy working hours, and one Wednesday noon in which most prompts fail or are missing."""
    rng, rows, outage = random.Random(3), [], START + dt.timedelta(days=9, hours=12)
    for hour in range(24 * 7 * 8):
        at = START + dt.timedelta(hours=hour)
        n = (30 if at.weekday() < 5 and 9 <= at.hour < 18 else 4) + rng.randint(-1, 1)
        for i in range(5 if at == outage else n):
            ok = at != outage and (i % 10 != 0 or rng.random() < 0.1)
            rows.append((at + dt.timedelta(minutes=i), "Success" if ok else "Error", 90.0 if at == outage else 2.0 + i % 3))
    logs = spark.createDataFrame(rows, "timestamp timestamp_ntz, completion_status string, response_time double")
    found = anomalies(hourly_metrics(logs)).where("is_anomaly").collect()
    assert {r.metric for r in found if r.window_start == outage} == {"events", "success_rate", "response_time"}
    assert len({r.window_start for r in found if r.metric == "events"}) < 0.02 * 24 * 7 * 8


def test_a_planted_effect_is_found_with_a_smaller_error(spark):
    """Made-up users with habits of their own; v2 adds 0.3 to what they would give."""
    rng, rows = random.Random(4), []
    for user in range(300):
        habit = rng.gauss(3, 1)
        for i in range(12):
            version = rng.choice(["v1", "v2", "v3"])
            rows.append((f"u{user}", START + dt.timedelta(minutes=7 * i), version, habit + 0.3 * (version == "v2") + rng.gauss(0, 0.3)))
    df = spark.createDataFrame(rows, "user_id string, timestamp timestamp_ntz, prompt_version string, rating double")
    r = adjusted_effect(df, ["rating"]).first()
    assert r.adjusted_std_error < 0.6 * r.std_error
    assert abs(r.adjusted_difference - 0.3) < 3 * r.adjusted_std_error
    none = adjusted_effect(df.limit(0), ["rating", "success"][:1]).first()
    assert (none.v1_events, none.difference, none.adjusted_std_error) == (0, None, None)
