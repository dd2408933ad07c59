"""Neighbour gaps checked against a plain-Python scan of each user's prompts."""

import datetime as dt

import pytest

from promptlens.operators.sessions import neighbour_gaps


def _brute(rows):
    by_user = {}
    for pid, user, ts in rows:
        if user is not None:
            by_user.setdefault(user, []).append((pid, ts))
    out = {}
    far = dt.datetime.max
    for items in by_user.values():
        items.sort(key=lambda r: (r[1] is None, r[1] or far, r[0] is None, r[0] or ""))
        for i, (pid, ts) in enumerate(items):
            def gap(a, b):
                if a is None or b is None:
                    return None
                d = b - a
                return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
            prev_ = gap(items[i - 1][1], ts) if i else None
            next_ = gap(ts, items[i + 1][1]) if i + 1 < len(items) else None
            out[pid] = (prev_, next_)
    return out


def test_neighbour_gaps_match_brute_force(spark):
    t = dt.datetime(2024, 3, 1, 9, 50)
    m = dt.timedelta(minutes=1)
    rows = [
        ("p01", "a", t), ("p02", "a", t + 5 * m), ("p03", "a", t + 5 * m),   # tie on time
        ("p04", "a", t + 12 * m),                                            # next hour bucket
        ("p05", "a", t + 190 * m),                                           # hours later
        ("p06", "a", None), ("p07", "a", None),                              # no timestamp
        ("p08", "b", t), ("p09", "b", t + 24 * 60 * m),                      # next day
        ("p10", None, t), ("p11", None, None),                               # no user
        ("p12", "c", None),
    ]
    df = spark.createDataFrame(rows, "prompt_id string, user_id string, timestamp timestamp_ntz")
    got = {r.prompt_id: (r.gap_prev_us, r.gap_next_us)
           for r in neighbour_gaps(df).collect() if r.user_id is not None}
    assert got == _brute(rows)
    assert neighbour_gaps(df).count() == len(rows)


def test_rows_are_shuffled_once(spark, data_root):
    """The log rows meet their sessions in one shuffle, by user and minute, without a stored copy."""
    import os

    from promptlens.operators.sessions import sessionize

    logs = spark.read.parquet(os.path.join(data_root, "sf0.01", "prompt_logs.parquet"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = sessionize(logs, rating="feedback_rating")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = plan.splitlines()
    wide = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and any(
        "prompt_text" in below for below in lines[i + 1:i + 2])]
    assert len(wide) == 1 and "_minute" in lines[wide[0]]
    assert "ExistingRDD" not in plan and "InMemoryTableScan" not in plan


def test_rows_without_a_timestamp_are_numbered_by_id(spark):
    from promptlens.operators.sessions import sessionize, summarise_sessions

    t = dt.datetime(2024, 3, 1, 9, 50)
    ids = ["b", "pr-0001", "pr-0001", "pr-00012", "pr-00", "\U0001f642", None, "", "pr-1"]
    rows = [(p, "u", None, 3.0, 1) for p in ids] + [("x", "u", t, 3.0, 1), ("w", "u", t + dt.timedelta(hours=1), 3.0, 1)]
    df = spark.createDataFrame(rows, "prompt_id string, user_id string, timestamp timestamp_ntz, feedback_rating double, is_successful int")
    want = [("x", 1), ("w", 2)] + [(p, i + 3) for i, p in enumerate(sorted(ids, key=lambda p: (p is None, (p or "").encode())))]
    assert sorted(((r.prompt_id, r.session_number) for r in sessionize(df).collect()), key=lambda r: r[1]) == want
    assert sorted(r.session_number for r in summarise_sessions(df).collect()) == list(range(1, 12))


@pytest.mark.parametrize("offset", [0, 1, 29 * 60_000_000, 30 * 60_000_000 - 1])
def test_gaps_at_the_limit(spark, offset):
    from promptlens.operators.sessions import session_stats, sessionize, summarise_sessions

    limit = dt.timedelta(minutes=30)
    t = dt.datetime(2024, 3, 1, 9, 0) + dt.timedelta(microseconds=offset)
    times = [t, t + limit, t + 2 * limit + dt.timedelta(microseconds=1), t + 2 * limit + dt.timedelta(minutes=1), None, None]
    rows = [(f"p{i}", "u", x, 4.0, i % 2) for i, x in enumerate(times)] + [(None, None, t, 1.0, 1)]
    df = spark.createDataFrame(rows, "prompt_id string, user_id string, timestamp timestamp_ntz, "
                                     "feedback_rating double, is_successful int")
    table = summarise_sessions(df)
    assert sorted((r.session_number, r.rows_in_session) for r in table.collect()) == [(1, 2), (2, 2), (3, 1), (4, 1)]
    same = session_stats(sessionize(df)).select(*table.columns)
    assert sorted(map(str, table.collect())) == sorted(map(str, same.collect()))
