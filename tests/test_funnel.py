"""Prompt-type transitions checked against a plain-Python walk over each user's sessions."""

import datetime as dt
from collections import Counter

from promptlens.plans.sessions import prompt_type_transitions


def _brute(rows, gap_us):
    by_user = {}
    for pid, user, ts, kind in rows:
        if user is not None:
            by_user.setdefault(user, []).append((pid, ts, kind))
    steps = Counter()
    far = dt.datetime.max
    for items in by_user.values():
        items.sort(key=lambda r: (r[1] is None, r[1] or far, r[0]))
        for i, (pid, ts, kind) in enumerate(items):
            def new(a, b):
                return a is None or b is None or (b - a) > dt.timedelta(microseconds=gap_us)
            start = i == 0 or new(items[i - 1][1], ts)
            end = i + 1 == len(items) or new(ts, items[i + 1][1])
            steps[(start, None if start else items[i - 1][2], False, kind)] += 1
            if end:
                steps[(False, kind, True, None)] += 1
    leaving = Counter()
    for (fs, fk, _, _), n in steps.items():
        leaving[(fs, fk)] += n
    return {k: (n, n / leaving[(k[0], k[1])]) for k, n in steps.items()}


def test_transitions_match_brute_force(spark):
    t = dt.datetime(2024, 5, 6, 9, 40)
    m = dt.timedelta(minutes=1)
    rows = [
        ("a1", "a", t, "code"), ("a2", "a", t + 10 * m, "help"),
        ("a3", "a", t + 25 * m, "help"),                  # crosses the 10:00 bucket edge
        ("a4", "a", t + 55 * m, "code"),                  # exactly 30 minutes: same session
        ("a5", "a", t + 120 * m, None),                   # new session, unknown type
        ("a6", "a", None, "creative"),                    # no timestamp: a session alone
        ("b1", "b", t, "creative"), ("b2", "b", t + 31 * m, "creative"),
        ("c1", None, t, "code"),                          # no user: not counted
    ]
    df = spark.createDataFrame(rows, "prompt_id string, user_id string, "
                                     "timestamp timestamp_ntz, prompt_type string")
    df = df.withColumn("received_at", df["timestamp"])
    got = {(r.from_start, r.from_prompt_type, r.to_end, r.to_prompt_type): (r.transitions, r.share)
           for r in prompt_type_transitions(df).collect()}
    assert got == _brute(rows, 30 * 60_000_000)
