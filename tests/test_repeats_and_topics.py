"""Questions asked again, and topics of prompts, on made-up logs with known answers."""

import datetime as dt
import random
from collections import Counter

from promptlens.operators.repeats import asked_again

START = dt.datetime(2024, 3, 4, 10)
SCHEMA = ("user_id string, timestamp timestamp_ntz, prompt_text string, prompt_version string, completion_status string, "
          "feedback_rating double")


def _logs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_only_the_next_time_of_the_session_counts(spark):
    """Made-up prompts of one user each, at the given minutes."""
    def rows(user, *prompts):
        return [(user, None if at is None else START + dt.timedelta(minutes=at), text, "v1", "Success", None) for at, text in prompts]
    cases = {
        "same": ([(0, "Sort a  list"), (1, "sort a list")], 1),
        "third": ([(0, "a b"), (1, "b c")], 1),
        "quarter": ([(0, "a b"), (1, "b c d")], 0),
        "repeated words": ([(0, "a a a a b"), (1, "a c")], 1),
        "edge of the session": ([(0, "a"), (30, "a")], 1),
        "next session": ([(0, "a"), (30.001, "a")], 0),
        "another between": ([(0, "a"), (1, "b"), (2, "a")], 0),
        "one of two at the next time": ([(0, "a"), (1, "b"), (1, "a")], 1),
        "at the same time": ([(0, "a"), (0, "a")], 0),
        "two answers to one": ([(0, "a"), (0, "a b"), (0.5, "a")], 2),
        "empty": ([(0, ""), (1, None), (2, " ")], 0),
        "no time": ([(None, "a"), (None, "a")], 0),
    }
    for name, (prompts, want) in cases.items():
        got = asked_again(_logs(spark, rows(name, *prompts))).first()
        assert (got.prompts, got.asked_again) == (len(prompts), want), name
    assert asked_again(_logs(spark, rows(None, (0, "a"), (1, "a")))).collect() == []


def test_a_busy_user_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["busy"] * 4 + ["a", "b"]), START + dt.timedelta(seconds=rng.randrange(0, 40_000, 20)),
             " ".join(rng.choices("abcdefgh", k=rng.randint(0, 4))), rng.choice(["v1", " v2", None]),
             rng.choice(["Success", "Error", None]), None) for _ in range(2500)]
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], {}).setdefault(r[1], []).append(set(r[2].split()))
    want = Counter()
    for user, at, text, version, status, _ in rows:
        later = min((t for t in by_user[user] if t > at), default=None)
        own = set(text.split())
        again = later is not None and later - at <= dt.timedelta(minutes=30) and any(
            3 * len(own & other) >= len(own | other) > 0 for other in by_user[user][later] if own and other)
        key = (version or "").strip()
        want.update({(key, "all"): 1, (key, "again"): again, (key, "ok"): again and status == "Success"})
    got = asked_again(_logs(spark, rows)).collect()
    assert {(r.prompt_version, r.prompts, r.asked_again, r.successful_asked_again) for r in got} == {
        (v, want[v, "all"], want[v, "again"], want[v, "ok"]) for v in ("v1", "v2", "")}
