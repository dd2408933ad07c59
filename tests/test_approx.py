"""Approximate queries stay within their stated error bounds of the exact answers."""

import os

import pytest

from compare import duck
from promptlens.operators.approx import misra_gries
from promptlens.plans import approx
from promptlens.plans import sql_parts as q

FOLDERS = ["sf0.01", "odd"]


def _dir(root, folder):
    d = os.path.join(root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"{folder} not present")
    return d


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_active_users_within_5_percent(spark, data_root, folder):
    d = _dir(data_root, folder)
    got = {r["date"]: (r["events"], r["approx_users"])
           for r in approx.approx_daily_active_users(spark, d).collect()}
    exact = dict(((r[0]), (r[1], r[2])) for r in duck(d).execute(
        "SELECT CAST(timestamp AS DATE), count(*), count(DISTINCT user_id) FROM prompt_logs "
        "WHERE timestamp IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, (events, users) in exact.items():
        assert got[day][0] == events
        assert abs(got[day][1] - users) <= 0.05 * users
        assert (got[day][1] == 0) == (users == 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_counts_within_2_percent(spark, data_root, folder):
    d = _dir(data_root, folder)
    r = approx.approx_distinct_counts(spark, d).collect()[0]
    rows, users, ids, texts = duck(d).execute(
        f"SELECT count(*), count(DISTINCT user_id), count(DISTINCT prompt_id), "
        f"count(DISTINCT CASE WHEN {q.clean_text()} <> '' THEN {q.clean_text()} END) "
        f"FROM prompt_logs").fetchall()[0]
    assert r["rows"] == rows
    for got, want in ((r["approx_users"], users), (r["approx_prompt_ids"], ids),
                      (r["approx_texts"], texts)):
        assert abs(got - want) <= 0.02 * want


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_quantiles_rank_error(spark, data_root, folder):
    d = _dir(data_root, folder)
    con = duck(d)
    for r in approx.approx_latency_quantiles(spark, d).collect():
        vals = sorted(v for (v,) in con.execute(
            f"SELECT {q.nn('response_time')} FROM prompt_logs WHERE {q.exported('device_type')} = ? "
            f"AND {q.nn('response_time')} IS NOT NULL", [r["device_type"]]).fetchall())
        assert r["responses"] == len(vals)
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            if not vals:
                assert got is None
                continue
            assert got in vals
            rank = sum(1 for v in vals if v <= got)
            assert abs(rank - p * len(vals)) <= 0.01 * len(vals) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_texts_bounds(spark, data_root, folder):
    d = _dir(data_root, folder)
    con = duck(d)
    n = con.execute("SELECT count(*) FROM prompt_logs").fetchall()[0][0]
    exact = dict(con.execute(f"SELECT {q.clean_text()} AS c, count(*) FROM prompt_logs "
                             f"GROUP BY 1 HAVING c <> ''").fetchall())
    got = {r[0]: r[1] for r in approx.approx_frequent_prompt_texts(spark, d).collect()}
    for text, c in exact.items():
        if c >= 0.001 * n:
            assert text in got
    for text, est in got.items():
        assert exact[text] >= 0.0005 * n
        assert exact[text] - 0.0005 * n <= est <= exact[text]


def test_misra_gries_with_one_hot_value(spark):
    # made-up values: one holds a third of all rows, a few are frequent, many are rare
    rows = [("hot",)] * 3000 + [(f"warm{i}",) for i in range(10) for _ in range(200)]
    rows += [(f"rare{i}",) for i in range(4000)]
    df = spark.createDataFrame(rows, "v string").repartition(7)
    n = len(rows)
    k = 50
    got = {r["v"]: r["approx_count"] for r in misra_gries(df, "v", k).collect()}
    truth = {}
    for (v,) in rows:
        truth[v] = truth.get(v, 0) + 1
    assert "hot" in got
    for v, est in got.items():
        assert truth[v] - n / (k + 1) <= est <= truth[v]
    for v, c in truth.items():
        if c > n / (k + 1):
            assert v in got
