"""Exact percentiles against ranks counted in plain Python."""

import random

from promptlens.operators.quantiles import exact_percentiles


def test_percentiles_do_not_depend_on_exchange_reuse(spark):
    rng = random.Random(1)
    rows = [(rng.choice("abc"), round(rng.expovariate(1), 2)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r.k: (r.n, r.p50, r.p99) for r in exact_percentiles(df, ["k"], "v", {"p50": 50, "p99": 99}).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    for k in "abc":
        v = sorted(x for key, x in rows if key == k)
        assert got[k] == (len(v), v[-(-len(v) * 50 // 100) - 1], v[-(-len(v) * 99 // 100) - 1])
