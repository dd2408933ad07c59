"""CSV deliveries: parsing matches Python's csv module; the refresh job is rerunnable."""

import math
import os

import pytest

from csv_reference import parse_file
from promptlens.plans import ingest
from promptlens.sources.csv_logs import first_deliveries, parse_log_files


def _norm(row):
    return tuple(None if isinstance(v, float) and math.isnan(v) else v for v in row)


def _expected(files):
    good, bad = [], []
    for r in files:
        g, b = parse_file(r["file_id"], r["csv_text"])
        good += g
        bad += b
    return sorted(map(_norm, good), key=str), sorted(bad, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_python_csv(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"{folder} not present")
    files = spark.read.parquet(os.path.join(d, "log_files.parquet"))
    want_good, want_bad = _expected(files.collect())
    good, bad = parse_log_files(files)
    assert sorted((_norm(tuple(r)) for r in good.collect()), key=str) == want_good
    assert sorted((tuple(r) for r in bad.collect()), key=str) == want_bad


def test_made_up_file_edge_cases(spark):
    # made-up export: reordered header, a missing column, quotes, a CRLF, an
    # embedded line break, NA tokens, a blank line and bad timestamps
    text = ('user_id,prompt_id,timestamp,prompt_text,error_description,feedback_rating,'
            'completion_status,response_time,is_premium_user,prompt_version,sentiment_score,'
            'user_segment,prompt_type,device_type\r\n'
            'u1,p1,2026-03-02 10:00:00,"say ""hi"", then\nbye",NA,4.0,Success,1.5,True,v1,0.2,'
            'Student,Coding,Desktop\r\n'
            '\n'
            'u2,p2,2026-02-30 10:00:00,x,,,,,,,,,,\n'
            'u3,p3,2026-03-02T11:00:00.5,None,#N/A,nan,Error,-1,False,v2,NaN,<NA>,,Mobile\n')
    files = spark.createDataFrame([(7, text)], "file_id long, csv_text string")
    good, bad = parse_log_files(files)
    assert [tuple(r) for r in bad.collect()] == [(7, 2, "2026-02-30 10:00:00")]
    want, _ = parse_file(7, text)
    assert sorted(map(_norm, (tuple(r) for r in good.collect())), key=str) == sorted(
        map(_norm, want), key=str)
    first = good.where("record_no = 1").collect()[0]
    assert first["prompt_text"] == 'say "hi", then\nbye'
    assert first["location"] is None and first["error_description"] is None


def test_refresh_skips_redeliveries_and_reruns_identically(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    files = spark.read.parquet(os.path.join(d, "log_files.parquet"))
    kept = first_deliveries(files).collect()
    names = [r["file_name"] for r in kept]
    assert len(names) == len(set(names))
    want_good, _ = _expected(kept)
    out = str(tmp_path / "export")
    first, summary = ingest.refresh_export(spark, files, str(tmp_path / "work"), out)
    rows1 = sorted(map(str, first.collect()))
    assert len(rows1) == len(want_good)
    assert len(first.columns) == 53
    assert summary.collect()[0]["total_records"] == len(want_good)
    second, _ = ingest.refresh_export(spark, files, str(tmp_path / "work"), out)
    assert sorted(map(str, second.collect())) == rows1


def test_delivery_report_matches_brute_force(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    files = sorted(spark.read.parquet(os.path.join(d, "log_files.parquet")).collect(),
                   key=lambda r: (r["delivered_at"], r["file_id"]))
    seen, want = set(), {}
    for r in files:
        day = r["delivered_at"].date()
        good, bad = parse_file(r["file_id"], r["csv_text"])
        w = want.setdefault(day, [0, 0, 0, 0, 0])
        w[0] += 1
        if not good and not bad:
            w[2] += 1
        if r["file_name"] in seen:
            w[1] += 1
        else:
            w[3] += len(good) + len(bad)
            w[4] += len(bad)
        seen.add(r["file_name"])
    got = {r["date"]: list(r)[1:] for r in ingest.log_file_delivery_report(spark, d).collect()}
    assert got == want
