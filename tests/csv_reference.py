"""A brute-force reading of delivered CSV files with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

from promptlens.schema import LOG_COLUMNS, LOG_TYPES
from promptlens.sources.csv_logs import FALSE_TOKENS, NA_TOKENS, TRUE_TOKENS

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?$")


def parse_ts(text):
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                           int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def to_float(text):
    try:
        return float(text)
    except ValueError:
        return None


def parse_file(file_id, text):
    """(good records, quarantined records) of one file."""
    rows = [r for r in csv.reader(io.StringIO(text, newline=""))]
    if not rows:
        return [], []
    header, data = rows[0], [r for r in rows[1:] if r != []]
    good, bad = [], []
    for no, rec in enumerate(data, 1):
        raw = {}
        for c in LOG_COLUMNS:
            v = rec[header.index(c)] if c in header and header.index(c) < len(rec) else None
            raw[c] = None if v is None or v in NA_TOKENS else v
        ts = raw["timestamp"]
        if ts is not None and parse_ts(ts) is None:
            bad.append((file_id, no, ts))
            continue
        out = [file_id, no]
        for c in LOG_COLUMNS:
            v, t = raw[c], LOG_TYPES[c].simpleString()
            if v is not None and t == "double":
                v = to_float(v)
            elif v is not None and t == "boolean":
                v = True if v in TRUE_TOKENS else False if v in FALSE_TOKENS else None
            elif v is not None and t == "timestamp_ntz":
                v = parse_ts(v)
            out.append(v)
        good.append(tuple(out))
    return good, bad
