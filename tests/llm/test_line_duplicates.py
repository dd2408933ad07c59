"""Repeated lines against a plain count over small made-up texts."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from promptlens.llm.line_duplicates import keep_bitmaps, kept_text, pack_bits, unpack_bits


def plain_answer(rows, min_chars=20, min_docs=3):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if doc is None or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == doc]
        out.append((doc, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out, key=str)


def answer(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = keep_bitmaps(docs).select("doc_id", "n_lines", "n_dropped", kept_text("text", "keep"))
    return sorted((tuple(r) for r in found.collect()), key=str)


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_lines_match_a_plain_count(spark, partitions):
    rng = random.Random(partitions)
    common = [f"a line that several documents hold, number {i}" for i in range(12)]
    rows = [(None, common[0]), (None, common[0]), (900, None), (901, ""), (902, "\n"), (903, "\n\n" + common[0] + "\n")]
    for doc in range(150):
        lines = rng.choices(common, [40, *[3] * 5, *[0.2] * 6], k=rng.randint(0, 6)) + [f"line {doc} of its own, as long as others"]
        lines += rng.choices(["", "short", " \t", "é" * 19, "É" * 20, "é" * 20, "　" + "x" * 19], k=3)
        rng.shuffle(lines)
        rows.append((doc, "\n".join(rng.choice([x, x.upper(), f"\t{x} \r"]) for x in lines)))
    rows += [rows[10], rows[11], (7, common[1] + "\nanother text with an id that is used before"), (8, "\n".join(common * 500))]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert answer(spark, rows) == plain_answer(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_one_line_in_every_document_fills_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        rows = [(i, "the same footer under every text\n" + "word " * (i % 3)) for i in range(400)]
        assert answer(spark, rows) == plain_answer(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_no_documents_and_columns_with_clashing_names(spark):
    assert keep_bitmaps(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    docs = spark.createDataFrame([(i, "x" * 30, 5) for i in range(3)], "doc_id long, text string, h1 int")
    found = keep_bitmaps(docs)
    assert sorted((r.doc_id, r.h1, r.n_dropped) for r in found.collect()) == [(0, 5, 1), (1, 5, 1), (2, 5, 0)]


def test_bitmaps_round_trip():
    rng = random.Random(3)
    for n in (1, 7, 8, 9, 1000):
        bits = np.array([rng.random() < 0.5 for _ in range(n)])
        assert (unpack_bits(pack_bits(bits), n) == bits).all()
