"""The conversation trie against all prefixes of small made-up chats."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from promptlens.llm import conversation_trie
from promptlens.llm.conversation_trie import prefix_trie, with_end_digests


def plain_answer(chats):
    members = defaultdict(list)
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   sha256(",".join(str(c) for c in sorted(m) if len(chats[c]) == len(n)).encode()).hexdigest())
                  for n, m in members.items())


def answer(spark, chats, extra=()):
    rows = [(c, t, role, text, "x") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, *extra], "conv_id long, turn int, role string, text string, words string").repartition(4)
    found = with_end_digests(prefix_trie(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long")))
    return sorted(tuple(-1 if v is None else v for v in r) for r in found.collect())


@pytest.mark.parametrize("partitions", [1, 7, 30])
def test_nodes_match_all_prefixes(spark, monkeypatch, partitions):
    monkeypatch.setattr(conversation_trie, "MERGED_AT_ONCE", 3)
    monkeypatch.setattr(conversation_trie, "ENDS_IN_A_ROW", 4)
    rng = random.Random(partitions)
    said = [("user", "hello there"), ("user", ""), ("", "hello there"), ("assistant", "one two three"), ("user", "a  b\tc ")]
    chats = {c: rng.choices(said, [6, 1, 1, 3, 1], k=rng.choice([0, 1, 2, 3, 3, 4, 9])) for c in rng.sample(range(-50, 1000), 150)}
    chats |= {c: said[:4] for c in range(2000, 2120)}  # a large group of equal chats
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert answer(spark, chats) == plain_answer(chats)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_nulls_repeated_rows_and_no_conversation(spark):
    assert answer(spark, {}) == []
    assert answer(spark, {}, [(None, 1, "user", "hello", "x")]) == []
    odd = [(1, None, None, "first"), (1, 2, "user", None), (2, 5, "", "first"), (2, 7, "user", ""), (3, 0, "user", "x"), (3, 0, "user", "x")]
    turns = spark.createDataFrame(odd, "conv_id long, turn int, role string, text string")
    found = sorted(tuple(-1 if v is None else v for v in r) for r in with_end_digests(prefix_trie(turns)).collect())
    assert found == plain_answer({1: [("", "first"), ("user", "")], 2: [("", "first"), ("user", "")], 3: [("user", "x")] * 2})
