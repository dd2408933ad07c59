"""The prefix trie of conversations: which openings they share, and where they part.

Each conversation becomes the list of its turns' hashes. The lists are sorted, so
that conversations with a common opening are neighbours, and every two neighbours
are joined by an edge as deep as the turns they share. Union-find takes the edges
from the deepest up: each merge of components is a node at which they part, and
between two merges a component is a chain of nodes with one child each.

This is done for every range partition by itself. Nodes on the path to its first
or last conversation may go on in the next partition. Only these are passed on,
with what hangs below them summed up, and merged level by level until one
partition is left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlens.llm.store import stored

#: Partitions whose open nodes are merged at once.
MERGED_AT_ONCE = 64
#: Conversations in one row of ``ends``.
ENDS_IN_A_ROW = 1000

_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "key binary, parent_key binary")
_OPEN = ", part long, at_start boolean, at_end boolean, words long"
_TYPES = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r.get(name) for r in rows], _TYPES[kind]) for name, kind in fields],
                                      [name for name, _ in fields])


class PrefixTrie(NamedTuple):
    """``nodes``: one row for each distinct opening, see ``prefix_trie``. ``ends``: ``conv_id`` and ``depth`` of a
    node, and ``members``, up to 1000 conversations that end there; a node with more has several rows."""

    nodes: DataFrame
    ends: DataFrame


def shared_turns(sizes: np.ndarray, first: np.ndarray, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """How many turns each sorted list has in common with the one before; 0 for the first."""
    shared, going, depth = np.zeros(len(sizes), np.int64), np.arange(1, len(sizes)), 0
    while len(going):
        going = going[(sizes[going] > depth) & (sizes[going - 1] > depth)]
        x, y = first[going] + depth, first[going - 1] + depth
        going = going[(h1[x] == h1[y]) & (h2[x] == h2[y])]
        depth += 1
        shared[going] = depth
    return shared


class _Forest:
    """The trie of one sorted partition. A component is known by the place of its first conversation."""

    def __init__(self, part: int, ids: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, words: np.ndarray) -> None:
        self.part, self.ids, self.words = part, ids.tolist(), words
        self.first = np.concatenate(([0], np.cumsum(sizes)))
        self.shared = shared_turns(sizes, self.first, hashes[::2], hashes[1::2])
        n = len(ids)
        self.above = list(range(n))
        self.low, self.count, self.depth = ids.tolist(), [1] * n, sizes.tolist()
        self.ending = [1] * n  # conversations that end at the component's top node, first in its range
        self.children, self.leaves, self.saved = [0] * n, [0] * n, [0] * n
        self.waiting: list[list[dict]] = [[] for _ in ids]  # nodes whose parent is not known yet
        self.keys = [self._keys(hashes, i) for i in (0, n - 1)]
        self.rows: list[dict] = []

    def _keys(self, hashes: np.ndarray, i: int) -> list[bytes]:
        """The names of all nodes on the path to one conversation."""
        digest = blake2b(digest_size=16)
        keys = [digest.digest()]
        for turn in hashes[2 * self.first[i]:2 * self.first[i + 1]].reshape(-1, 2):
            digest.update(turn.tobytes())
            keys.append(digest.digest())
        return keys

    def root(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = self.above[self.above[i]]
            i = self.above[i]
        return i

    def close_top(self, c: int) -> None:
        """Write the component's top node, and go on with the node above it."""
        depth, low, count = self.depth[c], self.low[c], self.count[c]
        words = int(self.words[self.first[c] + depth - 1]) if depth else 0
        node = {"conv_id": low, "depth": depth, "n_convs": count, "n_children": self.children[c]}
        at_start, at_end = c == 0, c + count == len(self.ids)
        open_ = at_start or at_end
        if open_:
            path = self.keys[0 if at_start else 1]
            node |= {"key": path[depth], "parent_key": path[depth - 1] if depth else None, "part": self.part, "words": words,
                     "at_start": at_start, "at_end": at_end, "n_leaves": self.leaves[c], "saved_tokens": self.saved[c]}
            self.children[c] = self.leaves[c] = self.saved[c] = 0
        else:
            self.leaves[c] = self.leaves[c] or 1
            self.saved[c] += (count - 1) * words
            self.children[c] = 1
            node |= {"n_leaves": self.leaves[c], "saved_tokens": self.saved[c]}
        for child in self.waiting[c]:
            child |= {"parent_key": node["key"]} if open_ else {"parent_conv_id": low}
        self.waiting[c] = [] if open_ else [node]
        self.rows.append(node)
        for at in range(c, c + self.ending[c], ENDS_IN_A_ROW):
            members = self.ids[at:min(at + ENDS_IN_A_ROW, c + self.ending[c])]
            self.rows.append({"conv_id": low, "depth": depth, "key": node.get("key"), "members": members})
        self.ending[c] = 0
        self.depth[c] = depth - 1

    def build(self) -> list[dict]:
        """All nodes, and the conversations that end at each."""
        shared = self.shared.tolist()
        for i in np.argsort(-self.shared[1:], kind="stable").tolist():
            a, b = self.root(i), self.root(i + 1)
            for c in (a, b):
                while self.depth[c] > shared[i + 1]:
                    self.close_top(c)
            self.above[b] = a
            self.low[a] = min(self.low[a], self.low[b])
            for sums in (self.count, self.ending, self.children, self.leaves, self.saved, self.waiting):
                sums[a] += sums[b]
        while self.depth[0] >= 0:
            self.close_top(0)
        return self.rows


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = [b for b in batches if b.num_rows]
    if table:
        table = pa.Table.from_batches(table).combine_chunks()
        ids, hashes, words = (table.column(c).chunk(0) for c in ("conv", "hashes", "words"))
        rows = _Forest(TaskContext.get().partitionId(), ids.to_numpy(), words.value_lengths().to_numpy().astype(np.int64),
                       hashes.flatten().to_numpy(), words.flatten().to_numpy()).build()
        for at in range(0, len(rows), 10_000):
            yield _batch(rows[at:at + 10_000], f"{_NODE}{_OPEN}, members array<long>")


def _merge(last: bool):
    """Merge the open nodes of neighbouring partitions; with ``last`` none stays open."""
    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        start, end = min(r["part"] for r in rows), max(r["part"] for r in rows)
        levels: dict[int, dict[bytes, dict]] = defaultdict(dict)
        for r in rows:
            r["at_start"] &= r["part"] == start
            r["at_end"] &= r["part"] == end
            node = levels[r["depth"]].setdefault(r["key"], r)
            if node is not r:
                node["conv_id"] = min(node["conv_id"], r["conv_id"])
                node["at_start"] |= r["at_start"]
                node["at_end"] |= r["at_end"]
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[c] += r[c]
        for depth in sorted(levels, reverse=True):
            for node in levels[depth].values():
                node["part"] = start // MERGED_AT_ONCE
                if last or not (node["at_start"] or node["at_end"]):
                    node["n_leaves"] = node["n_leaves"] or 1
                    node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
                    node["part"] = None
                    if depth:
                        parent = levels[depth - 1][node["parent_key"]]
                        parent["n_children"] += 1
                        parent["n_leaves"] += node["n_leaves"]
                        parent["saved_tokens"] += node["saved_tokens"]
        return pa.Table.from_batches([_batch([n for level in levels.values() for n in level.values()], _NODE + _OPEN)])

    return merge


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> PrefixTrie:
    """All distinct openings (first ``depth`` turns) of the conversations as nodes of a trie.

    Two turns are equal if role and text are; null counts as empty. A node is known
    by its ``depth`` and ``conv_id``, the smallest of its members, which are the conversations
    that start with it. Other columns: ``parent_conv_id``, the parent's ``conv_id`` (null for the root, at depth 0);
    ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes from here on down; and
    ``saved_tokens``, the words of turns that need not be computed again from here on down if each node is computed once.

    Turns are taken in order of ``turn_col``, null first; those that share a number, in order
    of their hashes. ``conversations`` may name further ids, of conversations without
    turns, which end at the root. Turns without a conversation are left out. Without
    any conversation there is no node. The hashes of one conversation must fit a task, its texts need not.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    role = F.coalesce(F.col(role_col), F.lit(""))
    step = F.struct(F.col(turn_col).alias("turn"), F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), role, text).alias("h2"),
                    F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("words"))
    steps = turns.select(F.col(conv_col).cast("long").alias("conv"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")), allowMissingColumns=True)
    lists = (steps.where("conv IS NOT NULL").groupBy("conv").agg(F.sort_array(F.collect_list("step")).alias("steps"))
             .select("conv", F.flatten(F.transform("steps", lambda s: F.array(s["h1"], s["h2"]))).alias("hashes"),
                     F.col("steps.words").alias("words")))
    found = stored(lists.repartitionByRange("hashes", "conv").sortWithinPartitions("hashes", "conv")
                   .mapInArrow(_forests, f"{_NODE}{_OPEN}, members array<long>"), "conversation_trie")

    nodes = found.where("members IS NULL").drop("members")
    open_ = nodes.where("part IS NOT NULL")
    parts = (open_.agg(F.max("part")).first()[0] or 0) + 1
    settled = []
    while True:
        last = parts <= MERGED_AT_ONCE
        merged = stored(open_.groupBy(F.floor(F.col("part") / MERGED_AT_ONCE)).applyInArrow(_merge(last), _NODE + _OPEN), "conversation_trie")
        settled.append(merged.where("part IS NULL"))
        if last:
            break
        open_, parts = merged.where("part IS NOT NULL"), -(-parts // MERGED_AT_ONCE)
    shared = settled[0]
    for more in settled[1:]:
        shared = shared.union(more)
    names = stored(shared.select(F.col("key").alias("name"), F.col("conv_id").alias("name_conv")), "conversation_trie")
    columns = [c.split()[0] for c in _NODE.split(", ")]
    nodes = (nodes.where("part IS NULL").select(*columns).union(shared.select(*columns))
             .join(names, F.col("parent_key") == F.col("name"), "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "name_conv")).select(*columns[:-2]))
    ends = (found.where("members IS NOT NULL").join(names, F.col("key") == F.col("name"), "left")
            .select(F.coalesce("name_conv", "conv_id").alias("conv_id"), "depth", "members"))
    return PrefixTrie(nodes, ends)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for conv, depth, ids in zip(*(c.to_pylist() for c in batch.columns[:3])):
            if (conv, depth) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv, depth), sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    conv, depth, digest = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(depth, pa.int64()), pa.array(digest, pa.string())],
                                      ["end_conv", "end_depth", "ends_sha256"])


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """The nodes with ``ends_sha256``, the SHA-256 of the sorted ids that end there, joined by commas.

    Ids become text in parallel. Only this text of a node, and never all of it at
    once, passes through one task, as its digest has to.
    """
    ids = trie.ends.select("conv_id", "depth", F.array_join(F.col("members").cast("array<string>"), ",").alias("ids"),
                           F.col("members")[0].alias("first"))
    digests = (ids.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "first")
               .mapInArrow(_digests, "end_conv long, end_depth long, ends_sha256 string"))
    return (trie.nodes.join(digests, (F.col("conv_id") == F.col("end_conv")) & (F.col("depth") == F.col("end_depth")), "left")
            .drop("end_conv", "end_depth").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
