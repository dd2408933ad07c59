"""Which tokens of two tokenizers stand for the same bytes of a text.

Both token lists of a document are walked by a pointer each. All documents of a
batch move at once: their pointers are one NumPy state, every step links the two
tokens under each document's pointers, advances the one that ends first (or both,
where they end together, which cuts the text) and drops finished documents.

How often two tokens are linked in the whole corpus is counted from sums of
blocks of documents. Counts then go back to the blocks that hold the pair, so
that neither links nor texts are joined to them one by one.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlens.llm.store import stored
from promptlens.llm.token_counts import PIECES, byte_letters

MARK = "▁"
#: Bytes of text that are aligned at once, and whose links are numbered together; longer texts are by themselves.
STEP_BYTES, BLOCK_BYTES = 1 << 19, 1 << 21
#: A document of more tokens is walked from several places at once, each a cut.
LANE_TOKENS = 400


class TokenAligner:
    """A byte-level BPE tokenizer (A) and a sentencepiece model (B) over the same texts."""

    def __init__(self, definition: str, model: bytes) -> None:
        spec = json.loads(definition)
        letters = {letter: ord(byte) for byte, letter in byte_letters().items()}
        ids = {bytes(map(letters.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
               if all(c in letters for c in token) and token not in {t["content"] for t in spec.get("added_tokens", [])}}
        merged = [ids[bytes(map(letters.__getitem__, "".join(m if isinstance(m, list) else m.split(" "))))]
                  for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("ids of the byte-level tokenizer must follow its merges")
        self.a = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ids, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_sizes = np.zeros(max(ids.values()) + 1, np.int64)
        for token, i in ids.items():
            self.a_sizes[i] = len(token)
        ids = range(self.b.vocab_size())
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace(MARK, " ").encode() for i in ids]
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        self.most = max(len(self.a_sizes), len(self.b_sizes))
        self.written = np.array([f"{i}{after}" for after in ",|;" for i in range(self.most)], object)

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers for ``' ' + text``; none for texts that either one changes."""
        none, a, b = np.zeros(0, np.int64), [], []
        for text, pieces in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            # byte-level tokens always spell their text; pieces may not
            same = bool(text) and b"".join(map(self.b_bytes.__getitem__, pieces)) == f" {text}".encode()
            a.append(self.a.encode_to_numpy(f" {text}", disallowed_special=()).astype(np.int64) if same else none)
            b.append(np.array(pieces, np.int64) if same else none)
        return a, b

    def align(self, a: list[np.ndarray], b: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Links and cuts of all documents, given their tokens.

        Returns, in order within each document: of each link its document, place in A
        and place in B; of each cut its document and the places of the two tokens that end there.
        """
        a_first = np.concatenate(([0], np.cumsum([len(x) for x in a])))
        b_first = np.concatenate(([0], np.cumsum([len(x) for x in b])))
        # ends of all tokens in the joined bytes of all documents, so that ends of different documents differ
        a_ends = np.cumsum(self.a_sizes[np.concatenate([*a, np.zeros(0, np.int64)])])
        b_ends = np.cumsum(self.b_sizes[np.concatenate([*b, np.zeros(0, np.int64)])])
        i, j, stop = self._lanes(a_first, b_first, a_ends, b_ends)
        links, cuts = [], []
        while len(i):
            links.append((i, j))
            left, right = a_ends[i], b_ends[j]
            together = left == right
            if together.any():
                cuts.append((i[together], j[together]))
            i, j = i + (left <= right), j + (right <= left)
            going = i < stop
            if not going.all():
                i, j, stop = i[going], j[going], stop[going]
        if not links:
            return tuple(np.zeros(0, np.int64) for _ in range(6))
        out, doc_of = [], np.repeat(np.arange(len(a)), np.diff(a_first))
        for pairs in (links, cuts):
            x, y = (np.concatenate(side) for side in zip(*pairs))
            slots = np.full(len(a_ends) + len(b_ends), -1)  # every step raises the sum of both places
            slots[x + y] = np.arange(len(x))
            order = slots[slots >= 0]
            x, y = x[order], y[order]
            doc = doc_of[x]
            out += [doc, x - a_first[doc], y - b_first[doc]]
        return tuple(out)

    def groups(self, a: list[np.ndarray], b: list[np.ndarray], doc: np.ndarray, x: np.ndarray, y: np.ndarray) -> list[str]:
        """Each document's ids, cut where tokens of both sides end: ``a1,a2|b1;a3|b2,b3``."""
        sizes = [np.array([len(t) for t in side]) for side in (a, b)]
        first = [np.concatenate(([0], np.cumsum(n))) for n in sizes]
        ends = [first[0][doc] + x + 1, first[1][doc] + y + 1]  # of each group, in the tokens of all documents
        length = [np.diff(e, prepend=0) for e in ends]
        group = np.arange(len(doc))
        out = np.empty(first[0][-1] + first[1][-1], object)
        for side, tokens, after, before in ((0, a, 1, ends[1] - length[1]), (1, b, 2, ends[0])):
            ids = np.concatenate([*tokens, np.zeros(0, np.int64)])
            ids[ends[side] - 1] += after * self.most
            out[np.arange(len(ids)) + before[np.repeat(group, length[side])]] = self.written[ids]
        at = (first[0] + first[1]).tolist()
        return ["".join(out[s:e].tolist())[:-1] for s, e in zip(at, at[1:])]

    @staticmethod
    def _lanes(a_first, b_first, a_ends, b_ends) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the pointers start, and where those of A stop: at each document and inside long ones."""
        some = a_first[1:] > a_first[:-1]
        i, j = a_first[:-1][some], b_first[:-1][some]
        if len(a_ends) > LANE_TOKENS:
            near = np.arange(LANE_TOKENS, len(a_ends), LANE_TOKENS)
            at = np.searchsorted(b_ends, a_ends[near - 1])
            cut = b_ends[np.minimum(at, len(b_ends) - 1)] == a_ends[near - 1]
            i, j = np.union1d(i, near[cut]), np.union1d(j, at[cut] + 1)
        return i, j, np.append(i[1:], len(a_ends))


@lru_cache(maxsize=1)
def shared_aligner(definition: str, model: bytes) -> TokenAligner:
    """One aligner for all tasks of a Python worker."""
    return TokenAligner(definition, model)


def _blocks(texts: pa.Array, most: int) -> Iterator[slice]:
    """Neighbouring texts of about ``most`` bytes together."""
    sizes = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in texts.cast(pa.large_string())])
    at, total = 0, 0
    for n, size in enumerate(sizes):
        if total and total + size > most:
            yield slice(at, n)
            at, total = n, 0
        total += size
    if at < len(sizes):
        yield slice(at, len(sizes))


def _aligned(batches: Iterator[pa.RecordBatch], definition: str, model: bytes) -> Iterator[pa.RecordBatch]:
    """(id, text) rows as ``align_tokens`` returns them; a block spans several batches."""
    aligner = shared_aligner(definition, model)
    block, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for part in _blocks(batch.column(1), STEP_BYTES):
            rows = batch.slice(part.start, part.stop - part.start)
            a, b = aligner.tokens(rows.column(1).to_pylist())
            doc, x, y, *cuts = aligner.align(a, b)
            at = np.searchsorted(doc, np.arange(len(a) + 1))
            sides = []
            for tokens, place in ((a, x), (b, y)):
                first = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
                sides.append(np.concatenate([*tokens, np.zeros(0, np.int64)])[first[doc] + place].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([block] * len(a), pa.int64()), pa.array([len(t) for t in a], pa.int64()),
                 pa.array([len(t) for t in b], pa.int64()), pa.array(np.bincount(cuts[0], minlength=len(a)), pa.int64()),
                 pa.array(aligner.groups(a, b, *cuts), pa.string()),
                 *[pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(side)) for side in sides]],
                ["id", "block", "n_a", "n_b", "n_groups", "groups", "link_a", "link_b"])
            size += STEP_BYTES
            if size >= BLOCK_BYTES:
                block, size = block + 1, 0


def align_tokens(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers share the bytes of every document.

    Returns the id, ``block`` (documents that were aligned together), ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``groups`` (the ids of both sides between the places where both
    have a token's end, as ``a1,a2|b1;a3|b2,b3``), and ``link_a`` and ``link_b``, the
    ids of every two tokens that have bytes in common, in order.

    ``definition`` is the JSON text of a byte-level BPE file, ``model`` the content of
    a sentencepiece file. Both sides read the text after one space. Strings of
    special tokens are plain text. A text that is null or empty, or that one side
    would not give back unchanged, has no tokens. Repeated rows are answered each;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(lambda batches: _aligned(batches, *shared.value),
                        "id long, block long, n_a long, n_b long, n_groups long, groups string, "
                        "link_a array<int>, link_b array<int>").withColumnRenamed("id", id_col))


def _numbered(aligned: Iterator[pa.RecordBatch], groups_as: Callable[[str], str] | None) -> Iterator[pa.RecordBatch]:
    """Each block's links as numbers of its distinct pairs; its first row holds these and their counts."""
    for _, parts in groupby(aligned, key=lambda rows: rows.column("block")[0].as_py()):
        kept, sizes, links = [], [], []
        for rows in parts:
            a, b = (rows.column(c) for c in ("link_a", "link_b"))
            links.append(a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy())
            sizes.append(a.value_lengths().to_numpy())
            groups = rows.column("groups")
            if groups_as:
                groups = pa.array([groups_as(g) for g in groups.to_pylist()], pa.string())
            kept.append([*rows.columns[:5], groups])
        pairs, number, n = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
        offsets = np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
        rest = [None] * (len(offsets) - 2)
        yield pa.RecordBatch.from_arrays(
            [*(pa.concat_arrays(column) for column in zip(*kept)),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(number, pa.int32())),
             pa.array([pairs, *rest], pa.list_(pa.int64())), pa.array([n, *rest], pa.list_(pa.int64()))],
            ["id", "block", "n_a", "n_b", "n_groups", "groups", "links", "pairs", "n"])


def link_support(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 groups_as: Callable[[str], str] | None = None) -> DataFrame:
    """The alignment of every document with how common its links are in the whole corpus.

    Returns the id, ``n_a``, ``n_b``, ``n_groups`` and ``groups`` of ``align_tokens``, ``n_links``, ``count_sum`` (over all
    links, how many links of all documents join the same two ids) and ``n_best`` (links that no
    other id of A beats for their id of B, ties included). ``groups_as`` may turn the groups into
    something shorter, such as a digest, before they are stored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    kept = ["id", "n_a", "n_b", "n_groups", "groups"]
    rows = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _numbered(_aligned(batches, *shared.value), groups_as),
        "id long, block long, n_a long, n_b long, n_groups long, groups string, links array<int>, pairs array<long>, n array<long>"),
        "token_links")

    own = rows.where("pairs IS NOT NULL").select("block", F.explode(F.arrays_zip("pairs", "n")).alias("p")).select(
        F.col("block").alias("of_block"), F.col("p.pairs").alias("pair"), F.col("p.n").alias("n"))
    total = stored(own.groupBy("pair").agg(F.sum("n").alias("total")), "token_pairs")
    right = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    best = total.groupBy(right.alias("b")).agg(F.max("total").alias("best"))
    weighed = total.join(best, right == F.col("b")).select("pair", "total", (F.col("total") == F.col("best")).alias("best"))
    answers = own.drop("n").join(weighed, "pair")

    def score(_, left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("pair")
        total, best = (right.column(c).to_numpy() for c in ("total", "best"))
        links = left.column("links").combine_chunks()
        number = links.flatten().to_numpy()
        first = np.concatenate(([0], np.cumsum(links.value_lengths().to_numpy())))
        sums = [np.diff(np.concatenate(([0], np.cumsum(x[number], dtype=np.int64)))[first]) if len(x)
                else np.zeros(len(links), np.int64) for x in (total, best)]
        return pa.Table.from_arrays([*(left.column(c) for c in kept), pa.array(np.diff(first)), *map(pa.array, sums)],
                                    [*kept, "n_links", "count_sum", "n_best"])

    return (rows.drop("pairs", "n").groupBy("block").cogroup(answers.groupBy("of_block"))
            .applyInArrow(score, "id long, n_a long, n_b long, n_groups long, groups string, "
                                 "n_links long, count_sum long, n_best long").withColumnRenamed("id", id_col))
