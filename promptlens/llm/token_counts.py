"""Token counts of byte-level pair encodings, without making any token.

A piece of text starts as one symbol per byte in a linked list. A heap holds the
adjacent pairs that may merge; the pair of lowest rank is merged first, the
leftmost of equals. Each merge leaves one symbol less, so that the count is the
number of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies cut a text into pieces that never share a token.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Pieces whose counts a task remembers, and the longest such piece.
REMEMBERED, REMEMBERED_CHARS = 400_000, 64


def byte_letters() -> dict[str, str]:
    """The letter that stands for each byte in the vocabulary file, by Latin-1 character."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): chr(b) for b in shown} | {chr(b): chr(256 + i) for i, b in enumerate(hidden)}


class TokenCounter(dict):
    """Counts the tokens of whole texts; as a dict, it remembers the counts of short pieces."""

    def __init__(self, definition: str) -> None:
        """``definition``: the JSON text of a byte-level BPE tokenizer file."""
        super().__init__()
        spec = json.loads(definition)
        model, cut = spec["model"], spec.get("pre_tokenizer") or {}
        odd = [t for t in spec.get("added_tokens", []) if t["lstrip"] or t["rstrip"] or t["single_word"]]
        if (model.get("type", "BPE") != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space")
                or not cut.get("use_regex", True) or spec.get("normalizer") or model.get("ignore_merges") or odd):
            raise ValueError("only plain byte-level BPE tokenizers can be counted")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.letters = str.maketrans(byte_letters())
        self.pieces = regex.compile(PIECES)
        whole = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.whole = regex.compile("|".join(map(regex.escape, whole))) if whole else None

    def __missing__(self, piece: str) -> int:
        n = self.merged(piece)
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = n
        return n

    def merged(self, piece: str) -> int:
        """Symbols left of one piece when no pair can merge any more."""
        symbols = list(piece.encode("utf-8", "replace").decode("latin-1").translate(self.letters))
        n, rank = len(symbols), self.ranks.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        now = [rank(pair, -1) for pair in zip(symbols, symbols[1:])] + [-1]  # of each symbol with the next one
        heap = [r * n + i for i, r in enumerate(now) if r >= 0]  # one number orders by rank, then from the left
        heapq.heapify(heap)
        left = n
        while heap:
            r, i = divmod(heapq.heappop(heap), n)
            if now[i] != r:
                continue  # one of the two has merged with another symbol since
            j = after[i]
            symbols[i] += symbols[j]
            now[i] = now[j] = -1
            left -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank((symbols[i], symbols[k]), -1)) >= 0:
                    now[i] = r
                    heapq.heappush(heap, r * n + i)
            if (h := before[i]) >= 0:
                now[h] = r = rank((symbols[h], symbols[i]), -1)
                if r >= 0:
                    heapq.heappush(heap, r * n + h)
        return left

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; strings of added tokens inside it count as one each."""
        if not text:
            return 0
        if self.whole is None or not (found := len(self.whole.findall(text))):
            return sum(map(self.__getitem__, self.pieces.findall(text)))
        return found + sum(sum(map(self.__getitem__, self.pieces.findall(part))) for part in self.whole.split(text))


@lru_cache(maxsize=1)
def shared_counter(definition: str) -> TokenCounter:
    """One counter for all tasks of a Python worker, with the pieces they have met."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``) of every row.

    ``definition`` is the JSON text of the tokenizer file. No begin or end token
    is counted, and nothing is cut off. A null or empty text has no bytes and no
    tokens. Repeated rows are answered each, an empty table gives an empty result, and
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(shared.value)
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            tokens = pa.array([counter.count(text.as_py()) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, tokens], ["id", "n_bytes", "n_tokens"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(count, "id long, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
