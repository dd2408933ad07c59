"""SentencePiece encoding and decoding over a trie of the distinct words.

A text is marked up by the model's own rules and cut into words, which no piece
crosses. The distinct words of a batch are sorted, so that a depth-first walk of
their trie meets each common prefix once: the best split of a prefix is kept
while all words that start with it are split.

The model's pieces come from pair merges, not from a unigram model, for which
the split with the highest sum of scores would be taken. Here the split of a
prefix ends in the one piece that merging would also leave there: a piece may
follow another only if merging their joint text gives exactly those two.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: Words, and pairs of pieces, whose splits a task remembers, and the longest such word. Both
#: together bound the memory of a worker to some 50 MB, however many words it meets.
REMEMBERED, REMEMBERED_CHARS = 150_000, 32


class PieceCodec:
    """Encodes and decodes whole texts with a BPE model of the sentencepiece library."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.vocab_size())
        self.names = [self.model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (self.model.is_control(i) or self.model.is_unknown(i)
                                        or self.model.is_unused(i) or self.model.is_byte(i))]
        self.ids = {self.names[i]: np.int32(i).tobytes() for i in plain}
        self.scores = {self.names[i]: self.model.get_score(i) for i in plain if len(self.names[i]) > 1}
        self.bytes = {int(self.names[i][3:5], 16): i for i in ids if self.model.is_byte(i)}
        self.raw = [b"" if self.model.is_control(i) else self.names[i].replace(MARK, " ").encode() for i in ids]
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])
        if any(MARK in name.lstrip(MARK) for name in self.ids):
            raise ValueError("the model has pieces that cross words")
        # of all text that pieces start with: the longest such text that it ends in, and the pieces it ends in
        self.openings: dict[str, tuple[str, tuple[str, ...]]] = {"": ("", ())}
        for text in sorted({name[:end] for name in self.ids for end in range(1, len(name) + 1)}, key=len):
            rest = next(text[at:] for at in range(1, len(text) + 1) if text[at:] in self.openings)
            shorter = self.openings[rest][1]
            self.openings[text] = rest, (text, *shorter) if text in self.ids or len(text) == 1 else shorter
        # characters outside every longer piece never merge, and so end a word too; so does a
        # change between letters and other characters, unless a piece of this model spans one
        bare = [name.lstrip(MARK) for name in self.ids if len(name) > 1]
        merging = sorted({c for name in bare for c in name})
        spans = any(a.isalpha() != b.isalpha() for name in bare for a, b in zip(name, name[1:]))
        kinds = [merging] if spans else [[c for c in merging if c.isalpha()], [c for c in merging if not c.isalpha()]]
        runs = "|".join(f"{MARK}*[{re.escape(''.join(kind))}]+" for kind in kinds if kind)
        self.words = re.compile(f"{runs}|{MARK}+|.", re.DOTALL)
        self.halves: dict[str, list[str]] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        # words met lately, and those met before them: frequent words move on, rare ones are forgotten
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def merged(self, text: str, longest: int | None = None) -> list[str]:
        """The pieces, up to a length, that merging the best-scored pair, leftmost first, leaves of a text."""
        parts: list[str] = list(text)
        n, scores = len(parts), self.scores
        longest = longest or n
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(-scores[p], i, len(p)) for i in range(n - 1) if (p := parts[i] + parts[i + 1]) in scores]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i]
            if size > longest or not parts[i] or j >= n or len(parts[i]) + len(parts[j]) != size:
                continue
            parts[i], parts[j] = parts[i] + parts[j], ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n and (p := parts[a] + parts[b]) in scores:
                    heapq.heappush(heap, (-scores[p], a, len(p)))
        return [p for p in parts if p]

    def _halves(self, piece: str) -> list[str]:
        """The two parts whose merge makes a piece; a character is its own only part.

        There are none if the merges that lead to the piece do not run from the best score to the worst.
        """
        found = [piece] if len(piece) == 1 else self.merged(piece, len(piece) - 1)
        if len(piece) > 1 and (len(found) != 2 or not all(
                self._halves(p) and self.scores.get(p, np.inf) > self.scores[piece] for p in found)):
            found = []
        self.halves[piece] = found
        return found

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the joint text of two pieces gives exactly those two.

        Their merges are undone, the last one first. Where the two pieces meet, this shows all
        parts that ever lay side by side, and with which score each of them then went into the next.
        """
        halves, score = self.halves, self.scores.get
        if not ((halves.get(left) or self._halves(left)) and (halves.get(right) or self._halves(right))):
            return self.merged(left + right) == [left, right]
        left_until = right_until = -np.inf
        left_made, right_made = score(left, np.inf), score(right, np.inf)
        while True:
            joint = score(left + right)
            if joint is not None and joint > left_until and joint >= right_until:  # of equal scores, the leftmost merges first
                return False
            if left_made < right_made:
                left, left_until = halves[left][1], left_made
                left_made = score(left, np.inf)
            elif right_made < np.inf:
                right, right_until = halves[right][0], right_made
                right_made = score(right, np.inf)
            else:
                return True

    def _may_follow(self, left: str, right: str) -> bool:
        if len(self.follows) >= REMEMBERED:
            self.follows.clear()
        found = self.follows[left, right] = self._stay_apart(left, right) if left else self.merged(right) == [right]
        return found

    def split_words(self, words: list[str]) -> Iterator[tuple[str, list[str]]]:
        """Each of the sorted, distinct words with its pieces."""
        last: list[str] = [""]  # of each prefix of the word before: the piece it ends in
        open_at: list[str] = [""]  # and the longest text it ends in with which a piece may go on
        before = ""
        known, openings = self.follows.get, self.openings
        for word in words:
            if word.startswith(MARK * 2):  # runs of marks have tied scores, which only merging settles
                yield word, self.merged(word)
                continue
            if len(word) == 1:
                yield word, [word]
                continue
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], open_at[shared + 1:]
            text = open_at[-1]
            for end, c in enumerate(word[len(last) - 1:], len(last)):
                while (found := openings.get(longer := text + c)) is None and text:
                    text = openings[text][0]
                text = longer if found else ""
                open_at.append(text)
                for piece in found[1] if found else (c,):
                    left = last[end - len(piece)]
                    follows = known((left, piece))
                    if self._may_follow(left, piece) if follows is None else follows:
                        last.append(piece)
                        break
                else:
                    raise ValueError(f"no split of {word[:end]!r} agrees with the merges")
            before, pieces, end = word, [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            yield word, pieces[::-1]

    def _spelled(self, piece: str) -> bytes:
        """The ids, of four bytes each, that stand for a character that is no piece."""
        ids = [self.bytes[b] for b in piece.encode("utf-8", "replace")] if self.bytes else [self.model.unk_id()]
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of whole texts, without begin or end; null is empty."""
        cut = [self.words.findall(self.model.normalize(text)) if text else [] for text in texts]
        known, older, ids = self.known, self.older, self.ids.get
        unknown = set().union(*cut).difference(known)
        known.update((word, older[word]) for word in unknown.intersection(older))
        new = sorted(unknown.difference(older))
        for word, pieces in self.split_words(new):
            known[word] = b"".join([ids(p) or self._spelled(p) for p in pieces])
        found = [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in cut]
        for word in new:
            if len(word) > REMEMBERED_CHARS:
                del known[word]
        if len(known) > REMEMBERED // 2:
            self.known, self.older = {}, known if len(known) <= REMEMBERED else {}
        return found

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of piece ids: bytes are joined, and the mark that encoding puts in front is dropped."""
        text = b"".join(map(self.raw.__getitem__, ids if isinstance(ids, list) else ids.tolist()))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def shared_codec(model: bytes) -> PieceCodec:
    """One codec for all tasks of a Python worker, with the words they have met."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``pieces`` (ids of the whole text), ``n_pieces`` and ``restored`` of every row.

    ``restored`` tells whether decoding the pieces gives the text back exactly; a
    text that itself holds the mark character does not come back. A null or
    empty text has no pieces. Repeated rows are answered each, an empty table gives an
    empty result, and other columns are ignored. ``model`` is the content of the model file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(1).to_pylist()
                pieces = codec.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(pieces, pa.list_(pa.int32())),
                     pa.array([len(p) for p in pieces], pa.int64()),
                     pa.array([codec.decode(p) == (t or "") for p, t in zip(pieces, texts)])],
                    ["id", "pieces", "n_pieces", "restored"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, "id long, pieces array<int>, n_pieces long, restored boolean")
            .withColumnRenamed("id", id_col))


def decode_pieces(encoded: DataFrame, model: bytes, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """The id and ``text`` of every row of piece ids; null pieces give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(shared.value)
        for batch in batches:
            texts = [None if p is None else codec.decode(p) for p in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    return (encoded.select(F.col(id_col).cast("long").alias("id"), F.col(pieces_col).alias("pieces"))
            .mapInArrow(decode, "id long, text string").withColumnRenamed("id", id_col))
