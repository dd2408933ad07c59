"""Lines that repeat across documents, dropped from all but one of them.

Every line that is long enough becomes a few numbers: a 128-bit hash of its key,
its document and its place there. These rows are range-partitioned by hash and
document and sorted, so that one pass meets the documents of a line one after the
other, the one that keeps it first. A line that fills several partitions is
settled by a small table with one row for each end of each partition. What comes
back for a document is a compressed bitmap of the lines that stay; texts take no
part in the search.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptlens.llm.store import stored

MIN_CHARS, MIN_DOCS = 20, 3
SPACES = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without white space at its ends, in lower case as far as A-Z go."""
    return F.translate(F.btrim(line, F.lit(SPACES)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _text_mark(text_col: str) -> Column:
    """31 bits of a text's hash, which tell apart rows that share an id."""
    return F.shiftrightunsigned(F.xxhash64(text_col), 33)


def pack_bits(bits: np.ndarray) -> bytes:
    """Booleans as a compressed bitmap."""
    return zlib.compress(np.packbits(bits).tobytes())


def unpack_bits(bitmap: bytes, n: int) -> np.ndarray:
    """The first ``n`` booleans of a compressed bitmap."""
    return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=n).astype(bool)


def _later_occurrences(min_docs: int):
    """A pass over one sorted partition that finds the lines to drop: (doc, place).

    Other partitions may hold the partition's first line and its last one too.
    Where this leaves a row open, it is passed on with its hash, and for both
    lines a row without a place tells the first document and how many there are.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, opening, first, last, docs, waiting = None, False, 0, 0, 0, []
        found = []
        for batch in batches:
            h1, h2, doc_ids, places = (c.to_numpy() for c in batch.columns)
            if not len(h1):
                continue
            same = (h1[1:] == h1[:-1]) & (h2[1:] == h2[:-1])
            shared = np.ones(len(h1), bool)  # lines that the batch holds once, and not at its ends, have one document
            shared[1:-1] = same[1:] | same[:-1]
            for a, b, doc, place in zip(*(c[shared].tolist() for c in (h1, h2, doc_ids, places))):
                if (a, b) != line:
                    if opening:
                        found.append((first, None, *line, docs))
                    opening = line is None
                    line, first, last, docs, waiting = (a, b), doc, doc, 1, []
                elif doc != last:
                    last, docs = doc, docs + 1
                    if docs == min_docs:
                        found += waiting
                        waiting = []
                if opening:
                    found.append((doc, place, a, b, None))
                elif docs >= min_docs:
                    if docs > 1:
                        found.append((doc, place, None, None, None))
                elif docs > 1:
                    waiting.append((doc, place, None, None, None))
            yield _found(found)
            found = []
        if line is not None:
            found = [(doc, place, *line, None) for doc, place, *_ in waiting]
            yield _found([*found, (first, None, *line, docs)])

    return search


def _found(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "place", "h1", "h2", "docs"])


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc``, ``mark`` and the places (from 0) of the ``lines`` to drop, for documents that have any.

    See ``keep_bitmaps`` for what is dropped.
    """
    key = line_key(F.col("line"))
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).cast("long").alias("doc"), _text_mark(text_col).alias("mark"),
                     F.posexplode(F.split(text_col, "\n")).alias("at", "line"))
             .withColumn("key", key).where(F.length("key") >= min_chars)
             .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc",
                     F.shiftleft("mark", 32).bitwiseOR(F.col("at").cast("long")).alias("place")))
    order = ["h1", "h2", F.col("doc").desc(), "place"]
    # a line's rows of one document share a partition, so that partitions can add up their documents
    found = stored(lines.repartitionByRange(*order[:3]).sortWithinPartitions(*order).mapInArrow(
        _later_occurrences(min_docs), "doc long, place long, h1 long, h2 long, docs long"), "repeated_lines")
    ends = (found.where("place IS NULL").groupBy("h1", "h2").agg(F.max("doc").alias("keeper"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).drop("docs"))
    settled = found.where("place IS NOT NULL AND h1 IS NULL").select("doc", "place")
    open_ = (found.where("place IS NOT NULL AND h1 IS NOT NULL").join(ends, ["h1", "h2"])
             .where("doc != keeper").select("doc", "place"))
    return (settled.union(open_)
            .groupBy("doc", F.shiftright("place", 32).alias("mark"))
            .agg(F.collect_set(F.col("place").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")).alias("lines")))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``n_lines``, ``n_dropped`` and ``keep``, a bitmap of the lines that stay.

    Lines end at a line feed. A line's key is the line without white space at its
    ends, A-Z in lower case. Keys of at least ``min_chars`` characters that
    ``min_docs`` or more documents hold lose all their lines except in the
    document with the largest id. ``keep`` is null where all lines stay.

    A null or empty text is one empty line. Rows that share an id are one
    document, each with lines of its own; a row without an id keeps all lines and
    counts for no other. An empty table gives an empty result.
    """
    drops = repeated_lines(docs, min_chars, min_docs, id_col, text_col).select(
        F.col("doc").alias("__doc"), F.col("mark").alias("__mark"), F.col("lines").alias("__lines"))

    @F.arrow_udf(T.BinaryType())
    def bitmap(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
        def one(n, places):
            bits = np.ones(n, bool)
            bits[places] = False
            return pack_bits(bits)

        return pa.array([None if places is None else one(n, places)
                         for n, places in zip(n_lines.to_pylist(), dropped.to_pylist())], pa.binary())

    n_lines = F.coalesce(F.length(text_col) - F.length(F.replace(F.col(text_col), F.lit("\n"), F.lit(""))), F.lit(0)) + 1
    return (docs.join(drops, (F.col(id_col).cast("long") == F.col("__doc")) & (_text_mark(text_col) == F.col("__mark")), "left")
            .select(docs["*"], n_lines.cast("long").alias("n_lines"),
                    F.coalesce(F.size("__lines"), F.lit(0)).cast("long").alias("n_dropped"), "__lines")
            .withColumn("keep", bitmap("n_lines", "__lines")).drop("__lines"))


@F.arrow_udf(T.StringType())
def kept_text(texts: pa.Array, keep: pa.Array) -> pa.Array:
    """Texts without the lines that their ``keep`` bitmap leaves out; a null text becomes empty."""
    def cut(text: str, bitmap: bytes | None) -> str:
        if bitmap is None:
            return text
        lines = text.split("\n")
        return "\n".join(compress(lines, unpack_bits(bitmap, len(lines))))

    return pa.array([cut(text.as_py() or "", bitmap.as_py()) for text, bitmap in zip(texts, keep)], pa.string())
