"""Near-duplicate documents by MinHash with one permutation.

Every text is hashed once. The range of hash values is cut into equal bins; the
least shingle hash of each bin is one signature value, and an empty bin borrows
from the first filled bin of a fixed random order of its own (optimal
densification). Values are grouped into bands, and texts that agree in a whole
band share a bucket.

Texts with equal shingle sets are one class. In every bucket the class with the
most copies is the centre of a star: only (member, centre) pairs are compared
at first, so that a bucket of n classes costs n comparisons. Members that are
still apart from some other class of their bucket are then compared with those
classes; sizes and parity bitmaps, which can only rule out pairs below the
threshold, thin these pairs inside the join. Every link is confirmed on the
whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlens.llm.components import connected_components
from promptlens.llm.shingles import mix, shingle_sets
from promptlens.llm.store import stored

#: 24 bands of 5 values find a pair of similarity 0.80 with probability 0.9999
#: and one of 0.85 with probability 0.999999.
BANDS, ROWS = 24, 5
PARITY_LONGS = 8

_U = np.uint64
_BINS = BANDS * ROWS
_EDGES = np.array([(b << 64) // _BINS for b in range(_BINS)], _U)
_RNG = np.random.Generator(np.random.PCG64(7))
_BORROW = np.array([_RNG.permutation(_BINS) for _ in range(_BINS)])
_MIXERS = _RNG.integers(1, 1 << 63, (BANDS, ROWS), dtype=_U) | _U(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """One value per bin for a sorted, non-empty set of shingle hashes."""
    first = np.searchsorted(hashes, _EDGES)
    filled = first < np.append(first[1:], len(hashes))
    values = hashes[np.minimum(first, len(hashes) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _BORROW[empty]
        values[empty] = values[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return values


def _sketch(hashes: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Two check sums of the set, its band keys and its parity bitmap."""
    again = mix(hashes + _U(1))
    sums = [hashes.sum(dtype=_U), again.sum(dtype=_U)]
    bands = mix((signature(hashes).reshape(BANDS, ROWS) * _MIXERS).sum(axis=1, dtype=_U))
    odd = np.bincount((again & _U(64 * PARITY_LONGS - 1)).astype(np.int64),
                      minlength=64 * PARITY_LONGS) & 1
    return [int(x.view(np.int64)) for x in sums], bands, np.packbits(odd.astype(bool)).view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, bands, parity = [], [], [], []
        for hashes in shingle_sets(batch.column(1)):
            sizes.append(len(hashes))
            s, b, p = _sketch(hashes) if len(hashes) else ([None, None], None, None)
            sums.append(s)
            bands.append(None if b is None else b.view(np.int64))
            parity.append(p)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array([s[0] for s in sums], pa.int64()),
             pa.array([s[1] for s in sums], pa.int64()), pa.array(bands, pa.list_(pa.int64())),
             pa.array(parity, pa.list_(pa.int64()))],
            ["id", "n_shingles", "sum_1", "sum_2", "bands", "parity"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                         ["class", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (a, b) pairs whose whole sets reach the similarity."""
    both = (pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("set_b")), "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def _may_reach(percent: int):
    """Whether sizes and parity bitmaps of classes x and y allow the similarity.

    Bits that differ between two parity bitmaps come from shingles that only
    one set has, so there are at least as many of those as of the bits.
    """
    x, y = F.col("x.n_shingles"), F.col("y.n_shingles")
    apart = reduce(lambda p, q: p + q, [
        F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_LONGS)])
    return ((100 * F.least(x, y) >= percent * F.greatest(x, y))
            & (apart * (100 + percent) <= (100 - percent) * (x + y)))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 80) -> DataFrame:
    """One row per document with the group of near-duplicates it belongs to.

    Documents are linked when ``100 * |common shingles| >= percent * |all
    shingles|``; groups follow links transitively. Returns the id,
    ``n_shingles``, ``component_id`` (smallest id of the group, the document's
    own if it is alone) and ``kept`` (whether the document is that one).

    Texts that are null, empty or blank have no shingles and link with nothing.
    A text of one to four words is one shingle. Rows that repeat an id count as
    one document; a row without an id is returned, kept, with a null group. An
    empty input gives an empty result, and other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(docs.mapInArrow(
        _sketches, "id long, n_shingles long, sum_1 long, sum_2 long, "
                   "bands array<long>, parity array<long>"), "near_duplicates")
    known = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    classes = stored(known.groupBy("sum_1", "sum_2", "n_shingles")
                     .agg(F.min("id").alias("class"), F.count("*").alias("copies")), "near_duplicates")

    head = classes.select("class", "copies", "sum_1", "sum_2")
    own = known.withColumn("class", F.col("id")).join(head, ["class", "sum_1", "sum_2"])
    banded = own.select(F.explode("bands").alias("bucket"), "class", "copies")
    buckets = stored(banded.groupBy("bucket")
                     .agg(F.max(F.struct("copies", -F.col("class"))).alias("top"),
                          F.min("class").alias("least"), F.max("class").alias("most"))
                     .where("least < most")
                     .select("bucket", (-F.col("top.col2")).alias("centre")), "near_duplicates")
    members = stored(banded.join(buckets, "bucket").select("bucket", "class", "centre"), "near_duplicates")

    wanted = members.select(F.col("class").alias("id")).distinct()
    sets = stored(docs.join(wanted, "id", "left_semi").mapInArrow(
        _sets, "class long, shingles array<long>"), "near_duplicates")
    star = members.where("class != centre").select(F.col("class").alias("a"), F.col("centre").alias("b")).distinct()
    links = stored(_confirmed(star, sets, percent), "near_duplicates")
    groups = connected_components(links)

    placed = stored(members.join(groups, F.col("class") == F.col("node"), "left")
                    .select("bucket", "class", "centre", F.coalesce("component", "class").alias("group")),
                    "near_duplicates")
    open_buckets = (placed.groupBy("bucket").agg(F.min("group").alias("g"), F.max("group").alias("h"))
                    .where("g < h").select("bucket"))
    rest = placed.where("class != centre").join(stored(open_buckets, "near_duplicates"), "bucket").join(
        own.select("class", "n_shingles", "parity"), "class")
    rest = stored(rest, "near_duplicates")
    apart = (rest.alias("x").join(rest.alias("y"), (F.col("x.bucket") == F.col("y.bucket"))
                                  & (F.col("x.class") < F.col("y.class"))
                                  & (F.col("x.group") != F.col("y.group")) & _may_reach(percent))
             .select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct())
    more = stored(_confirmed(apart, sets, percent), "near_duplicates")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    final = stored(classes.join(groups, F.col("class") == F.col("node"), "left")
                   .select("sum_1", "sum_2", F.coalesce("component", "class").alias("component")),
                   "near_duplicates")
    return (sketches.select("id", "n_shingles", "sum_1", "sum_2")
            .join(final, ["sum_1", "sum_2"], "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that repeat another one.

    Of each group of near-duplicates exactly one row stays, that with the smallest
    id, also where rows share an id or have none. Rows without text stay, and so
    do all columns.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "near_duplicates")
    groups = near_duplicate_groups(rows, "__row", text_col, percent).select("__row", F.col("component_id").alias("__group"))
    first = (groups.join(rows.select("__row", F.col(id_col).alias("__id")), "__row").groupBy("__group")
             .agg(F.min(F.struct(F.col("__id").isNull(), "__id", "__row")).alias("__first"))
             .select(F.col("__first.__row").alias("__row")))
    return rows.join(first, "__row", "left_semi").select(*docs.columns)
