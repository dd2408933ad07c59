"""Nearest neighbours by a block matrix join on 8-bit products.

Queries and candidates are cut into blocks, and every pair of blocks is one
group, which goes through its queries in strips. Unit vectors are rounded to 8-bit integers with a scale each. Products of
those integers are exact, and the lengths of the rounding errors bound how far
they can be from the true cosine. A candidate survives if its upper bound
reaches the k-th best lower bound of its query; survivors are scored in double
precision on the original vectors. Heaps keep the best k of each block, and then
of each query. The original vectors travel with their block, so that thousands of
near copies, which no bound can tell apart, still leave only k results.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlens.llm.store import stored
from promptlens.llm.vectors import matrix, unit_rows, usable

#: Numbers in a block, such as 16384 vectors of 64 components.
BLOCK_VALUES, STRIP_ROWS = 1 << 20, 128


def _usable_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pa.array(usable(batch.column(1))))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, batch.column(1).value_lengths()], ["id", "vector", "asks", "size"])


def _eight_bit(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integers from -127 to 127, the scale of each row, and the length of what rounding lost."""
    scale = np.abs(units).max(axis=1) / 127
    whole = np.rint(units / scale[:, None]).astype(np.int8)
    lost = units - whole * scale[:, None]
    return whole, scale, np.sqrt((lost * lost).sum(axis=1))


def _best_of_block(k: int):
    def best(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["id"].to_numpy()
        units = unit_rows(matrix(table["vector"].combine_chunks()))
        # rows that repeat an id share a block, where one of them is enough
        q, c = (rows[np.unique(ids[rows], return_index=True)[1]] for rows in (np.flatnonzero(asks), np.flatnonzero(~asks)))
        out: list[tuple[int, int, float]] = []
        if len(q) and len(c):
            (qi, qs, ql), (ci, cs, cl) = _eight_bit(units[q]), _eight_bit(units[c])
            ci = ci.astype(np.float32).T  # single precision holds these integer sums exactly and has a fast product
            last = max(len(c) - k, 0)
            for strip in (slice(at, at + STRIP_ROWS) for at in range(0, len(q), STRIP_ROWS)):
                near = (qi[strip].astype(np.float32) @ ci).astype(np.float64) * qs[strip, None] * cs
                off = ql[strip, None] * (1 + cl) + cl + 1e-9
                other = ids[q[strip]][:, None] != ids[c]
                bar = np.partition(np.where(other, near - off, -np.inf), last, axis=1)[:, last]
                for query, keep in zip(q[strip], (near + off >= bar[:, None]) & other):
                    left = c[keep]
                    scores = (units[left] * units[query]).sum(axis=1)
                    if len(left) > k:
                        top = scores >= np.partition(scores, -k)[-k]
                        left, scores = left[top], scores[top]
                    out += [(int(ids[query]), -i, s) for s, i in heapq.nlargest(k, zip(scores.tolist(), (-ids[left]).tolist()))]
        return pa.table({"query": pa.array([x[0] for x in out], pa.int64()),
                         "id": pa.array([x[1] for x in out], pa.int64()),
                         "score": pa.array([x[2] for x in out], pa.float64())})
    return best


def _best_of_query(k: int):
    def best(table: pa.Table) -> pa.Table:
        top = heapq.nlargest(k, zip(table["score"].to_pylist(), (-i for i in table["id"].to_pylist())))
        return pa.table({"query": pa.array(table["query"].to_pylist()[:1] * len(top), pa.int64()),
                         "rank": pa.array(range(1, len(top) + 1), pa.int32()),
                         "id": pa.array([-i for _, i in top], pa.int64()),
                         "score": pa.array([s for s, _ in top], pa.float64())})
    return best


def nearest_vectors(vectors: DataFrame, asks: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors, by cosine, of every row for which ``asks`` holds.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``,
    the cosine in double precision; equal scores go to the smaller id. The
    result is exact: bounds only skip what cannot be among the best.

    Vectors that are null, all zero or hold null or non-finite components, and
    rows without an id, take no part; only vectors of equal length are compared.
    A query with fewer than ``k`` candidates returns them all. Rows that repeat an
    id are taken for copies and count once. An empty input gives an empty result, and
    other columns are ignored.
    """
    rows = stored(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                                 F.coalesce(asks, F.lit(False)).alias("asks"))
                  .where("id IS NOT NULL AND vector IS NOT NULL")
                  .mapInArrow(_usable_rows, f"id long, vector {vectors.schema[vector_col].dataType.simpleString()}, asks boolean, size int"),
                  "nearest_vectors")
    values = rows.agg(F.sum("size"), F.sum(F.when(F.col("asks"), F.col("size")))).first()
    c_blocks, q_blocks = (max(1, -(-(n or 0) // BLOCK_VALUES)) for n in values)
    block = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    candidates = (rows.withColumn("asks", F.lit(False)).withColumn("c", block(c_blocks))
                  .withColumn("q", every(q_blocks)))
    queries = rows.where("asks").withColumn("q", block(q_blocks)).withColumn("c", every(c_blocks))
    found = (candidates.unionByName(queries).groupBy("size", "c", "q")
             .applyInArrow(_best_of_block(k), "query long, id long, score double"))
    return (found.groupBy("query").applyInArrow(_best_of_query(k), "query long, rank int, id long, score double")
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"))
