"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors of cosine c lie at squared distance 2 - 2c. A fixed rotation
spreads that distance over all coordinates, which are cut into blocks. If two
vectors are within the limit, then in at least one block they are within that
block's share of it. Each block is joined by range: a vector has a home slab
along the block's first coordinate and also visits the slab below if that is
within its radius. Within a slab, block distances pick the candidates, and cosines
of the original vectors in double precision decide. Slabs with many vectors are cut
into tiles, and every pair of tiles is its own group, so that a group never
outgrows a task. A tile returns link counts and spanning stars of its links,
never the links themselves.

Equal vectors of a label are one class, which is compared once and counts as often
as it has members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlens.llm.components import connected_components
from promptlens.llm.store import stored
from promptlens.llm.vectors import matrix, unit_rows

BLOCKS = 4
#: Numbers in a tile, such as 8192 vectors of 64 components; a task compares two tiles in strips of rows.
TILE_VALUES, STRIP_ROWS = 1 << 19, 256
#: Added to squared distances, so that rounding cannot lose a pair before the exact test.
SLACK = 1e-9


def _rotation(size: int) -> np.ndarray:
    """A fixed random rotation; its columns belong to the blocks in order."""
    return np.linalg.qr(np.random.Generator(np.random.PCG64(size)).normal(size=(size, size)))[0]


def _cuts(size: int) -> np.ndarray:
    return np.unique(np.linspace(0, size, BLOCKS + 1).astype(int))


def _placements(limit: float):
    """A function that places each vector in the slabs of every block."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                turned = unit_rows(matrix(own["vector"])) @ _rotation(int(size))
                cuts = _cuts(int(size))
                radius = math.sqrt((limit + SLACK) * 1.000001 / (len(cuts) - 1))
                for block, at in enumerate(cuts[:-1]):
                    x = turned[:, at] / (2 * radius)
                    home, low = np.floor(x).astype(np.int64), np.floor(x - 0.5).astype(np.int64)
                    for slab, visits in ((home, False), (low, True)):
                        take = pa.array(low < home if visits else np.ones(len(x), bool))
                        rows = own.append_column("slab", pa.array(slab)).filter(take)
                        n = rows.num_rows
                        yield (rows.append_column("size", pa.array(np.full(n, size, np.int32)))
                               .append_column("block", pa.array(np.full(n, block, np.int32)))
                               .append_column("visits", pa.array(np.full(n, visits))))
    return place


def _stars(found: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id with links in the strip ``found``, and the smallest one that it reaches there."""
    rows, columns = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
    found, a, b = found[np.ix_(rows, columns)], a[rows], b[columns]
    top = np.iinfo(np.int64).max
    least, other, before = a, b, None
    while len(rows) and not np.array_equal(least, before):
        before = least
        other = np.minimum(np.where(found, least[:, None], top).min(axis=0), other)
        least = np.minimum(np.where(found, other, top).min(axis=1), least)
    return np.concatenate([a, b]), np.concatenate([least, other])


def _tile_links(cosine: float):
    """A function that links the vectors of two tiles of a slab, or of one tile among themselves."""
    limit = 2 - 2 * cosine + SLACK

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, visits, tile = (table[c].to_numpy() for c in ("id", "copies", "visits", "tile"))
        first, second, block = (table[c][0].as_py() for c in ("first_tile", "second_tile", "block"))
        units = unit_rows(matrix(table["vector"].combine_chunks()))
        cuts = _cuts(units.shape[1])
        turned = units @ _rotation(units.shape[1])
        share = limit / (len(cuts) - 1)
        lengths = np.stack([(turned[:, p:q] ** 2).sum(axis=1) for p, q in zip(cuts, cuts[1:])])
        links, b = np.zeros(len(ids), np.int64), np.flatnonzero(tile == second)
        nodes, nears = [ids], [ids]

        def near(k: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
            part = slice(cuts[k], cuts[k + 1])
            return lengths[k][x][:, None] + lengths[k][y] - 2 * turned[x, part] @ turned[y, part].T <= share

        rows = np.flatnonzero(tile == first)
        for a in (rows[at:at + STRIP_ROWS] for at in range(0, len(rows), STRIP_ROWS)):
            found = near(block, a, b) & ~(visits[a][:, None] & visits[b])  # two visitors meet at home
            if first == second:
                found &= a[:, None] < b
            i, j = np.nonzero(found)
            for at in range(0, len(i), 1 << 16):
                part = slice(at, at + (1 << 16))
                x, y = a[i[part]], b[j[part]]
                keep = (units[x] * units[y]).sum(axis=1) >= cosine
                for k in range(block):  # a pair counts in its first block alone
                    cut = slice(cuts[k], cuts[k + 1])
                    keep &= lengths[k][x] + lengths[k][y] - 2 * (turned[x, cut] * turned[y, cut]).sum(axis=1) > share
                found[i[part], j[part]] = keep
            links[a] += found @ copies[b]
            links[b] += copies[a] @ found
            star = _stars(found, ids[a], ids[b])
            nodes.append(star[0])
            nears.append(star[1])
        node = np.concatenate(nodes)
        return pa.table({"id": node, "near": np.concatenate(nears), "n": np.concatenate([links, np.zeros(len(node) - len(ids), np.int64)])})
    return link


def _comparable(vector: str) -> Column:
    """Whether a vector is not null, not all zero and free of null and non-finite components."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)


def similar_vector_groups(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id",
                          vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per vector with its near-duplicates among vectors of its label.

    Returns the id, ``n_links`` (other vectors of cosine at least ``cosine``),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (whether the vector is that one).

    Vectors that are null, all zero or hold null or non-finite components, and
    rows without a label or an id, link with nothing; vectors of different
    length neither. Rows equal in id, label and vector are one vector, which counts
    once, but each of them is returned. An empty input gives an empty result, and
    other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).alias("vector"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(_comparable("vector"), F.lit(False))
    # two digests stand for the vector; -0.0 equals 0.0
    plain = F.transform("vector", lambda x: F.when(x == 0, F.lit(0).cast("double")).otherwise(x.cast("double")))
    rows = rows.withColumns({"sum_1": F.when(usable, F.xxhash64(plain)), "sum_2": F.when(usable, F.xxhash64(F.lit(1), plain))})
    same = ["label", "sum_1", "sum_2"]
    classes = stored(rows.where("sum_1 IS NOT NULL").groupBy("id", *same).agg(F.first("vector").alias("vector"))
                     .groupBy(*same).agg(F.min_by("vector", "id").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("id")),
                     "vector_duplicates")

    placed = classes.select("id", "label", "copies", "vector").mapInArrow(
        _placements(2 - 2 * cosine), f"id long, label string, copies long, vector {classes.schema['vector'].dataType.simpleString()}, "
                                     "slab long, size int, block int, visits boolean")
    key = ["label", "size", "block", "slab"]
    tiles = stored(placed.groupBy(key).agg(F.ceil(F.count("*") * F.col("size") / TILE_VALUES).cast("int").alias("tiles"),
                                           F.count_if(~F.col("visits")).alias("homes")).where("homes > 0"), "vector_duplicates")
    tile, other = F.col("tile"), F.col("other")
    dealt = (placed.join(tiles, key).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("id", "copies", "vector", "visits", "tile", *key,
                     F.least(tile, other).alias("first_tile"), F.greatest(tile, other).alias("second_tile")))
    found = stored(dealt.groupBy(*key, "first_tile", "second_tile")
                   .applyInArrow(_tile_links(cosine), "id long, near long, n long"), "vector_duplicates")
    groups = connected_components(found.select("id", "near"))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    known = stored(classes.select("id", "copies", *same).join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
                   .select(*same, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                           F.coalesce("component", "id").alias("component")), "vector_duplicates")
    return (rows.select("id", *same).join(known, same, "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
