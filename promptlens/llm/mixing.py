"""Mixing sources to target weights.

Every source is dealt into blocks by a hash of the ids, which is a random but
repeatable order. Its quota of blocks is taken: all of them as often as the
target holds the whole source, then further ones while they fit. A splitting
tree then shares the quotas among the output shards: at each node, a multivariate
hypergeometric draw decides how many blocks of each source go to the left half,
so that every shard is a random sample of the mix and yet all quotas come out
exactly. A shard takes the next blocks of each source's order, which no other
shard has, and is shuffled by itself.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptlens.llm.shingles import word_counts
from promptlens.llm.store import stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Blocks of a source at least, and blocks for as many words as an output shard holds.
BLOCKS, BLOCKS_A_SHARD = 1024, 16
SHARD_WORDS = 50_000_000
#: Up to so many blocks with words, the best choice is found by trying all.
FEW_BLOCKS = 8
SEED = 11


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_REPEATS) -> list[float]:
    """Shares of the sum of ``sizes`` by weight, none above ``most`` times its source's size.

    What a source cannot take is shared out again by weight among the others.
    """
    left, open_, targets = float(sum(sizes)), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else share * weights[i]
            left -= targets[i]
        open_ -= full or open_
    return targets


def _best_of_few(sizes: np.ndarray, target: float, most: int) -> list[int]:
    """The same for a few blocks, by trying every number of repeats of each."""
    repeats = np.indices((most + 1,) * len(sizes)).reshape(len(sizes), -1)
    best = np.lexsort((np.ptp(repeats, axis=0), np.abs(sizes @ repeats - target)))[0]  # of equals, the most even
    return np.repeat(np.arange(len(sizes)), repeats[:, best]).tolist()


def fill_quota(sizes: np.ndarray, target: float, most: int = MOST_REPEATS) -> list[int]:
    """Positions of the blocks to take, none more than ``most`` times, with a sum of sizes near ``target``.

    Whole rounds of all blocks come first, then further blocks in order while they fit. At last
    one block is added, left out or exchanged where that comes nearer to the target.
    """
    total = int(sizes.sum())
    rounds = min(most, int(target / total + 1e-9)) if total else 1
    taken, left = list(range(len(sizes))) * rounds, target - rounds * total
    if rounds == most or not total:
        return taken
    filled = np.flatnonzero(sizes)
    if len(filled) <= FEW_BLOCKS:
        empty = np.flatnonzero(sizes == 0).tolist()
        return filled[_best_of_few(sizes[filled], target, most)].tolist() + empty
    more = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes):
        if size <= left:
            more[i] = True
            left -= size
    out, rest = np.append(np.flatnonzero(more), -1), np.append(np.flatnonzero(~more), -1)  # -1: none
    rest = rest[np.argsort(np.append(sizes, 0)[rest], kind="stable")]
    gain, cost = np.append(sizes, 0)[out], np.append(sizes, 0)[rest]
    wish = left + gain  # what may come in where a block goes out
    at = np.minimum(np.searchsorted(cost, wish), len(rest) - 1)
    at = np.where((at > 0) & (np.abs(cost[at - 1] - wish) <= np.abs(cost[at] - wish)), at - 1, at)
    error = np.abs(cost[at] - wish)
    best = int(error.argmin())
    if error[best] < left:
        more[out[best:best + 1][out[best:best + 1] >= 0]] = False
        more[rest[at[best:best + 1]][rest[at[best:best + 1]] >= 0]] = True
    return taken + np.flatnonzero(more).tolist()


def shard_quotas(quotas: np.ndarray, shard: int, shards: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each source for one of ``shards`` shards.

    Walks the splitting tree from its root. Each node draws from a generator of
    its own, so that all shards see the same splits without sharing anything.
    """
    first, quotas, low, high = np.zeros_like(quotas), quotas.copy(), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        draws = np.random.Generator(np.random.PCG64([seed, low, high]))
        n = int(quotas.sum()) * (middle - low) // (high - low)
        left = draws.multivariate_hypergeometric(quotas, n, method="marginals") if n else np.zeros_like(quotas)
        if shard < middle:
            quotas, high = left, middle
        else:
            first, quotas, low = first + left, quotas - left, middle
    return first, quotas


def _order_hash(id_col: str, text_col: str, *more: Column | str) -> Column:
    """A hash of the id, or of the text where there is none."""
    return F.when(F.col(id_col).isNotNull(), F.xxhash64(F.col(id_col).cast("long"), *more, F.lit(SEED))).otherwise(
        F.xxhash64(F.col(text_col), *more, F.lit(SEED)))


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(word_counts(batch.column(2))), batch.column(3)],
                                         ["id", "source", "size", "hash"])


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, blocks: int = BLOCKS,
                shard_words: int = SHARD_WORDS, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often the mix takes each document, and into which of its shards.

    A source is dealt into ``blocks`` blocks, or more where it fills many shards.
    Sources in order of their code points, null last, weigh ``weights`` over and
    over and share the words of all documents; no document is taken more than
    three times. Returns the id, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words the mix wants of that source) and ``shards``, one entry
    for each time the document is taken.

    Null, empty and blank texts have size 0; they are taken along with their
    block and add nothing. Rows that share an id go together; those without one are
    dealt by their text. Sources may be few
    or many, but one row for each must fit the driver. An empty table gives an
    empty result, and other columns are ignored.
    """
    sized, known, dealt = _deal(docs, weights, blocks, shard_words, id_col, text_col, source_col)
    ranked = (sized.join(known, sized["source"].eqNullSafe(known["source"])).drop(known["source"])
              .withColumn("block", F.pmod("hash", "blocks").cast("int")))
    return (ranked.join(dealt, ["rank", "block"], "left")
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target",
                    F.coalesce("shards", F.array().cast("array<int>")).alias("shards")))


def _deal(docs: DataFrame, weights: Sequence[float], blocks: int, shard_words: int, id_col: str, text_col: str,
          source_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The size and hash of every row, the rank, target and blocks of every source, and the shards of every block taken."""
    spark = docs.sparkSession
    sized = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
                               F.col(text_col).alias("text"), _order_hash(id_col, text_col).alias("hash"))
                   .mapInArrow(_sizes, "id long, source string, size long, hash long"), "mix_sizes")
    found = sorted(((r["source"], r["size"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                   key=lambda r: (r[0] is None, r[0] or ""))
    targets = source_targets([n for _, n in found], [weights[i % len(weights)] for i in range(len(found))])
    wanted = {name: (i, size, target, max(blocks, -(-size * BLOCKS_A_SHARD // shard_words)))
              for i, ((name, size), target) in enumerate(zip(found, targets))}
    # one row for each source, which the driver has just made: small enough to send to all tasks
    known = F.broadcast(spark.createDataFrame([(name, *x) for name, x in wanted.items()],
                                              "source string, rank int, source_size long, target double, blocks long"))
    cut = stored(sized.join(known.select(F.col("source").alias("name"), "blocks"), F.col("source").eqNullSafe(F.col("name")))
                 .groupBy("source", F.pmod("hash", "blocks").cast("int").alias("block")).agg(F.sum("size").alias("size")), "mix_blocks")

    def take(group: pd.DataFrame) -> pd.DataFrame:
        name = group["source"].iloc[0]
        rank, _, target, _ = wanted[None if pd.isna(name) else name]
        group = group.sort_values("block")
        taken = fill_quota(group["size"].to_numpy(), target)
        return pd.DataFrame({"rank": rank, "block": group["block"].to_numpy()[taken], "place": range(len(taken))})

    drawn = stored(cut.groupBy("source").applyInPandas(take, "rank int, block int, place long"), "mix_drawn")
    quotas = np.zeros(len(found), np.int64)
    for r in drawn.groupBy("rank").count().collect():
        quotas[r["rank"]] = r["count"]
    shards = min(max(1, -(-sum(n for _, n in found) // shard_words)), max(1, int(quotas.sum())))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, n = shard_quotas(quotas, int(shard), shards)
                yield pd.DataFrame({"rank": np.arange(len(n), dtype=np.int32), "first": first, "n": n, "shard": int(shard)})

    places = (spark.range(shards).mapInPandas(split, "rank int, first long, n long, shard int").where("n > 0")
              .select("rank", "shard", F.explode(F.expr("sequence(first, first + n - 1)")).alias("place")))
    dealt = stored(drawn.join(places, ["rank", "place"]).groupBy("rank", "block")
                   .agg(F.sort_array(F.collect_list("shard")).alias("shards")), "mix_dealt")
    return sized, known, dealt


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, blocks: int = BLOCKS,
                    shard_words: int = SHARD_WORDS, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, by shard and shuffled within each.

    The shuffled order of a shard is cut into 64 runs, so that several tasks can
    share a large shard. Takes the options of ``mix_sources``. Each row finds its
    shards by its own source and block, so that rows without an id are taken like
    all others. All columns stay.
    """
    _, known, dealt = _deal(docs, weights, blocks, shard_words, id_col, text_col, source_col)
    taken = stored(dealt.join(known, "rank").select(F.col("source").alias("__source"), F.col("block").alias("__block"),
                                                    F.col("shards").alias("__shards")), "mix_taken")
    sources = known.select(F.col("source").alias("__name"), F.col("blocks").alias("__blocks"))
    return (docs.join(sources, F.col(source_col).cast("string").eqNullSafe(F.col("__name")))
            .join(taken, F.col("__name").eqNullSafe(F.col("__source"))
                  & (F.pmod(_order_hash(id_col, text_col), F.col("__blocks")).cast("int") == F.col("__block")))
            .select(docs["*"], F.posexplode("__shards").alias("__copy", "__shard"))
            .withColumn("__order", _order_hash(id_col, text_col, "__copy"))
            .repartition("__shard", F.shiftright("__order", 58))
            .sortWithinPartitions("__shard", "__order")
            .drop("__copy", "__shard", "__order"))
