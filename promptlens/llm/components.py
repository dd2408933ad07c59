"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptlens.llm.store import stored


def _to_least(pairs: DataFrame) -> DataFrame:
    """Each (node, other) beside the least of the node and all its others."""
    least = stored(pairs.groupBy("node").agg(F.min("other").alias("least"))
                   .select("node", F.least("node", "least").alias("least")), "components")
    return pairs.join(least, "node")


def _settled(down: DataFrame) -> bool:
    """Whether every node points at one other, which itself points nowhere."""
    ends = down.select(F.explode(F.array(
        F.struct(F.col("node").alias("id"), F.col("other").alias("to")),
        F.struct(F.col("other").alias("id"), F.lit(None).cast("long").alias("to")))).alias("end")).select("end.*")
    return (ends.groupBy("id").agg(F.min("to").alias("low"), F.max("to").alias("high"),
                                   F.count_if(F.col("to").isNull()).alias("pointed_at"))
            .where("low < high OR (low IS NOT NULL AND pointed_at > 0)").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of its component.

    ``links`` has two id columns, in any order and with repeats; ``component``
    is the smallest id that can be reached. Alternates two steps until only stars
    are left: each node hands its larger neighbours, then its smaller ones, to
    the smallest id it knows. The number of rounds grows with the logarithm of
    the longest path. Links never leave the executors, and a node with very
    many of them is a hot join key, which adaptive execution splits.
    """
    a, b = links.columns[:2]
    down = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
            .where("node != other").distinct())
    while True:
        down = stored(down, "components")
        if _settled(down):
            return down.select("node", F.col("other").alias("component"))
        both = down.union(down.select("other", "node"))
        large = (_to_least(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = _to_least(large)
        down = (small.select(F.explode(F.array("node", "other")).alias("node"),
                             F.col("least").alias("other"))
                .where("node != other").distinct())
