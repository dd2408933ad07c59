"""Left joins that no single key can hold up, and the number of tasks for a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What tells the rows of one key apart; columns a table lacks are skipped.
ROW_MARKS = ("prompt_id", "timestamp", "received_at")


def tasks_for(rows: DataFrame, each: int = 100_000) -> int:
    """So many partitions that none holds much more than ``each`` rows, but no fewer than the session's shuffles have."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // each + 1)


#: Where rows of one prompt id lie together, but those without one do not.
SPREAD = "_spread"


def spread_by_id(rows: DataFrame) -> DataFrame:
    """Add ``_spread``, by which and by ``prompt_id`` steps can share one shuffle of the rows: a hash of the id, or of a row without one."""
    other = F.xxhash64(*[F.col(c) for c in rows.columns])
    return rows.withColumn(SPREAD, F.when(F.col("prompt_id").isNull(), other).otherwise(F.xxhash64("prompt_id")))


def spread_left_join(rows: DataFrame, table: DataFrame, key: str, parts: int = 16) -> DataFrame:
    """Left join of ``rows`` to ``table``, which has one row per ``key``.

    Every key is split into ``parts`` by a hash of the row, and ``table`` is
    repeated for each part, so that a key with a third of all rows is shared by
    several tasks. Rows without a key match nothing and are spread freely.
    """
    mark = F.xxhash64(*[F.col(c) for c in ROW_MARKS if c in rows.columns])
    part = F.when(F.col(key).isNull(), mark).otherwise(F.pmod(mark, F.lit(parts)))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    return (rows.withColumn("_part", part)
            .join(table.where(F.col(key).isNotNull()).withColumn("_part", every), [key, "_part"], "left")
            .drop("_part"))
