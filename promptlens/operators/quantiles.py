"""Exact nearest-rank percentiles that never gather a group in one task.

For percentage p, the answer is the smallest value v with
count(x <= v) * 100 >= p * n. Spark's exact ``percentile`` keeps one
counter per distinct value of a whole group inside a single aggregation
buffer, so one large group can exhaust a task. Here:

1. values are counted per (group, value): a partial-aggregated shuffle;
2. the counts are range-partitioned on (group, value), so a large group
   is split by value over many tasks, and running counts are taken inside
   each range partition;
3. per-partition totals (a tiny table) give each partition's offset
   within its group, turning the local running counts into global ones;
4. the crossing row for each percentage is picked with an exact integer
   comparison (no floating-point rank).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptlens.session import cut_lineage


def exact_percentiles(df: DataFrame, keys: list[str], value: str,
                      percents: dict[str, int], partitions: int | None = None) -> DataFrame:
    """One row per group: keys, ``n`` (non-null values) and one column per percentage.

    ``df`` must already hold only the values to rank (NaN and NULL removed).
    Groups that have no values are not returned.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    # Range bounds are sampled, so that ranks and offsets agree only if both read one stored result.
    ranged = cut_lineage(counts.repartitionByRange(partitions, *keys, value)
                         .withColumn("_part", F.spark_partition_id()))
    w = (Window.partitionBy("_part", *keys).orderBy(value)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranged = ranged.withColumn("_local", F.sum("_c").over(w))
    parts = ranged.groupBy("_part", *keys).agg(F.sum("_c").alias("_pt"))
    wp = Window.partitionBy(*keys).orderBy("_part")
    parts = parts.withColumns({
        "_off": F.coalesce(F.sum("_pt").over(wp.rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)),
        "n": F.sum("_pt").over(Window.partitionBy(*keys)),
    })
    cum = ranged.join(parts.select("_part", *keys, "_off", "n"), ["_part", *keys])
    cum = cum.withColumns({"_cum": F.col("_off") + F.col("_local")})
    cum = cum.withColumn("_prev", F.col("_cum") - F.col("_c"))
    picks = []
    for name, pct in percents.items():
        crosses = ((F.col("_cum") * 100 >= F.lit(pct) * F.col("n"))
                   & (F.col("_prev") * 100 < F.lit(pct) * F.col("n")))
        picks.append(F.max(F.when(crosses, F.col(value))).alias(name))
    return cum.groupBy(*keys).agg(F.max("n").alias("n"), *picks)
