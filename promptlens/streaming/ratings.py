"""Streaming upsert of rating updates into a current-rating table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptlens.session import new_work_dir
from promptlens.sources.tables import table_path
from promptlens.streaming.common import (
    COMPACT_EVERY, batch_partition, not_seen_before, read_changelog, run_to_end, table_stream, write_batch,
    write_batch_compacting,
)

UPDATE_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("prompt_id", T.StringType()),
    T.StructField("rated_at", T.TimestampNTZType()),
    T.StructField("feedback_rating", T.DoubleType()),
    T.StructField("source", T.StringType()),
])
CURRENT = T.StructType([*[UPDATE_SCHEMA[c] for c in ("prompt_id", "rated_at", "update_id", "feedback_rating", "source")],
                        T.StructField("updates", T.LongType())])


def current_ratings(log: DataFrame, updates: Column) -> DataFrame:
    """One row per prompt: its latest rating, ties to the largest ``update_id``, and ``updates`` of its rows."""
    kept = [F.max("batch_id").alias("batch_id")] if "batch_id" in log.columns else []
    latest = F.max(F.struct("rated_at", "update_id", "feedback_rating", "source")).alias("w")
    return (log.groupBy("prompt_id").agg(latest, updates.alias("updates"), *kept)
            .select("prompt_id", "w.*", "updates", *[F.col("batch_id") for _ in kept]))


def merge_batches(log: DataFrame) -> DataFrame:
    """The current ratings of several batches, none of which repeats an update of another."""
    return current_ratings(log, F.sum("updates"))


def run_stream_rating_upserts(spark: SparkSession, source: str, work: str,
                              max_files_per_trigger: int | None = None,
                              compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Current ratings of all updates that have arrived.

    Each batch stores the updates that no earlier one has brought, and then what they
    change: the latest rating and number of updates of each prompt in the batch.
    """
    out, seen = os.path.join(work, "current_ratings"), os.path.join(work, "updates")

    def upsert(df: DataFrame, batch: int) -> None:
        ids = ["prompt_id", "update_id"]
        write_batch(not_seen_before(df, seen, batch, ids).dropDuplicates(ids), seen, batch)
        new = spark.read.schema(UPDATE_SCHEMA).parquet(batch_partition(seen, batch))
        write_batch_compacting(current_ratings(new, F.count(F.lit(1))), out, batch, CURRENT, merge_batches, compact_every)

    run_to_end(table_stream(spark, source, UPDATE_SCHEMA, max_files_per_trigger).writeStream.foreachBatch(upsert),
               os.path.join(work, "checkpoint"))
    return merge_batches(read_changelog(spark, out, CURRENT)).select(
        "prompt_id", "update_id", "rated_at", "feedback_rating", "source", "updates")


def stream_rating_upserts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Current rating of every prompt, merged from the rating-update stream.

    A run with the ``work_dir`` of an earlier one goes on where that stopped.
    """
    return run_stream_rating_upserts(spark, table_path(data_dir, "rating_updates"),
                                     work_dir or new_work_dir(spark, "stream_rating_upserts"))
