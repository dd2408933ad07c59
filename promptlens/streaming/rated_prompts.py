"""Streaming join of prompts with the ratings they get."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptlens.functions.expr import micros_between
from promptlens.schema import STORED_LOG_SCHEMA
from promptlens.session import new_work_dir
from promptlens.sources.tables import table_path
from promptlens.streaming.common import read_changelog, run_to_end, table_stream, write_batch
from promptlens.streaming.ratings import UPDATE_SCHEMA

RATED_SCHEMA = T.StructType([
    *UPDATE_SCHEMA.fields,
    *[STORED_LOG_SCHEMA[c] for c in ("user_id", "timestamp", "prompt_version", "device_type")],
    T.StructField("minutes_to_rating", T.DoubleType()),
])


def rated_prompts(prompts: DataFrame, updates: DataFrame) -> DataFrame:
    """Each rating update beside the user, time, version and device of the prompt it judges.

    Works on streams and tables alike. Either side may come first, by any length of
    time. Repeated updates count once, and so do log rows that agree in these
    four columns. Updates of unknown prompts wait for theirs.
    """
    judged = (prompts.where("prompt_id IS NOT NULL")
              .select(F.col("prompt_id").alias("_prompt"), "user_id", "timestamp", "prompt_version", "device_type")
              .dropDuplicates())
    once = updates.select(*UPDATE_SCHEMA.fieldNames()).where("prompt_id IS NOT NULL").dropDuplicates()
    minutes = micros_between(F.col("timestamp"), F.col("rated_at")) / F.lit(6e7)
    return (once.join(judged, F.col("prompt_id") == F.col("_prompt"))
            .withColumn("minutes_to_rating", minutes).select(*RATED_SCHEMA.fieldNames()))


def run_stream_rated_prompts(spark: SparkSession, prompts: str, updates: str, work: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Join all files under both paths that earlier runs with ``work`` have not read.

    Both sides stay in state for good, as a rating may come at any time. On a large
    log, set ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider, which
    keeps them on disk instead of in memory. A batch that is repeated after a stop replaces its own output.
    """
    out = os.path.join(work, "rated_prompts")
    pairs = rated_prompts(table_stream(spark, prompts, STORED_LOG_SCHEMA, max_files_per_trigger),
                          table_stream(spark, updates, UPDATE_SCHEMA, max_files_per_trigger))
    run_to_end(pairs.writeStream.foreachBatch(lambda df, batch: write_batch(df, out, batch)),
               os.path.join(work, "checkpoint"))
    return read_changelog(spark, out, RATED_SCHEMA).drop("batch_id")


def stream_rated_prompts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every rating with the version and device it judges, joined from the two arriving streams.

    A run with the ``work_dir`` of an earlier one goes on where that stopped.
    """
    return run_stream_rated_prompts(spark, table_path(data_dir, "prompt_logs"), table_path(data_dir, "rating_updates"),
                                    work_dir or new_work_dir(spark, "stream_rated_prompts"))


STREAM_RATED_PROMPTS_SQL = """SELECT u.*, p.* EXCLUDE (prompt_id),
       (epoch_us(rated_at) - epoch_us(timestamp)) / 60000000.0 AS minutes_to_rating
FROM (SELECT DISTINCT * FROM rating_updates) u
JOIN (SELECT DISTINCT prompt_id, user_id, timestamp, prompt_version, device_type FROM prompt_logs) p
     ON u.prompt_id = p.prompt_id"""
