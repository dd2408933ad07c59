"""Stream sources, the run-to-end driver and changelog sinks."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptlens.functions.expr import as_instant, epoch_micros

WATERMARK_DELAY = "10 days"   # rows arrive at most 10 days after their timestamp


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, file or glob) in arrival order."""
    r = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        path = path + "*"
    return r.parquet(path)


def with_event_time(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``event_time`` (the wall clock read as UTC) and exact ``event_us``.

    Watermarks need a TIMESTAMP column; reading the wall clock as UTC keeps
    windows aligned to clock hours whatever the session time zone.
    """
    return df.withColumns({"event_time": as_instant(ts), "event_us": epoch_micros(ts)})


def run_to_end(writer, checkpoint: str):
    """Process everything available, then stop (restartable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def batch_partition(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch_id={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent per-batch write: a replay of the batch overwrites the same partition."""
    df.write.mode("overwrite").parquet(batch_partition(path, batch_id))


SNAPSHOTS = "_snapshots"      # hidden from partition discovery by the leading "_"
COMPACT_EVERY = 10            # batches between changelog compactions


def _hadoop_path(spark: SparkSession, path: str):
    jp = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jp.getFileSystem(spark._jsc.hadoopConfiguration()), jp


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Batch id of the newest complete snapshot of the changelog at ``path``, if any.

    Listed through the Hadoop file system, so it works on any cluster store.
    """
    fs, base = _hadoop_path(spark, os.path.join(path, SNAPSHOTS))
    if not fs.exists(base):
        return None
    best = None
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if (st.isDirectory() and name.startswith("upto=")
                and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))):
            n = int(name[len("upto="):])
            best = n if best is None else max(best, n)
    return best


def finished_parts(spark: SparkSession, path: str, key: str) -> list[str]:
    """The values of all ``<key>=<value>`` folders under ``path`` that were written to the end, in order."""
    fs, base = _hadoop_path(spark, path)
    if not fs.exists(base):
        return []
    found = [st.getPath() for st in fs.listStatus(base) if st.isDirectory() and st.getPath().getName().startswith(f"{key}=")]
    return sorted(p.getName()[len(key) + 1:] for p in found if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def not_seen_before(df: DataFrame, path: str, batch_id: int, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``keys`` are in no batch before ``batch_id`` of the table at ``path``.

    Stored keys that do not arrive again are left out first, so that a small batch does not
    shuffle the whole table. Batches from ``batch_id`` on don't count: a repeated batch finds what it found before.
    """
    full = T.StructType([df.schema[k] for k in keys] + [T.StructField("batch_id", T.IntegerType())])
    if not finished_parts(df.sparkSession, path, "batch_id"):
        return df
    stored = _read_batches(df.sparkSession, path, full).where(F.col("batch_id") < batch_id).select(*keys)
    again = stored.join(df.select(*keys), keys, "left_semi")
    return df.join(again, keys, "left_anti")


def _read_batches(spark: SparkSession, path: str, full: T.StructType) -> DataFrame:
    fs, folder = _hadoop_path(spark, path)
    if not fs.exists(folder):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def read_changelog(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All live versions written so far, with their ``batch_id``; empty if nothing was written.

    When a compacted snapshot exists, its rows stand for every batch up to
    it, and only the later batch folders are read (pruned by ``batch_id``),
    so a read costs the snapshot plus the batches since, not the whole history.
    """
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.IntegerType())])
    batches = _read_batches(spark, path, full)
    upto = latest_snapshot(spark, path)
    if upto is None:
        return batches
    snap = spark.read.schema(full).parquet(os.path.join(path, SNAPSHOTS, f"upto={upto}"))
    return snap.unionByName(batches.where(F.col("batch_id") > F.lit(upto)))


def compact_changelog(spark: SparkSession, path: str, schema: T.StructType, upto: int,
                      merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write ``merge`` of the changelog up to batch ``upto`` as the new snapshot.

    ``merge`` keeps what later reads need (for a keyed table, the newest row
    of each key with its ``batch_id``), so merge-on-read of snapshot plus
    newer batches equals merge-on-read of the full history. A snapshot that is
    already complete is kept, so a replayed micro-batch is harmless; readers
    only use snapshots whose write committed (``_SUCCESS``).
    """
    done = latest_snapshot(spark, path)
    if done is not None and done >= upto:
        return
    log = read_changelog(spark, path, schema).where(F.col("batch_id") <= F.lit(upto))
    merge(log).write.mode("overwrite").parquet(os.path.join(path, SNAPSHOTS, f"upto={upto}"))


def write_batch_compacting(df: DataFrame, path: str, batch_id: int, schema: T.StructType,
                           merge: Callable[[DataFrame], DataFrame],
                           every: int = COMPACT_EVERY) -> None:
    """``write_batch``, then a compaction after every ``every``-th batch."""
    write_batch(df, path, batch_id)
    if every and (batch_id + 1) % every == 0:
        compact_changelog(df.sparkSession, path, schema, batch_id, merge)


def latest_by(df: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """Rows of the newest version of each key (merge-on-read of a changelog).

    A window (not a join) so that NULL key parts group together.
    """
    newest = F.max(version).over(Window.partitionBy(*keys))
    return df.withColumn("_newest", newest).where(F.col(version) == F.col("_newest")).drop("_newest")
