"""Streaming ingest of delivered CSV export files into a stored prompt table."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from promptlens.session import new_work_dir
from promptlens.sources.csv_logs import parse_log_files
from promptlens.sources.tables import table_path
from promptlens.streaming.common import run_to_end, table_stream, write_batch

FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("csv_text", T.StringType()),
])
NAME_STATE = T.StructType([T.StructField("file_id", T.LongType())])


def _first_delivery(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    if state.exists:
        return
    pdf = pd.concat(list(pdfs), ignore_index=True).sort_values(["delivered_at", "file_id"])
    first = pdf.iloc[:1]
    state.update((int(first["file_id"].iloc[0]),))
    yield first


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Each file name once: its earliest delivery (state: one marker per name)."""
    return stream.groupBy("file_name").applyInPandasWithState(
        _first_delivery, FILE_SCHEMA, NAME_STATE, "append", GroupStateTimeout.NoTimeout)


def run_stream_ingest(spark: SparkSession, source: str, work: str,
                      max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Append parsed records of first deliveries to ``records``; bad timestamps to ``quarantine``."""
    records, quarantine = os.path.join(work, "records"), os.path.join(work, "quarantine")

    def sink(files: DataFrame, batch_id: int) -> None:
        good, bad = parse_log_files(files.persist())  # read twice, but the state behind it runs once
        write_batch(good, records, batch_id)
        write_batch(bad, quarantine, batch_id)
        files.unpersist()

    firsts = first_deliveries(table_stream(spark, source, FILE_SCHEMA, max_files_per_trigger))
    run_to_end(firsts.writeStream.foreachBatch(sink), os.path.join(work, "checkpoint"))
    return (spark.read.parquet(records).drop("batch_id"),
            spark.read.parquet(quarantine).drop("batch_id"))


def log_files_stream_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stored prompt table built by streaming the delivered CSV files.

    A run with the ``work_dir`` of an earlier one goes on where that stopped.
    """
    good, _ = run_stream_ingest(spark, table_path(data_dir, "log_files"),
                                work_dir or new_work_dir(spark, "log_files_stream_ingest"))
    return good.select("file_id", "record_no", *[c for c in good.columns
                                                 if c not in ("file_id", "record_no")])
