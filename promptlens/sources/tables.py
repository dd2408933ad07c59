"""Parquet tables of a data folder: one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def prompt_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prompt_logs")


def rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_updates")


def prompt_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prompt_versions")


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_files")
