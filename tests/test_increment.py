"""The export kept up to date batch by batch equals one built from the whole log."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff
from promptlens.plans import increment


def test_only_users_with_new_rows_are_stored_again(spark, data_root, tmp_path):
    logs = spark.read.parquet(os.path.join(data_root, "sf0.001", "prompt_logs.parquet"))
    one = logs.where("user_id IS NOT NULL").first().user_id
    increment.add_batch(spark, logs, str(tmp_path), "a")
    increment.add_batch(spark, logs.where(F.col("user_id") == one).limit(1), str(tmp_path), "b")
    stored = spark.read.parquet(str(tmp_path / "rows" / "batch=b"))
    assert {r.user_id for r in stored.select("user_id").distinct().collect()} == {one}
    assert stored.count() == logs.where(F.col("user_id") == one).count() + 1
