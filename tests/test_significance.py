"""The success-rate z-test against the textbook formulas computed in plain Python."""

import math
import os

from pyspark.sql import functions as F
from promptlens.plans.experiments import ab_significance_by_version


def _expected(n1, x1, n2, x2, zc=1.959963984540054):
    p1, p2 = x1 / n1, x2 / n2
    pooled = (x1 + x2) / (n1 + n2)
    z = (p2 - p1) / math.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
    se = math.sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2)
    return {"difference": p2 - p1, "ci_low": p2 - p1 - zc * se, "ci_high": p2 - p1 + zc * se,
            "z": z, "p_value": math.erfc(abs(z) / math.sqrt(2))}


def test_whole_table_counts(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    r = ab_significance_by_version(spark, d).collect()[0]
    logs = spark.read.parquet(os.path.join(d, "prompt_logs.parquet"))
    ok = (F.col("completion_status") == "Success")
    n1 = logs.where(F.col("prompt_version") == "v1").count()
    x1 = logs.where((F.col("prompt_version") == "v1") & ok).count()
    n2 = logs.where(F.col("prompt_version") == "v2").count()
    x2 = logs.where((F.col("prompt_version") == "v2") & ok).count()
    assert (r.control_prompts, r.control_successes, r.treatment_prompts, r.treatment_successes) \
        == (n1, x1, n2, x2)
    assert math.isclose(r.p_value, _expected(n1, x1, n2, x2)["p_value"], rel_tol=1e-9)
