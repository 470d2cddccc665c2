"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from churnscope.plans import exports as X
from churnscope.plans import warehouse as W
from compare import assert_same_rows, rows_of_spark

JOBS = [W.feature_table, W.report_decile_lift, W.decile_lift_by_model_version, W.model_auc_by_version, X.cumulative_lift]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_for_any_partition_count(spark, small_dir, job):
    results = []
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            spark.conf.set("spark.sql.adaptive.enabled", "false")
            results.append(rows_of_spark(job(spark, small_dir)))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert_same_rows(results[0], results[1], rel=1e-12)
