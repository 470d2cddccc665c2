"""Exact quantiles equal those of the sorted values, whatever the share of equal ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.operators import selection


@pytest.mark.parametrize("n,few", [(20_001, 50), (20_000, 50), (3, 50), (4, 10_000), (1, 50)])
def test_equal_to_sorted_values(spark, monkeypatch, n, few):
    monkeypatch.setattr(selection, "FEW", few)
    i = F.col("id")
    rows = spark.range(n).select(
        F.rand(1).alias("spread"),
        F.when(i % 10 < 6, 0.0).otherwise(F.rand(2)).alias("mostly_zero"),
        F.pmod(i, F.lit(2)).alias("two_values"),
        F.when(i % 3 == 0, F.exp(F.randn(3) * 5)).alias("gaps"),
        F.lit(None).cast("double").alias("empty"),
    ).repartition(5).persist()
    values = rows.toPandas()
    for q in (0.5, 0.75, 0.0, 1.0):
        found = selection.exact_quantiles(rows, rows.columns, q)
        assert found.pop("empty") is None
        for name, value in found.items():
            assert value == pytest.approx(np.quantile(values[name].dropna().astype(float), q), rel=1e-12)
    rows.unpersist()


def test_table_without_rows(spark):
    assert selection.exact_quantiles(spark.range(0), ["id"]) == {"id": None}
