"""Forecasting churn: a training table free of hindsight, and a test of the forecast on the past."""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.columns import date_literal, nan_to_null
from churnscope.ml import models as M
from churnscope.ml import preprocess as PP
from churnscope.operators import profiles as P
from churnscope.operators.evaluation import auc_by_group
from churnscope.operators.snapshots import open_customer_history
from churnscope.session import job_dir
from churnscope.sources.sinks import write_report
from churnscope.sources.warehouse import read_warehouse

QUARTERS = [_dt.datetime(2024, 4, 1), _dt.datetime(2024, 7, 1), _dt.datetime(2024, 10, 1)]


def forecast_training_set(spark: SparkSession, location: str, dates: list[_dt.datetime] | None = None) -> DataFrame:
    """Open customers at the start of each quarter, with what was known of them then and whether they left in it."""
    return open_customer_history(read_warehouse(spark, location), dates or QUARTERS)


def backtest_churn_forecast(
    spark: SparkSession, location: str, dates: list[_dt.datetime] | None = None, seed: int = 42, out: str | None = None
) -> DataFrame:
    """Train on all quarters but the last, forecast the last one, and compare with what happened.

    The model with its statistics, the forecasts, and the ROC areas of the model and of
    the rule score go to ``out`` (default: a new folder per run).  Threshold, statistics
    and trees are fitted on the earlier quarters alone.
    """
    dates = sorted(dates or QUARTERS)
    base = out or job_dir(spark, "forecast_backtest", unique=True)
    forecast_training_set(spark, location, dates).write.parquet(f"{base}/rows")
    rows = spark.read.parquet(f"{base}/rows").withColumnRenamed("churns_next_quarter", "churned")
    rows = rows.withColumns({name: nan_to_null(F.col(name)) for name, kind in rows.dtypes if kind == "double"})
    last = F.col("snapshot_date") == date_literal(dates[-1])
    # a customer open in several quarters has a training row for each: the date makes them distinct
    earlier = rows.filter(~last).withColumn("customer_id", F.concat_ws("@", "customer_id", "snapshot_date"))
    earlier = earlier.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        threshold = P.high_spender_threshold(earlier)
        train = P.engineer_features(earlier, threshold)
        stats = PP.fit_preprocessor(train).collect()
        model = M.fit_model(PP.preprocess(train, stats), stats, threshold, M.BOOSTED_TREES, seed)
    finally:
        earlier.unpersist()
    model.save(f"{base}/model")

    model.score(P.engineer_features(rows.filter(last), threshold)).write.parquet(f"{base}/forecasts")
    forecasts = spark.read.parquet(f"{base}/forecasts")
    rule = P.rule_risk_score(rows.filter(last)).select("customer_id", F.col("rule_score").alias("churn_probability"))
    compared = forecasts.withColumn("model", F.lit("forecast")).unionByName(
        forecasts.select("customer_id", "churned").join(rule, "customer_id").withColumn("model", F.lit("rule"))
    )
    write_report(auc_by_group(compared, group_cols=["model"]), f"{base}/evaluation")
    return forecasts.select("customer_id", F.col("churned").alias("churns_next_quarter"), "churn_probability")
