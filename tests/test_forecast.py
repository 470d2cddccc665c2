"""Features at past dates: equal to the reference SQL, and blind to what came later."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnscope.operators.rollups import FEATURE_BASE_COLUMNS, feature_base
from churnscope.operators.snapshots import open_customer_history
from churnscope.plans import forecast
from churnscope.plans.forecast_sql import FORECAST_TRAINING_SET_SQL
from churnscope.sources.warehouse import read_warehouse
from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import data_root, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder):
    location = os.path.join(data_root(), folder)
    found = rows_of_spark(forecast.forecast_training_set(spark, location))
    assert_same_rows(found, rows_of_duck(duck_for(location), FORECAST_TRAINING_SET_SQL))


def test_features_equal_the_feature_table_built_from_what_had_arrived(spark, small_dir):
    date = dt.datetime(2024, 7, 1)
    wh = read_warehouse(spark, small_dir)
    then = dataclasses.replace(wh, login_sessions=wh.login_sessions.filter("ingested_at <= '2024-07-01'"))
    columns = FEATURE_BASE_COLUMNS[:-1]
    found = open_customer_history(wh, forecast.QUARTERS).filter("snapshot_date = '2024-07-01'").select(*columns)
    known = feature_base(then, date).join(found.select("customer_id"), "customer_id", "left_semi").select(*columns)
    assert_same_rows(rows_of_spark(found), rows_of_spark(known))


def test_later_records_change_nothing(spark, small_dir):
    """Records dated or arrived after the last date are invented for every customer."""
    wh = read_warehouse(spark, small_dir)
    later = F.lit("2024-10-01 00:00:01").cast("timestamp_ntz")
    changed = dataclasses.replace(
        wh,
        billing=wh.billing.union(wh.billing.withColumns({"updated_at": later, "monthly_charges": F.lit(1e6)})),
        support_tickets=wh.support_tickets.union(wh.support_tickets.withColumns({"created_at": later, "ticket_id": -F.col("ticket_id")})),
        login_sessions=wh.login_sessions.union(wh.login_sessions.withColumns({"ingested_at": later, "session_id": -F.col("session_id")})),
        nps_responses=wh.nps_responses.filter("responded_at <= '2024-10-01'"),
    )
    assert_same_rows(*(rows_of_spark(open_customer_history(w, forecast.QUARTERS)) for w in (changed, wh)))


def test_backtest_forecasts_the_last_quarter(spark, small_dir, tmp_path):
    found = forecast.backtest_churn_forecast(spark, small_dir, out=str(tmp_path / "run"))
    actual = forecast.forecast_training_set(spark, small_dir).filter("snapshot_date = '2024-10-01'")
    assert_same_rows(
        rows_of_spark(found.select("customer_id", "churns_next_quarter")), rows_of_spark(actual.select("customer_id", "churns_next_quarter"))
    )
    assert found.filter("churn_probability between 0 and 1").count() == found.count()
    evaluation = spark.read.option("header", True).csv(str(tmp_path / "run/evaluation"))
    assert {r.model for r in evaluation.collect()} == {"forecast", "rule"}


def test_labels_of_the_last_quarter_and_the_layout_of_rows_change_no_forecast(spark, small_dir, tmp_path):
    """In a copy of the tables, every closure after the last date is undone and the rows lie in another order."""
    for name in ("customers", "billing", "support_tickets", "login_sessions", "customer_transactions", "nps_responses"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "customers":
            table = table.withColumn("churned_at", F.expr("if(churned_at > '2024-10-01', null, churned_at)"))
        table.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    found, expected = (
        forecast.backtest_churn_forecast(spark, folder, out=f"{tmp_path}/{i}").select("customer_id", "churn_probability")
        for i, folder in enumerate([str(tmp_path), small_dir])
    )
    assert_same_rows(rows_of_spark(found), rows_of_spark(expected))
