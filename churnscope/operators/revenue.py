"""Movement of recurring revenue between month starts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.constants import AS_OF
from churnscope.functions.columns import date_literal, nan_to_null
from churnscope.operators.rollups import distinct_customers

MONEY = "decimal(18,2)"


def monthly_prices(billing: DataFrame) -> DataFrame:
    """(customer_id, prices, first_price): the prices that hold from some month start on, in order.

    Versions are reduced to the last one before each month start first, so an
    account's list is never longer than the number of months, however many it has.
    """
    month = F.date_trunc("month", "updated_at").cast("timestamp_ntz")
    since = F.when(month == F.col("updated_at"), month).otherwise(month + F.expr("INTERVAL 1 MONTH")).cast("date")
    priced = billing.select("customer_id", "updated_at", since.alias("since"), nan_to_null(F.col("monthly_charges")).cast(MONEY).alias("price"))
    by_month = priced.filter("price IS NOT NULL").groupBy("customer_id", "since").agg(
        F.max_by("price", "updated_at").alias("price"), F.min_by("price", "updated_at").alias("first_price")
    )
    return by_month.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("since", "price"))).alias("prices"), F.min_by("first_price", "since").alias("first_price")
    )


def revenue_bridge(customers: DataFrame, billing: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Recurring revenue at each month's start and end per customer segment, and what moved it.

    Months run from the first billing version to the last full month before
    ``as_of``.  Before an account's first version its first price holds; an account
    without any price counts as 0.  Opening revenue, plus what new customers and
    price rises add, less price cuts and closures, is closing revenue.
    """
    first, last = F.trunc(billing.agg(F.min("updated_at")).scalar(), "month"), F.add_months(F.trunc(date_literal(as_of), "month"), -1)
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    people = distinct_customers(customers).select("customer_id", "customer_segment", "created_at", "churned_at")
    rows = people.join(monthly_prices(billing), "customer_id", "left").withColumn("month", F.explode(months))

    def open_at(day: Column) -> Column:
        return (F.col("created_at") <= day) & (F.col("churned_at").isNull() | (F.col("churned_at") > day))

    def price_at(day: Column) -> Column:
        known = F.filter("prices", lambda version: version["since"] <= day)
        return F.coalesce(F.try_element_at(known, F.lit(-1))["price"], "first_price", F.lit(0).cast(MONEY))

    start, end = F.col("month"), F.add_months("month", 1)
    moved = rows.select(
        "month", "customer_segment", open_at(start.cast("timestamp_ntz")).alias("before"), open_at(end.cast("timestamp_ntz")).alias("after"),
        price_at(start).alias("a"), price_at(end).alias("b"),
    ).filter("before OR after")
    sums = {
        "opening": ("before", "a"),
        "gained": ("after AND NOT before", "b"),
        "raised": ("before AND after AND b > a", "b - a"),
        "lowered": ("before AND after AND b < a", "a - b"),
        "lost": ("before AND NOT after", "a"),
        "closing": ("after", "b"),
    }
    return moved.groupBy("month", "customer_segment").agg(
        *(F.expr(f"CAST(coalesce(sum({value}) FILTER (WHERE {which}), 0) AS {MONEY})").alias(name) for name, (which, value) in sums.items())
    )
