"""Periodic snapshots and forecasts over calendar months.

Both first reduce the rows to one per key and month, so what follows grows with the keys and
the calendar, and no key's rows meet in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions.dates import month_start


def monthly_snapshot(rows: DataFrame, key: str, date: str, order: str, amount: str, first: dt.date, last: dt.date) -> DataFrame:
    """(key, month, orders, revenue, revenue_to_date, months_since_order) for every month from
    a key's first order, or `first` if that is later, through `last`, gaps included.

    Rows without a date are ignored. Each month with an order also makes the rows of the
    months up to the next one, so no calendar is joined.
    """
    active = rows.filter(F.col(date).isNotNull()).groupBy(key, month_start(date).alias("__active")).agg(
        F.count_distinct(order).alias("orders"), F.coalesce(F.sum(amount), F.lit(0)).cast("bigint").alias("revenue")
    )
    months = Window.partitionBy(key).orderBy("__active")
    until = F.least(F.add_months(F.lead("__active").over(months), -1), F.lit(last))
    since = F.greatest("__active", F.lit(first))
    spans = active.select("*", F.sum("revenue").over(months).alias("revenue_to_date"), since.alias("__since"), until.alias("__until"))
    filled = spans.filter("__since <= __until").withColumn("month", F.explode(F.sequence("__since", "__until", F.expr("interval 1 month"))))
    now = F.col("month") == F.col("__active")
    return filled.select(
        key,
        "month",
        F.when(now, F.col("orders")).otherwise(0).cast("bigint").alias("orders"),
        F.when(now, F.col("revenue")).otherwise(0).cast("bigint").alias("revenue"),
        F.col("revenue_to_date").cast("bigint").alias("revenue_to_date"),
        _months_between("month", "__active").alias("months_since_order"),
    )


def _months_between(later: str | Column, earlier: str | Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def forecast_monthly(
    rows: DataFrame, key: str, date: str, quantity: str, cutoff: dt.date, months: int = 3, half_life: float = 6.0
) -> DataFrame:
    """(key, month, forecast_units): the expected quantity of each key in each of the `months`
    months from `cutoff`, the first day of a month, on.

    The forecast is the mean of the key's months since its first row, a month counting half as
    much as one `half_life` months later. Only rows dated before `cutoff` count; months without
    rows count as zero, and so does a negative mean. Weighted sums are exact decimals, so the
    order of the rows does not matter.
    """
    fade = 0.5 ** (1 / half_life)
    age = _months_between(F.lit(cutoff), F.col(date)).alias("age")
    past = rows.filter(F.col(date) < F.lit(cutoff)).select(key, age, F.col(quantity).cast("decimal(18,0)").alias("units"))
    weight = F.pow(F.lit(fade), F.col("age") - 1).cast("decimal(19,18)")
    per_key = (
        past.groupBy(key, "age").agg(F.coalesce(F.sum("units"), F.lit(0)).cast("decimal(18,0)").alias("units"))
        .groupBy(key)
        .agg(F.sum(F.col("units") * weight).cast("double").alias("weighted"), F.max("age").alias("age"))
    )
    weights = (1 - F.pow(F.lit(fade), F.col("age"))) / (1 - fade)
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months(F.lit(cutoff), i)))
    return per_key.select(key, ahead.alias("month"), F.greatest(F.col("weighted") / weights, F.lit(0.0)).alias("forecast_units"))
