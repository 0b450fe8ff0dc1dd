"""Approximate aggregates for large sales volumes.

Distinct counts use HyperLogLog++ (`approx_count_distinct`) and quantiles the
Greenwald-Khanna summary behind `percentile_approx`: both are mergeable sketches of
bounded size, combined map-side, so a group of any size costs a fixed amount of memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.functions.dates import parse_compact_date
from lakestrata.functions.text import SIGNED_INTEGER, parse_integer, strip_spaces


def approx_distinct_customers(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers and exact lines per order month.

    `rsd` is HyperLogLog++'s relative standard deviation; 0.01 keeps every month well
    inside a 5% error bound.
    """
    d = sales.select(
        F.trunc(parse_compact_date("sls_order_dt"), "month").alias("month"),
        strip_spaces("sls_cust_id").alias("cst"),
    ).filter(F.col("month").isNotNull())
    return d.groupBy("month").agg(
        F.approx_count_distinct("cst", rsd).cast("bigint").alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_sales_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count, approximate median and 95th percentile of line sales per order year.

    `accuracy` bounds the rank error at 1/accuracy of the year's count.
    """
    d = sales.select(
        F.year(parse_compact_date("sls_order_dt")).alias("year"),
        parse_integer("sls_sales", "bigint", SIGNED_INTEGER).alias("v"),
    ).filter(F.col("year").isNotNull() & F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.95], accuracy)
    return d.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        F.col("year").cast("int"),
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
    )


def top_customers(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least `share` of all sales lines, with their line counts.

    Counts per customer are a map-side-combined aggregation (one row per customer and
    map task in the shuffle), so the counts are exact at the cost of one shuffle of
    distinct keys; the total is the sum of the per-customer counts, fetched as one number.
    """
    per = sales.groupBy(strip_spaces("sls_cust_id").alias("cst_id")).agg(F.count(F.lit(1)).alias("approx_lines"))
    total = per.agg(F.sum("approx_lines")).first()[0] or 0
    return per.filter(F.col("approx_lines") >= F.lit(total * share)).select(
        "cst_id", F.col("approx_lines").cast("bigint")
    )
