"""Gold reports over the star schema and the sales lines.

Every report is one or two aggregations with map-side combining. Reports join fact lines
to dimension attributes on the business keys (cst_id, prd_code), on which the dimensions
are unique, so joins never multiply lines; a line whose key is unknown gets NULL
attributes, as it would through the unknown member. Lines are pre-aggregated to the
report's grain (plus the join key) before each join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.functions.dates import parse_compact_date, utc_date
from lakestrata.functions.text import strip_spaces


def _known(dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Dimension attributes by business key, real members only (no unknown member)."""
    return dim.filter(F.col(key).isNotNull()).select(key, *attrs)


def sales_by_country_month(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly revenue, orders and lines per customer country.

    `lines` are fact lines (order_number, cst_id, order_date, sales_amount); `customers`
    has one row per cst_id with its country. Lines are first reduced per (customer,
    month, order), so a customer with a large share of lines is a few rows per order in
    the join.
    """
    per_order = (
        lines.filter(F.col("order_date").isNotNull())
        .groupBy("cst_id", F.trunc("order_date", "month").alias("month"), "order_number")
        .agg(F.sum("sales_amount").alias("amt"), F.count(F.lit(1)).alias("n"))
    )
    joined = per_order.join(_known(customers, "cst_id", ["country"]), "cst_id", "left")
    return joined.groupBy("country", "month").agg(
        F.coalesce(F.sum("amt"), F.lit(0)).cast("bigint").alias("revenue"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("n").cast("bigint").alias("lines"),
    )


def sales_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales by category and subcategory with subtotals and a grand total.

    Lines are reduced per (product, year) before the product join; then one ROLLUP
    aggregation. `level` counts the grouping columns rolled up, so a NULL category that
    is real data is told apart from a subtotal's NULL.
    """
    per_product = (
        lines.filter(F.col("order_date").isNotNull())
        .groupBy("prd_code", F.year("order_date").alias("year"))
        .agg(F.sum("sales_amount").alias("amt"), F.sum("quantity").alias("qty"))
    )
    f = per_product.join(_known(products, "prd_code", ["category", "subcategory"]), "prd_code", "left")
    out = f.rollup("year", "category", "subcategory").agg(
        F.coalesce(F.sum("amt"), F.lit(0)).cast("bigint").alias("sales_amount"),
        F.sum("qty").cast("bigint").alias("quantity"),
        F.grouping_id().alias("__gid"),
    )
    level = F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).when(F.col("__gid") == 3, 2).otherwise(3)
    return out.select("category", "subcategory", "year", level.cast("int").alias("level"), "sales_amount", "quantity")


def top_products_per_category(lines: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The `n` best-selling products by revenue per category (ties by product code);
    products unknown to the product dimension are excluded."""
    rev = lines.groupBy("prd_code").agg(F.sum("sales_amount").alias("revenue"))
    rev = rev.join(_known(products, "prd_code", ["category"]), "prd_code")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last(), F.col("prd_code").asc())
    return (
        rev.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("category", F.col("rank").cast("int"), "prd_code", F.col("revenue").cast("bigint"))
    )


def customer_order_summary(sales: DataFrame) -> DataFrame:
    """Per customer of the refined sales lines: first and last order date, orders,
    lines, revenue and quantity."""
    return sales.groupBy(F.col("sls_cust_id").alias("cst_id")).agg(
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
        F.count_distinct("sls_ord_num").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("revenue"),
        F.sum("sls_quantity").cast("bigint").alias("quantity"),
    )


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Active customers per first-order cohort month and months since that month.

    Lines are first reduced to distinct (customer, order month) pairs; the cohort is
    the least month per customer. Both steps are aggregations, so a customer with a
    huge share of lines is a handful of rows after the first map-side combine.
    """
    lines = sales.select(
        strip_spaces("sls_cust_id").alias("cst"),
        F.trunc(parse_compact_date("sls_order_dt"), "month").alias("m"),
    ).filter(F.col("m").isNotNull())
    active = lines.distinct()
    cohort = active.groupBy("cst").agg(F.min("m").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    per = (
        active.join(cohort, "cst")
        .withColumn("months_since", F.months_between("m", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return per.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", F.col("customers").cast("bigint"), F.col("cohort_size").cast("bigint")
    )


def drill_across(lines: DataFrame, customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Sales and customer changes side by side per (country, year).

    Each fact is aggregated to the shared grain on its own, then the two small results
    are lined up with a NULL-safe full outer join; a missing side gives 0.
    """
    cust = _known(customers, "cst_id", ["country"])
    per_key = (
        lines.filter(F.col("order_date").isNotNull())
        .groupBy("cst_id", F.year("order_date").alias("year"))
        .agg(F.sum("sales_amount").alias("amt"), F.count(F.lit(1)).alias("n"))
    )
    s = (
        per_key.join(cust, "cst_id", "left")
        .groupBy("country", "year")
        .agg(
            F.coalesce(F.sum("amt"), F.lit(0)).cast("bigint").alias("sales_amount"),
            F.sum("n").alias("order_lines"),
        )
    )
    ch = changes.dropDuplicates().withColumn("cst_id", strip_spaces("cst_id")).filter(F.col("cst_id").isNotNull())
    per_id = ch.groupBy("cst_id", F.year(utc_date("changed_at")).alias("year")).agg(F.count(F.lit(1)).alias("n"))
    c = (
        per_id.join(cust, "cst_id", "left")
        .groupBy("country", "year")
        .agg(F.sum("n").alias("changes"))
    )
    c = c.select(F.col("country").alias("c_country"), F.col("year").alias("c_year"), "changes")
    j = s.join(
        c, s["country"].eqNullSafe(c["c_country"]) & (s["year"] == c["c_year"]), "full"
    ).select(
        F.coalesce(F.col("country"), F.col("c_country")).alias("country"),
        F.coalesce(F.col("year"), F.col("c_year")).cast("int").alias("year"),
        F.coalesce("sales_amount", F.lit(0)).cast("bigint").alias("sales_amount"),
        F.coalesce("order_lines", F.lit(0)).cast("bigint").alias("order_lines"),
        F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"),
    )
    return j


def ship_lead_time(sales: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Order-to-ship lead time per order month of the refined sales lines: lines with
    both dates, least, greatest and mean days, lines shipped before the order, and lines
    shipped more than `late_after_days` days after it."""
    d = sales.filter(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull()).select(
        F.trunc("sls_order_dt", "month").alias("month"),
        F.datediff("sls_ship_dt", "sls_order_dt").alias("days"),
    )
    return d.groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        F.avg("days").alias("avg_days"),
        F.count_if(F.col("days") < 0).alias("shipped_before_order"),
        F.count_if(F.col("days") > late_after_days).alias("late_lines"),
    )
