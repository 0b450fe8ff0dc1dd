"""Putting right sales that were loaded from faulty landed files.

Two faults are corrected. A file may name its columns in another order than the loader took
them, which swaps their values; and one drop may land twice under two names, which counts its
lines twice. Sales are stored by order month, and only months in which a line changes are
written again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions.dates import month_start
from lakestrata.operators.landing import DELIVERY, SALES_COLUMNS, headers, parse_landed_lines
from lakestrata.session import cut_lineage
from lakestrata.sources.catalog import Layers, replace_table
from lakestrata.sources.versions import bucket_code, open_buckets, write_buckets
from lakestrata.streaming.files import DATA_LINE, fields_by_position, typed_sales

SALES, FAULTS = "landed_sales_monthly", "faulty_sales_files"
SWAPPED, COPY = "columns in another order", "copy of another file"


def order_month() -> Column:
    """Part of the sales table that holds a line: its order month, or `undated`."""
    return F.coalesce(month_start("sls_order_dt").cast("string"), F.lit("undated"))


def first_deliveries(lines: DataFrame) -> DataFrame:
    """The landed lines of each path's earliest delivery."""
    return lines.join(lines.groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at")), DELIVERY)


def sales_by_position(lines: DataFrame) -> DataFrame:
    """Typed sales lines (source_file, line_no, sales columns), fields taken in the usual order."""
    parsed = fields_by_position(lines.filter(DATA_LINE))
    return parsed.select(F.col("file_path").alias("source_file"), "line_no", *typed_sales(parsed))


def faulty_files(lines: DataFrame) -> DataFrame:
    """(source_file, fault) of files whose sales are stored wrongly; `lines` holds one
    delivery per path.

    Copies have equal lines in the same order, header included. They are found by the number
    of their lines and two 64-bit sums over line hashes, which need no file in one place. The
    path that arrived first is no copy; ties go to the lesser path.
    """

    def once(name: str) -> Column:
        return F.size(F.filter("header", lambda x: x == name)) == 1

    named_once = reduce(Column.__and__, map(once, SALES_COLUMNS))
    usual = F.slice("header", 1, len(SALES_COLUMNS)) == F.array(*map(F.lit, SALES_COLUMNS))
    swapped = headers(lines).filter(named_once & ~usual).select("file_path", F.lit(True).alias("swapped"))

    def digest(salt: str) -> Column:
        return F.sum(F.xxhash64(F.lit(salt), "line_no", "line").cast("decimal(38,0)"))

    contents = lines.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("n"), digest("a").alias("a"), digest("b").alias("b"))
    files = cut_lineage(contents)
    first = files.groupBy("n", "a", "b").agg(F.min(F.struct("arrived_at", "file_path")).alias("first"))
    judged = files.join(first, ["n", "a", "b"]).join(swapped, "file_path", "left")
    fault = F.when(F.col("first.file_path") != F.col("file_path"), COPY).when(F.col("swapped"), SWAPPED)
    return judged.select(F.col("file_path").alias("source_file"), fault.alias("fault")).filter("fault IS NOT NULL")


def repair_landed_sales(spark: SparkSession, lines: DataFrame, layers: Layers) -> list[str]:
    """Correct the stored sales table from its landed files; returns the codes of the months
    written again.

    The silver table of faulty files is replaced first, then all changed months become visible
    in one step. A run that dies in between can be repeated, and a run that finds every line
    right writes no sales.
    """
    landed, name = first_deliveries(lines), f"{layers.silver}.{SALES}"
    replace_table(faulty_files(landed), f"{layers.silver}.{FAULTS}", layers)
    faults, current = spark.table(f"{layers.silver}.{FAULTS}"), open_buckets(spark, name, layers)
    swapped = faults.filter(F.col("fault") == SWAPPED).select(F.col("source_file").alias("file_path"))
    by_name = parse_landed_lines(landed.join(swapped, "file_path", "left_semi"))
    right = cut_lineage(by_name.select(F.col("file_path").alias("source_file"), "line_no", *typed_sales(by_name)))
    held = current.read(current.folders).join(faults, "source_file", "left_semi")
    signed = held.withColumn("sign", F.lit(1)).unionByName(right.withColumn("sign", F.lit(-1)))
    changed = signed.groupBy(*right.columns).agg(F.sum("sign").alias("sign")).filter("sign <> 0")
    months = [r[0] for r in changed.select(bucket_code(order_month())).distinct().collect()]
    if months:
        kept = current.read(months).join(faults, "source_file", "left_anti")
        added = right.filter(bucket_code(order_month()).isin(months))
        write_buckets(kept.unionByName(added), name, layers, order_month(), months, current)
    return months


def monthly_totals(sales: DataFrame, suffix: str) -> DataFrame:
    """Lines and revenue per order month, in columns that end in `suffix`."""
    return sales.groupBy(month_start("sls_order_dt").alias("month")).agg(
        F.count(F.lit(1)).alias(f"lines_{suffix}"), F.coalesce(F.sum("sls_sales"), F.lit(0)).alias(f"revenue_{suffix}")
    )


def compare_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines and revenue of each order month in two states of the sales table."""
    old, new = monthly_totals(before, "before"), monthly_totals(after, "after").withColumnRenamed("month", "new_month")
    both = old.join(new, F.col("month").eqNullSafe(F.col("new_month")), "full")
    names = ["lines_before", "lines_after", "revenue_before", "revenue_after"]
    return both.select(F.coalesce("month", "new_month").alias("month"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in names])
