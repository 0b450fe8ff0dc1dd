"""Bringing silver and gold up to date by numbered runs instead of rebuilding them.

A run takes newly delivered sales files and customer changes. It records the files it
takes, adds their lines to silver and to the gold fact, merges the changes into the silver
customers and renews the gold customer dimension, in this order. Every table remembers the
last run it holds, so a run that was killed anywhere can be repeated: finished steps are
skipped, and the others start from the same recorded files.

The fact keeps the customer's business key. A later change of a customer therefore counts
for lines loaded earlier too, and no old line is ever rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions.dates import month_start
from lakestrata.functions.text import strip_spaces
from lakestrata.operators import changes as C
from lakestrata.operators.audit import AUDIT_SCHEMA, FAILED, SUCCESS, AuditLog
from lakestrata.operators.landing import DELIVERY
from lakestrata.operators.rules import map_gender, map_marital_status
from lakestrata.operators.star import sales_lines
from lakestrata.sources.catalog import Layers
from lakestrata.sources.versions import RUN, Buckets, append_run, bucket_code, finished_run, is_stored, open_buckets, write_buckets
from lakestrata.streaming.files import fields_by_position, typed_sales

FILES, SALES, CUSTOMERS, DIMENSION, FACT = "loaded_sales_files", "sales_lines", "customers", "dim_customers", "fact_sales_monthly"


def key_suffix(key: str = "cst_id") -> F.Column:
    """Bucket of a customer: the last two characters of the id, all of a shorter one."""
    return F.right(F.col(key), F.lit(2))


def merge_into_buckets(
    spark: SparkSession, name: str, layers: Layers, feed: DataFrame, extra: dict[str, F.Column] | None = None
) -> tuple[Buckets, list[str]]:
    """Merge normalised customer changes into the merge state stored in table `name`,
    rewriting only the buckets of their keys; returns the new version and the codes of
    those buckets.

    Columns of `extra` are set on every row of a rewritten bucket. Deleted keys stay as
    tombstones, so late and repeated changes never override newer ones.
    """
    current = open_buckets(spark, name, layers)
    touched = [r[0] for r in feed.select(bucket_code(key_suffix())).distinct().collect()]
    if not touched:
        return current, touched
    merged = C.merge_changes(current.read(touched), feed)
    return write_buckets(merged.withColumns(extra or {}), name, layers, key_suffix(), touched, current), touched


def new_deliveries(spark: SparkSession, name: str, layers: Layers, lines: DataFrame) -> DataFrame:
    """The first delivery (file_path, arrived_at) of each path that no earlier run took."""
    found = lines.groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at"))
    return found.join(spark.table(name), "file_path", "left_anti") if is_stored(spark, name, layers) else found


def customer_dimension(state: DataFrame) -> DataFrame:
    """Living customers of a merge state, with codes standardised as in the silver customers."""
    codes = {c: strip_spaces(c) for c in ("cst_gender", "cst_marital_status")}
    return map_marital_status(map_gender(C.merged_table(state).withColumns(codes)))


def start_customers(spark: SparkSession, customers: DataFrame, layers: Layers) -> None:
    """Store the customer master's state before any change, unless a run did already."""
    name = f"{layers.silver}.{CUSTOMERS}"
    if not is_stored(spark, name, layers):
        write_buckets(C.initial_state(customers), name, layers, key_suffix())


def warehouse_run(spark: SparkSession, layers: Layers, run: int, lines: DataFrame, feed: DataFrame) -> None:
    """Run number `run` (from 0, in order): `lines` are landed file lines (file_path,
    arrived_at, line_no, line), of which only paths not loaded before count; `feed` is a
    normalised customer change feed. Either may hold rows of earlier runs again.

    Appends one audit record per table. If a step fails, its table gets a FAILED record
    and the error is raised; the tables keep showing what they did, and the run can be
    repeated.
    """
    files, sales = f"{layers.silver}.{FILES}", f"{layers.silver}.{SALES}"
    customers, dimension, fact = f"{layers.silver}.{CUSTOMERS}", f"{layers.gold}.{DIMENSION}", f"{layers.gold}.{FACT}"
    repeated = finished_run(spark, files, layers) >= run
    merged: list = []

    def load_sales() -> int | None:
        taken = spark.table(files).filter(F.col(RUN) == run).select(*DELIVERY)
        chosen = lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).join(taken, DELIVERY)
        parsed = fields_by_position(chosen)
        typed = parsed.select(F.col("file_path").alias("source_file"), "line_no", *typed_sales(parsed))
        return append_run(typed, sales, layers, run)

    def merge_customers() -> int:
        merged.extend(merge_into_buckets(spark, customers, layers, feed))
        return merged[0].rows_written or 0

    def renew_dimension() -> int:
        state, touched = merged
        current = open_buckets(spark, dimension, layers) if is_stored(spark, dimension, layers) else None
        if current and not touched:
            return 0
        new = customer_dimension(state.read(touched if current else state.folders))
        return write_buckets(new, dimension, layers, key_suffix(), touched, current).rows_written

    def extend_fact() -> int | None:
        new = spark.table(sales).filter(F.col(RUN) == run)
        rows = sales_lines(new).withColumn("order_month", month_start("order_date"))
        return append_run(rows, fact, layers, run, ["order_month"])

    append_run(new_deliveries(spark, files, layers, lines), files, layers, run)
    steps: list[tuple[str, Callable[[], int | None]]] = [
        (sales, load_sales), (fact, extend_fact), (customers, merge_customers), (dimension, renew_dimension)
    ]
    audit, records = AuditLog(spark, layers), []
    try:
        for table, step in steps:
            start = dt.datetime.now(dt.timezone.utc)
            batch_id = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{layers.root}#{table}#{run}"))
            try:
                rows = step()
            except Exception as error:
                end = dt.datetime.now(dt.timezone.utc)
                records.append((str(uuid.uuid4()), table, start, end, FAILED, 0, str(error)))
                raise
            if rows is None:  # finished by an earlier attempt, which may have died before its record
                rows = spark.table(table).filter(F.col(RUN) == run).count()
            records.append((batch_id, table, start, dt.datetime.now(dt.timezone.utc), SUCCESS, rows, None))
    finally:
        new = spark.createDataFrame(records, AUDIT_SCHEMA)
        if repeated:
            known = audit.records().join(F.broadcast(new.select("batch_id")), "batch_id", "left_semi").select("batch_id")
            held = [r.batch_id for r in known.collect()]
            new = spark.createDataFrame([r for r in records if r[0] not in held], AUDIT_SCHEMA)
        audit.append(new)


def sales_by_month_and_gender(spark: SparkSession, layers: Layers) -> DataFrame:
    """Lines and revenue per order month and the customer's present gender, from gold.

    Lines are counted per month and customer first, so that a customer with a large share
    of all lines is a few rows in the join.
    """
    per = (
        spark.table(f"{layers.gold}.{FACT}")
        .groupBy("order_month", "cst_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("revenue"))
    )
    customers = spark.table(f"{layers.gold}.{DIMENSION}").select("cst_id", F.col("cst_gender").alias("gender"))
    return (
        per.join(customers, "cst_id", "left")
        .groupBy(F.col("order_month").alias("month"), "gender")
        .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").cast("bigint").alias("revenue"))
    )
