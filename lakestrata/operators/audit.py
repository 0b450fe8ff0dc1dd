"""Load audit: one append-only record per attempt to load a table.

Records have one fixed seven-field schema and every field given is stored. Records are
built as DataFrames, so a job that audits many loads at once (for example a backfill
of past load results) writes them in one append instead of one job per record.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.functions.dates import seconds_between
from lakestrata.sources.catalog import Layers, append_table, create_table, table_exists

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("table_name", T.StringType(), True),
        T.StructField("load_start_time", T.TimestampType(), True),
        T.StructField("load_end_time", T.TimestampType(), True),
        T.StructField("load_status", T.StringType(), True),
        T.StructField("row_loaded", T.LongType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)
AUDIT_COLUMNS = [f.name for f in AUDIT_SCHEMA.fields]
RULE_COUNTS = "batch_id string, table_name string, step int, stage string, rule string, rows_after bigint"
SUCCESS = "SUCCESS"
FAILED = "FAILED"


def success_records(calls: DataFrame) -> DataFrame:
    """SUCCESS records from rows of (batch_id, table_name, load_start_time,
    load_end_time, row_loaded); error_message is NULL."""
    return calls.select(
        F.col("batch_id").cast("string"),
        F.col("table_name").cast("string"),
        F.col("load_start_time").cast("timestamp"),
        F.col("load_end_time").cast("timestamp"),
        F.lit(SUCCESS).alias("load_status"),
        F.col("row_loaded").cast("bigint"),
        F.lit(None).cast("string").alias("error_message"),
    )


def failure_records(calls: DataFrame) -> DataFrame:
    """FAILED records from rows of (batch_id, table_name, load_start_time,
    load_end_time, error_message); row_loaded is 0 and the message is kept as given."""
    return calls.select(
        F.col("batch_id").cast("string"),
        F.col("table_name").cast("string"),
        F.col("load_start_time").cast("timestamp"),
        F.col("load_end_time").cast("timestamp"),
        F.lit(FAILED).alias("load_status"),
        F.lit(0).cast("bigint").alias("row_loaded"),
        F.col("error_message").cast("string"),
    )


class AuditLog:
    """Appends audit records to the monitoring layer's audit table."""

    def __init__(self, spark: SparkSession, layers: Layers, table_name: str | None = None):
        self.spark = spark
        self.layers = layers
        self.table_name = table_name or layers.audit_name

    def ensure(self) -> None:
        create_table(self.spark, self.table_name, AUDIT_SCHEMA, self.layers)

    def append(self, records: DataFrame) -> None:
        if not table_exists(self.spark, self.table_name):
            self.ensure()
        append_table(records.select(*AUDIT_COLUMNS), self.table_name)

    def _one(self, values: Sequence) -> DataFrame:
        return self.spark.createDataFrame([tuple(values)], AUDIT_SCHEMA)

    def success(
        self, batch_id: str, table_name: str, start_time: dt.datetime, end_time: dt.datetime, row_count: int
    ) -> dict:
        record = (batch_id, table_name, start_time, end_time, SUCCESS, int(row_count), None)
        self.append(self._one(record))
        return dict(zip(AUDIT_COLUMNS, record))

    def failed(
        self, batch_id: str, table_name: str, start_time: dt.datetime, end_time: dt.datetime, error_message: str
    ) -> dict:
        record = (batch_id, table_name, start_time, end_time, FAILED, 0, error_message)
        self.append(self._one(record))
        return dict(zip(AUDIT_COLUMNS, record))

    def records(self) -> DataFrame:
        return self.spark.table(self.table_name)

    def append_rule_counts(self, batch_id: str, table_name: str, counts: Sequence[tuple[int, str, str, int]]) -> None:
        """Store the rows left after each rule (step, stage, rule, rows) of one refinement."""
        rows = self.spark.createDataFrame([(batch_id, table_name, *c) for c in counts], RULE_COUNTS)
        create_table(self.spark, self.layers.rule_counts_name, rows.schema, self.layers)
        append_table(rows, self.layers.rule_counts_name)

    def rule_counts(self) -> DataFrame:
        return self.spark.table(self.layers.rule_counts_name)


def audit_summary(history: DataFrame) -> DataFrame:
    """Per table: loads, failures, records with lost fields, rows loaded, total load
    seconds, the latest start and the status of the record with that start (a failure
    wins a tie). Exact repeated records count once."""
    h = history.dropDuplicates()
    has_times = F.col("load_start_time").isNotNull() & F.col("load_end_time").isNotNull()
    latest = F.max(
        F.when(
            F.col("load_start_time").isNotNull(),
            F.struct(
                F.col("load_start_time").alias("t"),
                (F.col("load_status") == FAILED).cast("int").alias("f"),
                F.col("load_status").alias("s"),
            ),
        )
    )
    return h.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_if(F.col("load_status") == FAILED).alias("failures"),
        F.count_if(F.col("load_status").isNull()).alias("lost_records"),
        F.coalesce(F.sum(F.when(F.col("load_status") == SUCCESS, F.col("row_loaded"))), F.lit(0))
        .cast("bigint")
        .alias("rows_loaded"),
        F.sum(F.when(has_times, seconds_between("load_start_time", "load_end_time"))).alias("total_seconds"),
        F.max("load_start_time").alias("last_load_start"),
        latest.getField("s").alias("last_status"),
    )


def audit_reconcile(spark: SparkSession, audit: DataFrame) -> DataFrame:
    """Compare each audited table's latest SUCCESS row count with its stored rows.

    One row per table named in `audit`: audited_rows (row_loaded of the latest SUCCESS
    record by load_end_time, NULL if none), stored_rows (current row count, NULL when the
    table does not exist) and matches. The counts of the stored tables are computed as
    one union of per-table counts, so they run as one job.
    """
    latest = audit.groupBy("table_name").agg(
        F.max(
            F.when(
                F.col("load_status") == SUCCESS,
                F.struct(F.col("load_end_time").alias("t"), F.col("row_loaded").alias("n")),
            )
        )
        .getField("n")
        .alias("audited_rows")
    )
    names = sorted(r["table_name"] for r in latest.select("table_name").distinct().collect())
    counts = None
    for name in names:
        if not table_exists(spark, name):
            continue
        part = spark.table(name).agg(F.count(F.lit(1)).alias("stored_rows")).select(
            F.lit(name).alias("table_name"), "stored_rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    if counts is None:
        counts = spark.createDataFrame([], "table_name string, stored_rows bigint")
    out = latest.join(counts, "table_name", "left")
    return out.select(
        "table_name",
        F.col("audited_rows").cast("bigint"),
        F.col("stored_rows").cast("bigint"),
        F.coalesce(F.col("audited_rows") == F.col("stored_rows"), F.lit(False)).alias("matches"),
    )


def load_freshness(history: DataFrame) -> DataFrame:
    """Per table: the end of its last successful load, the end of its last attempt, the
    failures recorded after that success (all failures when it never succeeded), and how
    many hours its data lags behind the newest load end in the whole history.

    Exact repeated records count once. One aggregation per table; the newest load end
    is the greatest over that per-table result (one row per table).
    """
    h = history.dropDuplicates()
    per = h.groupBy("table_name").agg(
        F.max(F.when(F.col("load_status") == SUCCESS, F.col("load_end_time"))).alias("last_success_end"),
        F.max("load_end_time").alias("last_attempt_end"),
    )
    fails = (
        h.filter(F.col("load_status") == FAILED)
        .join(per.select("table_name", "last_success_end"), "table_name")
        .filter(F.col("last_success_end").isNull() | (F.col("load_end_time") > F.col("last_success_end")))
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("failures_since_success"))
    )
    newest = F.max("last_attempt_end").over(Window.partitionBy())
    return (
        per.join(fails, "table_name", "left")
        .withColumn("__newest", newest)
        .select(
            "table_name",
            "last_success_end",
            "last_attempt_end",
            F.coalesce("failures_since_success", F.lit(0)).cast("bigint").alias("failures_since_success"),
            (seconds_between("last_success_end", "__newest") / F.lit(3600.0)).alias("hours_behind"),
        )
    )
