"""Table writes, CSV reading, bronze ingestion and the load audit, on files written here."""

import os

import pytest
from pyspark.sql import functions as F

from lakestrata.operators.audit import AUDIT_COLUMNS, AuditLog
from lakestrata.plans.warehouse import setup_layers
from lakestrata.sources.catalog import Layers, append_table, create_table, list_layer_tables, replace_table


def _layers(spark, tmp_root, name="w"):
    layers = Layers(root=os.path.join(tmp_root, name))
    setup_layers(spark, layers)
    return layers


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_replace_table_changes_schema_and_survives_failure(spark, tmp_root):
    layers = _layers(spark, tmp_root)
    name = f"{layers.bronze}.t"
    replace_table(spark.createDataFrame([(1, "a")], "x int, y string"), name, layers)
    replace_table(spark.createDataFrame([("b",)], "z string"), name, layers)
    assert spark.table(name).columns == ["z"] and spark.table(name).count() == 1
    bad = spark.createDataFrame([("0",)], "z string").select(F.col("z").cast("int").alias("z"))
    bad = bad.select(F.when(F.col("z") == 0, F.raise_error(F.lit("boom"))).otherwise(F.col("z")).alias("z"))
    with pytest.raises(Exception):
        replace_table(bad, name, layers)
    assert [r.z for r in spark.table(name).collect()] == ["b"]


def test_replace_table_may_read_itself(spark, tmp_root):
    layers = _layers(spark, tmp_root)
    name = f"{layers.bronze}.self"
    replace_table(spark.createDataFrame([(1,)], "x int"), name, layers)
    replace_table(spark.table(name).withColumn("x", F.col("x") + 1), name, layers)
    assert spark.table(name).first().x == 2


def test_append_matches_columns_by_name(spark, tmp_root):
    layers = _layers(spark, tmp_root)
    name = f"{layers.monitoring}.appended"
    create_table(spark, name, spark.createDataFrame([], "a string, b bigint").schema, layers)
    append_table(spark.createDataFrame([("x", 1)], "a string, b bigint"), name)
    append_table(spark.createDataFrame([(2, "y")], "b bigint, a string"), name)
    assert sorted(map(tuple, spark.table(name).collect())) == [("x", 1), ("y", 2)]
    with pytest.raises(ValueError):
        append_table(spark.createDataFrame([("z", 3, 4)], "a string, b bigint, c int"), name)


def test_audit_log_stores_all_seven_fields(spark, tmp_root):
    import datetime as dt

    layers = _layers(spark, tmp_root, "audit")
    log = AuditLog(spark, layers)
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    log.success("b1", "bronze_db.x", t0, t0 + dt.timedelta(seconds=5), 10)
    # The message is made up for the test: multi-line text with quotes.
    msg = "Line one\nLine 'two'\n" + "x" * 5000
    log.failed("b2", "bronze_db.y", t0, t0, msg)
    rows = {r.batch_id: r for r in log.records().collect()}
    assert rows["b1"].row_loaded == 10 and rows["b1"].load_status == "SUCCESS" and rows["b1"].error_message is None
    assert rows["b2"].error_message == msg and rows["b2"].row_loaded == 0
    assert log.records().columns == AUDIT_COLUMNS


def test_list_layer_tables(spark, tmp_root):
    layers = _layers(spark, tmp_root, "list")
    names = [r.tableName for r in list_layer_tables(spark, layers.monitoring).collect()]
    assert "load_audit" in names
