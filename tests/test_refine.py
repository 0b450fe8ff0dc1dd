"""The config-driven refinement engine."""

import os

import pytest
from pyspark.sql import functions as F
from lakestrata.operators.audit import AuditLog
from lakestrata.plans.silver import refined
from lakestrata.plans.warehouse import setup_layers
from lakestrata.sources.catalog import Layers, replace_table

CUST = "cst_id string, cst_key string, first_name string, last_name string, cst_marital_status string, cst_gender string, cst_create_date string"


def _bronze(spark, tmp_root, rows):
    layers = Layers(root=os.path.join(tmp_root, "w"))
    setup_layers(spark, layers)
    df = spark.createDataFrame(rows, CUST).withColumn("source_file", F.lit("f.csv"))
    replace_table(df, f"{layers.bronze}.cust_info", layers)
    return layers


ROWS = [
    (" 1", "CU1", " Ann ", "LEE", "M", "f", "2021-01-01"),
    ("1", "CU1", "Ann", "Lee", "s", "F", "2022-05-05"),
    (None, "CU9", "x", "y", "m", "m", "2022-01-01"),
    ("2", "CU2", None, "Roe", "single", "male", "not a date"),
]


def test_sales_line_delivered_in_two_files_counts_once(spark):
    names = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"]
    line = ("SO1", "AB-1", "7", "20240105", "20240106", "20240107", "6", "2", "3")
    rows = spark.createDataFrame([(*line, "a.csv"), (*line, "b.csv"), ("SO2", *line[1:], "b.csv")], [*names, "source_file"])
    assert sorted(r.sls_ord_num for r in refined(rows, "sales_details").collect()) == ["SO1", "SO2"]
