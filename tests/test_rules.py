"""Edge cases of the row rules, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakestrata.operators import rules as R

CUST = "cst_id string, cst_key string, first_name string, last_name string, cst_marital_status string, cst_gender string, cst_create_date string"


def test_keep_latest_takes_greatest_date_null_last(spark):
    df = spark.createDataFrame([("1", "2024-01-01"), ("1", "2024-02-01"), ("1", None)], "k string, d string")
    out = R.keep_latest(df, "k", "d").collect()
    assert [r.d for r in out] == ["2024-02-01"]


def test_keep_latest_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(None, "a"), (None, "b"), (None, "c")], "k string, d string")
    assert R.keep_latest(df, "k", "d").count() == 1


def test_keep_latest_leaves_input_rn_column_alone(spark):
    df = spark.createDataFrame([("1", "2024-01-01", 7), ("1", "2024-02-01", 9)], "k string, d string, rn int")
    out = R.keep_latest(df, "k", "d")
    assert out.columns == ["k", "d", "rn"]
    assert out.first().rn == 9


def test_keep_latest_is_idempotent_and_partition_independent(spark):
    rows = [(str(i % 7) if i % 11 else None, i, f"v{i % 5}") for i in range(200)]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    once = R.keep_latest(df, "k", ["o", "v"])
    twice = R.keep_latest(once, "k", ["o", "v"])
    shuffled = R.keep_latest(df.repartition(13), "k", ["o", "v"])
    assert _rows(once) == _rows(twice) == _rows(shuffled)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_require_keys_keeps_blank_and_padded(spark):
    df = spark.createDataFrame([(None,), ("",), ("1",), (" 2",)], "cst_id string")
    assert sorted(r.cst_id for r in R.require_keys(df).collect()) == ["", " 2", "1"]


def test_normalize_strings_trims_spaces_only(spark):
    df = spark.createDataFrame([("  AbC ",), ("   ",), ("\tA",), (None,), ("ÉCOLE ",)], "x string")
    assert [r.x for r in R.normalize_strings(df).collect()] == ["abc", "", "\ta", None, "école "]


def test_normalize_strings_skips_lineage_and_non_text(spark):
    df = spark.createDataFrame([(" A ", " F.csv ", 3)], "x string, source_file string, n int")
    r = R.normalize_strings(df).first()
    assert (r.x, r.source_file, r.n) == ("a", " F.csv ", 3)


def test_parse_dates_rules(spark):
    texts = ["2024-01-05", "2024-02-30", "nope", " 2021-3-5 ", "2021-03-05T10:00:00", "2021-03-05 10:00",
             "2021/03/05", "05.03.2021", "2021-13-01", None, "2021-03-05x"]
    df = spark.createDataFrame([(t,) for t in texts], "cst_create_date string")
    got = [r[0] for r in R.parse_dates(df, ["cst_create_date"]).collect()]
    d = dt.date
    assert got == [d(2024, 1, 5), None, None, d(2021, 3, 5), d(2021, 3, 5), d(2021, 3, 5), None, None, None, None, None]


def test_parse_dates_without_columns_is_a_no_op(spark):
    df = spark.createDataFrame([("x",)], "cst_create_date string")
    assert R.parse_dates(df) is df


def test_parse_dates_strict_fails_on_bad_text(spark):
    df = spark.createDataFrame([("2024-01-05",), ("nope",)], "cst_create_date string")
    with pytest.raises(Exception):
        R.parse_dates(df, ["cst_create_date"], strict=True).collect()


def test_map_marital_status_and_gender(spark):
    df = spark.createDataFrame([("M", "m"), ("SINGLE", "FEMALE"), (" m", "u"), (None, None)], "cst_marital_status string, cst_gender string")
    out = R.map_gender(R.map_marital_status(df)).collect()
    assert [(r[0], r[1]) for r in out] == [("Married", "Male"), ("Single", "Female"), ("Unknown", "N/A"), ("Unknown", "N/A")]


def test_full_name_skips_nulls(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b"), ("", "b"), (None, None)], "first_name string, last_name string")
    assert [r.full_name for r in R.full_name(df).collect()] == ["a b", "b", " b", ""]


def test_flag_active(spark):
    df = spark.createDataFrame([("2024-01-05",), ("nope",), (None,)], "cst_create_date string")
    assert [r.is_active for r in R.flag_active(df).collect()] == [1, 0, 0]


def test_flag_current_marks_newest_only(spark):
    rows = [("1", "k", "a", "b", "M", "F", d) for d in ("2021-01-01", "2022-01-01", "2020-05-05")]
    out = R.flag_current(spark.createDataFrame(rows, CUST)).collect()
    assert sorted((r.cst_create_date, r.is_current) for r in out) == [("2020-05-05", 0), ("2021-01-01", 0), ("2022-01-01", 1)]


def test_tag_source_layer_target(spark):
    df = spark.createDataFrame([("CRM",)], "source_system string")
    assert R.tag_source_layer(df).first().asDict() == {"source_system": "CRM", "source_layer": "bronze"}
    assert R.tag_source_layer(df, target="source_system").first().source_system == "bronze"


def test_drop_blank(spark):
    df = spark.createDataFrame([(None, " "), ("", None), ("a", None), (" ", "b")], "first_name string, last_name string")
    assert R.drop_blank(df, ["first_name", "last_name"]).count() == 2


def test_rules_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("1", "k", " A ", "b", "m", "f", "2024-01-01")], CUST)
    from lakestrata.plans.silver import refine_customers

    plan = refine_customers(df.withColumn("source_file", F.lit("x")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
