"""Golden customers, forecasts and the bus matrix, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakestrata.operators.bus import Process, bus_matrix
from lakestrata.operators.matching import golden_customers
from lakestrata.operators.snapshots import forecast_monthly, monthly_snapshot
from lakestrata.plans import jobs


def day(text):
    return text and dt.date.fromisoformat(text)


def test_golden_customer_takes_the_newest_known_values(spark):
    rows = [
        ("m", "2", "old", "name", "Male", day("1980-01-01"), "Germany", day("2020-01-01")),
        ("m", "10", None, "new", "N/A", None, None, day("2024-01-01")),
        ("m", "9", "later", "id", "Female", None, "France", day("2024-01-01")),
        ("m", "1", "undated", "x", "Male", day("1990-01-01"), "Spain", None),
        ("n", "7", None, None, "N/A", None, None, None),
    ]
    members = spark.createDataFrame(
        rows, "master_id string, cst_id string, first_name string, last_name string, gender string, birth_date date, country string, create_date date"
    )
    got = {r.master_id: tuple(r)[1:] for r in golden_customers(members).collect()}
    assert got == {"m": (4, None, "new", "Female", day("1980-01-01"), "France"), "n": (1, None, None, "N/A", None, None)}


def test_merged_customers_keep_every_line(spark, sf_mid):
    got = {r.master_id: r for r in jobs.merge_duplicate_customers(spark, sf_mid).collect()}
    master = {r.cst_id: r.cluster_id for r in jobs.resolve_duplicate_customers(spark, sf_mid).collect()}
    ids = [r.cst_id for r in jobs.build_dim_customers(spark, sf_mid).collect() if r.cst_id is not None]
    members, lines, amounts = Counter(master.get(i, i) for i in ids), Counter(), defaultdict(int)
    known = set(ids)
    for s in jobs.refine_sales_details(spark, sf_mid).collect():
        owner = master.get(s.sls_cust_id, s.sls_cust_id) if s.sls_cust_id in known else None
        lines[owner] += 1
        amounts[owner] += s.sls_sales or 0
    assert max(members.values()) > 1
    assert {k: (r.members, r.order_lines, r.sales_amount) for k, r in got.items()} == {
        k: (members[k], lines[k], amounts[k]) for k in [*members, None]
    }


SOLD = "who string, day date, order string, n int"


def test_snapshot_starts_at_the_first_month(spark):
    rows = [("a", day("2023-11-05"), "1", 5), ("a", day("2024-02-01"), "2", None), ("b", day("2024-05-01"), "3", 1), ("c", None, "4", 9)]
    args = ("who", "day", "order", "n", day("2024-01-01"), day("2024-03-01"))
    got = sorted(map(tuple, monthly_snapshot(spark.createDataFrame(rows, SOLD), *args).collect()))
    assert got == [("a", day("2024-01-01"), 0, 0, 5, 2), ("a", day("2024-02-01"), 1, 0, 5, 0), ("a", day("2024-03-01"), 0, 0, 5, 1)]
    assert monthly_snapshot(spark.createDataFrame([], SOLD), *args).count() == 0


def test_forecast_is_a_fading_mean_of_earlier_months(spark):
    cutoff = day("2024-04-01")
    rows = [("a", day("2024-01-31"), "1", 8), ("a", day("2024-03-01"), "2", 3), ("a", day("2024-03-31"), "2", 1), ("b", day("2024-03-02"), "3", -4), ("c", day("2024-02-02"), "3", None)]
    later = [("a", cutoff, "9", 1000), ("new", cutoff, "9", 5), ("a", None, "9", 7)]

    def forecast(rows):
        df = forecast_monthly(spark.createDataFrame(rows, SOLD), "who", "day", "n", cutoff, months=2, half_life=1)
        return {(r.who, str(r.month)): r.forecast_units for r in df.collect()}

    got = forecast(rows)
    assert got["a", "2024-04-01"] == got["a", "2024-05-01"] == pytest.approx((4 + 0 / 2 + 8 / 4) / (1 + 1 / 2 + 1 / 4))
    assert len(got) == 6 and got["b", "2024-04-01"] == got["c", "2024-04-01"] == 0
    assert forecast(rows[::-1] + later) == got


def test_forecast_beats_last_years_months(spark, sf_mid):
    units = Counter()
    for s in jobs.refine_sales_details(spark, sf_mid).collect():
        if s.sls_order_dt:
            units[s.sls_prd_key, s.sls_order_dt.replace(day=1)] += s.sls_quantity or 0
    got = jobs.demand_forecast(spark, sf_mid).collect()
    assert {r.prd_code for r in got} == {p for p, month in units if month < jobs.FORECAST_FROM} and len({(r.prd_code, r.month) for r in got}) == len(got)
    ours = sum((r.forecast_units - units[r.prd_code, r.month]) ** 2 for r in got)
    last_year = sum((units[r.prd_code, r.month.replace(year=r.month.year - 1)] - units[r.prd_code, r.month]) ** 2 for r in got)
    assert ours < last_year


def test_bus_matrix_of_empty_and_unknown(spark):
    rows = spark.createDataFrame([("1", "x"), ("1", None), ("9", "x"), (None, "x")], "a string, b string")
    members = spark.createDataFrame([("1",), ("1",), ("2",), (None,)], "id string")
    processes = {"p": Process(rows, {"d": F.col("a"), "e": F.col("b")}), "none": Process(rows.limit(0), {"d": F.col("a")})}
    got = sorted(map(tuple, bus_matrix(processes, {"d": (members, "id"), "e": (members, "id")}).collect()))
    assert got == [("none", "d", 0, 0, 0), ("p", "d", 4, 2, 1), ("p", "e", 4, 0, 0)]
    with pytest.raises(ValueError, match="not described"):
        bus_matrix(processes, {"d": (members, "id")})
