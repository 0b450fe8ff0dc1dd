"""Cases that only show with many files, long chains, long lines or quoted text."""

import datetime as dt

from pyspark.sql import functions as F
from lakestrata.functions.dates import parse_compact_date, parse_loose_date
from lakestrata.functions.text import parse_integer
from lakestrata.operators.components import connected_components
from lakestrata.streaming.feed import dedupe_change_feed


def test_feed_of_many_files_keeps_every_change_across_restarts(spark, tmp_root):
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(hours=i)) for i in range(1200)]
    rows += rows[::7]  # delivered twice
    df = spark.createDataFrame(rows, "change_id long, arrived_at timestamp").repartition(40, "change_id")
    df.write.parquet(f"{tmp_root}/in")
    for _ in range(2):
        dedupe_change_feed(spark, f"{tmp_root}/in", df.schema, f"{tmp_root}/out", f"{tmp_root}/ck", max_files_per_trigger=10)
    df.limit(50).write.mode("append").parquet(f"{tmp_root}/in")
    dedupe_change_feed(spark, f"{tmp_root}/in", df.schema, f"{tmp_root}/out", f"{tmp_root}/ck")
    assert sorted(r.change_id for r in spark.read.parquet(f"{tmp_root}/out").collect()) == list(range(1200))


def test_long_chain_is_one_component(spark):
    edges = spark.range(999).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    alone = spark.createDataFrame([(5000, 5000), (None, 1)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges.unionByName(alone)).collect()}
    assert got == {i: 0 for i in range(1000)} | {5000: 5000}


def test_trailing_line_breaks_are_no_digits(spark):
    row = spark.createDataFrame([("20240105\n", "12\n", "2024-01-05 a\nb")], "d string, n string, t string").select(
        parse_compact_date("d"), parse_integer("n"), parse_loose_date("t")
    )
    assert tuple(row.first()) == (None, None, dt.date(2024, 1, 5))
