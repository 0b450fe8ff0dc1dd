"""The hot-key-safe neighbour and latest-flag operators agree with plain windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakestrata.operators.sequences import is_greatest_in_key, with_neighbours


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randint(0, 30)}", i, rng.randint(0, 5)) for i in range(2000)]
    rows += [(None, 5000 + i, i) for i in range(5)]
    return spark.createDataFrame(rows, "k string, t int, v int")


@pytest.mark.parametrize("direction", ["prev", "next"])
def test_neighbours_match_lag_and_lead(spark, skewed, direction):
    fn = F.lag if direction == "prev" else F.lead
    w = Window.partitionBy("k").orderBy("t")
    expected = skewed.select(
        "*", fn("v").over(w).alias(f"{direction}_v"), fn(F.lit(True)).over(w).isNotNull().alias(f"{direction}_exists")
    )
    got = with_neighbours(skewed, ["k"], ["t"], ["v"], direction, partitions=7)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_hot_key_is_split_over_partitions(spark, skewed):
    ranged = skewed.repartitionByRange(7, "k", "t").withColumn("p", F.spark_partition_id())
    assert ranged.filter(F.col("k") == "hot").select("p").distinct().count() > 1


def test_latest_flag_is_one_per_key_with_exact_ties(spark, skewed):
    doubled = skewed.unionAll(skewed)
    flagged = is_greatest_in_key(doubled, ["k"], [F.col("v"), F.col("t")], "f")
    assert flagged.count() == doubled.count()
    assert flagged.groupBy("k").agg(F.sum("f").alias("s")).filter("s != 1").count() == 0
    best = {r.k: (r.v, r.t) for r in flagged.filter("f = 1").collect()}
    exp = {r.k: (r.v, r.t) for r in skewed.groupBy("k").agg(F.max(F.struct("v", "t")).alias("m")).select("k", "m.v", "m.t").collect()}
    assert best == exp
