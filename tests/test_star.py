"""Gold star schema laws: keys unique and resolved, counts and totals kept."""

import os

from pyspark.sql import functions as F

from lakestrata.operators import star as ST
from lakestrata.plans import jobs
from lakestrata.plans import warehouse as W
from lakestrata.plans.silver import refined
from lakestrata.session import source_table
from lakestrata.sources.catalog import Layers, create_layers, replace_table


def test_star_schema_keys_resolve_and_totals_are_kept(spark, sf_small, tmp_root):
    layers = Layers(root=os.path.join(tmp_root, "w"), silver="silver_star_test", gold="gold_star_test")
    create_layers(spark, layers)
    for t in W.SILVER_ORDER:
        replace_table(refined(source_table(spark, sf_small, t), t), f"{layers.silver}.{t}", layers)
    counts = {r.table_name: r.rows for r in W.build_star_schema(spark, layers).collect()}
    assert W.unresolved_fact_keys(spark, layers).count() == 0
    fact = spark.table(f"{layers.gold}.fact_sales")
    silver = spark.table(f"{layers.silver}.sales_details")
    assert counts["gold_star_test.fact_sales"] == silver.count()
    f = fact.agg(F.sum("sales_amount"), F.sum("quantity")).first()
    s = silver.agg(F.sum("sls_sales"), F.sum("sls_quantity")).first()
    assert tuple(f) == tuple(s)
    for dim, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")):
        d = spark.table(f"{layers.gold}.{dim}")
        assert d.select(key).distinct().count() == d.count()
        assert d.filter(F.col(key) == -1).count() == 1


def test_surrogate_keys_are_stable_and_resolve_collisions(spark):
    df = spark.createDataFrame([(str(i),) for i in range(500)], "k string")
    a = {r.k: r.sk for r in ST.assign_surrogate_keys(df, ["k"], "sk").collect()}
    b = {r.k: r.sk for r in ST.assign_surrogate_keys(df.repartition(7), ["k"], "sk").collect()}
    assert a == b and len(set(a.values())) == 500 and min(a.values()) >= 0


def test_dimension_joins_never_multiply_lines(spark, sf_small):
    lines, customers, products = jobs.star_frames(spark, sf_small)
    assert customers.groupBy("cst_id").count().filter("count > 1").count() == 0
    assert products.groupBy("prd_code").count().filter("count > 1").count() == 0
    assert lines.join(customers, "cst_id", "left").count() == lines.count()
