"""Approximate aggregates within their stated bounds; matching and profiling against
brute-force computations in plain Python."""

import math
from collections import Counter, defaultdict

from lakestrata.functions.text import strip_spaces
from lakestrata.operators import matching as M
from lakestrata.operators import sketches as SK
from lakestrata.plans import jobs
from lakestrata.session import source_table
from tests.oracle import duck


def test_approx_distinct_within_five_percent(spark, sf_mid):
    got = {r.month: (r.approx_customers, r.lines) for r in jobs.approx_distinct_customers(spark, sf_mid).collect()}
    exact = duck(sf_mid).execute("""
        SELECT date_trunc('month', try_strptime(trim(sls_order_dt, ' '), '%Y%m%d'))::DATE AS m,
               count(DISTINCT trim(sls_cust_id, ' ')), count(*)
        FROM sales_details WHERE regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}')
          AND try_strptime(trim(sls_order_dt, ' '), '%Y%m%d') IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for m, n, lines in exact:
        approx, got_lines = got[m]
        assert got_lines == lines
        assert abs(approx - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    values = defaultdict(list)
    for y, v in duck(sf_mid).execute("""
        SELECT year(try_strptime(trim(sls_order_dt, ' '), '%Y%m%d')), CAST(trim(sls_sales, ' ') AS BIGINT)
        FROM sales_details WHERE regexp_full_match(trim(sls_order_dt, ' '), '[0-9]{8}')
          AND try_strptime(trim(sls_order_dt, ' '), '%Y%m%d') IS NOT NULL
          AND regexp_full_match(trim(sls_sales, ' '), '[+-]?[0-9]+')""").fetchall():
        values[y].append(v)
    for r in jobs.approx_sales_quantiles(spark, sf_mid).collect():
        vs = sorted(values[r.year])
        assert r.n == len(vs)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * len(vs))
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vs)


def test_top_customers_bounds(spark, sf_mid):
    sales = source_table(spark, sf_mid, "sales_details")
    counts = Counter(r[0] for r in sales.select(strip_spaces("sls_cust_id")).collect())
    n = sum(counts.values())
    got = {r.cst_id: r.approx_lines for r in SK.top_customers(sales).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def _brute_clusters(records):
    """records: list of (id, keys). Union-find over every pair sharing a key."""
    parent = {i: i for i, _ in records}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in range(len(records)):
        for b in range(a + 1, len(records)):
            if set(k for k in records[a][1] if k) & set(k for k in records[b][1] if k):
                parent[find(records[a][0])] = find(records[b][0])
    groups = defaultdict(list)
    for i, _ in records:
        groups[find(i)].append(i)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            least = min(members, key=lambda s: (int(s), s))
            for m in members:
                out[m] = (least, len(members))
    return out


def test_resolve_duplicates_transitive_chain(spark):
    from pyspark.sql import functions as F

    rows = [("10", "a", None), ("2", "a", "b"), ("3", None, "b"), ("4", "c", None), ("5", None, None), ("6", "c", None)]
    df = spark.createDataFrame(rows, "cst_id string, k1 string, k2 string")
    got = {r.cst_id: (r.cluster_id, r.cluster_size) for r in M.resolve_duplicates(df, [F.col("k1"), F.col("k2")]).collect()}
    assert got == {"10": ("2", 3), "2": ("2", 3), "3": ("2", 3), "4": ("4", 2), "6": ("4", 2)}


def test_resolve_duplicate_customers_matches_brute_force(spark, sf_mid):
    dim = jobs.dim_customers_frame(spark, sf_mid).filter("customer_key <> -1").cache()
    keys = M.customer_match_keys(dim)
    recs = [(r[0], (r[1], r[2])) for r in dim.select("cst_id", keys[0], keys[1]).collect()]
    expected = _brute_clusters(recs)
    got = {r.cst_id: (r.cluster_id, r.cluster_size) for r in M.resolve_duplicate_customers(dim).collect()}
    assert got == expected and len(got) > 0
