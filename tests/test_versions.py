"""Tables that change by runs and buckets, the as-of join, and runs of a whole warehouse."""

import bisect
import datetime as dt
import random
import re
from collections import Counter

import pytest

from lakestrata.operators.asof import with_latest_version
from lakestrata.plans import incremental as I
from lakestrata.plans import jobs
from lakestrata.sources.catalog import Layers, create_layers


@pytest.fixture()
def layers(spark, tmp_root, request):
    name = "".join(c if c.isalnum() else "_" for c in request.node.name).lower()
    made = Layers(root=f"{tmp_root}/w", monitoring=f"m_{name}", bronze=f"b_{name}", silver=f"s_{name}", gold=f"g_{name}")
    create_layers(spark, made)
    return made


def test_latest_version_of_a_busy_key(spark):
    rng = random.Random(4)
    starts = {k: sorted(rng.sample(range(1000), n)) for k, n in (("busy", 60), ("a", 1), ("b", 3), ("none", 0))}
    versions = [(k, s, f"{k}{s}") for k, found in starts.items() for s in found] + [(None, 1, "x"), ("b", None, "first")]
    rows = [("busy", rng.choice([500, rng.randrange(-50, 1050)])) for _ in range(900)]
    rows += [(rng.choice(["a", "b", "none", None]), rng.choice([None, rng.randrange(1000)])) for _ in range(100)]

    def expected(key, at):
        if at is None or key is None:
            return None
        i = bisect.bisect_right(starts[key], at)
        return f"{key}{starts[key][i - 1]}" if i else "first" if key == "b" else None

    asked = spark.createDataFrame(rows, "key string, at int").repartition(3)
    held = spark.createDataFrame(versions, "key string, since int, label string")
    got = with_latest_version(asked, held, {"key": "key"}, "at", "since", ["label"], "version", partitions=7)
    assert Counter((r.key, r.at, r.version and r.version.label) for r in got.collect()) == Counter((k, a, expected(k, a)) for k, a in rows)


def test_lines_belong_to_the_customer_version_of_their_day(spark, sf_small):
    got = jobs.dim_customers_history(spark, sf_small).collect()
    held = {}
    for v in jobs.version_history(spark, sf_small).collect():
        held.setdefault(v.cst_id, []).append(v)
    lines, amounts = Counter(), Counter()
    for s in jobs.refine_sales_details(spark, sf_small).collect():
        end = s.sls_order_dt and dt.datetime.combine(s.sls_order_dt + dt.timedelta(days=1), dt.time())
        found = [v.change_id for v in held.get(s.sls_cust_id, []) if end and v.valid_from < end and (not v.valid_to or v.valid_to >= end)]
        assert len(found) <= 1
        lines[found[0] if found else None] += 1
        amounts[found[0] if found else None] += s.sls_sales or 0
    assert {r.change_id: (r.order_lines, r.sales_amount) for r in got} == {
        i: (lines[i], amounts[i]) for i in [None, *(v.change_id for found in held.values() for v in found)]
    }
    assert len({r.customer_key for r in got}) == len(got)
    unknown = [r for r in got if r.customer_key == -1]
    assert [(r.first_name, r.cst_id, r.valid_from) for r in unknown] == [("n/a", None, None)]
