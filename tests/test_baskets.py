"""Products that are bought together, against counting every pair."""

import random
from collections import Counter
from itertools import combinations

from lakestrata.operators.baskets import items_together


def test_pairs_of_small_and_large_orders(spark):
    rng = random.Random(7)
    orders = {i: {f"p{rng.randrange(30)}" for _ in range(rng.randint(1, 5))} for i in range(80)}
    orders["large"] = {f"p{i}" for i in range(150)}
    rows = [(str(o), x) for o, items in orders.items() for x in items] * 2 + [(None, "p1"), ("1", None)]
    together = Counter(pair for items in orders.values() for pair in combinations(sorted(items), 2))
    alone = Counter(x for items in orders.values() for x in items)
    df = spark.createDataFrame(rows, "o string, x string")
    for block in (512, 20):
        got = {(r.item_a, r.item_b): r for r in items_together(df, "o", "x", block).collect()}
        assert {pair: r.together for pair, r in got.items()} == together
        for (a, b), r in got.items():
            assert (r.groups_a, r.groups_b) == (alone[a], alone[b])
            assert abs(r.lift - together[a, b] * len(orders) / (alone[a] * alone[b])) < 1e-9
