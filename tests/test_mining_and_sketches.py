import itertools
import os
import random
from collections import Counter

from martline.operators.mining import baskets, connected_groups, frequent_sets
from martline.operators.sketches import heavy_hitters


def test_frequent_sets_match_brute_force(spark):
    data = [("o1", "a"), ("o1", "b"), ("o1", "c"), ("o2", "a"), ("o2", "b"), ("o3", "a"),
            ("o3", "b"), ("o3", "c"), ("o4", "c"), ("o4", "c"), ("o5", None)]
    lines = spark.createDataFrame(data, "order_id string, product_id string")
    b = baskets(lines, "order_id", "product_id")
    n = b.count()
    got = {tuple(r["items"]): r["baskets"] for r in frequent_sets(b, 2, n).collect()}
    sets = [set(x for o, x in data if o == k and x) for k in sorted({o for o, _ in data})]
    want = Counter()
    for s in sets:
        for size in range(1, len(s) + 1):
            for combo in itertools.combinations(sorted(s), size):
                want[combo] += 1
    assert got == {k: v for k, v in want.items() if v >= 2}


def test_connected_groups_follow_chains(spark):
    edges = spark.createDataFrame([("c3", "x"), ("c2", "x"), ("c2", "y"), ("c9", "y"),
                                   ("c5", "z")], "id string, link string")
    got = {r["id"]: r["group_id"] for r in connected_groups(edges, "id", "link").collect()}
    assert got == {"c2": "c2", "c3": "c2", "c9": "c2", "c5": "c5"}


def test_heavy_hitters_error_bound(spark):
    values = ["hot"] * 300 + ["warm"] * 50 + [f"v{i}" for i in range(650)]
    df = spark.createDataFrame([(v,) for v in values], "p string").repartition(4)
    got = {r["p"]: r["count"] for r in heavy_hitters(df, "p", 20).collect()}
    n = len(values)
    assert 300 - n / 21 <= got["hot"] <= 300
    assert 50 - n / 21 <= got.get("warm", 0) <= 50
