"""Sketch-based figures against exact answers, and code links against a
brute-force union-find over the same cells."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

from conftest import duck
from pyspark.sql import functions as F

from shelfscope.plans import feed as plans
from shelfscope.plans.staged import StagedModel


def test_approx_distinct_within_bound(spark, small_dir):
    got = {(r.period, r.country): r.skus_est for r in plans.approx_distinct_of_dir(spark, small_dir).collect()}
    fact = plans.FeedModel.from_dir(spark, small_dir).fact.where(F.col("sales_amount").isNotNull())
    exact = {
        (r.period, r.country): r.n
        for r in fact.groupBy("period", "country").agg(F.count_distinct("sku").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, small_dir):
    got = plans.approx_quantiles_of_dir(spark, small_dir).collect()
    fact = plans.FeedModel.from_dir(spark, small_dir).fact.where(F.col("sales_amount").isNotNull())
    groups = defaultdict(list)
    for r in fact.select("period", "country", F.col("sales_amount").cast("double").alias("v")).collect():
        groups[(r.period, r.country)].append(r.v)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.period, r.country)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            # Tied values share the ranks from lo + 1 to hi; one of them must
            # lie within 1% of n (or one row, for groups under 100 rows).
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            slack = max(0.01 * n, 1.0)
            assert lo + 1 - slack <= q * n <= hi + slack


def test_heavy_skus_cover_every_heavy_code(spark, small_dir):
    got = {r.sku: r for r in plans.heavy_skus_of_dir(spark, small_dir).collect()}
    fact = plans.FeedModel.from_dir(spark, small_dir).fact
    counts = Counter(r.sku for r in fact.select("sku").collect())
    total = sum(counts.values())
    for sku, n in counts.items():
        if n > 0.01 * total:
            assert sku in got and abs(got[sku].rows_est - n) <= 0.02 * n
        if n <= 0.005 * total:
            assert sku not in got


def _cells(spark, data_dir):
    staged = StagedModel.from_dir(spark, data_dir)
    curated = plans.FeedModel.from_dir(spark, data_dir).curated
    rows = staged.prev.select("sku").union(staged.curr.select("sku")).union(curated.select("sku")).collect()
    return [r.sku for r in rows if r.sku is not None]


def test_link_components_match_union_find(spark, small_dir):
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cell in _cells(spark, small_dir):
        tokens = [t.strip(" ") for t in cell.split(";")]
        tokens = [t for t in tokens if t]
        for t in tokens:
            parent.setdefault(t, t)
        for t in tokens[1:]:
            a, b = find(tokens[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(set)
    for t in parent:
        members[find(t)].add(t)
    want = {t: (min(members[find(t)]), len(members[find(t)])) for t in parent}
    got = {r.sku: (r.component, r.component_size) for r in plans.link_components_of_dir(spark, small_dir).collect()}
    assert got == want


def test_identity_of_every_record(spark, small_dir):
    rows = plans.identity_of_dir(spark, small_dir).collect()
    by_code = defaultdict(set)
    for r in rows:
        by_code[r.sku.strip().upper()].add(r.product_id)
    assert all(len(products) == 1 for code, products in by_code.items() if set(code) != {"0"})
    assert len(by_code["000000"]) > 50
    staged = duck(small_dir, "SELECT DISTINCT trim(sku), name FROM snapshot_prev WHERE sku NOT LIKE '%;%' AND trim(sku) <> ''")
    assert set(staged) <= {(r.sku.strip(), r.name) for r in rows}


def test_identity_evidence(spark):
    """Records made up for the test: a rename, another spelling, another code
    with the same name, a bundle, and two products under a placeholder."""
    from shelfscope.operators.links import product_identity

    rows = [
        ("A1", "B", "Bag", "x", "2025-01"),
        ("a1 ", "B", "Bag new", "x", "2025-03"),
        ("Z9", "b", "BAG", "x", "2025-02"),
        ("A1; C3", "B", "Set", "x", "2025-02"),
        ("D4", "B", "Set", "x", None),
        ("000000", "B", "Hat", "x", "2025-01"),
        ("000000", "B", "Cap", "x", "2025-01"),
        ("E5", None, None, None, "2025-01"),
        ("E5", None, None, None, "2025-01"),
        (None, "B", "Bag", "x", "2025-01"),
    ]
    df = spark.createDataFrame(rows, "sku string, brand string, name string, category string, period string")
    got = product_identity(df).collect()
    product = {(r.sku.strip(), r.name): r.product_id for r in got}
    assert len(got) == 9
    assert product["A1", "Bag"] == product["a1", "Bag new"] == product["Z9", "BAG"] == product["A1", "Set"]
    assert len({product[k] for k in [("A1", "Set"), ("C3", "Set"), ("D4", "Set"), ("000000", "Hat"), ("000000", "Cap"), ("E5", None)]}) == 6


def test_components_of_long_chain_and_odd_rows(spark):
    """A chain of linked codes needs one round per hop; the answer must still
    be whole. Odd rows: a group with one code, a repeated membership, and a
    code that only ever appears alone."""
    from shelfscope.operators.links import connected_components

    chain = [(f"g{i:02d}", f"C{i:02d}") for i in range(24)] + [(f"g{i:02d}", f"C{i + 1:02d}") for i in range(24)]
    odd = [("solo", "LONE"), ("g00", "C00"), ("pair", "X2"), ("pair", "X1"), ("pair", "X1")]
    rows = chain + odd
    got = dict(
        (r["sku"], r["component"])
        for r in connected_components(spark.createDataFrame(rows, "group string, sku string")).collect()
    )

    parent: dict[str, str] = {}

    def find(x: str) -> str:
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_group = defaultdict(list)
    for g, s in rows:
        by_group[g].append(s)
        find(s)
    for members in by_group.values():
        for s in members[1:]:
            a, b = find(members[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    smallest: dict[str, str] = {}
    for s in parent:
        r = find(s)
        smallest[r] = min(smallest.get(r, s), s)
    want = {s: smallest[find(s)] for s in parent}
    assert got == want
    assert got["C24"] == "C00" and got["LONE"] == "LONE" and got["X2"] == "X1"
