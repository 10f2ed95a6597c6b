"""Audits whose order matters, and drift that text normalisation decides."""

from __future__ import annotations

import unicodedata

from shelfscope.operators import audit, monthly, staged
from shelfscope.plans import staged as staged_plans
from shelfscope.schema import ATTRS

WIDE = "month_order int, month_label string, sku string, " + ", ".join(f"{a} string" for a in ATTRS)


def wide(spark, rows):
    """(month, sku, name) rows in an order of no use, over several partitions."""
    full = [(m, f"P{m:02d}", sku, "b", name, "c", "x", None) for m, sku, name in rows]
    full.sort(key=lambda r: hash((r[0] * 7919 % 31, str(r[2]), str(r[4]))))
    return spark.createDataFrame(full, WIDE).repartition(7)


def test_duplicates_come_by_number_then_month_and_code(spark):
    rows = [(m, sku, "n") for m in range(6) for k, sku in enumerate(["A", "B", None, "C"]) for _ in range(1 + (m + k) % 4)]
    got = [tuple(r) for r in audit.duplicate_keys(wide(spark, rows)).collect()]
    assert len(got) == 18
    assert got == sorted(got, key=lambda r: (-r[2], r[0], r[1] is None, r[1] or ""))


def test_worst_violation_comes_first(spark):
    rows = [(0, f"S{i}", f"name {k}") for i in range(40) for k in range(1 + i % 9)]
    got = [r.n_name for r in audit.fd_violations(wide(spark, rows)).collect()]
    assert got == sorted(got, reverse=True) and len(got) == 35 and got[0] == 9


def test_counts_come_by_month(spark):
    got = [r.month_label for r in audit.multi_sku_counts(wide(spark, [(m, "A; B", "n") for m in range(30)])).collect()]
    assert got == [f"P{m:02d}" for m in range(30)]


def test_history_comes_by_a_column_that_it_does_not_show(spark):
    # Labels descend while their order ascends, so sorting by what is shown would fail.
    rows = [(m, f"L{99 - m}", "A", "b", f"n{m}", "c", "x", None) for m in range(30)]
    history = staged.sku_history(spark.createDataFrame(rows[::-1], WIDE).repartition(7), "A")
    assert "month_order" not in history.columns
    assert [r.month_label for r in history.collect()] == [f"L{99 - m}" for m in range(30)]


def plain(text: str) -> str:
    return " ".join(unicodedata.normalize("NFC", text).casefold().split())


NAMES = {"case": ("Étui", "étui"), "form": ("Café", "Café"), "space": (" a  b", "a b "), "real": ("Ring", "Ring II"), "same": ("x", "x"), "none": (None, "x")}


def test_drift_beyond_spelling(spark):
    rows = [(m, sku, names[m]) for sku, names in NAMES.items() for m in (0, 1)]
    assert [(r.sku, r.n_name) for r in audit.normalized_attribute_drift(wide(spark, rows)).collect()] == [("real", 2)]


def test_drift_of_all_products_by_plain_counting(spark, small_dir):
    values = {}
    for r in staged_plans.StagedModel.from_dir(spark, small_dir).wide.select("sku", *ATTRS).collect():
        if r.sku is not None and r.sku.strip(" "):
            own = values.setdefault(r.sku, {a: set() for a in ATTRS})
            for a in ATTRS:
                own[a] |= {plain(r[a])} if r[a] is not None else set()
    want = {(sku, *[len(own[a]) for a in ATTRS]) for sku, own in values.items() if max(map(len, own.values())) > 1}
    got = staged_plans.normalized_drift_of_dir(spark, small_dir).select("sku", *[f"n_{a}" for a in ATTRS]).collect()
    assert {tuple(r) for r in got} == want and want


def test_name_changes_are_told_apart(spark):
    rows = [(sku, f"2025-0{m + 1}", name) for sku, names in NAMES.items() for m, name in enumerate(names)]
    rows += [("gap", "2025-01", "a"), ("gap", "2025-02", None), ("gap", "2025-05", "b"), ("real", "2025-02", "Ring I")]
    got = {tuple(r) for r in monthly.name_drift_timeline(spark.createDataFrame(rows, "sku string, period string, name string")).collect()}
    changed = {sku: (*NAMES[sku], "cosmetic") for sku in ("case", "form", "space")} | {"real": (*NAMES["real"], "renamed")}
    assert got == {(sku, "2025-02", *row) for sku, row in changed.items()} | {("gap", "2025-05", "a", "b", "renamed")}
