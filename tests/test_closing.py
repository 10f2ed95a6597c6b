"""Closing months, the dashboard's tables and explanations of their figures:
against reference SQL, and by the laws that link them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import as_bag, assert_same_rows, duck
from shelfscope.plans import closing, closing_sql as sql
from shelfscope.plans.feed import FeedModel
from shelfscope.sources.readers import read_feed, read_fx
from shelfscope.sources.tables import read_table

CASES = [
    (closing.correction_list_of_dir, sql.CORRECTION_LIST_SQL),
    (closing.sales_bridge_of_dir, sql.SALES_BRIDGE_SQL),
    (closing.sales_as_known_of_dir, sql.SALES_AS_KNOWN_SQL),
    (closing.change_drivers_of_dir, sql.CHANGE_DRIVERS_SQL),
    (closing.category_restatement_of_dir, sql.CATEGORY_RESTATEMENT_SQL),
    (closing.assortment_causes_of_dir, sql.ASSORTMENT_CAUSES_SQL),
    (closing.monthly_close_of_dir, sql.MONTHLY_CLOSE_SQL),
    (closing.dashboard_of_dir, sql.DASHBOARD_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, reference):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duck(data_dir, reference))


def test_a_month_closed_alone_equals_the_same_month_closed_with_others(spark, small_dir, tmp_path):
    curated = FeedModel.from_dir(spark, small_dir).curated.where(F.col("period").between("2025-03", "2025-07"))
    months = ["2025-05", "2025-06", "2025-07"]
    both, alone = str(tmp_path / "both"), str(tmp_path / "alone")
    rows = {r.period: r for r in closing.close_months(curated, months, both).collect()}
    (single,) = closing.close_months(curated, ["2025-06"], alone).collect()
    assert single == rows["2025-06"] and single.products > 0
    assert rows["2025-06"].rows_m == rows["2025-07"].rows_m_1
    assert all(r.pairs == r.n_declines + r.n_increases + r.n_new + r.n_disappeared + r.n_stable for r in rows.values())

    stored = lambda root, name: as_bag(spark.read.parquet(f"{root}/{name}").where("period = '2025-06'").collect())
    tables = ("dim_product", "sales_comparison", "findings")
    for name in tables:
        assert stored(alone, name) == stored(both, name) != []
    before = {name: spark.read.parquet(f"{both}/{name}").count() for name in tables}
    closing.close_months(curated, ["2025-06"], both)  # again: replaces the month, adds nothing
    assert {name: spark.read.parquet(f"{both}/{name}").count() for name in tables} == before

    # A month whose rows are all gone keeps none of its earlier ones.
    (gone,) = closing.close_months(curated.where("period < '2025-05'"), ["2025-06"], both).collect()
    assert (gone.rows_m, gone.pairs) == (0, 0)
    assert all(stored(both, name) == [] for name in tables)
    assert spark.read.parquet(f"{both}/sales_comparison").where("period = '2025-05'").count() > 0


def test_a_failed_refresh_leaves_the_dashboard_readable(spark, small_dir, tmp_path):
    root = str(tmp_path / "dashboard")
    raw, rates = read_feed(spark, small_dir).where("period < '2025-04'"), read_fx(spark, small_dir)
    first = as_bag(closing.refresh_dashboard(spark, raw, rates, root).collect())
    names = ["headline", "fact_sales", "dim_product", "best_sellers", "brand_performance", "flagged_products", "data_quality"]
    sizes = {name: read_table(spark, os.path.join(root, name)).count() for name in names}
    assert min(sizes.values()) > 0
    broken = rates.withColumn("units_per_usd", F.raise_error(F.lit("no rates")).cast("double"))
    with pytest.raises(Exception, match="no rates"):
        closing.refresh_dashboard(spark, raw, broken, root)
    assert {name: read_table(spark, os.path.join(root, name)).count() for name in names} == sizes
    assert as_bag(closing.refresh_dashboard(spark, raw, rates, root).collect()) == first


def test_last_known_sales_and_the_bridge_end_at_the_fact(spark, small_dir):
    fact = FeedModel.from_dir(spark, small_dir).fact.groupBy("period", "country").agg(F.sum("sales_amount").alias("s")).collect()
    totals = {(r.period, r.country): r.s for r in fact}
    known = {}
    for r in sorted(closing.sales_as_known_of_dir(spark, small_dir).collect(), key=lambda r: r.known_month):
        known[r.period, r.country] = r.sales
    assert known == totals
    for r in closing.sales_bridge_of_dir(spark, small_dir).collect():
        assert r.delivered - r.quarantined - r.no_sku + r.split_surplus == r.reported == totals[r.period, r.country]


def test_change_drivers_add_up(spark, small_dir):
    for r in closing.change_drivers_of_dir(spark, small_dir).collect():
        parts = (r.new_usd, r.disappeared_usd, r.continuing_usd, r.fx_usd)
        if None not in parts:
            assert sum(parts) == pytest.approx(r.curr_usd - r.prev_usd, rel=1e-9, abs=1e-3)
