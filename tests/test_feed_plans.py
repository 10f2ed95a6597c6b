"""What the feed queries read and shuffle."""

from __future__ import annotations

import os

import pytest

from shelfscope.operators import feed
from shelfscope.plans import feed as plans
from shelfscope.sources.readers import read_feed


def scans(df) -> list[str]:
    """Pushed filters of each scan that reads whole lines."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan" in line and "brand" in line]


def test_reloaded_files_lose_only_their_copies(spark, small_dir):
    raw = read_feed(spark, small_dir)
    current = feed.current_files(raw)
    assert {r.reloaded for r in current.collect()} == {True, False}
    got = feed.current_lines(raw)
    plain = feed.distinct_lines(raw.join(current, "file_id", "left_semi"))
    assert got.count() == plain.count() == got.select(*feed.LINE_KEY).distinct().count()
    assert got.exceptAll(plain.select(*got.columns)).isEmpty()


def test_lines_stay_where_they_were_read(spark, small_dir):
    """Also where Spark takes the tables for too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = feed.current_lines(read_feed(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("query", [plans.rolling_3m_of_dir, plans.monthly_anomaly_counts_of_dir])
def test_countries_are_not_shuffled(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "hashpartitioning(sku" in line]
    assert moved and not any("country" in line for line in moved)


def test_subtotals_are_not_made_from_codes(spark, small_dir):
    plan = plans.hierarchy_rollup_of_dir(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "hashpartitioning" in line and "grouping_id" in line]
    assert moved and not any("sku" in line for line in moved)


def test_filters_reach_the_scan(spark, small_dir):
    curated = plans.FeedModel.from_dir(spark, small_dir).curated
    month = scans(curated.where("period = '2026-01'"))
    assert month and all("EqualTo(period,2026-01)" in s for s in month)
    code = scans(feed.sku_history(curated, "000000"))
    assert code and all("StringContains(sku,000000)" in s for s in code)


@pytest.mark.parametrize("query", [plans.top_products_of_dir, plans.category_mix_of_dir, plans.model_reconciliation_of_dir])
def test_delivered_files_are_read_once(spark, small_dir, query):
    files = query(spark, small_dir).inputFiles()
    assert files and not any(os.path.basename(small_dir) in f and "snapshot_feed" in f for f in files)
