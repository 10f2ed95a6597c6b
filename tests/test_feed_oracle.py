"""Delivered-feed queries against reference SQL run in DuckDB, on two folders."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from shelfscope.plans import feed as plans
from shelfscope.plans import feed_sql as sql

CASES = [
    (plans.run_feed_ingest_job, sql.FEED_INGEST_JOB_SQL),
    (plans.quarantine_of_dir, sql.FEED_QUARANTINE_SQL),
    (plans.load_audit_of_dir, sql.FEED_LOAD_AUDIT_SQL),
    (plans.version_changes_of_dir, sql.FEED_VERSION_CHANGES_SQL),
    (plans.fact_of_dir, sql.FEED_FACT_SALES_SQL),
    (plans.dim_product_of_dir, sql.FEED_DIM_PRODUCT_SQL),
    (plans.dim_product_history_of_dir, sql.DIM_PRODUCT_HISTORY_SQL),
    (plans.coverage_of_dir, sql.DIVISION_FILE_COVERAGE_SQL),
    (plans.column_fill_of_dir, sql.FEED_COLUMN_FILL_SQL),
    (plans.key_audit_of_dir, sql.FEED_KEY_AUDIT_SQL),
    (plans.duplicate_keys_of_dir, sql.FEED_DUPLICATE_KEYS_SQL),
    (plans.fd_violations_of_dir, sql.FEED_FD_VIOLATIONS_SQL),
    (plans.multi_sku_counts_of_dir, sql.FEED_MULTI_SKU_COUNTS_SQL),
    (plans.grain_violations_of_dir, sql.FEED_GRAIN_VIOLATIONS_SQL),
    (plans.model_reconciliation_of_dir, sql.FEED_MODEL_RECONCILIATION_SQL),
    (plans.missing_attributes_of_dir, sql.FEED_MISSING_ATTRIBUTES_SQL),
    (plans.sku_history_of_dir, sql.FEED_SKU_HISTORY_SQL),
    (plans.snapshot_export_of_dir, sql.PERIOD_SNAPSHOT_EXPORT_SQL),
    (plans.star_of_dir, sql.FEED_STAR_VIEW_SQL),
    (plans.top_products_of_dir, sql.FEED_TOP_PRODUCTS_SQL),
    (plans.hierarchy_rollup_of_dir, sql.FEED_HIERARCHY_ROLLUP_SQL),
    (plans.division_share_of_dir, sql.DIVISION_COUNTRY_SHARE_SQL),
    (plans.category_mix_of_dir, sql.CATEGORY_MIX_SQL),
    (plans.monthly_comparison_of_dir, sql.MONTHLY_PERIOD_COMPARISON_SQL),
    (plans.monthly_anomaly_counts_of_dir, sql.MONTHLY_ANOMALY_COUNTS_SQL),
    (plans.monthly_new_disappeared_of_dir, sql.MONTHLY_NEW_DISAPPEARED_PRODUCTS_SQL),
    (plans.rolling_3m_of_dir, sql.ROLLING_3M_SALES_SQL),
    (plans.yoy_brand_growth_of_dir, sql.YOY_BRAND_GROWTH_SQL),
    (plans.sku_lifecycle_of_dir, sql.SKU_LIFECYCLE_SQL),
    (plans.assortment_churn_of_dir, sql.MONTHLY_ASSORTMENT_CHURN_SQL),
    (plans.launch_cohorts_of_dir, sql.LAUNCH_COHORTS_SQL),
    (plans.seasonality_of_dir, sql.SEASONALITY_INDEX_SQL),
    (plans.sales_outliers_of_dir, sql.SALES_OUTLIERS_SQL),
    (plans.brand_concentration_of_dir, sql.BRAND_CONCENTRATION_SQL),
    (plans.pareto_abc_of_dir, sql.PARETO_ABC_SQL),
    (plans.returns_report_of_dir, sql.RETURNS_REPORT_SQL),
    (plans.fx_latest_of_dir, sql.FX_LATEST_RATES_SQL),
    (plans.sales_usd_of_dir, sql.SALES_USD_SQL),
    (plans.country_share_usd_of_dir, sql.COUNTRY_SHARE_USD_SQL),
    (plans.brand_performance_usd_of_dir, sql.BRAND_PERFORMANCE_USD_SQL),
    (plans.variant_groups_of_dir, sql.SKU_VARIANT_GROUPS_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, reference):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duck(data_dir, reference))
