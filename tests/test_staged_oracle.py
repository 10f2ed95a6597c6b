"""Staged-pair queries against reference SQL run in DuckDB, on two folders."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from shelfscope.plans import staged as plans
from shelfscope.plans import staged_sql as sql

CASES = [
    (plans.wide_of_dir, sql.SALES_WIDE_STACK_SQL),
    (plans.norm_of_dir, sql.SALES_WIDE_NORM_SQL),
    (plans.fact_of_dir, sql.FACT_SALES_SQL),
    (plans.dim_product_of_dir, sql.DIM_PRODUCT_SQL),
    (plans.comparison_of_dir, sql.SALES_COMPARISON_SQL),
    (plans.key_audit_of_dir, sql.KEY_AUDIT_SQL),
    (plans.duplicate_keys_of_dir, sql.DUPLICATE_KEYS_SQL),
    (plans.multi_sku_rows_of_dir, sql.MULTI_SKU_ROWS_SQL),
    (plans.multi_sku_counts_of_dir, sql.MULTI_SKU_COUNTS_SQL),
    (plans.fd_violations_of_dir, sql.FD_VIOLATIONS_SQL),
    (plans.attribute_drift_of_dir, sql.ATTRIBUTE_DRIFT_SQL),
    (plans.drift_summary_of_dir, sql.DRIFT_SUMMARY_SQL),
    (plans.grain_violations_of_dir, sql.GRAIN_VIOLATIONS_SQL),
    (plans.amount_formats_of_dir, sql.AMOUNT_FORMAT_AUDIT_SQL),
    (plans.anomaly_counts_of_dir, sql.ANOMALY_COUNTS_SQL),
    (plans.new_disappeared_of_dir, sql.NEW_DISAPPEARED_PRODUCTS_SQL),
    (plans.star_of_dir, sql.STAR_VIEW_SQL),
    (plans.top_products_of_dir, sql.TOP_PRODUCTS_SQL),
    (plans.brand_performance_of_dir, sql.BRAND_PERFORMANCE_SQL),
    (plans.collection_performance_of_dir, sql.COLLECTION_PERFORMANCE_SQL),
    (plans.hierarchy_rollup_of_dir, sql.HIERARCHY_ROLLUP_SQL),
    (plans.country_share_of_dir, sql.COUNTRY_SHARE_SQL),
    (plans.assortment_churn_of_dir, sql.ASSORTMENT_CHURN_SQL),
    (plans.missing_attributes_of_dir, sql.MISSING_ATTRIBUTES_SQL),
    (plans.schema_audit_of_dir, sql.SNAPSHOT_SCHEMA_AUDIT_SQL),
    (plans.sku_history_of_dir, sql.SKU_HISTORY_SQL),
    (plans.sku_lookup_of_dir, sql.SKU_LOOKUP_SQL),
    (plans.run_monthly_close, sql.MONTHLY_CLOSE_RUN_SQL),
    (plans.run_model_reconciliation_job, sql.MODEL_RECONCILIATION_SQL),
    (plans.run_snapshot_audit_job, sql.SNAPSHOT_AUDIT_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, reference):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir), duck(data_dir, reference))
