"""Jobs and queries over the delivered monthly feed.

``FeedModel`` wires the feed operators lazily from the raw delivered rows:
current lines, curated rows, token rows, the long fact and the product
dimension. Jobs store their tables under a root folder and read them back,
so later steps scan stored data and a rerun replaces every table.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import approx, feed, fx, links, monthly, skew
from shelfscope.operators import audit as staged_audit
from shelfscope.plans.staged import StagedModel
from shelfscope.schema import COUNTRIES
from shelfscope.sources.readers import read_feed, read_fx
from shelfscope.sources.tables import source_root, write_table

STAR_ATTRS = ["brand", "name", "category", "collection"]


class FeedModel:
    """The curated feed and its star schema, as lazy DataFrames."""

    def __init__(self, raw: DataFrame):
        self.raw = raw

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "FeedModel":
        return cls(read_feed(spark, data_dir))

    @cached_property
    def lines(self) -> DataFrame:
        """Distinct lines of current files, malformed rows included."""
        return feed.current_lines(self.raw)

    @cached_property
    def curated(self) -> DataFrame:
        return feed.curated_rows(self.lines)

    @cached_property
    def quarantined(self) -> DataFrame:
        return feed.quarantined_rows(self.lines)

    @cached_property
    def tokens(self) -> DataFrame:
        return feed.token_rows(self.curated)

    @cached_property
    def fact(self) -> DataFrame:
        return feed.feed_fact(self.tokens)

    @cached_property
    def product(self) -> DataFrame:
        return feed.feed_dim_product(self.tokens)

    @cached_property
    def comparison(self) -> DataFrame:
        return monthly.monthly_comparison(self.tokens)

    @cached_property
    def presence(self) -> DataFrame:
        return monthly.sku_presence(self.tokens)

    @cached_property
    def star(self) -> DataFrame:
        return star_view(self.tokens, self.product)


def star_view(tokens: DataFrame, product: DataFrame, hot_share: float = skew.HOT_SHARE) -> DataFrame:
    """Fact rows with brand, name, category and collection of their SKU.

    Token rows join the dimension before the unpivot, a tenth of the fact's
    rows, and codes holding more than ``hot_share`` of them join through a
    bounded broadcast instead of piling into one shuffle partition.
    """
    counts = tokens.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
    hot = skew.hot_keys(counts, "sku", "n", hot_share)
    dim = product.select("sku", *STAR_ATTRS)
    slim = tokens.select("period", "division", "sku", *[c for c, _ in COUNTRIES])
    joined = skew.join_split_hot(slim, dim, "sku", hot)
    ids = ["period", "division", "sku", *STAR_ATTRS]
    labelled = joined.select(*ids, *[F.col(c).alias(label) for c, label in COUNTRIES])
    return labelled.unpivot(ids, [label for _, label in COUNTRIES], "country", "sales_amount").select(
        "period", "division", "sku", "country", "sales_amount", *STAR_ATTRS
    )


# Jobs: each writes its tables under ``root`` and returns a scan of the main one.

def feed_ingest_job(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Store the curated feed and its quarantine, both partitioned by period
    and division, replacing any earlier run. Returns the stored curated rows."""
    model = FeedModel(raw)
    # Both tables come from the same deduplicated lines; the cache saves the
    # second pass and is rebuilt from the source if an executor is lost.
    model.lines.persist()
    try:
        write_table(model.quarantined, os.path.join(root, "quarantine"), ["period", "division"])
        curated = write_table(model.curated, os.path.join(root, "curated"), ["period", "division"])
    finally:
        model.lines.unpersist()
    return curated.select(*feed.CURATED_COLUMNS)


def feed_model_job(spark: SparkSession, raw: DataFrame, root: str) -> dict[str, DataFrame]:
    """Ingest, then build the long fact and the product dimensions from the
    stored curated rows."""
    curated = feed_ingest_job(spark, raw, root)
    tokens = feed.token_rows(curated)
    out = {"curated": curated}
    out["fact_sales"] = write_table(feed.feed_fact(tokens), os.path.join(root, "fact_sales"), ["period"])
    out["dim_product"] = write_table(feed.feed_dim_product(tokens), os.path.join(root, "dim_product"))
    return out


def _root(spark: SparkSession, data_dir: str) -> str:
    return source_root(spark, "feed", data_dir)


def _model(spark: SparkSession, data_dir: str) -> FeedModel:
    return FeedModel.from_dir(spark, data_dir)


def _stored_model(spark: SparkSession, data_dir: str, query: str) -> FeedModel:
    """The model with its curated rows stored for a query that reads them several
    times, so that the delivered files are ingested once."""
    m = _model(spark, data_dir)
    m.curated = write_table(m.curated, os.path.join(_root(spark, data_dir), "curated_for", query))
    return m


# Query functions of (spark, data_dir).

def run_feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_ingest_job(spark, read_feed(spark, data_dir), _root(spark, data_dir))


def quarantine_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.quarantine_cells(read_feed(spark, data_dir))


def load_audit_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.load_audit(read_feed(spark, data_dir))


def version_changes_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.version_changes(read_feed(spark, data_dir))


def fact_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return write_table(m.fact, os.path.join(_root(spark, data_dir), "fact_sales"), ["period"]).select(*feed.FACT_COLUMNS)


def dim_product_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return write_table(m.product, os.path.join(_root(spark, data_dir), "dim_product"))


def dim_product_history_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return write_table(feed.dim_product_history(m.tokens), os.path.join(_root(spark, data_dir), "dim_product_history"))


def coverage_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.file_coverage(read_feed(spark, data_dir))


def column_fill_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.column_fill(_model(spark, data_dir).lines)


def key_audit_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_audit.key_audit(_model(spark, data_dir).curated, period="period")


def duplicate_keys_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_audit.duplicate_keys(_model(spark, data_dir).curated, period="period")


def fd_violations_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_audit.fd_violations(_model(spark, data_dir).curated, keys=("period", "sku"))


def multi_sku_counts_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.multi_sku_counts(_model(spark, data_dir).curated)


def grain_violations_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.grain_violations(_model(spark, data_dir).tokens)


def model_reconciliation_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _stored_model(spark, data_dir, "model_reconciliation")
    return feed.model_reconciliation(m.curated, m.tokens, m.fact)


def missing_attributes_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _stored_model(spark, data_dir, "missing_attributes")
    return feed.missing_attributes(m.tokens, m.product)


# The placeholder code is in every month, so the drill-down defaults to it.
DEFAULT_DRILL_SKU = "000000"


def sku_history_of_dir(spark: SparkSession, data_dir: str, sku: str = DEFAULT_DRILL_SKU) -> DataFrame:
    return feed.sku_history(_model(spark, data_dir).curated, sku)


def snapshot_export_of_dir(spark: SparkSession, data_dir: str, period: str = "2026-01") -> DataFrame:
    """Cut ``period`` and the month before into the staged layout, store the
    two months as separate tables and return both, labelled."""
    prev, curr = feed.period_snapshot(_model(spark, data_dir).curated, period)
    root = os.path.join(_root(spark, data_dir), "export", period)
    a = write_table(prev, os.path.join(root, "snapshot_prev"))
    b = write_table(curr, os.path.join(root, "snapshot_curr"))
    return a.unionByName(b)


def star_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the token rows once, then build the star view from that table:
    the hot-code count, the dimension and both join branches all scan it."""
    m = _model(spark, data_dir)
    root = _root(spark, data_dir)
    tokens = write_table(m.tokens, os.path.join(root, "tokens"), ["period"])
    star = star_view(tokens, feed.feed_dim_product(tokens))
    return write_table(star, os.path.join(root, "star_view"), ["period"]).select(*star.columns)


def top_products_of_dir(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    m = _stored_model(spark, data_dir, "top_products")
    return monthly.top_products(m.tokens, m.product, n)


def hierarchy_rollup_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _stored_model(spark, data_dir, "hierarchy_rollup")
    return monthly.hierarchy_rollup(m.tokens, m.product)


def division_share_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.division_country_share(_model(spark, data_dir).fact)


def category_mix_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _stored_model(spark, data_dir, "category_mix")
    return monthly.category_mix(m.tokens, m.product)


def monthly_comparison_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    # Months are brought together before each row becomes ten.
    comp = monthly.compare_pairs(monthly.month_pairs(_model(spark, data_dir).tokens).hint("rebalance", "period"))
    path = os.path.join(_root(spark, data_dir), "monthly_comparison")
    return write_table(comp, path, ["period"], gathered=True).select(*comp.columns)


def monthly_anomaly_counts_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_anomaly_counts(_model(spark, data_dir).comparison)


def monthly_new_disappeared_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _stored_model(spark, data_dir, "monthly_new_disappeared")
    return monthly.monthly_new_disappeared(m.comparison, m.product)


def rolling_3m_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.rolling_3m(_model(spark, data_dir).tokens)


def yoy_brand_growth_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _stored_model(spark, data_dir, "yoy_brand_growth")
    return monthly.yoy_brand_growth(m.tokens, m.product)


def sku_lifecycle_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.sku_lifecycle(_model(spark, data_dir).presence)


def assortment_churn_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.monthly_assortment_churn(_model(spark, data_dir).presence)


def launch_cohorts_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.launch_cohorts(_model(spark, data_dir).tokens)


def seasonality_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _stored_model(spark, data_dir, "seasonality")
    return monthly.seasonality_index(m.tokens, m.product)


def sales_outliers_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.sales_outliers(_model(spark, data_dir).tokens)


def anomaly_model_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.sales_anomaly_model(_model(spark, data_dir).tokens)


def name_drift_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.name_drift_timeline(_model(spark, data_dir).tokens)


def brand_concentration_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _stored_model(spark, data_dir, "brand_concentration")
    return monthly.brand_concentration(m.tokens, m.product)


def pareto_abc_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly.pareto_abc(_model(spark, data_dir).tokens)


def returns_report_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = StagedModel.from_dir(spark, data_dir)
    return monthly.returns_report(_model(spark, data_dir).fact, staged.fact)


def fx_latest_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.latest_rates(read_fx(spark, data_dir))


def _usd(spark: SparkSession, data_dir: str, m: FeedModel) -> DataFrame:
    return fx.sales_usd(m.fact, fx.latest_rates(read_fx(spark, data_dir)))


def sales_usd_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    usd = _usd(spark, data_dir, _model(spark, data_dir))
    return write_table(usd, os.path.join(_root(spark, data_dir), "sales_usd"), ["period"]).select(*usd.columns)


def country_share_usd_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.country_share_usd(_usd(spark, data_dir, _model(spark, data_dir)))


def brand_performance_usd_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _stored_model(spark, data_dir, "brand_performance_usd")
    return fx.brand_performance_usd(_usd(spark, data_dir, m), m.product)


def approx_distinct_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_skus(_model(spark, data_dir).fact)


def approx_quantiles_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_amount_quantiles(_model(spark, data_dir).fact)


def heavy_skus_of_dir(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    return approx.heavy_skus(_model(spark, data_dir).tokens, share)


def _all_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = StagedModel.from_dir(spark, data_dir)
    return (
        staged.prev.select("sku")
        .unionByName(staged.curr.select("sku"))
        .unionByName(_model(spark, data_dir).curated.select("sku"))
    )


def link_components_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.sku_link_components(_all_cells(spark, data_dir))


def variant_groups_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = StagedModel.from_dir(spark, data_dir)
    staged_tokens = staged.norm.where(F.trim(F.col("sku")) != "").select("sku")
    feed_tokens = _model(spark, data_dir).tokens.select("sku")
    return links.sku_variant_groups(staged_tokens.unionByName(feed_tokens))


def identity_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["sku", "brand", "name", "category"]
    feed_rows = _model(spark, data_dir).curated.select(*columns, "period")
    staged_rows = StagedModel.from_dir(spark, data_dir).wide.select(*columns, F.lit(None).cast("string").alias("period"))
    return links.product_identity(feed_rows.unionByName(staged_rows))