"""Jobs over the two staged months: model, compare, audit and reconcile.

``StagedModel`` wires the operators lazily from the two staged files, so a
query pays only for the tables it reads. The jobs store each table under a
root folder, overwriting earlier runs, and read the stored tables back for the
next step: a rerun, or a restart after a stop, replaces every table and adds
no rows.
"""

from __future__ import annotations

import os
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.text import is_valid_sku
from shelfscope.operators import audit, compare, feed, reconcile, report, skew, staged
from shelfscope.schema import SNAPSHOT_COLUMNS, TEXT_COLUMNS, snapshot_schema
from shelfscope.sources.readers import read_parquet, read_snapshot_csv, read_staged_pair, table_path
from shelfscope.sources.tables import source_root, write_table


class StagedModel:
    """The star schema of two staged months, as lazy DataFrames."""

    def __init__(self, prev: DataFrame, curr: DataFrame, labels: tuple[str, str] = ("M-1", "M")):
        self.prev = prev
        self.curr = curr
        self.labels = labels

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "StagedModel":
        prev, curr = read_staged_pair(spark, data_dir)
        return cls(prev, curr)

    @cached_property
    def wide(self) -> DataFrame:
        return staged.sales_wide_stack(self.prev, self.curr, self.labels)

    @cached_property
    def norm(self) -> DataFrame:
        return staged.sales_wide_norm(self.wide)

    @cached_property
    def fact(self) -> DataFrame:
        return staged.fact_sales(self.norm)

    @cached_property
    def product(self) -> DataFrame:
        return staged.dim_product(self.norm)

    @cached_property
    def comparison(self) -> DataFrame:
        return compare.sales_comparison(self.fact)

    @cached_property
    def star(self) -> DataFrame:
        counts = self.norm.where(is_valid_sku(F.col("sku"))).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
        hot = skew.hot_keys(counts, "sku", "n", skew.HOT_SHARE)
        return staged.star_view(self.fact, self.product, hot)

    @cached_property
    def summed_star(self) -> DataFrame:
        """The star view of sums per SKU, month and country, for reports: a code
        with many rows joins its product once per month and country."""
        sums = self.fact.groupBy("sku", "month", "country").agg(F.sum("sales_amount").alias("sales_amount"))
        return staged.star_view(sums, self.product)


def csv_load_job(spark: SparkSession, prev_path: str, curr_path: str, root: str) -> DataFrame:
    """Load the two months' CSV files into staging tables; return both, labelled.

    Columns that a file lacks are NULL and those beyond its layout are left
    out; both are listed in the stored table ``column_differences``.
    """
    files = [
        ("M-1", "snapshot_prev", read_snapshot_csv(spark, prev_path), snapshot_schema(with_url=True).names),
        ("M", "snapshot_curr", read_snapshot_csv(spark, curr_path), snapshot_schema(with_url=False).names),
    ]
    differences = audit.column_differences([(label, df, layout) for label, _, df, layout in files])
    write_table(differences, os.path.join(root, "raw", "column_differences"))
    months = []
    for label, name, df, layout in files:
        columns = [F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in layout]
        stored = write_table(df.select(*columns), os.path.join(root, "raw", name))
        months.append(stored.withColumn("month_label", F.lit(label)))
    return months[0].unionByName(months[1], allowMissingColumns=True).select("month_label", *SNAPSHOT_COLUMNS)


def snapshot_modeling_job(spark: SparkSession, prev: DataFrame, curr: DataFrame, root: str) -> dict[str, DataFrame]:
    """Stack, split and model the two months; store every table under ``root``.

    Each step scans the table the previous step stored. A malformed amount
    fails the job at the first write, before any model table is replaced.
    """
    model = StagedModel(prev, curr)
    out: dict[str, DataFrame] = {}
    out["sales_wide"] = write_table(model.wide, os.path.join(root, "raw", "sales_wide"), ["month_order"])
    out["sales_wide_norm"] = write_table(
        staged.sales_wide_norm(out["sales_wide"]), os.path.join(root, "raw", "sales_wide_norm"), ["month_order"]
    )
    norm = out["sales_wide_norm"]
    out["dim_product"] = write_table(staged.dim_product(norm), os.path.join(root, "analytics", "dim_product"))
    out["fact_sales"] = write_table(staged.fact_sales(norm), os.path.join(root, "analytics", "fact_sales"), ["month"])
    fact = out["fact_sales"]
    out["dim_country"] = write_table(staged.dim_country(fact), os.path.join(root, "analytics", "dim_country"))
    out["dim_time"] = write_table(staged.dim_time(fact), os.path.join(root, "analytics", "dim_time"))
    return out


def period_comparison_job(spark: SparkSession, fact: DataFrame, product: DataFrame, root: str) -> dict[str, DataFrame]:
    """Store the comparison, its flag counts and the new/disappeared drill-down."""
    out: dict[str, DataFrame] = {}
    out["sales_comparison"] = write_table(
        compare.sales_comparison(fact), os.path.join(root, "analytics", "sales_comparison")
    )
    comp = out["sales_comparison"]
    out["anomaly_counts"] = write_table(compare.anomaly_counts(comp), os.path.join(root, "analytics", "anomaly_counts"))
    out["new_disappeared_products"] = write_table(
        compare.new_disappeared_products(comp, product), os.path.join(root, "analytics", "new_disappeared_products")
    )
    return out


def audit_counts(details: dict[str, DataFrame], labels: tuple[str, str] = ("M-1", "M")) -> DataFrame:
    """One row per (check, month_label), counted from the audit's detail lists;
    zero counts kept."""
    keys = details["key_audit"].withColumnRenamed("sku_null", "blank_sku_rows")
    key_checks = [c for c in keys.columns if c != "month_label"]
    lists = {
        "duplicate_key_groups": details["duplicate_keys"],
        "multi_sku_rows": details["multi_sku_rows"],
        "fd_violation_skus": details["fd_violations"],
        "drift_skus": details["attribute_drift"].withColumn("month_label", F.lit("all")),
    }
    counts = [keys.unpivot(["month_label"], key_checks, "check", "value")]
    for check, rows in lists.items():
        per_month = rows.groupBy("month_label").agg(F.count(F.lit(1)).alias("value"))
        counts.append(per_month.withColumn("check", F.lit(check)))
    grid = [(check, label) for check in [*key_checks, *lists] for label in (("all",) if check == "drift_skus" else labels)]
    every = keys.sparkSession.createDataFrame(grid, "check string, month_label string")
    return every.join(reduce(DataFrame.unionByName, counts), ["check", "month_label"], "left").fillna(0, ["value"])


def snapshot_audit_job(spark: SparkSession, wide: DataFrame, root: str) -> DataFrame:
    """Store the audit detail lists and return the table of audit counts."""
    details = {
        "key_audit": audit.key_audit(wide),
        "duplicate_keys": audit.duplicate_keys(wide),
        "multi_sku_rows": audit.multi_sku_rows(wide),
        "fd_violations": audit.fd_violations(wide),
        "attribute_drift": audit.attribute_drift(wide),
    }
    stored = {name: write_table(df, os.path.join(root, "audit", name)) for name, df in details.items()}
    return write_table(audit_counts(stored), os.path.join(root, "audit", "audit_counts"))


def model_reconciliation_job(spark: SparkSession, wide: DataFrame, norm: DataFrame, fact: DataFrame, root: str) -> DataFrame:
    """Store and return the one-row reconciliation of split and unpivot."""
    return write_table(
        reconcile.model_reconciliation(wide, norm, fact), os.path.join(root, "checks", "model_reconciliation")
    )


def monthly_close_run(spark: SparkSession, prev: DataFrame, curr: DataFrame, root: str) -> DataFrame:
    """Model, compare, reconcile and audit one month, in order; return flag counts.

    Every table is overwritten at a fixed place under ``root``, so running it
    twice, or again after a stop, leaves the same tables and the same result.
    Findings of the checks are stored, never raised.
    """
    model = snapshot_modeling_job(spark, prev, curr, root)
    comp = period_comparison_job(spark, model["fact_sales"], model["dim_product"], root)
    model_reconciliation_job(spark, model["sales_wide"], model["sales_wide_norm"], model["fact_sales"], root)
    snapshot_audit_job(spark, model["sales_wide"], root)
    return write_table(
        compare.flag_counts(comp["sales_comparison"]), os.path.join(root, "analytics", "flag_counts")
    )


# Query functions of (spark, data_dir): each reads the staged pair of a data
# folder and returns one lazy result. Jobs store their tables under a fixed
# folder of the shared checkpoint location, so a rerun replaces them.

def _model(spark: SparkSession, data_dir: str) -> StagedModel:
    return StagedModel.from_dir(spark, data_dir)


def _job_root(spark: SparkSession, data_dir: str) -> str:
    return source_root(spark, "staged", data_dir)


def run_snapshot_modeling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return snapshot_modeling_job(spark, m.prev, m.curr, _job_root(spark, data_dir))["fact_sales"]


def run_period_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    root = _job_root(spark, data_dir)
    model = snapshot_modeling_job(spark, m.prev, m.curr, root)
    return period_comparison_job(spark, model["fact_sales"], model["dim_product"], root)["sales_comparison"]


def run_snapshot_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the stacked text columns, which all lists of the audit read; amounts
    are left out, so a malformed one does not stop the audit."""
    root = _job_root(spark, data_dir)
    texts = _model(spark, data_dir).wide.select("month_label", *TEXT_COLUMNS)
    return snapshot_audit_job(spark, write_table(texts, os.path.join(root, "audit", "stacked_texts")), root)


def run_model_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return model_reconciliation_job(spark, m.wide, m.norm, m.fact, _job_root(spark, data_dir))


def run_monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return monthly_close_run(spark, m.prev, m.curr, _job_root(spark, data_dir))


def schema_audit_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged files as they are: read with their own columns, not the declared layout."""
    prev, curr = (read_parquet(spark, table_path(data_dir, name)) for name in ("snapshot_prev", "snapshot_curr"))
    return audit.snapshot_schema_audit([("M-1", prev), ("M", curr)])


def amount_formats_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return audit.amount_format_audit([("M-1", m.prev), ("M", m.curr)])


def wide_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(
        _model(spark, data_dir).wide, os.path.join(_job_root(spark, data_dir), "raw", "sales_wide"), ["month_order"]
    )


def norm_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(
        _model(spark, data_dir).norm, os.path.join(_job_root(spark, data_dir), "raw", "sales_wide_norm"), ["month_order"]
    )


def fact_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).fact


def dim_product_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(_model(spark, data_dir).product, os.path.join(_job_root(spark, data_dir), "analytics", "dim_product"))


def comparison_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).comparison


def star_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return _model(spark, data_dir).star


def multi_sku_rows_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.multi_sku_rows(_model(spark, data_dir).wide)


def key_audit_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.key_audit(_model(spark, data_dir).wide)


def duplicate_keys_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_keys(_model(spark, data_dir).wide)


def multi_sku_counts_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.multi_sku_counts(_model(spark, data_dir).wide)


def fd_violations_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.fd_violations(_model(spark, data_dir).wide)


def attribute_drift_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.attribute_drift(_model(spark, data_dir).wide)


def drift_summary_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.drift_summary(audit.attribute_drift(_model(spark, data_dir).wide))


def normalized_drift_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.normalized_attribute_drift(_model(spark, data_dir).wide)


def grain_violations_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.grain_violations(_model(spark, data_dir).fact)


# The placeholder code is in every delivery, so the drill-downs default to it.
DEFAULT_DRILL_SKU = "000000"
DEFAULT_LOOKUP_SKUS = ("000000", "B000000115", "000000105-WG")


def sku_history_of_dir(spark: SparkSession, data_dir: str, sku: str = DEFAULT_DRILL_SKU) -> DataFrame:
    return staged.sku_history(_model(spark, data_dir).wide, sku)


def sku_lookup_of_dir(
    spark: SparkSession, data_dir: str, skus: tuple[str, ...] = DEFAULT_LOOKUP_SKUS
) -> DataFrame:
    return staged.sku_lookup(_model(spark, data_dir).norm, list(skus))


def anomaly_counts_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.anomaly_counts(_model(spark, data_dir).comparison)


def new_disappeared_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    return compare.new_disappeared_products(m.comparison, m.product)


def top_products_of_dir(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return report.top_products(_model(spark, data_dir).summed_star, n)


def brand_performance_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.brand_performance(_model(spark, data_dir).summed_star)


def collection_performance_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.collection_performance(_model(spark, data_dir).summed_star)


def hierarchy_rollup_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.hierarchy_rollup(_model(spark, data_dir).summed_star)


def country_share_of_dir(spark: SparkSession, data_dir: str, threshold: float = 90) -> DataFrame:
    return report.country_share(_model(spark, data_dir).fact, threshold)


def assortment_churn_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.assortment_churn(_model(spark, data_dir).fact)


def missing_attributes_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _model(spark, data_dir)
    rows = m.norm.where(is_valid_sku(F.col("sku"))).withColumnRenamed("month_label", "period")
    return feed.missing_attributes(rows, m.product).withColumnRenamed("period", "month_label")
