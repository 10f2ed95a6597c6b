"""Audits of the stacked snapshots, run before the split on untrimmed cells.

Key presence and uniqueness, first-normal-form breaches (multi-SKU cells),
functional-dependency conflicts within a period, attribute drift across
periods, the columns of files and the text forms of amount cells. Distinct
counts use Spark's distinct-aggregate rewrite (an Expand, then partial
aggregation on the (key, value) pairs), which stays balanced even when one
placeholder code holds a large share of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.amounts import amount_format
from shelfscope.functions.text import is_valid_sku, normal_text
from shelfscope.schema import ATTRS, COUNTRIES, SNAPSHOT_COLUMNS

def blank_sku(c: str = "sku") -> F.Column:
    """NULL, or empty once spaces are trimmed."""
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def key_audit(wide: DataFrame, period: str = "month_label") -> DataFrame:
    """Per period: rows, rows with a NULL or blank SKU, distinct SKU values."""
    return wide.groupBy(period).agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(blank_sku()).alias("sku_null"),
        F.count_distinct("sku").alias("distinct_skus"),
    )


def duplicate_keys(wide: DataFrame, period: str = "month_label") -> DataFrame:
    """Period and SKU pairs on more than one row; NULL is one group."""
    return (
        wide.groupBy(period, "sku")
        .agg(F.count(F.lit(1)).alias("number"))
        .where(F.col("number") > 1)
        .orderBy(F.desc("number"), F.asc_nulls_last(period), F.asc_nulls_last("sku"))
    )


def multi_sku_rows(wide: DataFrame, sep: str = ";") -> DataFrame:
    """Stacked rows whose SKU cell holds the separator, repeats kept."""
    return wide.where(F.col("sku").contains(sep)).select("month_label", "sku")


def multi_sku_counts(wide: DataFrame, sep: str = ";") -> DataFrame:
    """Multi-SKU cells per period; a clean period gets no row."""
    return (
        wide.where(F.col("sku").contains(sep))
        .groupBy("month_label")
        .agg(F.count(F.lit(1)).alias("multiple_sku_rows"))
        .orderBy("month_label")
    )


def _distinct_counts(df: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.count_distinct(a).alias(f"n_{a}") for a in attrs])


def _any_over_one(attrs: list[str]) -> F.Column:
    return reduce(lambda x, y: x | y, [F.col(f"n_{a}") > 1 for a in attrs])


def fd_violations(
    wide: DataFrame, keys: tuple[str, ...] = ("month_label", "sku"), attrs: list[str] = ATTRS
) -> DataFrame:
    """SKUs with more than one non-NULL value of an attribute within a period."""
    counts = _distinct_counts(wide.where(is_valid_sku(F.col("sku"))), list(keys), attrs)
    return counts.where(_any_over_one(attrs)).orderBy(
        F.greatest(*[F.col(f"n_{a}") for a in attrs]).desc()
    )


def attribute_drift(wide: DataFrame, attrs: list[str] = ATTRS) -> DataFrame:
    """SKUs with more than one non-NULL value of an attribute across periods."""
    counts = _distinct_counts(wide.where(is_valid_sku(F.col("sku"))), ["sku"], attrs)
    return counts.where(_any_over_one(attrs)).orderBy("sku")


def drift_summary(drift: DataFrame, attrs: list[str] = ATTRS) -> DataFrame:
    """One row: drifting SKUs, and per attribute how many drift in it.

    On an empty input the total is 0 and the per-attribute figures are NULL,
    as SQL sums over no rows are.
    """
    return drift.agg(
        F.count(F.lit(1)).alias("drifting_skus"),
        *[
            F.sum(F.when(F.col(f"n_{a}") > 1, 1).otherwise(0)).cast("bigint").alias(f"sku_{a}_drift")
            for a in attrs
        ],
    )


def normalized_attribute_drift(wide: DataFrame, attrs: list[str] = ATTRS) -> DataFrame:
    """Drift that remains once case, white space and Unicode form are ignored.

    Only SKUs whose values differ as written can still differ then, so only
    their rows are normalised, which takes Python.
    """
    valid = wide.join(attribute_drift(wide, attrs).select("sku"), "sku", "left_semi")
    normal = valid.select("sku", *[normal_text(F.col(a)).alias(a) for a in attrs])
    counts = _distinct_counts(normal, ["sku"], attrs)
    return counts.where(_any_over_one(attrs))


def snapshot_schema_audit(files: list[tuple[str, DataFrame]], columns: list[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Per file and canonical column: present or not, and non-NULL rows.

    ``df.columns`` decides presence on the driver (metadata only); the counts
    are one aggregate per file, unpivoted to one row per column.
    """
    parts = []
    for label, df in files:
        present = set(df.columns)
        counts = df.agg(
            *[
                (F.count(F.col(c)) if c in present else F.lit(0).cast("bigint")).alias(c)
                for c in columns
            ]
        )
        long = counts.unpivot([], columns, "column_name", "non_null_rows")
        present_map = F.create_map(
            *[x for c in columns for x in (F.lit(c), F.lit(c in present))]
        )
        parts.append(
            long.select(
                F.lit(label).alias("month_label"),
                "column_name",
                present_map[F.col("column_name")].alias("present"),
                F.col("non_null_rows").cast("bigint"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def column_differences(files: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Columns that a file lacks ('missing') or has beyond its layout ('extra').

    ``files`` holds label, rows and expected columns of each file. Only column
    names are looked at, so no data is read.
    """
    found = []
    for label, df, layout in files:
        found += [(label, c, "missing") for c in layout if c not in df.columns]
        found += [(label, c, "extra") for c in df.columns if c not in layout]
    return files[0][1].sparkSession.createDataFrame(found, "month_label string, column_name string, difference string")


def amount_format_audit(files: list[tuple[str, DataFrame]]) -> DataFrame:
    """Amount cells counted per period, country and text form, before parsing."""
    parts = []
    for label, df in files:
        cells = df.select(
            F.lit(label).alias("month_label"),
            *[amount_format(F.col(c)).alias(lbl) for c, lbl in COUNTRIES],
        ).unpivot(["month_label"], [lbl for _, lbl in COUNTRIES], "country", "format")
        parts.append(cells)
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("month_label", "country", "format")
        .agg(F.count(F.lit(1)).alias("n_cells"))
    )
