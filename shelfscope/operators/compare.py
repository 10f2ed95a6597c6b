"""Compare two periods per key: pivot, change, anomaly flag, counts, drill-down.

The pivot is a conditional sum in one aggregation (one shuffle on the keys),
not ``pivot()``, which plans an extra pass to find the pivot values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.change import pct_change
from shelfscope.schema import AMOUNT

FLAGS = ("new", "disappeared", "strong decline", "strong increase", "Stable")


def period_pivot(
    fact: DataFrame,
    keys: list[str],
    prev: str = "M-1",
    curr: str = "M",
    period: str = "month",
    amount: str = "sales_amount",
    names: tuple[str, str] = ("sales_m_1", "sales_m"),
    out: T.DecimalType = AMOUNT,
) -> DataFrame:
    """Per key: sums of the non-NULL amounts in each period, NULL when none."""
    return fact.groupBy(*keys).agg(
        F.sum(F.when(F.col(period) == prev, F.col(amount))).cast(out).alias(names[0]),
        F.sum(F.when(F.col(period) == curr, F.col(amount))).cast(out).alias(names[1]),
    )


def anomaly_flag(prev: Column, curr: Column, pct: Column, threshold: int = 20) -> Column:
    """First match wins: new, disappeared, strong decline, strong increase, Stable."""
    return (
        F.when(prev.isNull() & curr.isNotNull(), "new")
        .when(curr.isNull() & prev.isNotNull(), "disappeared")
        .when(pct <= -threshold, "strong decline")
        .when(pct >= threshold, "strong increase")
        .otherwise("Stable")
    )


def with_change(
    df: DataFrame,
    prev: str = "sales_m_1",
    curr: str = "sales_m",
    out: T.DecimalType = AMOUNT,
    flag: bool = True,
    threshold: int = 20,
) -> DataFrame:
    """Add abs_change, the rounded percent change and, optionally, the flag."""
    p, c = F.col(prev), F.col(curr)
    df = df.withColumn("abs_change", (c - p).cast(out)).withColumn(
        "pct_change_pct", pct_change(c, p, out)
    )
    if flag:
        df = df.withColumn("anomaly_flag", anomaly_flag(p, c, F.col("pct_change_pct"), threshold))
    return df


def sales_comparison(fact: DataFrame, threshold: int = 20) -> DataFrame:
    """M against M-1 per SKU and country, with change and anomaly flag."""
    return with_change(period_pivot(fact, ["sku", "country"]), threshold=threshold).select(
        "sku", "country", "sales_m_1", "sales_m", "abs_change", "pct_change_pct", "anomaly_flag"
    )


def anomaly_counts(comparison: DataFrame) -> DataFrame:
    """One row counting (SKU, country) pairs per non-Stable flag, in one pass."""
    f = F.col("anomaly_flag")
    return comparison.agg(
        F.count_if(f == "strong decline").alias("n_declines"),
        F.count_if(f == "strong increase").alias("n_increases"),
        F.count_if(f == "new").alias("n_new"),
        F.count_if(f == "disappeared").alias("n_disappeared"),
    )


def flag_counts(comparison: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows per flag value present (per extra keys, if any)."""
    return comparison.groupBy(*keys, "anomaly_flag").agg(F.count(F.lit(1)).alias("n_pairs"))


def new_disappeared_products(comparison: DataFrame, product: DataFrame) -> DataFrame:
    """New and disappeared pairs with their product attributes."""
    return (
        comparison.where(F.col("anomaly_flag").isin("new", "disappeared"))
        .select("sku", "country", "anomaly_flag")
        .join(product, "sku", "inner")
        .select("sku", "country", "anomaly_flag", "brand", "name", "category", "collection", "url")
    )


def assortment_churn(fact: DataFrame, prev: str = "M-1", curr: str = "M") -> DataFrame:
    """SKUs present in only one of the two periods, whatever their amounts."""
    presence = fact.groupBy("sku").agg(
        F.bool_or(F.col("month") == prev).alias("in_prev"),
        F.bool_or(F.col("month") == curr).alias("in_curr"),
    )
    return presence.agg(
        F.count_if(F.col("in_curr") & ~F.col("in_prev")).alias("new_skus"),
        F.count_if(F.col("in_prev") & ~F.col("in_curr")).alias("disappeared_skus"),
    ).withColumn("changed_skus", F.col("new_skus") + F.col("disappeared_skus"))
