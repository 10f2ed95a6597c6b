"""Reporting tables over the star view: rankings, brand and collection
performance, hierarchy subtotals and country shares.

Amounts stay in each country's own currency; only the country share mixes
them, and it exists to show that mixing them misleads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.change import share_pct
from shelfscope.operators.compare import period_pivot, with_change
from shelfscope.schema import AMOUNT

HIERARCHY = ["category", "brand", "collection", "sku"]


def top_products(
    star: DataFrame,
    n: int = 10,
    period: str = "month",
    out: T.DecimalType = AMOUNT,
) -> DataFrame:
    """Best-selling SKUs per period and country, ranked by sales then SKU.

    Groups with no amount are left out. The filter on the row number lets
    Spark insert a per-partition group limit before the window's shuffle, so
    only the top candidates of each partition move.
    """
    sales = (
        star.groupBy(period, "country", "sku")
        .agg(F.sum("sales_amount").cast(out).alias("sales"), F.max("name").alias("name"))
        .where(F.col("sales").isNotNull())
    )
    w = Window.partitionBy(period, "country").orderBy(F.desc("sales"), F.asc("sku"))
    return (
        sales.withColumn("sales_rank", F.row_number().over(w))
        .where(F.col("sales_rank") <= n)
        .select(period, "country", "sales_rank", "sku", "name", "sales")
    )


def group_performance(star: DataFrame, keys: list[str], prev: str = "M-1", curr: str = "M") -> DataFrame:
    """Sales per key in each period and the change between them."""
    pivot = period_pivot(star, keys, prev=prev, curr=curr)
    return with_change(pivot, flag=False).select(
        *keys, "sales_m_1", "sales_m", "abs_change", "pct_change_pct"
    )


def brand_performance(star: DataFrame) -> DataFrame:
    """Per country and brand (NULL its own group)."""
    return group_performance(star, ["country", "brand"])


def collection_performance(star: DataFrame) -> DataFrame:
    """Per country, brand and collection (NULLs their own groups)."""
    return group_performance(star, ["country", "brand", "collection"])


def hierarchy_rollup(
    star: DataFrame,
    period: str = "month",
    out: T.DecimalType = AMOUNT,
    levels: list[str] = HIERARCHY,
) -> DataFrame:
    """Subtotals down category > brand > collection > SKU per period and country.

    One grouping-sets aggregation (an Expand and one shuffle). ``level`` is the
    number of hierarchy columns in the group, which tells a subtotal marker
    from a real NULL value.
    """
    base = [period, "country"]
    sets = [base + levels[:k] for k in range(len(levels) + 1)]
    level = sum((1 - F.grouping(c) for c in levels), F.lit(0))
    return star.groupingSets(sets, *base, *levels).agg(
        F.sum("sales_amount").cast(out).alias("sales"),
        level.cast("int").alias("level"),
    ).select(*base, *levels, "level", "sales")


def country_share(fact: DataFrame, threshold: float = 90) -> DataFrame:
    """Each country's share of the raw total over all periods."""
    per_country = fact.groupBy("country").agg(F.sum("sales_amount").cast(AMOUNT).alias("sales"))
    total = fact.agg(F.sum("sales_amount").cast(T.DecimalType(38, 2))).scalar()
    pct = share_pct(F.col("sales"), total)
    return (
        per_country.withColumn("share_pct", pct)
        .withColumn("dominant", F.coalesce(F.col("share_pct") > threshold, F.lit(False)))
        .select("country", "sales", "share_pct", "dominant")
    )
