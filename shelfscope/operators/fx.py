"""Exchange rates and US-dollar views of the fact.

The rate table holds one row per month and country plus a few corrections,
so its size is fixed by the span of months and the ten countries, not by the
sales volume. That bound is what makes broadcasting it to every task safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.periods import month_index
from shelfscope.schema import WIDE_AMOUNT


def latest_rates(fx: DataFrame) -> DataFrame:
    """Per (period, country): the row with the greatest published_at, and how
    many later rows corrected an earlier one."""
    distinct = fx.dropDuplicates()
    return distinct.groupBy("period", "country").agg(
        F.max_by(F.struct("currency", "units_per_usd", "published_at"), "published_at").alias("r"),
        (F.count(F.lit(1)) - 1).cast("int").alias("revisions"),
    ).select("period", "country", "r.currency", "r.units_per_usd", "r.published_at", "revisions")


def sales_usd(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Every fact row with its currency and the amount in US dollars."""
    r = F.broadcast(rates.select("period", "country", "currency", "units_per_usd"))
    return fact.join(r, ["period", "country"], "left").select(
        *fact.columns,
        "currency",
        (F.col("sales_amount").cast("double") / F.col("units_per_usd")).alias("amount_usd"),
    )


def country_share_usd(usd: DataFrame, threshold: float = 90) -> DataFrame:
    """Each country's share of a month's sales, raw and converted."""
    per = usd.groupBy("period", "country").agg(
        F.coalesce(F.sum("sales_amount").cast(WIDE_AMOUNT), F.lit(0).cast(WIDE_AMOUNT)).alias("sales_local"),
        F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("sales_usd"),
    )
    month = Window.partitionBy("period")
    local_total = F.sum(F.col("sales_local").cast("double")).over(month)
    usd_total = F.sum("sales_usd").over(month)
    share_local = F.when(local_total != 0, F.lit(100.0) * F.col("sales_local").cast("double") / local_total)
    share_usd = F.when(usd_total != 0, F.lit(100.0) * F.col("sales_usd") / usd_total)
    return per.select(
        "period",
        "country",
        "sales_local",
        "sales_usd",
        share_local.alias("share_local_pct"),
        share_usd.alias("share_usd_pct"),
    ).withColumn("dominant_local", F.coalesce(F.col("share_local_pct") >= threshold, F.lit(False)))


def brand_performance_usd(usd: DataFrame, product: DataFrame) -> DataFrame:
    """Monthly US-dollar sales per brand and the change from the month before.

    Dollars are summed per (sku, period) first, so the product lookup joins
    one row per SKU and month.
    """
    per_sku = usd.groupBy("sku", "period").agg(F.sum("amount_usd").alias("usd"))
    per_brand = (
        per_sku.join(product.select("sku", "brand"), "sku", "inner")
        .groupBy("brand", "period")
        .agg(F.sum("usd").alias("sales_usd"))
        .withColumn("_i", month_index(F.col("period")))
    )
    prev = F.max("sales_usd").over(Window.partitionBy("brand").orderBy("_i").rangeBetween(-1, -1))
    with_prev = per_brand.withColumn("prev_sales_usd", prev)
    cur, before = F.col("sales_usd"), F.col("prev_sales_usd")
    return with_prev.select(
        "brand",
        "period",
        "sales_usd",
        "prev_sales_usd",
        (cur - before).alias("abs_change"),
        F.when(before != 0, F.lit(100.0) * (cur - before) / before).alias("pct_change"),
    )
