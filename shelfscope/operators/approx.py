"""Fast dashboard figures from sketches.

Distinct SKUs use theta sketches, which are exact for small groups. Quantiles
use Spark's Greenwald-Khanna summary (``percentile_approx``), which merges per
partition and returns values that occur in the data. Heavy codes are counted
exactly: a grouped count combines map-side and is as cheap as a sketch here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_skus(fact: DataFrame, log_size: int = 14) -> DataFrame:
    """Distinct SKUs with a non-NULL amount per (period, country).

    A theta sketch holds up to ``2 ** log_size`` values as they are, so smaller
    groups are exact, and larger ones are within about 2% at the default.
    """
    return (
        fact.where(F.col("sales_amount").isNotNull())
        .groupBy("period", "country")
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("sku", log_size)).cast("double").alias("skus_est"))
    )


def approx_amount_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of non-NULL amounts per month and
    country; rank error at most 1 / accuracy of the group."""
    q = F.percentile_approx(F.col("sales_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        fact.where(F.col("sales_amount").isNotNull())
        .groupBy("period", "country")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("period", "country", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def heavy_skus(tokens: DataFrame, share: float = 0.01, rows_per_token: int = 10) -> DataFrame:
    """SKU tokens holding more than ``share`` of all fact rows.

    Every token row stands for ``rows_per_token`` fact rows (one per
    country), so counting token rows gives exact fact-row counts.
    """
    per = tokens.groupBy("sku").agg((F.count(F.lit(1)) * rows_per_token).alias("rows_est"))
    total = tokens.agg(F.count(F.lit(1)) * rows_per_token).scalar()
    return per.where(F.col("rows_est") > total * share).select(
        "sku",
        F.col("rows_est").cast("double").alias("rows_est"),
        (F.col("rows_est") / total).alias("share_est"),
    )
