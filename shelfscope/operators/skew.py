"""Joins of row-level facts to a per-key dimension when a few keys are hot.

A product code such as a placeholder can hold a large share of all fact
rows. A plain shuffle join sends every row of that code to one task. Here the
keys whose row count exceeds ``hot_share`` of all rows are found by one
aggregation; there can be at most ``1 / hot_share`` of them, which bounds the
broadcast of their dimension rows. Rows of hot keys join through that
broadcast, where they stay in the partitions they were read in; all other
rows take the ordinary shuffle join, which adaptive execution may still
re-plan or split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The star views split off codes holding more than this share of the rows.
HOT_SHARE = 0.001


def hot_keys(counts: DataFrame, key: str, rows: str, hot_share: float) -> DataFrame:
    """Keys whose ``rows`` exceed ``hot_share`` of the sum of ``rows``.

    At most 1 / hot_share keys can qualify, whatever the data.
    """
    total = counts.agg(F.sum(rows)).scalar()
    return counts.where(F.col(rows) > total * F.lit(hot_share)).select(key)


def join_split_hot(
    big: DataFrame,
    dim: DataFrame,
    key: str,
    hot: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """``big.join(dim, key, how)`` with the rows of ``hot`` keys broadcast-joined.

    ``hot`` must come from ``hot_keys``, whose result has a size bound.
    """
    hot_dim = dim.join(hot, key, "left_semi")
    flagged = big.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), key, "left")
    hot_rows = flagged.where(F.col("_hot")).drop("_hot").join(F.broadcast(hot_dim), key, how)
    cold_rows = flagged.where(F.col("_hot").isNull()).drop("_hot").join(dim, key, how)
    return hot_rows.unionByName(cold_rows)
