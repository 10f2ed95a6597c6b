"""Ids for rows that lack one of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.scratch import stored


def with_own_ids(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with an id on every row and none twice.

    Of rows that share an id one keeps it. The others, and rows without an id,
    get negative numbers below all ids of the table. Usually there are no such
    rows; then only the ids are read and ``docs`` is returned as it is.
    """
    id_ = F.col(id_col)
    if docs.groupBy(id_).count().where(id_.isNull() | (F.col("count") > 1)).isEmpty():
        return docs
    whole = F.struct(*docs.columns).alias("_doc")
    rows = stored(docs.select(whole, id_.cast("long").alias("_id"), F.monotonically_increasing_id().alias("_row")))
    lowest = rows.agg(F.least(F.min("_id"), F.lit(0))).first()[0]
    keepers = rows.where("_id IS NOT NULL").groupBy("_id").agg(F.min("_row").alias("_row")).select("_row", F.lit(True).alias("_keeps"))
    own = F.when(F.col("_keeps"), F.col("_id")).otherwise(F.lit(lowest) - 1 - F.col("_row"))
    return rows.join(keepers, "_row", "left").select(
        *[own.alias(c) if c == id_col else F.col("_doc")[c].alias(c) for c in docs.columns]
    )
