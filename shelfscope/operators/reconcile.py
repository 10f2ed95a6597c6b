"""Checks that the split and the unpivot kept rows and values.

Each figure is an aggregate over one table; the one-row results are combined
as scalar subqueries of a single row, so no data moves besides the partial
aggregates. The checks report; they never fail a job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.schema import COUNTRY_COLUMNS, WIDE_AMOUNT


def one_row(*frames: DataFrame) -> DataFrame:
    """Columns of several one-row aggregates side by side in one row.

    Each aggregate becomes an uncorrelated scalar subquery, evaluated once;
    no join is planned.
    """
    cols = []
    for f in frames:
        packed = f.select(F.struct(*f.columns).alias("s")).scalar()
        cols += [packed[c].alias(c) for c in f.columns]
    return frames[0].sparkSession.range(1).select(*cols)


def wide_total(df: DataFrame, columns: list[str] = COUNTRY_COLUMNS) -> F.Column:
    """Aggregate: sum of every non-NULL amount of the columns, 0 when none."""
    return reduce(
        lambda a, b: a + b,
        [F.coalesce(F.sum(F.col(c).cast(WIDE_AMOUNT)), F.lit(0).cast(WIDE_AMOUNT)) for c in columns],
    ).cast(WIDE_AMOUNT)


def model_reconciliation(wide: DataFrame, norm: DataFrame, fact: DataFrame, sep: str = ";") -> DataFrame:
    """Rows before and after the split, leftover separators, fact size and
    grain, and row and value totals on both sides of the unpivot."""
    before = wide.agg(F.count(F.lit(1)).alias("rows_before"))
    after = norm.agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.count_if(F.col("sku").contains(sep)).alias("residual_rows"),
        wide_total(norm).alias("total_sales_wide"),
    )
    long = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.coalesce(F.sum(F.col("sales_amount").cast(WIDE_AMOUNT)), F.lit(0).cast(WIDE_AMOUNT))
        .cast(WIDE_AMOUNT)
        .alias("total_sales_long"),
    )
    grain = grain_violations(fact).agg(F.count(F.lit(1)).alias("grain_violation_keys"))
    return one_row(before, after, long, grain).select(
        "rows_before",
        "rows_after",
        "residual_rows",
        "fact_rows",
        "grain_violation_keys",
        F.col("rows_after").alias("wide_rows"),
        F.col("fact_rows").alias("long_rows"),
        "total_sales_wide",
        "total_sales_long",
    )


def grain_violations(fact: DataFrame, keys: tuple[str, ...] = ("sku", "month", "country")) -> DataFrame:
    """Fact keys holding more than one row."""
    return (
        fact.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
