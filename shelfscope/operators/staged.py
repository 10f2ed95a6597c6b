"""Stage two monthly snapshots and reshape them into a star schema.

The M-1 file has sixteen text columns; the M file lacks url. Both are tagged
with their period, conformed to canonical names, parsed to decimals and
stacked (``sales_wide_stack``). Multi-SKU cells are split into one row per
token (``sales_wide_norm``), and the ten country columns are unpivoted into
the long fact (``fact_sales``). None of these steps shuffles: tagging,
parsing and stacking are projections and a union, the split is a generator,
and the unpivot is an Expand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.amounts import parse_amount_strict
from shelfscope.functions.text import is_valid_sku, split_cell
from shelfscope.operators.skew import join_split_hot
from shelfscope.schema import (
    AMOUNT,
    ATTRS,
    COUNTRIES,
    COUNTRY_COLUMNS,
    TEXT_COLUMNS,
    WIDE_COLUMNS,
)


def tag_period(df: DataFrame, order: int, label: str) -> DataFrame:
    """Stamp each row with its period ordinal and label."""
    return df.withColumns(
        {"month_order": F.lit(order).cast("int"), "month_label": F.lit(label)}
    )


def conform_columns(df: DataFrame, amount_type: T.DecimalType = AMOUNT) -> DataFrame:
    """Canonical wide layout: text columns as found (a missing one is a typed
    NULL) and each country cell parsed strictly to a decimal."""
    present = set(df.columns)
    cols = [F.col("month_order"), F.col("month_label")]
    for c in TEXT_COLUMNS:
        cols.append(F.col(c) if c in present else F.lit(None).cast("string").alias(c))
    for c in COUNTRY_COLUMNS:
        if c in present:
            cols.append(parse_amount_strict(F.col(c), c, amount_type).alias(c))
        else:
            cols.append(F.lit(None).cast(amount_type).alias(c))
    return df.select(*cols)


def sales_wide_stack(prev: DataFrame, curr: DataFrame, labels=("M-1", "M")) -> DataFrame:
    """Both staged months, tagged, conformed and parsed, stacked into one table."""
    a = conform_columns(tag_period(prev, 0, labels[0]))
    b = conform_columns(tag_period(curr, 1, labels[1]))
    return a.unionByName(b)


def sales_wide_norm(wide: DataFrame, sep: str = ";") -> DataFrame:
    """One row per SKU token: cut at every separator, each piece trimmed of
    spaces, every other column (amounts included) copied whole.

    A NULL or empty cell gives no row; empty pieces are kept as ''.
    """
    rest = [c for c in WIDE_COLUMNS if c != "sku"]
    token = F.explode(split_cell(F.col("sku"), sep)).alias("_token")
    return (
        wide.where(F.col("sku").isNotNull() & (F.col("sku") != ""))
        .select(*rest, token)
        .withColumn("sku", F.trim(F.col("_token")))
        .select(*WIDE_COLUMNS)
    )


def fact_sales(norm: DataFrame) -> DataFrame:
    """Long fact: ten rows per valid-key row, one per country label, NULLs kept."""
    labelled = norm.where(is_valid_sku(F.col("sku"))).select(
        "sku",
        F.col("month_label").alias("month"),
        *[F.col(c).alias(label) for c, label in COUNTRIES],
    )
    return labelled.unpivot(
        ["sku", "month"], [label for _, label in COUNTRIES], "country", "sales_amount"
    )


def latest_non_null(value: str, order: str) -> F.Column:
    """Aggregate: the greatest non-NULL value of the latest ``order`` holding one."""
    return F.max(
        F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v")))
    )["v"]


def dim_product(norm: DataFrame, attrs: list[str] = ATTRS) -> DataFrame:
    """One row per valid SKU; each attribute separately takes its latest
    non-NULL value, the greatest string breaking ties within a period.

    This back-fills url and collection of M from M-1. One shuffle on sku, with
    map-side partial aggregation, so a hot code costs no more than any other.
    """
    return (
        norm.where(is_valid_sku(F.col("sku")))
        .groupBy("sku")
        .agg(*[latest_non_null(a, "month_order").alias(a) for a in attrs])
    )


def dim_country(fact: DataFrame) -> DataFrame:
    """Distinct countries of the fact."""
    return fact.select("country").distinct()


def dim_time(fact: DataFrame) -> DataFrame:
    """Distinct period labels of the fact."""
    return fact.select("month").distinct()


def star_view(fact: DataFrame, product: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """The fact with its product attributes; every fact SKU has a product row.

    Rows of the codes in ``hot``, a bounded list, join without being shuffled.
    """
    joined = fact.join(product, "sku") if hot is None else join_split_hot(fact, product, "sku", hot)
    return joined.select(
        "sku", "month", "country", "sales_amount", "brand", "name", "category", "collection", "url"
    )


def sku_history(wide: DataFrame, sku: str) -> DataFrame:
    """One SKU cell's attributes in period order, matched exactly before the split."""
    return (
        wide.where(F.col("sku") == F.lit(sku))
        .orderBy("month_order")
        .select("month_label", "brand", "name", "category", "collection", "url")
    )


def sku_lookup(norm: DataFrame, skus: list[str]) -> DataFrame:
    """Whole split rows for a list of codes, matched exactly."""
    if not skus:
        return norm.where(F.lit(False))
    return norm.where(F.col("sku").isin(list(skus)))
