"""Column layouts, labels and types shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

# Country amount columns in file order, with the label each one carries in the
# long fact and in reports.
COUNTRIES: list[tuple[str, str]] = [
    ("switzerland", "Switzerland"),
    ("france", "France"),
    ("usa", "USA"),
    ("china", "China"),
    ("hong_kong", "Hong Kong"),
    ("japan", "Japan"),
    ("singapore", "Singapore"),
    ("uae", "UAE"),
    ("united_kingdom", "United Kingdom"),
    ("south_korea", "South Korea"),
]
COUNTRY_COLUMNS: list[str] = [c for c, _ in COUNTRIES]
COUNTRY_LABELS: list[str] = [label for _, label in COUNTRIES]

# Descriptive attributes of a product, in the order audits report them.
ATTRS: list[str] = ["brand", "name", "category", "collection", "url"]
# Text columns of a snapshot file, in file order.
TEXT_COLUMNS: list[str] = ["brand", "name", "category", "sku", "url", "collection"]
SNAPSHOT_COLUMNS: list[str] = TEXT_COLUMNS + COUNTRY_COLUMNS

# Parsed amounts: two decimals, enough digits for won and yen totals.
AMOUNT = T.DecimalType(18, 2)
# Sums over many rows widen to the largest decimal.
WIDE_AMOUNT = T.DecimalType(38, 2)

SKU_SEPARATOR = ";"
PERIOD_LABELS = ("M-1", "M")


def snapshot_schema(with_url: bool = True) -> T.StructType:
    """All-text layout of a staged snapshot file; the later month has no url."""
    cols = [c for c in SNAPSHOT_COLUMNS if with_url or c != "url"]
    return T.StructType([T.StructField(c, T.StringType()) for c in cols])


FEED_META: list[tuple[str, T.DataType]] = [
    ("file_id", T.LongType()),
    ("line_no", T.IntegerType()),
    ("file_name", T.StringType()),
    ("division", T.StringType()),
    ("period", T.StringType()),
    ("landed_at", T.TimestampNTZType()),
]

FEED_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in FEED_META]
    + [T.StructField(c, T.StringType()) for c in SNAPSHOT_COLUMNS]
)

FX_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("units_per_usd", T.DoubleType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

SKU_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("notice_id", T.LongType()),
        T.StructField("division", T.StringType()),
        T.StructField("old_sku", T.StringType()),
        T.StructField("new_sku", T.StringType()),
        T.StructField("effective_period", T.StringType()),
    ]
)

# Shared by products that have no code of their own.
PLACEHOLDER_SKU = "000000"

# First and last month that the delivered feed spans.
FEED_FIRST_PERIOD = "2025-01"
FEED_LAST_PERIOD = "2026-12"

# Canonical stacked layout of the two staged months.
WIDE_COLUMNS: list[str] = ["month_order", "month_label"] + TEXT_COLUMNS + COUNTRY_COLUMNS
