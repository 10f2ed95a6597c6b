"""SKU cells and attribute text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from shelfscope.schema import SKU_SEPARATOR


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces (not tabs), as Spark's trim does."""
    return F.trim(c)


def is_valid_sku(c: Column) -> Column:
    """Not NULL and not empty once spaces are trimmed."""
    return c.isNotNull() & (F.trim(c) != "")


def split_cell(c: Column, sep: str = SKU_SEPARATOR) -> Column:
    """Array of the pieces of a cell cut at every literal separator."""
    import re

    return F.split(c, re.escape(sep), -1)


def sku_tokens(c: Column, sep: str = SKU_SEPARATOR, keep_empty: bool = False) -> Column:
    """Space-trimmed pieces of a SKU cell; empty pieces dropped unless asked."""
    pieces = F.transform(split_cell(c, sep), lambda p: F.trim(p))
    if keep_empty:
        return pieces
    return F.filter(pieces, lambda p: p != "")


def _normalize(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).casefold().split())


def _normalize_series(values: pd.Series) -> pd.Series:
    return values.map(_normalize, na_action="ignore")


_NORMAL_TEXT_UDF = None


def normal_text(c: Column) -> Column:
    """Unicode NFC, case folded, white-space runs collapsed to one space, trimmed.

    Spark has no Unicode normalization function, so this small helper runs in
    Arrow batches on the executors.
    """
    global _NORMAL_TEXT_UDF
    if _NORMAL_TEXT_UDF is None:
        _NORMAL_TEXT_UDF = pandas_udf(_normalize_series, "string")
    return _NORMAL_TEXT_UDF(c)
