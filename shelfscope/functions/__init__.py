"""Column expressions shared by the operators, all built from Spark functions."""

from shelfscope.functions.amounts import (
    amount_format,
    is_blank_cell,
    is_malformed,
    is_numeral,
    parse_amount_lenient,
    parse_amount_strict,
)
from shelfscope.functions.change import half_away_round_pct, pct_change, share_pct
from shelfscope.functions.text import (
    is_valid_sku,
    normal_text,
    sku_tokens,
    split_cell,
    trim_spaces,
)

__all__ = [
    "amount_format",
    "half_away_round_pct",
    "is_blank_cell",
    "is_malformed",
    "is_numeral",
    "is_valid_sku",
    "normal_text",
    "parse_amount_lenient",
    "parse_amount_strict",
    "pct_change",
    "share_pct",
    "sku_tokens",
    "split_cell",
    "trim_spaces",
]
