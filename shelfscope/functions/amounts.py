"""Amount cells: blank tests, the numeral grammar, strict and lenient parsing.

Snapshot files deliver amounts as text. A cell is blank when it is NULL or the
empty string. Any other cell must be a decimal numeral once leading and
trailing spaces are removed: an optional sign, digits with an optional
fraction and an optional exponent. Spark's own cast is more permissive (it
also strips tabs, for one), so validity is decided by the pattern below and
the cast only converts text that passed it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.schema import AMOUNT

# Decimal numeral: sign, digits with an optional fraction, optional exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_blank_cell(c: Column) -> Column:
    """NULL or exactly the empty string."""
    return c.isNull() | (c == F.lit(""))


def is_numeral(c: Column) -> Column:
    """True when the space-trimmed cell is a decimal numeral."""
    return F.trim(c).rlike(NUMERAL_PATTERN)


def parse_amount_strict(c: Column, name: str, dtype: T.DecimalType = AMOUNT) -> Column:
    """Blank cells become NULL; numerals are parsed; anything else fails the job.

    A value that overflows ``dtype`` also fails, through ANSI casting.
    """
    return (
        F.when(is_blank_cell(c), F.lit(None).cast(dtype))
        .when(is_numeral(c), F.trim(c).cast(dtype))
        .otherwise(
            F.raise_error(
                F.concat(F.lit(f"malformed amount in column {name}: '"), c, F.lit("'"))
            ).cast(dtype)
        )
    )


def parse_amount_lenient(c: Column, dtype: T.DecimalType = AMOUNT) -> Column:
    """Blank cells and malformed cells both become NULL (used after quarantine)."""
    return F.when(~is_blank_cell(c) & is_numeral(c), F.trim(c).try_cast(dtype))


def is_malformed(c: Column, dtype: T.DecimalType = AMOUNT) -> Column:
    """A non-blank cell that is not a numeral, or one too large for ``dtype``."""
    return ~is_blank_cell(c) & (~is_numeral(c) | F.trim(c).try_cast(dtype).isNull())


def amount_of_cents(cents: Column, dtype: T.DecimalType = AMOUNT) -> Column:
    """Whole cents in 64 bits as an amount."""
    return (cents.cast(T.DecimalType(20, 0)) * F.lit("0.01").cast(T.DecimalType(2, 2))).cast(dtype)


def amount_format(c: Column) -> Column:
    """Classify the text form of an amount cell, first match wins."""
    return (
        F.when(c.isNull(), "null")
        .when(c == "", "empty")
        .when(c.startswith(" ") | c.endswith(" "), "padded")
        .when(c.contains("E") | c.contains("e"), "exponent")
        .when(c.rlike(r"^-?[0-9]+\.[0-9]+$"), "plain")
        .when(c.rlike(r"^-?[0-9]+$"), "integer")
        .otherwise("other")
    )
