"""Exact percent changes and shares, rounded half away from zero.

Spark's decimal division keeps a limited number of fraction digits, and a
second rounding to two places can then go the wrong way. These helpers work
in whole cents and compute the rounded quotient with integer arithmetic, so
the result is exact for any amounts that fit the decimal type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.functions.amounts import amount_of_cents

_INT = T.DecimalType(38, 0)
#: Cents of smaller amounts, multiplied by 20,000, stay within 64 bits.
_QUICK = 10**12


def _exact_pct(numer: Column, denom: Column, out: T.DecimalType) -> Column:
    """``half_away_round_pct`` for amounts of any size."""
    n = (numer * 100).cast(_INT)  # whole cents
    d = (denom * 100).cast(_INT)
    # hundredths of a percent = round(10000 * n / d); round half away from
    # zero as floor((2 * |q| + 1) / 2) with q = 10000 * |n| / |d|
    top = F.abs(n) * F.lit(20000).cast(_INT) + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast(_INT)
    whole = ((top - top % bottom) / bottom).cast(_INT)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (whole != 0), -whole).otherwise(whole)
    return F.when(
        numer.isNotNull() & denom.isNotNull() & (denom != 0),
        (signed.cast(T.DecimalType(38, 2)) / 100).cast(out),
    )


def half_away_round_pct(numer: Column, denom: Column, out: T.DecimalType) -> Column:
    """round(100 * numer / denom, 2), half away from zero, exactly.

    Both inputs are decimals with at most two fraction digits. NULL when either
    is NULL or ``denom`` is zero.

    64-bit integers do for all but huge amounts and are several times faster. The
    wide arithmetic is a lambda, which Spark keeps out of the generated code; as
    part of it, it would slow down every row.
    """
    n, d = (numer * 100).cast("long"), (denom * 100).cast("long")
    whole = F.call_function("div", F.abs(n) * 20000 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    quick = amount_of_cents(signed, out)
    pair = F.array(F.struct(numer.alias("n"), denom.alias("d")))
    wide = F.transform(pair, lambda x: _exact_pct(x["n"], x["d"], out))[0]
    fits = (F.abs(numer) < _QUICK) & (F.abs(denom) < _QUICK)
    return F.when(denom != 0, F.when(fits, quick).when(numer.isNotNull(), wide))


def pct_change(curr: Column, prev: Column, out: T.DecimalType = T.DecimalType(18, 2)) -> Column:
    """100 * (curr - prev) / prev, rounded; NULL if a side is NULL or prev is 0."""
    return half_away_round_pct(curr - prev, prev, out)


def share_pct(part: Column, total: Column, out: T.DecimalType = T.DecimalType(18, 2)) -> Column:
    """100 * part / total, rounded; NULL if a side is NULL or total is 0.

    ``total`` may be a subquery, which a lambda cannot hold.
    """
    return _exact_pct(part, total, out)
