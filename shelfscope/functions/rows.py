"""Several output rows from one input row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rows_of(*rows: dict[str, Column]) -> Column:
    """An array with a struct for each row, for ``inline``. All have the same
    names."""
    return F.array(*[F.struct(*[value.alias(name) for name, value in row.items()]) for row in rows])
