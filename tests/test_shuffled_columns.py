"""What monthly sums and defect lists shuffle of each row."""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import DataFrame

from shelfscope.operators import monthly
from shelfscope.schema import COUNTRY_COLUMNS, WIDE_AMOUNT


def shuffled(df: DataFrame) -> list[list[str]]:
    """The columns that go into each shuffle of a plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [re.findall(r"(\w+)#", columns) for columns in re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", plan)]


def test_monthly_sums_shuffle_one_number_for_each_country(spark):
    amounts = ", ".join(f"{c} decimal(18,2)" for c in COUNTRY_COLUMNS)
    big, none = Decimal("9999999999999999.99"), [None] * (len(COUNTRY_COLUMNS) - 1)
    rows = [("A", "2025-01", big, *none), ("A", "2025-01", Decimal("-0.01"), *none), ("A", "2025-02", None, *none)]
    months = monthly.sku_months(spark.createDataFrame(rows, f"sku string, period string, {amounts}"), WIDE_AMOUNT)
    (columns,) = shuffled(months)
    assert len(columns) == 2 + len(COUNTRY_COLUMNS)
    found = {r.period: r[COUNTRY_COLUMNS[0]] for r in months.collect()}
    assert found == {"2025-01": Decimal("9999999999999999.98"), "2025-02": None}
