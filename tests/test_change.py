"""Percent changes, file catalogs and partitioned writes on rows made up for the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfscope.functions.change import half_away_round_pct, share_pct
from shelfscope.operators.feed import file_catalog
from shelfscope.schema import WIDE_AMOUNT
from shelfscope.sources.tables import write_table


def test_percentages_are_exact_for_small_and_huge_amounts(spark):
    values = ["0", "0.01", "-0.01", "3", "-7.77", "200", "999999999999.99", "1000000000000", "-123456789012345.67"]
    pairs = [(Decimal(a), Decimal(b)) for a in values for b in values] + [(None, Decimal(1)), (Decimal(1), None)]
    rows = spark.createDataFrame(pairs, "a decimal(18,2), b decimal(18,2)")
    got = rows.select("a", "b", half_away_round_pct(F.col("a"), F.col("b"), WIDE_AMOUNT).alias("pct")).collect()
    with localcontext() as exact:
        exact.prec = 60
        for a, b, pct in got:
            want = (100 * a / b).quantize(Decimal("0.01"), ROUND_HALF_UP) if a is not None and b else None
            assert pct == want, (a, b)


def test_catalog_counts_lines_once_and_shuffles_few_rows(spark):
    head = (7, "d_2025-01_v1.csv", "d", "2025-01", datetime(2025, 2, 1))
    lines = [*range(-3, 200), 5000, 5000, 64, 2**31 - 1]
    rows = spark.createDataFrame(
        [(*head, n) for n in lines], "file_id long, file_name string, division string, period string, landed_at timestamp_ntz, line_no int"
    )
    catalog = file_catalog(rows)
    (found,) = catalog.collect()
    plan = catalog._jdf.queryExecution().executedPlan().toString()
    assert not any("line_no" in step for step in plan.splitlines() if "Exchange" in step)
    assert (found.raw_rows, found.lines) == (len(lines), len(set(lines)))


def test_rows_are_not_sorted_before_a_partitioned_write(spark, monkeypatch):
    """Rows of more folders than a task keeps open are all written, each in its own."""
    path = os.path.join(tempfile.mkdtemp(prefix="table-", dir="/tmp"), "t")
    rows = spark.range(3000).select((F.col("id") % 30).alias("k"), "id").coalesce(1)
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, during = spark.conf.get(setting), []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args, **options: during.append(int(spark.conf.get(setting))) or write(*args, **options))
    stored = write_table(rows, path, ["k"], gathered=True)
    assert stored.where("k = id % 30").count() == 3000
    assert during[0] > 0
    assert spark.conf.get(setting) == before


def test_a_share_may_have_a_subquery_as_total(spark):
    rows = spark.createDataFrame([("a", Decimal(1)), ("b", Decimal(2))], "k string, v decimal(18,2)")
    got = rows.select("k", share_pct(F.col("v"), rows.agg(F.sum("v").cast(WIDE_AMOUNT)).scalar()).alias("pct"))
    assert sorted(map(tuple, got.collect())) == [("a", Decimal("33.33")), ("b", Decimal("66.67"))]
