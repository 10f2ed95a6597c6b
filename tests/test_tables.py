"""Stored tables: replacement as a whole, and what a failed write leaves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscope.sources.tables import read_table, write_table


@pytest.mark.parametrize("keys", [None, ["k"]])
def test_failed_write_keeps_the_earlier_rows(spark, tmp_path, keys):
    path = str(tmp_path / "t")
    rows = spark.range(100).select("id", (F.col("id") % 3).alias("k"))
    for shift in (0, 1, 2):
        write_table(rows.withColumn("id", F.col("id") + shift), path, keys)
        # The error comes in the last stage, when other tasks have already written.
        late = rows.repartition(8, "id").withColumn("id", F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("broken")).cast("long")))
        with pytest.raises(Exception, match="broken"):
            write_table(late, path, keys)
        assert sorted(r.id for r in read_table(spark, path).collect()) == list(range(shift, 100 + shift))


def test_a_job_may_replace_the_table_it_reads(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(5), path)
    again = write_table(read_table(spark, path).where("id > 2"), path)
    assert sorted(r.id for r in again.collect()) == [3, 4]


def test_no_rows_keep_their_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(5).withColumn("k", F.lit("x")), path, ["k"])
    empty = write_table(spark.range(0).withColumn("k", F.lit("x")), path, ["k"])
    assert empty.columns == ["id", "k"] and empty.count() == 0
