"""Incremental and streaming jobs end with the tables of the batch jobs,
whatever the arrival order, batch size or restarts.

The landing folders here are made up for the test: the delivered feed of the
small data folder is cut into one Parquet file per delivered file, written
in an order chosen by each test, so the stream sees many micro-batches.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from shelfscope.operators import feed
from shelfscope.plans import feed as feed_plans
from shelfscope.schema import FEED_SCHEMA
from shelfscope.sources.readers import read_feed, table_path
from shelfscope.sources.tables import read_table
from shelfscope.streaming import jobs
from shelfscope.streaming.store import FeedStore, incremental_load


def _landing(data_dir: str, order: str) -> str:
    """Write each delivered file as its own Parquet file, in landing order
    (``order='landed'``) or newest first (``order='reversed'``)."""
    table = pq.read_table(table_path(data_dir, "snapshot_feed"))
    frame = table.to_pandas()
    files = frame.drop_duplicates("file_id").sort_values(["landed_at", "file_name"])["file_id"].tolist()
    if order == "reversed":
        files = files[::-1]
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for n, file_id in enumerate(files):
        part = table.filter(table.column("file_id").to_numpy() == file_id)
        path = os.path.join(folder, f"part-{n:05d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_000_000 + n, 1_000_000 + n))
    return folder


def _rows(df, columns):
    return [tuple(r) for r in df.select(*columns).collect()]


@pytest.mark.parametrize("order", ["landed", "reversed"])
def test_stream_ingest_equals_batch_ingest(spark, small_dir, order):
    folder = _landing(small_dir, order)
    root = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    got = jobs.stream_feed_ingest(jobs.read_feed_stream(spark, folder, files_per_batch=9), root)
    want = feed_plans.FeedModel.from_dir(spark, small_dir).curated
    assert_same_rows(got, _rows(want, got.columns))


def test_stream_restart_changes_nothing(spark, small_dir):
    folder = _landing(small_dir, "landed")
    root = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    first = jobs.stream_feed_ingest(jobs.read_feed_stream(spark, folder, files_per_batch=13), root)
    n = first.count()
    again = jobs.stream_feed_ingest(jobs.read_feed_stream(spark, folder, files_per_batch=13), root)
    assert again.count() == n


def test_stream_division_totals_equal_batch_definition(spark, small_dir):
    folder = _landing(small_dir, "reversed")
    root = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    got = jobs.stream_division_totals(jobs.read_feed_stream(spark, folder, files_per_batch=11), root)
    raw = read_feed(spark, small_dir)
    fact = feed_plans.FeedModel(raw).fact
    current = feed.current_files(raw).join(raw.select("file_id", "division", "period").distinct(), "file_id")
    want = (
        fact.groupBy("division", "period", "country")
        .agg(F.sum("sales_amount").cast("decimal(38,2)").alias("total"), F.count(F.lit(1)).alias("rows"))
        .join(current.withColumnRenamed("file_id", "source_file_id"), ["division", "period"])
    )
    assert_same_rows(got, _rows(want, got.columns))


def test_stream_alerts_equal_flagged_comparison(spark, small_dir):
    folder = _landing(small_dir, "reversed")
    root = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    got = jobs.stream_anomaly_alerts(jobs.read_feed_stream(spark, folder, files_per_batch=17), root)
    comp = feed_plans.FeedModel.from_dir(spark, small_dir).comparison
    assert_same_rows(got, _rows(comp.where(F.col("anomaly_flag") != "Stable"), got.columns))


def test_stream_dedup_and_late_files(spark, small_dir):
    folder = _landing(small_dir, "reversed")
    raw = read_feed(spark, small_dir)
    root = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    lines = jobs.stream_dedup_lines(jobs.read_feed_stream(spark, folder, files_per_batch=10), root)
    assert lines.count() == raw.select("file_id", "line_no").distinct().count()
    assert lines.count() == lines.select("file_id", "line_no").distinct().count()
    root = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    late = jobs.stream_late_files(jobs.read_feed_stream(spark, folder, files_per_batch=10), root)
    audit = feed.load_audit(raw).select(
        "file_id", "division", "period", "file_name", "version", "landed_at", "lines",
        F.col("days_late").alias("days_after"), (F.col("days_late") > 10).alias("late"),
    )
    assert_same_rows(late, _rows(audit, late.columns))


def test_a_backlog_is_one_batch(spark, small_dir):
    folder = _landing(small_dir, "landed")
    root = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    lines = jobs.stream_dedup_lines(jobs.read_feed_stream(spark, folder), root)
    assert lines.count() == read_feed(spark, small_dir).select("file_id", "line_no").distinct().count()
    assert os.listdir(os.path.join(root, "_checkpoint", "commits")).count("0") == 1
    assert not os.path.exists(os.path.join(root, "_checkpoint", "commits", "1"))


def test_incremental_load_equals_batch_fact_after_a_stop(spark, small_dir):
    raw = read_feed(spark, small_dir)
    root = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    # Stop after the files that landed in 2025, then resume with everything.
    incremental_load(spark, raw.where(F.col("landed_at") < F.lit("2026-01-01").cast("timestamp_ntz")), root)
    got = incremental_load(spark, raw, root)
    want = feed_plans.FeedModel(raw)
    assert_same_rows(got, _rows(want.fact, got.columns))
    store = FeedStore(spark, root)
    product = read_table(spark, store.path("dim_product"))
    assert_same_rows(product, _rows(want.product, product.columns))
    # Malformed lines of replaced versions stay, too.
    malformed = feed.quarantined_rows(feed.distinct_lines(raw))
    assert_same_rows(store.read("quarantine").select("file_id", "line_no"), _rows(malformed, ["file_id", "line_no"]))


def test_a_step_takes_one_file_of_every_slice(spark):
    """The lines are made up for the test: three divisions each send a month
    twice, one division after the other."""
    empty = dict.fromkeys(FEED_SCHEMA.names)
    rows = []
    for n in range(6):
        division, version = f"d{n // 2}", n % 2 + 1
        head = {"file_id": n, "line_no": 1, "file_name": f"{division}_2025-01_v{version}.csv", "division": division}
        rows.append(empty | head | {"period": "2025-01", "landed_at": datetime(2025, 2, 1 + n), "sku": "A1", "france": str(n)})
    raw = spark.createDataFrame([tuple(r.values()) for r in rows], FEED_SCHEMA)
    root = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    got = incremental_load(spark, raw, root).where("sales_amount IS NOT NULL")
    assert sorted((r.division, int(r.sales_amount)) for r in got.collect()) == [("d0", 1), ("d1", 3), ("d2", 5)]
    assert sum(name.startswith("batch=") for name in os.listdir(os.path.join(root, "files"))) == 2
