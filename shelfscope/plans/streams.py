"""Query functions of (spark, data_dir) for the incremental and streaming jobs.

Each reads the delivered feed of the data folder, as a stream or file by
file, and keeps its state under a folder of the shared checkpoint location
named for the job and the source path, so running it again resumes from
its checkpoint and returns the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources.readers import read_feed, table_path
from shelfscope.sources.tables import file_version, source_root
from shelfscope.streaming import jobs
from shelfscope.streaming.store import incremental_load


def _state_root(spark: SparkSession, job: str, source: str) -> str:
    # A stream never rereads a file of the same path, so a replaced one starts anew.
    return source_root(spark, f"state-{job}", f"{source} {file_version(spark, source)}")


def _stream(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    path = table_path(data_dir, "snapshot_feed")
    return jobs.read_feed_stream(spark, path), path


def incremental_load_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "snapshot_feed")
    return incremental_load(spark, read_feed(spark, data_dir), _state_root(spark, "incremental", path))


def stream_dedup_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, path = _stream(spark, data_dir)
    return jobs.stream_dedup_lines(stream, _state_root(spark, "dedup-lines", path))


def stream_late_files_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, path = _stream(spark, data_dir)
    return jobs.stream_late_files(stream, _state_root(spark, "late-files", path))


def stream_division_totals_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, path = _stream(spark, data_dir)
    return jobs.stream_division_totals(stream, _state_root(spark, "division-totals", path))


def stream_feed_ingest_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, path = _stream(spark, data_dir)
    return jobs.stream_feed_ingest(stream, _state_root(spark, "ingest", path))


def stream_anomaly_alerts_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    stream, path = _stream(spark, data_dir)
    return jobs.stream_anomaly_alerts(stream, _state_root(spark, "alerts", path))
