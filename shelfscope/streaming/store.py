"""A stored curated feed that takes delivered files batch by batch.

The store keeps five Parquet tables under one root:

- ``files``: every delivered file seen so far (file_id, name, division,
  period, landing time), one folder per batch. It is the record of
  processed files and decides which file is current for a (division,
  period).
- ``curated``: the lines of current files, partitioned by period and division.
  A batch rewrites only the slices whose current file it carries, with dynamic
  partition overwrite; a file older than the stored version of its slice
  changes nothing.
- ``quarantine``: malformed lines, kept for every file that was once current.
- ``fact``: the long fact of the curated slices, partitioned the same way.
- ``dim_parts``: per slice and code, the partial state of the product
  dimension (latest non-NULL value per attribute, first and last period).
  The dimension is the merge of the parts of current slices, so replacing a
  slice replaces its contribution and nothing else.

Every step derives from the stored tables plus the batch, and each write
replaces whole slices or the batch's own folder, so replaying a batch after
a failure gives the same tables. Readers filter slices through the current files in
``files``, so a slice whose newest file has no curated lines reads as empty.
"""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import feed
from shelfscope.schema import ATTRS, FEED_SCHEMA
from shelfscope.sources.tables import remove_own_folder, table_exists, write_partitions, write_table

SLICE = ["period", "division"]
QUARANTINE_COLUMNS = ["file_id", "line_no", "file_name", "division", "period", "landed_at", "bad_cells"]


class FeedStore:
    """Paths of the stored tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def staging(self, batch_id: int, name: str) -> str:
        return os.path.join(self.root, "_staging", f"batch={batch_id}", name)

    def empty(self, name: str) -> DataFrame:
        """A table with no rows, in the layout of the stored table ``name``."""
        raw = self.spark.createDataFrame([], FEED_SCHEMA)
        tokens = feed.token_rows(feed.curated_rows(raw))
        return {
            "files": lambda: raw.select(*feed.FILE_COLUMNS),
            "curated": lambda: feed.curated_rows(raw),
            "quarantine": lambda: feed.quarantined_rows(raw).select(*QUARANTINE_COLUMNS),
            "fact": lambda: feed.feed_fact(tokens),
            "dim_parts": lambda: dim_parts(tokens),
        }[name]()

    def read(self, name: str) -> DataFrame:
        """The stored table ``name``, empty if it was never written."""
        like = self.empty(name)
        if not table_exists(self.spark, self.path(name)):
            return like
        return self.spark.read.schema(like.schema).parquet(self.path(name)).select(*like.columns)

    def files(self) -> DataFrame:
        return self.read("files")

    def current_ids(self) -> DataFrame:
        return feed.rank_versions(self.files()).where(F.col("version_rank") == 1).select("file_id")

    def _current(self, name: str) -> DataFrame:
        stored = self.read(name)
        return stored.join(F.broadcast(self.current_ids()), "file_id", "left_semi").select(*stored.columns)

    def curated(self) -> DataFrame:
        return self._current("curated")

    def quarantine(self) -> DataFrame:
        return self._current("quarantine")

    def fact(self) -> DataFrame:
        return self._current("fact")

    def dim_product(self) -> DataFrame:
        """The product dimension, merged from the parts of current slices."""
        return merge_dim_parts(self._current("dim_parts"))


def apply_batch(store: FeedStore, rows: DataFrame, batch_id: int) -> None:
    """Merge one batch of delivered rows (any files, any order) into the store.

    The file lists of the batch and of the store are small, one row per
    file; they decide which slices the batch wins and are broadcast into
    the semi joins that pick those rows.
    """
    spark = store.spark
    # One row per file; the cache only saves counting the lines again.
    batch_files = feed.file_catalog(rows).persist()
    stored_files = store.files()
    all_files = stored_files.unionByName(batch_files.select(*feed.FILE_COLUMNS)).dropDuplicates(["file_id"])
    current = feed.rank_versions(all_files).where(F.col("version_rank") == 1).select("file_id")
    winners = batch_files.join(current, "file_id", "left_semi").persist()
    winner_ids = F.broadcast(winners.select("file_id"))
    lines = feed.lines_of(rows, winners.select("file_id", (F.col("raw_rows") > F.col("lines")).alias("reloaded")))
    curated = feed.curated_rows(lines)
    quarantine = feed.quarantined_rows(lines).select(*QUARANTINE_COLUMNS)

    # A winning file already stored (a repeated delivery, or one that came
    # in pieces) keeps its stored lines; they are read once, through a
    # staging copy, because a table cannot be overwritten by a job reading it.
    repeated = winners.join(stored_files.select("file_id"), "file_id", "left_semi").limit(1).count() > 0
    if repeated:
        kept = store.read("curated").join(winner_ids, "file_id", "left_semi")
        kept_q = store.read("quarantine").join(winner_ids, "file_id", "left_semi")
        curated = write_table(curated.unionByName(kept).dropDuplicates(feed.LINE_KEY), store.staging(batch_id, "curated"))
        quarantine = write_table(
            quarantine.unionByName(kept_q).dropDuplicates(feed.LINE_KEY), store.staging(batch_id, "quarantine")
        )
    # A folder per file, so that a newer version leaves the quarantined lines of earlier ones.
    _replace_slices(store, "curated", _by_slice(curated), SLICE)
    _replace_slices(store, "quarantine", _by_slice(quarantine), [*SLICE, "file_id"])
    # The rest follows from the stored lines. Slices are brought together before
    # each line becomes ten rows of the fact.
    tokens = feed.token_rows(store.read("curated").join(winner_ids, "file_id", "left_semi"))
    _replace_slices(store, "fact", feed.feed_fact(_by_slice(tokens)), SLICE)
    _replace_slices(store, "dim_parts", _by_slice(dim_parts(tokens)), SLICE)
    # The file record goes last: a file counts as processed only once every
    # table holds it, so a stop before this line replays the whole batch.
    batch_files.select(*feed.FILE_COLUMNS).write.mode("overwrite").parquet(os.path.join(store.path("files"), f"batch={batch_id}"))
    winners.unpersist()
    batch_files.unpersist()
    if repeated:
        remove_own_folder(spark, os.path.join(store.root, "_staging", f"batch={batch_id}"))


def _by_slice(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", *SLICE)


def _replace_slices(store: FeedStore, name: str, rows: DataFrame, keys: list[str]) -> None:
    write_partitions(rows, store.path(name), keys, dynamic=True)


def dim_parts(tokens: DataFrame) -> DataFrame:
    """Per (slice, file, sku): the partial state of the product dimension.

    Each attribute keeps the greatest (period, value) pair of its non-NULL
    values, which merges across slices with ``max``. The parts are one row
    per code and slice, far fewer than lines, so rebuilding a code's
    dimension row reads only its parts.
    """
    return tokens.groupBy(*SLICE, "file_id", "sku").agg(
        *[
            F.max(F.when(F.col(a).isNotNull(), F.struct(F.col("period").alias("o"), F.col(a).alias("v")))).alias(a)
            for a in ATTRS
        ],
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def merge_dim_parts(parts: DataFrame) -> DataFrame:
    """The product dimension rows of the codes in ``parts``."""
    return parts.groupBy("sku").agg(
        *[F.max(a)["v"].alias(a) for a in ATTRS],
        F.min("first_period").alias("first_period"),
        F.max("last_period").alias("last_period"),
    )


def incremental_load(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Take delivered files in landing order, skipping files already in the
    store; return the stored fact of current files. The product dimension is
    stored as ``dim_product``, merged from its parts after the last file.

    Files of one (division, period) are merged strictly one after another.
    Files of different slices do not interact, so the first of every slice are
    merged together in one step, then the second ones, and so on. This gives the
    same tables as merging them one by one, in as many steps as a slice has
    files. A step is recorded only after all its tables are written, so a stop
    loses nothing: the next run skips the recorded files and continues with the
    rest.
    """
    store = FeedStore(spark, root)
    todo = (
        raw.select("file_id", "file_name", "landed_at", "division", "period")
        .dropDuplicates(["file_id"])
        .join(store.files().select("file_id"), "file_id", "left_anti")
        .orderBy("landed_at", "file_name")
    )
    # One row per delivered file, never per line: the order of work.
    steps: list[list[int]] = []
    merged: Counter[tuple[str, str]] = Counter()
    for r in todo.toLocalIterator():
        key = (r["division"], r["period"])
        if merged[key] == len(steps):
            steps.append([])
        steps[merged[key]].append(int(r["file_id"]))
        merged[key] += 1
    for step in steps:
        apply_batch(store, raw.where(F.col("file_id").isin(step)), step[0])
    write_table(store.dim_product(), store.path("dim_product"))
    return store.fact()
