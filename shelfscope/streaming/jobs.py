"""Structured Streaming jobs over delivered files as they land.

Each job reads the feed with ``readStream`` and keeps its progress in a
checkpoint folder, so a restart resumes after the last committed micro-batch
and never counts a file twice. Jobs whose answer can change when a newer
version or a late month arrives recompute the affected part from stored
state in ``foreachBatch`` (an upsert of whole slices), which retracts
earlier figures instead of adding to them.

``trigger(availableNow=True)`` processes everything that has landed and
stops; the same jobs run continuously with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.periods import days_after_month_end, shift_period_text
from shelfscope.functions.rows import rows_of
from shelfscope.functions.text import sku_tokens
from shelfscope.operators import feed
from shelfscope.operators.monthly import compare_pairs, month_pairs, monthly_comparison
from shelfscope.schema import COUNTRIES, COUNTRY_COLUMNS, FEED_FIRST_PERIOD, FEED_LAST_PERIOD, FEED_SCHEMA, WIDE_AMOUNT
from shelfscope.sources.tables import table_exists, write_table
from shelfscope.streaming.store import FeedStore, apply_batch


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered rows as a stream, with the fixed feed layout.

    A micro-batch takes all files that have landed, or at most
    ``files_per_batch``. Every batch has a fixed cost and may replace slices
    that others wrote, so a backlog is best taken at once.

    ``path`` is a landing folder, or a single Parquet file, which is then
    read as the only file of its folder.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet"):
        # The file source takes folders; a pattern matching just this file
        # stands in for it.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _unseen(rows: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """Rows of a micro-batch whose line was in no earlier one.

    ``seen`` is a table of lines with a folder for each batch. A batch that is
    run again ignores, and then replaces, what it wrote itself.
    """
    spark = rows.sparkSession
    if batch_id == 0 or not table_exists(spark, seen):
        return rows
    earlier = spark.read.schema("file_id long, line_no int, batch long").parquet(seen).where(F.col("batch") < batch_id)
    files = F.broadcast(rows.select("file_id").distinct())
    return rows.join(earlier.join(files, "file_id", "left_semi"), feed.LINE_KEY, "left_anti")


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))


def _distinct(batch: DataFrame) -> DataFrame:
    """Distinct lines of a micro-batch."""
    reloaded = (F.col("raw_rows") > F.col("lines")).alias("reloaded")
    return feed.lines_of(batch, feed.file_catalog(batch).select("file_id", reloaded))


def stream_dedup_lines(stream: DataFrame, root: str) -> DataFrame:
    """Store each delivered line once, whatever the order and repetition of
    arrival. The stored lines are the state, so its size is no matter of memory."""
    out = os.path.join(root, "lines")

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_unseen(_distinct(batch), batch_id, out), out, batch_id)

    _run(stream.writeStream.foreachBatch(publish), os.path.join(root, "_checkpoint"))
    return stream.sparkSession.read.schema(FEED_SCHEMA).parquet(out).select(*FEED_SCHEMA.names)


def stream_late_files(stream: DataFrame, root: str, late_days: int = 10) -> DataFrame:
    """One row per delivered file with its lines, version and lateness.

    Each micro-batch stores the keys of its new lines and their number in each
    file; the log adds these up.
    """
    seen, counts = os.path.join(root, "seen"), os.path.join(root, "counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = _unseen(batch.select(*feed.FILE_COLUMNS, "line_no").distinct(), batch_id, seen)
        _write_batch(new, seen, batch_id)
        new = stream.sparkSession.read.schema(new.schema).parquet(os.path.join(seen, f"batch={batch_id}"))
        _write_batch(new.groupBy(*feed.FILE_COLUMNS).agg(F.count(F.lit(1)).alias("lines")), counts, batch_id)

    _run(stream.writeStream.foreachBatch(publish), os.path.join(root, "_checkpoint"))
    stored = stream.select(*feed.FILE_COLUMNS).schema.add("lines", "long")
    files = stream.sparkSession.read.schema(stored).parquet(counts).groupBy(*feed.FILE_COLUMNS).agg(F.sum("lines").alias("lines"))
    days = days_after_month_end(F.col("period"), F.col("landed_at"))
    return files.select(
        "file_id", "division", "period", "file_name",
        feed.file_version(F.col("file_name")).alias("version"),
        "landed_at", "lines",
        days.alias("days_after"), (days > late_days).alias("late"),
    )


def stream_division_totals(stream: DataFrame, root: str) -> DataFrame:
    """Totals per division, month and country from the current file only.

    Each micro-batch stores the keys of its new lines and their totals in each
    file. The current file of every (division, period) is picked from those,
    so a newer version replaces, rather than adds to, the totals of the one
    before.
    """
    seen, totals = os.path.join(root, "seen"), os.path.join(root, "totals")
    n_tokens = F.when(~feed.malformed_any() & F.col("sku").isNotNull(), F.size(sku_tokens(F.col("sku")))).otherwise(0)
    amounts = {c: F.when(F.col("n_tokens") > 0, feed.parse_amount_lenient(F.col(c)).cast(WIDE_AMOUNT) * F.col("n_tokens")) for c in COUNTRY_COLUMNS}
    sums = [F.sum(c).cast(WIDE_AMOUNT).alias(c) for c in COUNTRY_COLUMNS] + [F.sum("rows").alias("rows")]

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = _unseen(_distinct(batch), batch_id, seen)
        per_file = (
            new.withColumn("n_tokens", n_tokens)
            .select(*feed.FILE_COLUMNS, F.col("n_tokens").cast("long").alias("rows"), *[amount.alias(c) for c, amount in amounts.items()])
            .groupBy(*feed.FILE_COLUMNS)
            .agg(*sums)
        )
        _write_batch(per_file, totals, batch_id)
        _write_batch(batch.select(*feed.LINE_KEY).distinct(), seen, batch_id)

    _run(stream.writeStream.foreachBatch(publish), os.path.join(root, "_checkpoint"))
    stored = stream.select(*feed.FILE_COLUMNS).schema
    for c in COUNTRY_COLUMNS:
        stored = stored.add(c, WIDE_AMOUNT)
    files = stream.sparkSession.read.schema(stored.add("rows", "long")).parquet(totals).groupBy(*feed.FILE_COLUMNS).agg(*sums)
    current = feed.rank_versions(files).where((F.col("version_rank") == 1) & (F.col("rows") > 0))
    cells = rows_of(*[{"country": F.lit(label), "total": F.col(c)} for c, label in COUNTRIES])
    return current.select("division", "period", F.inline(cells), "rows", F.col("file_id").alias("source_file_id")).select(
        "division", "period", "country", "total", "rows", "source_file_id"
    )


def stream_feed_ingest(stream: DataFrame, root: str) -> DataFrame:
    """Keep the curated feed current as files land; see ``FeedStore``."""
    store = FeedStore(stream.sparkSession, os.path.join(root, "store"))
    _run(
        stream.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(store, batch, batch_id)),
        os.path.join(root, "_checkpoint"),
    )
    return store.curated()


def stream_anomaly_alerts(
    stream: DataFrame, root: str, first: str = FEED_FIRST_PERIOD, last: str = FEED_LAST_PERIOD
) -> DataFrame:
    """Flagged month-on-month changes, revised as files land.

    Each micro-batch updates the stored curated feed, then recomputes the
    comparison of every month it touched and of the month after, from the
    stored lines of those months and the months before them. The comparison
    is stored per period with all flags, so a pair that turns Stable drops
    out of the alerts.
    """
    spark = stream.sparkSession
    store = FeedStore(spark, os.path.join(root, "store"))
    out = os.path.join(root, "comparison")

    def publish(batch: DataFrame, batch_id: int) -> None:
        apply_batch(store, batch, batch_id)
        # At most one entry per month of the span.
        months = sorted({r["period"] for r in batch.select("period").distinct().toLocalIterator()})
        redo = sorted({p for m in months for p in (m, shift_period_text(m, 1)) if first < p <= last})
        if not redo:
            return
        needed = sorted(set(redo) | {shift_period_text(p, -1) for p in redo})
        tokens = feed.token_rows(store.curated().where(F.col("period").isin(needed)))
        pairs = month_pairs(tokens, first, last).where(F.col("period").isin(redo)).hint("rebalance", "period")
        write_table(compare_pairs(pairs), out, ["period"], dynamic=True, gathered=True)

    _run(stream.writeStream.foreachBatch(publish), os.path.join(root, "_checkpoint"))
    found = monthly_comparison(feed.token_rows(store.empty("curated")), first, last)
    if table_exists(spark, out):
        found = spark.read.schema(found.schema).parquet(out).select(*found.columns)
    return found.where(F.col("anomaly_flag") != "Stable")
