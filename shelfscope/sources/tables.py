"""Materialize model tables so that reruns replace them and later steps scan them.

Tables are Parquet folders under a root chosen by the caller, normally a folder
inside the cluster's shared checkpoint location. Writing a step's output and
reading it back also cuts the lineage, so each step of a job starts from
stored data rather than replaying the whole plan.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

#: Files that a task may write at a time.
OPEN_FILES = 8
#: Codec of stored tables. It makes them smaller than Spark's default does.
COMPRESSION = "zstd"


def shared_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's checkpoint location (spark.checkpoint.dir).

    Jobs store their tables there because every executor can reach it. The
    setting is read from the session. Only when it is unset does the session
    get one, inside its warehouse folder, where tables go anyway.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base and sc.getCheckpointDir():
        # Spark adds a folder of its own to the location, with another name in each session.
        base = os.path.dirname(sc.getCheckpointDir())
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return os.path.join(base, *parts) if parts else base


def source_root(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a job's tables for one source path.

    It is the same in every session, so a rerun replaces the earlier tables,
    and those of other sources stay as they are.
    """
    return shared_root(spark, "shelfscope", f"{name}-{hashlib.sha1(source.encode()).hexdigest()[:12]}")


def write_partitions(df: DataFrame, path: str, keys: list[str], dynamic: bool = False) -> None:
    """Write ``df`` with a folder for each value of ``keys``.

    Rows of one folder should be in few tasks. A task then holds few folders and
    keeps a file open for each, instead of sorting all its rows by folder first;
    only rows beyond ``OPEN_FILES`` folders are sorted. With ``dynamic`` only the
    folders present in ``df`` are replaced.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, OPEN_FILES)
    try:
        mode = "dynamic" if dynamic else "static"
        df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*keys).parquet(path, compression=COMPRESSION)
    finally:
        conf.set(setting, before)


#: A table that is replaced as a whole has two copies, written in turn.
_COPIES = ("copy-a", "copy-b")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    dynamic: bool = False,
    gathered: bool = False,
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a scan of it.

    The new rows go to the copy that is not in use. Only once all are written
    does an entry in the table's list of writes make it the current one, so a
    write that fails, at whatever point, leaves the earlier rows in place.
    ``read_table`` finds the current copy.

    With ``dynamic`` the table has no copies, and only the partitions present in
    ``df`` are replaced, which is how a newer file replaces its own division and
    month and nothing else.

    ``gathered`` says that rows of one partition value are in few tasks already.
    """
    spark = df.sparkSession
    if partition_by and not gathered:
        # Rows of one partition value meet in few tasks, so each folder gets
        # few files; adaptive execution splits a value that holds too many
        # rows and merges small ones.
        df = df.hint("rebalance", *partition_by)
    if dynamic:
        write_partitions(df, path, partition_by, dynamic=True)
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)
    number, current = _last_write(spark, path)
    following = _COPIES[current == _COPIES[0]]
    if partition_by:
        write_partitions(df, os.path.join(path, following), partition_by)
    else:
        df.write.mode("overwrite").parquet(os.path.join(path, following), compression=COMPRESSION)
    fs, entry = _hadoop_path(spark, os.path.join(path, "_writes", f"{number + 1:09d}.{following}"))
    fs.createNewFile(entry)
    return read_table(spark, path, df)


def read_table(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Scan the current copy of a stored table, with the schema and column order
    of ``like`` when given (a partitioned write of no rows leaves no file to
    read one from)."""
    folder = os.path.join(path, _last_write(spark, path)[1])
    if like is None:
        return spark.read.parquet(folder)
    return spark.read.schema(like.schema).parquet(folder).select(*like.columns)


def _hadoop_path(spark: SparkSession, path: str):
    """The file system of a path, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _last_write(spark: SparkSession, path: str) -> tuple[int, str]:
    """Number and copy of the last completed write; (0, '') before the first."""
    fs, entries = _hadoop_path(spark, os.path.join(path, "_writes"))
    if not fs.exists(entries):
        return 0, ""
    number, copy = max(status.getPath().getName() for status in fs.listStatus(entries)).split(".")
    return int(number), copy


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p)


def file_version(spark: SparkSession, path: str) -> str:
    """Size and time of a single file; empty for a folder, which may grow."""
    fs, p = _hadoop_path(spark, path)
    status = fs.getFileStatus(p)
    return "" if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the caller created earlier in this run."""
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, True)
