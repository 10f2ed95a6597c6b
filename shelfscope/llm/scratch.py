"""Intermediate tables that cut lineage, and joins that broadcast only what was
counted first."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_folder(spark: SparkSession) -> str:
    """This application's own folder below spark.checkpoint.dir.

    Where the setting is absent, the session gets one inside its warehouse.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(
            sc.getConf().get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        )
    return sc.getCheckpointDir()


def stored(df: DataFrame, **options: str | int) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Later steps scan the table instead of repeating the work behind it, and a
    lost executor costs only the tasks that it ran. ``options`` go to the writer.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark)}/table-{uuid.uuid4().hex}"
    if _open_steps:
        _open_steps[-1].append(path)
    df.write.options(compression="zstd", **options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: For each running ``tidy`` function, the tables that it has stored so far.
_open_steps: list[list[str]] = []


def tidy(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store a function's result and delete the tables it stored on the way."""

    @functools.wraps(step)
    def run(*args, **options) -> DataFrame:
        made: list[str] = []
        _open_steps.append(made)
        try:
            result = stored(step(*args, **options))
        finally:
            _open_steps.pop()
        kept = made.pop()
        if _open_steps:
            _open_steps[-1].append(kept)
        jvm, conf = result.sparkSession._jvm, result.sparkSession.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
        return result

    return run


def small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark a narrow, stored table for broadcast if it has few enough rows.

    Above ``max_rows`` the table is returned as it is and Spark joins it by
    shuffling, so the result is the same at any size.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
