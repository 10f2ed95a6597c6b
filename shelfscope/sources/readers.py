"""Read snapshot files, the delivered feed and exchange rates with fixed layouts.

Schemas are always declared, never inferred: a staged file that lacks a
column or carries an extra one is detected by the schema audit, not silently
re-typed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.schema import FEED_SCHEMA, FX_SCHEMA, SKU_CHANGES_SCHEMA, snapshot_schema


def table_path(data_dir: str, name: str) -> str:
    """Location of a Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_staged(spark: SparkSession, path: str, with_url: bool = True) -> DataFrame:
    """A staged month as Parquet, all columns text, in file order."""
    return read_parquet(spark, path, snapshot_schema(with_url))


def read_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """A delivered snapshot as CSV: the columns of its own header, all text.

    Header names become column names ('Hong Kong' is hong_kong). Quotes inside
    quoted fields are doubled, and such fields may hold line breaks; therefore
    a file is read by one task, and a large delivery should come as a folder of
    files. Empty fields are NULL, quoted or not. A line with too few or too
    many fields fails the read.
    """
    found = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    names = [c.strip().lower().replace(" ", "_") for c in found.columns]
    found = found.toDF(*names)
    return found.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in names])


def read_staged_pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The M-1 file (with url) and the M file (without url) of a data folder."""
    prev = read_staged(spark, table_path(data_dir, "snapshot_prev"), with_url=True)
    curr = read_staged(spark, table_path(data_dir, "snapshot_curr"), with_url=False)
    return prev, curr


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered monthly files, as loaded, with their file metadata."""
    return read_parquet(spark, table_path(data_dir, "snapshot_feed"), FEED_SCHEMA)


def read_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published exchange rates, corrections included."""
    return read_parquet(spark, table_path(data_dir, "fx_rates"), FX_SCHEMA)


def read_sku_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices that a product's code was replaced by another."""
    return read_parquet(spark, table_path(data_dir, "sku_changes"), SKU_CHANGES_SCHEMA)
