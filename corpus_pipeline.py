"""Prepare a text corpus for training: filter, deduplicate and pack it.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps, with the columns of the documents table; the last returns packed token
sequences. ``run`` writes every stage's result and reads it back for the next.

Documents without an id, and all but one of those that share an id, get negative
ids of their own, so they are filtered, compared and packed like any others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.curve_packing import pack_documents
from shelfscope.llm.jaccard_join import group_similar
from shelfscope.llm.line_dedup import drop_shared_lines
from shelfscope.llm.quality_rules import judge_quality
from shelfscope.llm.repeated_spans import remove_repeated_spans
from shelfscope.llm.row_ids import with_own_ids
from shelfscope.llm.scratch import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language."""
    whole = with_own_ids(docs).withColumn("_doc", F.struct(*docs.columns))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return judge_quality(whole, labels, carried=("_doc",)).where("kept").select("_doc.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that several of them have."""
    docs = with_own_ids(docs)
    return drop_shared_lines(docs).withColumn("n_chars", _n_chars(docs)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    docs = with_own_ids(docs)
    first = group_similar(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without long passages that occur earlier; a character of
    which only a part is left becomes U+FFFD."""
    return (
        remove_repeated_spans(with_own_ids(docs))
        .withColumn("text", F.make_valid_utf8(F.col("cut.kept").cast("string")))
        .withColumn("n_chars", _n_chars(docs))
        .select(docs.columns)
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids as pieces of sequences, with the tokenizer file
    of the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _n_chars(docs: DataFrame) -> F.Column:
    return F.char_length("text").cast(docs.schema["n_chars"].dataType)


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", remove_shared_lines),
    ("similar documents", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
