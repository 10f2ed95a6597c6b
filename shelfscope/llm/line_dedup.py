"""Remove lines that many documents share.

Lines are exploded and reduced to hashes of their normalised form; the number
of distinct documents per hash decides which go; what is left of a document is
put together again by line position. Only hashes and positions are shuffled
for the counting, and each document's text once, to meet its positions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.scratch import stored

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, and A-Z in lower case."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)


def lines_of(text: Column) -> Column:
    """The lines of a text; NULL and empty texts are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _marks(positions: Column) -> Column:
    """Ascending positions as booleans: element i is true if i is a position."""
    gap = lambda p, i: p - F.when(i == 0, F.lit(-1)).otherwise(F.get(positions, i - 1)) - 1
    return F.flatten(
        F.transform(positions, lambda p, i: F.concat(F.array_repeat(F.lit(False), gap(p, i)), F.array(F.lit(True))))
    )


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` or more documents have.

    Lines are compared by ``line_key``; keys under ``min_chars`` code points
    never count. Of a shared line, the document with the largest id keeps all
    its occurrences. Adds ``n_lines`` (before) and ``n_dropped``; replaces
    columns of these names. A text that loses all its lines becomes empty, as
    does NULL. Repeated rows count as one document and come out alike; a row
    without an id is left whole. An empty table gives an empty table.
    """
    lines = docs.select(F.col(id_col).alias("_id"), F.posexplode(lines_of(F.col(text_col))).alias("_at", "_line"))
    keys = lines.where(F.col("_id").isNotNull()).select("_id", "_at", line_key(F.col("_line")).alias("_key"))
    # Two hashes with different seeds: 128 bits, so that unequal lines don't meet.
    keys = stored(
        keys.where(F.char_length("_key") >= min_chars).select(
            "_id", "_at", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit(1), F.col("_key")).alias("_h2")
        )
    )
    shared = (
        keys.groupBy("_h1", "_h2")
        .agg(F.count_distinct("_id").alias("_n"), F.max("_id").alias("_keeper"))
        .where(F.col("_n") >= min_docs)
        .drop("_n")
    )
    drops = (
        keys.join(shared, ["_h1", "_h2"])
        .where(F.col("_id") != F.col("_keeper"))
        .groupBy("_id")
        .agg(F.sort_array(F.collect_set("_at")).alias("_positions"))
        .select("_id", _marks(F.col("_positions")).alias("_marks"))
    )
    joined = docs.drop("n_lines", "n_dropped").join(drops, F.col(id_col) == F.col("_id"), "left")
    every = lines_of(F.col(text_col))
    kept = F.filter(every, lambda _, i: ~F.coalesce(F.get(F.col("_marks"), i), F.lit(False)))
    dropped = F.when(F.col("_marks").isNull(), 0).otherwise(F.size(F.filter("_marks", lambda x: x)))
    return joined.withColumns(
        {
            text_col: F.when(F.col("_marks").isNull(), F.coalesce(text_col, F.lit(""))).otherwise(
                F.array_join(kept, "\n")
            ),
            "n_lines": F.size(every).cast("long"),
            "n_dropped": dropped.cast("long"),
        }
    ).drop("_id", "_marks")


def shared_lines_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and the SHA-256 of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), shared AS (
  SELECT key, max(doc_id) AS keeper FROM keyed
  WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (
  SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.keeper AS gone FROM keyed k LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
