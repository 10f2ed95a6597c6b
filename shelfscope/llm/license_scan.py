"""Find licence statements with ordered signature rules.

Every document is tested for a few stems that any signature's text holds; only
those with one are split into words. Each word that is a rule's keyword opens
a short stretch of text, on which that keyword's regular expressions are tried
from its start. Of overlapping detections, one that lies within another of at
least its priority is dropped. No text is shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.license_rules import rules

#: Each signature's text holds one of these.
STEMS = ("licen", "public domain", "all rights reserved", "permission", "redistribution")

#: Phrases counted at every place, whatever the rules say, and their labels.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

#: Words from a keyword on that a signature may span.
REACH = 24

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CONFIDENCE = {3: 1.0, 2: 0.9, 1: 0.5}


def held(df: DataFrame, columns: list[str], **made: Column) -> DataFrame:
    """Evaluate each of ``made`` once per row and keep it as a column.

    Passing them through a generator stops the optimiser from copying the
    expressions into every lambda that refers to them.
    """
    row = F.struct(*[c.alias(name) for name, c in made.items()])
    return df.select(*columns, F.inline(F.array(row)))


def text_words(text: Column) -> Column:
    """Words of a text in lower case: runs of letters, digits and non-ASCII."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(f"({WORD})"), 1)


def _rule_table(spark: SparkSession) -> DataFrame:
    """All rules and phrases; a fixed table of a few hundred rows."""
    rows = [(n, p, label, key, f"^(?:{sig})(?= |$)") for n, p, label, key, sig in rules()]
    rows += [(-1, 0, label, phrase.split()[0], f"^{phrase}(?= |$)") for phrase, label in PHRASES]
    return spark.createDataFrame(rows, "rule int, priority int, label string, keyword string, signature string")


def license_detections(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Detections as (id, text_hash, rule, priority, label, start, end) in word
    positions. ``text_hash`` tells texts apart whose rows have no id, or the same.

    ``end`` is exclusive. Rule -1 (priority 0) marks the fixed phrases, all of
    whose places are returned; others come without those that lie within a
    detection of equal or higher priority. Equal spans keep the higher
    priority, then the earlier rule. Repeated rows give repeated detections
    only once. NULL and empty texts have none.
    """
    spark = docs.sparkSession
    table = _rule_table(spark)
    keywords = F.array(*[F.lit(k) for k in sorted({r[3] for r in rules()} | {p.split()[0] for p, _ in PHRASES})])
    text, lower = F.col(text_col), F.lower(text_col)
    stems = F.contains(lower, F.lit(STEMS[0]))
    for stem in STEMS[1:]:
        # Stems of several words may be broken over lines or by punctuation.
        stems = stems | F.contains(lower, F.lit(stem.split(" ")[-1]))
    split = held(docs.where(stems).select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("text_hash"), text.alias("_text")), ["_id", "text_hash"], _words=text_words(F.col("_text")))
    hits = F.filter(
        F.transform("_words", lambda w, i: F.when(F.array_contains(keywords, w), i)), lambda i: i.isNotNull()
    )
    hits = held(split, ["_id", "text_hash", "_words"], _hits=hits)
    stretches = hits.select(
        "_id",
        "text_hash",
        F.inline(
            F.transform(
                "_hits",
                lambda i: F.struct(
                    i.alias("start"),
                    F.get("_words", i).alias("keyword"),
                    F.array_join(F.slice("_words", i + 1, REACH), " ").alias("_stretch"),
                ),
            )
        ),
    )
    found = (
        stretches.join(F.broadcast(table), "keyword")
        .withColumn("_match", F.expr("regexp_extract(_stretch, signature, 0)"))
        .where(F.col("_match") != "")
        .select(
            F.col("_id").alias(id_col),
            "text_hash",
            "rule",
            "priority",
            "label",
            "start",
            (F.col("start") + F.size(F.split("_match", " "))).alias("end"),
        )
        .distinct()
    )
    before = (
        Window.partitionBy(id_col, "text_hash")
        .orderBy("start", F.desc("end"), F.desc("priority"), "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reach = {p: F.max(F.when(F.col("priority") >= p, F.col("end"))).over(before) for p in CONFIDENCE}
    covered = F.lit(False)
    for p, end in reach.items():
        covered = covered | ((F.col("priority") == p) & F.coalesce(end >= F.col("end"), F.lit(False)))
    return found.withColumn("_covered", covered).where(~F.col("_covered")).drop("_covered")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its words, phrase places, labels and score.

    ``labels`` joins the labels of phrases and surviving rules, sorted;
    ``score`` is the confidence of the best surviving rule, 0 without any.
    Without a phrase, ``first_word`` and ``last_word`` are NULL. Rows without an
    id, or with the same one, are judged each by its own text.
    """
    phrase = F.col("rule") == -1
    label = lambda c: F.array_join(F.sort_array(F.collect_set(c)), ",")
    confidence = F.lit(0.0)
    for p, value in CONFIDENCE.items():
        confidence = F.when(F.col("priority") == p, value).otherwise(confidence)
    per_doc = (
        license_detections(docs, id_col, text_col)
        .groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(
            F.count(F.when(phrase, 1)).alias("n_base"),
            F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
            label(F.when(phrase, F.col("label"))).alias("base_labels"),
            label("label").alias("labels"),
            F.max(confidence).alias("score"),
        )
    )
    words = docs.select(
        F.col(id_col),
        F.xxhash64(text_col).alias("text_hash"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
    )
    return (
        words.join(per_doc, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
        .drop("_id", "_hash", "text_hash")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def license_scan_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
