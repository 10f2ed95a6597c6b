"""Quality rules whose cutoffs carry a guarantee.

Each text is measured once. For every stratum (a language, say), settings of
all rules together are tried on documents labelled as good, from lenient to
strict. A setting passes if an exact binomial test rules out that its rules,
taken together, reject more than their share of good documents. Testing in a
fixed order needs no correction over settings, and the error level is divided
by the number of strata (Bonferroni). So with probability ``1 - error`` no
stratum loses more than ``max_false_rejection`` of its good documents to these
rules.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.llm.bytes import WHITE_SPACE, Block, blocks, by_text, range_hashes, windows, words
from shelfscope.llm.scratch import small, stored

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Each rule rejects documents above its cutoff; cutoffs run from lenient to
#: strict.
RULES = {
    "symbols_per_word": ("n_symbols / n_words", [2.0, 1.0, 0.7, 0.5, 0.4, 0.3, 0.2]),
    "repeated_words": ("n_repeat_words / n_words", [0.45, 0.4, 0.35, 0.3, 0.25]),
    "duplicate_lines_per_word": ("n_dup_lines / n_words", [0.2, 0.1, 0.05, 0.02]),
}

#: Rules and steps in the order in which cutoffs are tightened: all rules reach
#: the same part of their way together.
ORDER = sorted(
    ((rule, step) for rule, (_, cutoffs) in enumerate(RULES.values()) for step in range(len(cutoffs))),
    key=lambda at: (at[1] + 1) / len(list(RULES.values())[at[0]][1]),
)

#: Part of the error level for tests after the first that failed.
LATE = 0.01


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags each text has."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def _repeated(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by text and hash, and which of it equals the one before."""
    order = by_text(text, hashes)
    h, t = hashes[order], text[order]
    same = np.zeros(len(h), bool)
    same[1:] = (h[1:] == h[:-1]) & (t[1:] == t[:-1])
    return order, same


def measure_block(block: Block) -> list[np.ndarray]:
    """The ``MEASURES`` of each text of a block."""
    data, offsets = block.data, block.offsets
    w = words(block)
    inside = ~WHITE_SPACE[data]
    chars = _per_text(inside & (data & 0xC0 != 0x80), offsets)
    symbols = _per_text(SYMBOLS[data], offsets)

    breaks = np.flatnonzero(data == 0x0A)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([offsets[1:], breaks]))
    text = np.searchsorted(offsets, start, "right") - 1
    inner = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside, out=inner[1:])
    full = inner[end] > inner[start]
    text = text[full]
    _, same = _repeated(text, range_hashes(data, start[full], end[full]))
    # Sorting keeps each text's lines in its own stretch, so ``text`` still fits.
    dup_lines = np.bincount(text[same], minlength=len(block))

    hashes, at = windows(w, 3)
    order, same = _repeated(w.text[at], hashes)
    same[:-1] |= same[1:]
    covered = np.zeros(len(w.hash) + 2, bool)
    for k in range(3):
        covered[at[order[same]] + k] = True
    repeats = _per_text(covered[: len(w.hash)], w.first)
    return [np.diff(w.first), chars, symbols, dup_lines, repeats]


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def text_measures(texts: pa.Array) -> pa.Array:
    """Counts of words, symbols and repetitions; all 0 for NULL and empty."""
    found = [measure_block(b) for b in blocks(texts)]
    columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] or [np.zeros(0, np.int64)] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(MEASURES))


def base_failed() -> F.Column:
    """Too short, or half of it repeated: rejected in every stratum."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def binomial_tail(rejected: int, n: int, rate: float) -> float:
    """Probability of at most ``rejected`` out of ``n`` at the given rate."""
    k = np.arange(rejected + 1)
    log_choose = np.concatenate([[0.0], np.cumsum(np.log((n - k[:-1]) / (k[:-1] + 1.0)))])
    logs = log_choose + k * math.log(rate) + (n - k) * math.log1p(-rate)
    return float(min(1.0, np.exp(logs).sum()))


def strictest_setting(first_over: np.ndarray, n: np.ndarray, rate: float, error: float) -> dict[str, float]:
    """The cutoffs of one stratum by rule.

    ``first_over`` has a column for each rule with the first of its cutoffs
    that rejects a document, and ``n`` says how many good documents are alike.
    A cutoff that fails, or that alone takes more than its rule's part of the
    rejections allowed, ends its rule, and the others go on. From then on the
    order depends on the sample; those tests share ``LATE`` of the error level
    over all settings that there are.
    """
    total = int(n.sum())
    level = (1 - LATE) * error
    reached, ended = np.full(len(RULES), -1), set()
    for rule, step in ORDER:
        if rule in ended:
            continue
        tried = reached.copy()
        tried[rule] = step
        over = first_over <= tried
        alone, together = int(n[over[:, rule]].sum()), int(n[over.any(axis=1)].sum())
        if alone * len(RULES) <= rate * total and binomial_tail(together, total, rate) <= level:
            reached = tried
        else:
            ended.add(rule)
            level = LATE * error / math.prod(len(cutoffs) + 1 for _, cutoffs in RULES.values())
    return {name: cutoffs[i] for (name, (_, cutoffs)), i in zip(RULES.items(), reached) if i >= 0}


def fit_cutoffs(good: DataFrame, max_false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """The guaranteed cutoffs as (stratum, rule, cutoff).

    ``good`` has the measures of documents known to be good that pass the
    base rules, and their ``stratum``. A stratum with too few of them for any
    guarantee gets no cutoff and takes no part of the error level.
    """
    first_over = [
        sum((F.when(F.expr(x) > c, 0).otherwise(1) for c in cutoffs), F.lit(0)).alias(name) for name, (x, cutoffs) in RULES.items()
    ]
    counts = stored(good.select("stratum", *first_over).groupBy("stratum", *RULES).agg(F.count(F.lit(1)).alias("n")))
    least = math.log(error) / math.log1p(-max_false_rejection)
    shares = max(1, counts.groupBy("stratum").agg(F.sum("n").alias("n")).where(F.col("n") >= least).count())

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = strictest_setting(rows[list(RULES)].to_numpy(), rows["n"].to_numpy(), max_false_rejection, error / shares)
        return pd.DataFrame([(key[0], *cutoff) for cutoff in found.items()], columns=["stratum", "rule", "cutoff"])

    # A stratum has at most one row for each setting.
    return counts.groupBy("stratum").applyInPandas(fit, "stratum string, rule string, cutoff double")


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    max_false_rejection: float = 0.02,
    error: float = 0.05,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """The measures of every document, ``base_failed`` and ``kept``, and the
    columns ``carried`` along.

    ``labels`` has ``id_col`` and ``quality`` (1 for good). Documents with
    NULL as stratum form a stratum of their own. NULL and empty texts have no
    words and fail the base rules. Repeated rows come out alike; without
    documents or labels the base rules decide alone.
    """
    measured = stored(
        docs.select(
            F.col(id_col),
            F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"),
            text_measures(text_col).alias("_m"),
            *carried,
        )
        .select(id_col, "stratum", "_m.*", *carried)
        .withColumn("base_failed", base_failed())
    )
    good_ids = labels.where("quality = 1").select(id_col).distinct()
    cutoffs = fit_cutoffs(measured.where("NOT base_failed").join(good_ids, id_col, "left_semi"), max_false_rejection, error)
    wide = cutoffs.groupBy("stratum").agg(
        *[F.min(F.when(F.col("rule") == name, F.col("cutoff"))).alias(f"_{name}") for name in RULES]
    )
    over = F.lit(False)
    for name, (value, _) in RULES.items():
        over = over | F.coalesce(F.expr(value) > F.col(f"_{name}"), F.lit(False))
    return (
        measured.join(small(stored(wide)), "stratum", "left")
        .withColumn("kept", ~F.col("base_failed") & ~F.when(F.col("base_failed"), F.lit(False)).otherwise(over))
        .select(id_col, *MEASURES, "base_failed", "kept", F.col("stratum"), *carried)
    )


def quality_rules_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document, with languages as strata."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judge_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
