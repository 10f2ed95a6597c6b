"""Quality rules and the quality model against plain Python and labels."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.llm.quality_model import quality_scores_of_dir, score_quality
from shelfscope.llm.quality_rules import RULES, binomial_tail, fit_cutoffs, judge_quality, quality_rules_of_dir, strictest_setting

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured_by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_measures_match_plain_count(spark, folder, request):
    folder = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = quality_rules_of_dir(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = measured_by_hand(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.doc_id
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_binomial_tail_is_exact():
    for n, rate in ((5, 0.3), (40, 0.02)):
        for k in range(n):
            exact = sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
            assert binomial_tail(k, n, rate) == pytest.approx(exact)


def test_cutoffs_respect_the_guarantee(spark):
    """Made-up measures: one good document in a hundred has many symbols in
    stratum b, none in a, and c is too small for any cutoff."""
    rows = [(s, 100, 500, 35 if s == "b" and i % 100 == 0 else 0, 0, 0) for s, n in (("a", 3000), ("b", 3000), ("c", 20)) for i in range(n)]
    good = spark.createDataFrame(rows, "stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    cutoffs = {(r.stratum, r.rule): r.cutoff for r in fit_cutoffs(good).collect()}
    assert cutoffs["a", "symbols_per_word"] == 0.2
    assert cutoffs["b", "symbols_per_word"] == 0.4
    assert not any(s == "c" for s, _ in cutoffs)


def test_few_good_documents_are_enough_for_all_rules(spark):
    """Made-up measures: 220 good documents a stratum, none of which any cutoff
    rejects, and a stratum too small for a guarantee."""
    strata = ["a", "b", "c", "d"]
    rows = [(s, 100, 500, 0, 0, 0) for s in strata for _ in range(220)] + [("e", 100, 500, 0, 0, 0)] * 100
    good = spark.createDataFrame(rows, "stratum string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")
    strictest = {name: cutoffs[-1] for name, (_, cutoffs) in RULES.items()}
    assert {(r.stratum, r.rule): r.cutoff for r in fit_cutoffs(good).collect()} == {(s, k): c for s in strata for k, c in strictest.items()}


def test_joint_rejections_stay_within_the_guarantee():
    """Made-up counts: each rule alone rejects few good documents, but never the
    same ones, so that all three together would reject too many."""
    last = [len(cutoffs) - 1 for _, cutoffs in RULES.values()]
    never = [i + 1 for i in last]
    first_over = np.array([never, *([last[k] if k == rule else never[k] for k in range(3)] for rule in range(3))])
    n = np.array([982, 6, 6, 6])
    found = strictest_setting(first_over, n, 0.02, 0.05)
    rejected = sum(6 for name, (_, cutoffs) in RULES.items() if found[name] == cutoffs[-1])
    assert 0 < rejected < 18 and binomial_tail(rejected, 1000, 0.02) <= 0.05


def test_rules_on_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, "en", 5), (1, text, "en", 5), (2, None, None, 5), (None, "", "en", None), (3, "a b\n" * 60, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    got = sorted((r.doc_id or 0, r.n_words, r.kept) for r in judge_quality(docs, labels).collect())
    assert got == [(0, 0, False), (1, 60, True), (1, 60, True), (2, 0, False), (3, 120, False)]
    assert judge_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_model_on_held_out_documents(spark, small_dir):
    medium = small_dir.replace("sf0.001", "sf0.01")
    scores = quality_scores_of_dir(spark, medium)
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 40 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_model_on_odd_rows(spark):
    docs = spark.createDataFrame([(1, "good text"), (2, None), (3, ""), (4, "x"), (4, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (9, 0), (2, None)], "doc_id long, quality int")
    rows = score_quality(docs, labels).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if not r.text}) == 1
    empty = score_quality(docs, labels.where(F.lit(False)))
    assert {r.score for r in empty.collect()} == {0.5}
