"""Frequent terms and differences between sources against plain counting."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfscope.llm.source_audit import _tables, frequent_terms, source_divergence, source_divergence_of_dir

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def kept_of(docs, least: int) -> dict[str, dict[str, int]]:
    found = {}
    for d in docs:
        found.setdefault(d.lang or "", Counter()).update(set(terms_of(d.text)))
    return {lang: {t: n for t, n in c.items() if n >= least} for lang, c in found.items()}


def expected(docs, least: int, top: int) -> list[tuple]:
    kept, counts = kept_of(docs, least), {}
    for d in docs:
        own = counts.setdefault(d.lang or "", {}).setdefault(d.source or "", Counter())
        own.update(t for t in terms_of(d.text) if t in kept[d.lang or ""])
    rows = []
    for lang, sources in counts.items():
        terms = kept[lang]
        whole = sum(sources.values(), Counter())
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(terms)) for t in terms}
        own, every = {s: shares(c) for s, c in sources.items()}, shares(whole)
        for s, c in sources.items():
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in terms), o) for o in sources if o != s]
            above = [(own[s][t] - every[t], t) for t in terms if c[t] and own[s][t] > every[t]]
            for part, found, last in (("pair", pairs, None), ("term", above, top)):
                found.sort(key=lambda row: (-row[0], row[1].encode()))
                rows += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found[:last], 1)]
    return rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_all_documents(spark, folder, request):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    got = [tuple(r) for r in source_divergence_of_dir(spark, folder).collect()]
    assert sorted(got) == sorted(expected(docs, 30, 50)) and got


def test_prefixes_shared_by_other_terms_and_odd_rows(spark):
    """Invented terms of all lengths, some frequent only as prefixes of others."""
    rows = []
    for i in range(40):
        words = ["a", "AB", "abcdef", "abcdefghijkl", "abcdefghijklm" + "x" * (i % 4), "żółw", f"rare{'bcdfghjk'[i % 8]}", "longtermthatdiffersatitsend" + "pq"[i % 2]]
        rows.append((" ".join(words[: 2 + i % 7]) + " 12 same same", ["en", None, "", "fr"][i % 4], ["s1", None, "s3"][i % 3]))
    rows += [(None, "en", "s9"), ("", "xx", "s1"), ("", "xx", "s2"), ("雪" * 50_000, "ja", "s1"), ("雪" * 50_000, "ja", "s1")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 as n", "'x' as term", "2 as total")
    for least in (1, 2, 5):
        got = {(r.lang, r.term): r.n_docs for r in frequent_terms(docs, least).collect()}
        assert got == {(lang, t): n for lang, c in kept_of(docs.collect(), least).items() for t, n in c.items()}
        assert sorted(map(tuple, source_divergence(docs, least, 3).collect())) == sorted(expected(docs.collect(), least, 3))
    assert source_divergence(docs.limit(0)).count() == 0


def test_scans_hold_few_tables_at_once(spark):
    """Invented texts of 3 MB, each of other words, written by one task."""
    word = "translate(md5(concat(id, '-', x)), '0123456789', 'ghijklmnop')"
    text = f"concat_ws(' ', transform(sequence(1, 100000), x -> {word})) AS text"
    docs = spark.range(0, 12, 1, 1).selectExpr(text, "'en' AS lang", "'s' AS source")
    tables = _tables(docs)
    groups = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in tables.inputFiles()]
    rows = [m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)]
    assert sum(rows) == 12 and max(rows) < 12
