"""Fingerprints against a plain Python version, and edits against them."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from shelfscope.llm.order_minhash import edit_likeness_of_dir, fingerprint, likeness, with_next


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_edited_texts(spark, folder, request):
    folder = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    ids = sorted(texts)
    rows = {r.doc_id: r for r in edit_likeness_of_dir(spark, folder).collect()}
    assert sorted(rows) == ids
    for i, following in zip(ids, ids[1:] + ids[:1]):
        r, text = rows[i], texts[i]
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[following][:half]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.fingerprint == rows[min(j for j in ids if texts[j] == text)].fingerprint
    long = [r for i, r in rows.items() if r.n_chars > 500]
    assert sum(r.near_edited > r.near_next or texts[r.doc_id] == "" for r in long) > 0.95 * len(long)


def test_likeness_follows_edits_and_order(spark):
    words = [f"word{i * 7919 % 1000}" for i in range(400)]
    text = " ".join(words)
    variants = {
        "same": text,
        "few edits": " ".join(w if i % 80 else "other" for i, w in enumerate(words)),
        "halves swapped": " ".join(words[200:] + words[:200]),
        "reordered": " ".join(sorted(words)),
        "another": " ".join(f"text{i}" for i in range(400)),
    }
    df = spark.createDataFrame([(k, text, v) for k, v in variants.items()], "kind string, a string, b string")
    got = {r.kind: r.x for r in df.select("kind", likeness(fingerprint("a"), fingerprint("b")).alias("x")).collect()}
    assert got["same"] == 1.0
    assert 1 > got["few edits"] > 0.7
    assert got["few edits"] > got["halves swapped"] > got["reordered"] >= got["another"]


def test_odd_texts(spark):
    rows = [(None,), ("",), ("a",), ("a",), ("é" * 3,), ("ab" * 50_000,)]
    df = spark.createDataFrame(rows, "text string").withColumn("f", fingerprint("text"))
    got = [(r.text, r.f) for r in df.collect()]
    assert got[0][1] == got[1][1] == "0" * 256
    assert got[2][1] == got[3][1] != got[4][1]
    assert {len(f) for _, f in got} == {256}
    assert df.limit(0).count() == 0


def test_next_row_with_odd_ids(spark):
    df = spark.createDataFrame([(None, "n"), (5, "e"), (-3, "a"), (5, "e"), (9, "z")], "id long, v string")
    got = sorted((r.v, r.next_v) for r in with_next(df, "id", ["v"]).collect())
    assert got == [("a", "e"), ("e", "e"), ("e", "z"), ("n", "a"), ("z", "a")]
    assert with_next(df.where(F.lit(False)), "id", ["v"]).count() == 0
    assert with_next(df.where("id = 9"), "id", ["v"]).first().next_v == "z"
