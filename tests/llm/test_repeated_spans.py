"""Removal of repeated spans against a plain scan of all strings."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shelfscope.llm.repeated_spans import DEPTH, remove_repeated_spans, repeated_spans_of_dir


def by_hand(texts: dict) -> dict:
    seen, found = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - DEPTH + 1):
            string = hashlib.blake2b(data[s : s + DEPTH], digest_size=12).digest()
            if string in seen:
                gone[s : s + DEPTH] = b"\1" * DEPTH
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        found[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return found


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_plain_scan(spark, folder, request):
    folder = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = repeated_spans_of_dir(spark, folder).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: tuple(r)[1:] for r in rows} == by_hand(texts)


def test_edges(spark):
    """Made-up texts: periodic ones, shared passages of just under and just
    over the depth, and one that is repeated within its own text."""
    rng = random.Random(5)
    some = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passage = "".join(rng.choices("abcdefgh ", k=160))
    texts = {
        0: "x" * 250,
        1: "ab" * 120,
        2: some(50) + passage[:99] + some(40),
        3: some(33) + passage[:100] + some(70),
        4: passage + some(10) + passage,
        5: passage[20:150],
        6: "x" * 100,
        7: None,
        8: "",
        9: some(99),
    }
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("starts", F.lit(1))
    rows = remove_repeated_spans(df).collect()
    assert {r.doc_id: tuple(r.cut)[:4] for r in rows} == by_hand(texts)
    assert remove_repeated_spans(df.limit(0)).count() == 0
    alone = spark.createDataFrame([(None, passage), (None, passage), (1, passage)], "doc_id long, text string")
    assert [r.cut.n_removed for r in remove_repeated_spans(alone).collect()] == [0, 0, 0]
