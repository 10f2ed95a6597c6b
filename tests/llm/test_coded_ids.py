"""Coded token ids: exact round trips, compression and damaged files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfscope.llm.coded_ids import BLOCK, SCALE_BITS, Frequencies, coded_ids_of_dir, decode, encode, read_ids, scaled, write_ids


def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def expected(texts: list[tuple]) -> list[tuple]:
    """(id, start, ids) by the tokenizer library, documents in order."""
    library = Tokenizer.from_file(tokenizer_file())
    rows, start = [], 0
    for i, text in sorted(texts, key=lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or "")):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        rows.append((i, start, ids))
        start += len(ids)
    return rows


@pytest.mark.parametrize("size", [1, 15, 16, 17, BLOCK, BLOCK + 1, 3 * BLOCK - 5])
@pytest.mark.parametrize("kinds", [1, 2, 40_000])
def test_codes_ids_exactly(size, kinds):
    rng = np.random.default_rng(size)
    ids = (kinds * rng.random(size) ** 3).astype(np.uint32) + 7
    token, count = np.unique(ids, return_counts=True)
    frequency = scaled(count.tolist())
    assert sum(frequency) == 1 << SCALE_BITS and min(frequency) > 0
    table = Frequencies(token, np.array(frequency))
    state, sizes, words = encode(ids, table)
    assert (decode(state, sizes, words, size, table) == ids).all()
    entropy = -(count / size * np.log2(count / size)).sum()
    assert 32 * len(words) <= 1.02 * size * entropy + 64 * state.size


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_all_documents(spark, folder, request):
    folder = request.getfixturevalue(folder)
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = {(i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, start, ids in expected(texts)}
    assert {tuple(r) for r in coded_ids_of_dir(spark, folder, tokenizer_file()).collect()} == want


def test_odd_rows(spark, tmp_path):
    """Rows without id or text, repeated ones and a text longer than a run."""
    texts = [(5, "b"), (5, "a"), (5, "a"), (None, "x"), (2, None), (1, ""), (9, "one two # " * 400_000), (7, "é ü")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("part", F.lit(1)).withColumn("ids", F.lit("x"))
    write_ids(docs, tokenizer_file(), f"{tmp_path}/ids")
    got = sorted(read_ids(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    assert [(r.id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == expected(texts)

    write_ids(docs.limit(0), tokenizer_file(), f"{tmp_path}/none")
    assert read_ids(spark, f"{tmp_path}/none").count() == 0


def test_damage_is_found(spark, tmp_path):
    write_ids(spark.createDataFrame([(1, "some words " * 90)], "doc_id long, text string"), tokenizer_file(), f"{tmp_path}/ids")
    runs = spark.read.parquet(f"{tmp_path}/ids/runs")
    changed = runs.withColumn("states", F.unhex(F.concat(F.lit("00"), F.substr(F.hex("states"), F.lit(3)))))
    changed.write.parquet(f"{tmp_path}/bad/runs")
    spark.read.parquet(f"{tmp_path}/ids/frequencies").write.parquet(f"{tmp_path}/bad/frequencies")
    with pytest.raises(Exception, match="damaged block"):
        read_ids(spark, f"{tmp_path}/bad").collect()
