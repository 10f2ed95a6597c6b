"""Packing against the tokenizer library and the layout it promises."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfscope.llm.curve_packing import SEQUENCE, hilbert_keys, pack_documents, packed_documents_of_dir
from shelfscope.llm.token_ids import Encoder


def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def check(rows, texts: list[tuple]):
    """Every id lies in one piece, and sequences are filled without gaps."""
    encoder = Tokenizer.from_file(tokenizer_file())
    docs = {}
    for r in rows:
        docs.setdefault(r.doc_id, []).append(r)
    assert set(docs) == {i for i, _ in texts}
    for i, text in texts:
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(docs[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    total = 0
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert (r.sequence_id, r.offset) == divmod(total, SEQUENCE)
        assert r.offset + r.length <= SEQUENCE
        total += r.length


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_all_documents(spark, folder, request):
    folder = request.getfixturevalue(folder)
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    check(packed_documents_of_dir(spark, folder, tokenizer_file()).collect(), texts)


def test_added_tokens_have_their_own_id():
    """Made-up texts that quote the end marker, or only parts of it."""
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "plain words", "<|endof", "text|> x", None, "<|endoftext |>", "é<|endoftext|>"]
    library = Tokenizer.from_file(tokenizer_file())
    got = [ids.tolist() for ids in Encoder(tokenizer_file()).encode(pa.array(texts))]
    assert got == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert 50256 in got[0] and got[1] == [50256, 50256]


def test_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, "  two  spaces\t\n\n<|endoftext|> "), (4, "é ü  x"), (5, "word " * 5000), (None, "a")]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    check(pack_documents(df, tokenizer_file()).collect(), texts)
    assert pack_documents(df.limit(0), tokenizer_file()).count() == 0


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3)])
def test_curve_moves_one_step_at_a_time(dims, bits):
    points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
    keys = hilbert_keys(points, bits)
    assert sorted(keys) == list(range(1 << bits * dims))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
