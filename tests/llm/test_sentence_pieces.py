"""Piece ids against the SentencePiece library, and back to the text."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from shelfscope.llm import sentence_pieces
from shelfscope.llm.sentence_pieces import SPACE, Kept, PieceModel, decode_pieces, encode_pieces, pieces_of_dir


@pytest.fixture(scope="module")
def model_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ids_of_all_documents(spark, folder, request, model_file):
    folder = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = pieces_of_dir(spark, folder, model_file).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode(texts[r.doc_id]), r.doc_id
        assert r.same_text and r.n_ids == len(r.ids)


def test_odd_texts(spark, model_file):
    texts = [None, "", " ", "  a   b ", "x" * 3000, "ab" * 2000, "\n\t\r", "日本語 の 文", "🙂 é é", "====----====", "def f(x):\n        return x"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("ids", encode_pieces("text", model_file))
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for r in df.withColumn("back", decode_pieces("ids", model_file)).collect():
        assert r.ids == library.encode(r.text or ""), r.text
        assert r.back == (r.text or "")


@pytest.mark.parametrize("text", ["abcdefgh" * 500, "the window stays short while prose goes by. " * 100])
def test_ids_come_before_the_end(model_file, text):
    """The window stays short: ids leave it as soon as all paths meet."""
    model = PieceModel(model_file)
    marked = SPACE + text.replace(" ", SPACE)
    parts = [np.frombuffer(part, np.int32) for part in model.search(marked)]
    assert len(parts) > len(marked) / (8 * model.longest)
    assert max(sum(model.sizes[i] for i in part) for part in parts) <= 6 * model.longest
    expected = sentencepiece.SentencePieceProcessor(model_file=model_file).encode(text)
    assert np.concatenate(parts).tolist() == expected == model.encode(text).tolist()


def test_texts_of_several_blocks(model_file, monkeypatch):
    """Where a block of a long text ends makes no difference."""
    monkeypatch.setattr(sentence_pieces, "BLOCK", 50)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    model = PieceModel(model_file)
    for text in ["one two  three   four " * 40, "a" * 500 + " b " * 90, " " * 333, "short " * 8 + "longer" * 60 + " end", "x" * 49, "x" * 50]:
        assert model.encode(text).tolist() == library.encode(text), text


def test_kept_results_are_bounded():
    kept = Kept(lambda n: -n, 3)
    assert [kept[n] for n in [1, 2, 3, 1, 4, 2]] == [-1, -2, -3, -1, -4, -2]
    assert len(kept) <= 3


def test_decoding_any_ids(model_file):
    """Ids that are no text's: half a character, none at all, NULL."""
    model = PieceModel(model_file)
    ids = model.encode("é 日本").tolist()
    lists = pa.array([ids, [ids[0], model.bytes[0xE6]], [], None], pa.list_(pa.int32()))
    assert model.decode(lists).to_pylist()[0] == "é 日本"
    assert model.decode(lists).to_pylist()[1].endswith("\ufffd")
    assert model.decode(lists).to_pylist()[2:] == ["", ""]
