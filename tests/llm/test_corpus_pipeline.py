"""The stages of the corpus pipeline on small documents, odd rows included."""

from __future__ import annotations

import os
import random

import pytest

from corpus_pipeline import STAGES, keep_good_quality, keep_one_of_each_group, remove_repeated_passages, run
from shelfscope.llm.row_ids import with_own_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 80) -> str:
    letters = random.Random(seed)
    return " ".join("".join(letters.choices("abcdefghij", k=6)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Odd rows: no id, the same id for different and for equal texts, no text."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(1, prose(1)), (2, prose(2)), (2, prose(3)), (3, prose(4)), (3, prose(4)), (None, prose(5)), (None, prose(1)), (4, None), (5, "")]
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_row_gets_an_id_of_its_own(spark):
    docs = table(spark, [(7, "a"), (7, "b"), (None, "c"), (None, "d"), (-3, "e")])
    ids = {r.text: r.doc_id for r in with_own_ids(docs).collect()}
    assert len(set(ids.values())) == 5 and ids["e"] == -3
    assert sorted(ids.values())[-1] == 7 and sum(i < -3 for i in ids.values()) == 3
    unique = table(spark, [(1, "a"), (2, "b")])
    assert with_own_ids(unique) is unique


def test_odd_rows_take_part_in_each_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(prose(n) for n in (1, 1, 2, 3, 4, 4, 5))
    single = keep_one_of_each_group(spark, docs.where("text != ''"), folder)
    assert sorted(r.text for r in single.collect()) == sorted(map(prose, range(1, 6)))
    cut = remove_repeated_passages(spark, docs.where("text != ''"), folder)
    assert sorted(r.text for r in cut.collect() if r.text) == sorted(map(prose, range(1, 6)))


def test_whole_pipeline(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = run(spark, folder).collect()
    assert len({r.doc_id for r in pieces}) == 5


def test_stages_take_empty_tables(spark, folder):
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in STAGES[:-1]:
        result = stage(spark, empty, folder)
        assert result.columns == empty.columns and result.count() == 0, name
