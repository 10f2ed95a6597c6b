"""Groups of similar documents against comparing all pairs."""

from __future__ import annotations

import itertools
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfscope.llm import jaccard_join
from shelfscope.llm.components import components
from shelfscope.llm.jaccard_join import COMMON, MANY, _all_pairs_left, _open_shingles, group_similar, similar_documents_of_dir


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(texts: dict) -> dict:
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(sorted(sets), 2):
        a, b = sets[i], sets[j]
        if a and b and min(len(a), len(b)) >= 0.75 * max(len(a), len(b)) and 100 * len(a & b) >= 75 * len(a | b):
            x, y = find(i), find(j)
            root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_all_pairs(spark, folder, request):
    folder = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = similar_documents_of_dir(spark, folder).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == by_hand(texts)


def test_many_near_copies_and_shared_passages(spark):
    """Made-up texts: a chain of edits, many edits of one text, and texts of
    which all but a little is a common passage."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    base, passage = [word() for _ in range(60)], [word() for _ in range(40)]
    texts, now = {}, list(base)
    for i in range(40):
        now[(7 * i) % 60] = word()
        texts[i] = " ".join(now)
    for i in range(40, 200):
        own = list(base)
        own[rng.randrange(60)] = word()
        own[rng.randrange(60)] = word()
        texts[i] = " ".join(own)
    for i in range(200, 300):
        texts[i] = " ".join(passage + [word() for _ in range(rng.randrange(1, 25))])
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(df).collect()}
    assert got == by_hand(texts)


def pairs_left(spark, index: list[tuple], sets: list[tuple]) -> set:
    index = spark.createDataFrame(index, "group long, size long, at int, shingle long").withColumn("own", F.lit(0))
    sets = spark.createDataFrame(sets, "group long, component long, doc long")
    return {tuple(r) for r in _all_pairs_left(_open_shingles(index, sets), sets, 0.75).collect()}


def test_pair_under_shingles_with_different_main_components(spark):
    """Groups 1 and 2 have 12 shingles and share the last three of their
    prefixes of 4. Most entries of shingles 100 and 102 are of the first's
    component, and most of shingle 101 of the second's."""
    index = [(group, 12, at, 99 + at) for group in (1, 2) for at in (1, 2, 3)]
    index += [(3, 40, 0, 100), (4, 40, 0, 101), (3, 40, 1, 102)]
    sets = [(1, 1, 1), (2, 2, 2), (3, 1, 3), (4, 2, 4)]
    assert pairs_left(spark, index, sets) == {(1, 2)}


def test_pair_of_one_group_with_few_indexed_shingles(spark):
    """Group 1 has two sets of 12 shingles with the same prefix of 4, of which
    only the last is also in another group."""
    index = [(1, 12, 0, 1), (1, 12, 3, 100), (2, 40, 0, 100)]
    sets = [(1, 1, 1), (1, 2, 2), (2, 3, 3)]
    assert pairs_left(spark, index, sets) == {(1, 2)}


def test_odd_rows(spark):
    rows = [(5, "A b"), (3, "a  B"), (4, None), (2, ""), (2, ""), (7, " \n"), (None, "a b"), (None, None), (9, "x"), (9, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id or 0), r.n_shingles, r.component_id) for r in group_similar(df).collect() if r.doc_id or r.n_shingles)
    assert got == [(0, 1, 3), (2, 0, 2), (2, 0, 2), (3, 1, 3), (4, 0, 4), (5, 1, 3), (7, 0, 7), (9, 1, 9), (9, 1, 9)]
    assert group_similar(df.where(F.lit(False))).count() == 0


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (103, 101), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100, 103: 100}


def test_common_text_brings_no_documents_together(spark, monkeypatch):
    """Invented texts of which 70% is one passage: none are linked, and none
    are ever compared, however many there are."""
    compared = []
    monkeypatch.setattr(jaccard_join, "_linked", lambda pairs, *rest, own=jaccard_join._linked: compared.append(pairs.count()) or own(pairs, *rest))
    rng = random.Random(5)
    passage = [f"common{i}" for i in range(140)]
    texts = {i: " ".join(passage + [f"w{rng.random()}" for _ in range(56)]) for i in range(1500)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert all(r.component_id == r.doc_id for r in group_similar(df).collect())
    assert sum(compared) == 0


def test_shared_shingles_across_batches():
    """Shingles of one, two and very many documents, repeated rows among them,
    cut into batches anywhere."""
    rng = random.Random(1)
    docs = {-3: [7], 1: [1], 2: [1, 2], 3: list(range(3 * MANY)), 4: [5, 5, 5], 5: [1, 2, 2, 9], 6: list(range(MANY - 1)), 7: [3]}
    rows = [(s, d) for s in sorted(docs) for d in docs[s]]
    want = {(d, COMMON if s < 0 else min(len(set(own)), MANY), s) for s, own in docs.items() for d in own if s < 0 or len(set(own)) > 1}
    for size in (1, 3, 500, 10_000):
        batches = []
        while len(rows) > sum(map(len, batches)):
            at = sum(map(len, batches))
            part = rows[at : at + rng.randint(1, size)]
            batches.append(pa.RecordBatch.from_pydict({"shingle": [s for s, _ in part], "doc": [d for _, d in part]}))
        got = [tuple(r.values()) for batch in jaccard_join._shared(iter(batches)) for r in batch.to_pylist()]
        assert set(got) == want
