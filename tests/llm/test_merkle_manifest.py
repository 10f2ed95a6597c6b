"""The manifest against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from shelfscope.llm.merkle_manifest import audit_manifest, manifest_of_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc, text) -> str:
    values = (doc.doc_id, doc.source, doc.lang, doc.n_chars, text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of hashes and the path of each."""
    paths, places = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for path, at in zip(paths, places):
            run = at - at % 8
            path.append(("".join(hashes[run:at]), "".join(hashes[at + 1 : run + 8])))
        hashes = [sha("".join(hashes[i : i + 8])) for i in range(0, len(hashes), 8)]
        places = [at // 8 for at in places]
    return hashes[0], paths


def expected(docs) -> list[tuple]:
    first = lambda v: (v is not None, v if v is not None else 0)
    trees = {}
    for d in docs:
        trees.setdefault(d.lang, []).append((first(d.doc_id), leaf(d, d.text), d))
    langs = sorted(trees, key=lambda lang: b"" if lang is None else b"=" + lang.encode())
    built = {}
    for lang in langs:
        trees[lang].sort(key=lambda row: row[:2])
        built[lang] = climb([h for _, h, _ in trees[lang]])
    root, tops = climb([built[lang][0] for lang in langs])
    rows = []
    for lang, top in zip(langs, tops):
        subroot, paths = built[lang]
        for (_, own, d), path in zip(trees[lang], paths):
            node, text = own, d.text
            if d.doc_id is not None and zlib.crc32(str(d.doc_id).encode()) % 3 == 0 and text is not None:
                node = leaf(d, "".join(c.lower() if c.isascii() else c for c in text))
            for left, right in path + top:
                node = sha(left + node + right)
            rows.append((d.doc_id, own, subroot, root, sha("".join(a + b for a, b in path + top)), node, node == root))
    return rows


def check(df, docs):
    key = lambda row: tuple(str(v) for v in row)
    assert sorted((tuple(r) for r in df.collect()), key=key) == sorted(expected(docs), key=key)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_all_documents(spark, folder, request):
    folder = request.getfixturevalue(folder)
    check(manifest_of_dir(spark, folder), spark.read.parquet(f"{folder}/documents.parquet").collect())


def test_more_leaves_than_a_block_and_odd_rows(spark):
    """One language of two blocks, one of a single row, and rows without values."""
    rows = [(i, f"Text {i}", "en", "a" if i % 2 else None, 6) for i in range(600)]
    rows += [(7, "ALONE é", "de", "a", 7), (None, None, None, None, None), (3, "", "", "", 0), (3, "", "", "", 0), (-5, "B" * 100_000, "fr", "b", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    check(audit_manifest(docs.withColumns({"tree": docs.lang, "hash": docs.text, "own": docs.text, "rank": docs.doc_id})), docs.collect())


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "ab", "en", "a", 2)], SCHEMA)
    (row,) = audit_manifest(docs).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == sha("")
    assert audit_manifest(docs.limit(0)).count() == 0
