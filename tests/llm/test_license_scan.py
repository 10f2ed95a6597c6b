"""Licence scan against a plain Python search and on small texts."""

from __future__ import annotations

import re

import pytest

from shelfscope.llm.license_rules import rules
from shelfscope.llm.license_scan import STEMS, license_detections, license_scan_of_dir, scan_licenses

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def by_hand(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        at = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        places += at
        labels |= {label} if at else set()
    ends = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), *ends, ",".join(sorted(labels))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_base_matches_plain_search(spark, folder, request):
    folder = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = license_scan_of_dir(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:6] == by_hand(texts[r.doc_id]), r.doc_id
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_priority_and_containment(spark):
    rows = [
        (1, "Under the GNU General Public License, version 3."),
        (2, "MIT\nLicense, MIT-license; Apache License 2.0"),
        (3, "SPDX-License-Identifier: BSD-3-Clause"),
        (4, "ADMIT license. Distributed under the terms of our own licence"),
        (5, None),
        (6, ""),
        (7, "Licencié É MIT  Licensed"),
        (7, "Licencié É MIT  Licensed"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_base, r.labels, r.score) for r in scan_licenses(df).collect()}
    assert got == {
        1: (1, "gpl,gpl-3.0", 1.0),
        2: (3, "apache,apache-2.0,mit", 1.0),
        3: (0, "bsd-3-clause", 1.0),
        4: (0, "unknown-license", 0.5),
        5: (0, "", 0.0),
        6: (0, "", 0.0),
        7: (0, "", 0.0),
    }
    assert scan_licenses(df.limit(0)).count() == 0
    spans = {(r.label, r.start, r.end) for r in license_detections(df).where("doc_id = 1").collect()}
    assert spans == {("gpl", 3, 6), ("gpl-3.0", 2, 8)}


def test_rows_without_an_id_keep_their_phrases(spark):
    rows = [(None, "MIT license"), (None, "no terms"), (None, "Apache License"), (1, "MIT license, MIT license"), (1, "nothing")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_base, r.base_labels) for r in got) == [(0, 0, ""), (0, 1, "apache"), (0, 1, "mit"), (1, 0, ""), (1, 2, "mit")]


def test_names_written_as_one_word(spark):
    names = {"Beerware License": "beerware", "Beer-ware License": "beerware", "GPL2 License": "gpl-2.0", "GPL 2 License": "gpl-2.0", "GPL3 only licence": "gpl-3.0"}
    df = spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in scan_licenses(df).collect()} == dict(enumerate(names.values()))


def test_rules_are_sound():
    """Signatures compile, open with their keyword and hold one of the stems."""
    for _, _, _, keyword, signature in rules():
        re.compile(signature)
        assert re.match(r"[a-z0-9]+$", keyword)
        assert signature.startswith(keyword)
        assert any(s.split(" ")[-1] in signature.replace("[sc]", "c") for s in STEMS) or "licen" in signature
    assert len(rules()) > 300


def test_prose_after_the_word_license_names_none(spark):
    """Sentences made up for the test: the next one begins with a word that is
    also the name of a licence."""
    names = {label for _, priority, label, *_ in rules() if priority > 1 and not set("-.") & set(label)}
    names = sorted(names - {"unlicense"})  # which means nothing else
    texts = [f"{said} {name.capitalize()} was not there." for name in names for said in ("You need a fishing license.", "She lost her driving licence;")]
    assert len(texts) >= 50
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.labels for r in scan_licenses(docs).collect()} == {""}
