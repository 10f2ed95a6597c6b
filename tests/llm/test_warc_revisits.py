"""Revisit resolution on captures made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from shelfscope.llm.warc_revisits import canonical_url, resolve_revisits

KIND = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, payload string, source_id int"
DAY = datetime(2026, 1, 1)


def test_matches_plain_search(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        full = rng.random() < 0.2
        url = f"http://www.a.example/{rng.choice('ppppqrs')}"
        rows.append((i, url, DAY + timedelta(hours=rng.randrange(400)), 200 if full else 304, {"ETag": rng.choice("xy")}, f"body {i}" if full else None, 0))
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, KIND)).collect()}
    assert set(got) == {r[0] for r in rows if r[3] == 304}
    for i, url, at, status, headers, _, _ in rows:
        if status == 304:
            source = max((r for r in rows if r[3] == 200 and r[1] == url and r[2] < at), key=lambda r: (r[2], r[0]), default=None)
            assert got[i].source_id == (source and source[0])
            assert got[i].resolved == bool(source and source[4] == headers)
            assert got[i].payload == (source[5] if got[i].resolved else None)


def test_headers_and_odd_rows(spark):
    rows = [
        (1, "https://WWW.a.example:443/p/?utm_source=x#top", DAY, 200, {"ETag": 'W/"1"', "Content-Type": "text/html", "Age": "0"}, "body", 1),
        (2, "http://a.example/p", DAY + timedelta(days=9), 304, {"etag": '"1"', "Content-Type": "none", "AGE": "7", "age": "8"}, None, 1),
        (3, "http://a.example/p", DAY, 304, None, None, 1),
        (4, None, DAY, 304, {"a": None}, None, 1),
        (5, "http://a.example/p", None, 304, {}, None, 1),
        (6, "http://a.example/p", DAY + timedelta(days=9), 500, {}, None, None),
    ]
    df = spark.createDataFrame(rows, KIND)
    got = {r.record_id: r for r in resolve_revisits(df).collect()}
    assert got[2].headers == {"etag": '"1"', "content-type": "text/html", "age": "8"}
    assert (got[2].source_id, got[2].resolved, got[2].payload) == (1, True, "body")
    assert {i: (r.source_id, r.resolved, r.headers) for i, r in got.items() if i != 2} == {
        3: (None, False, {}),
        4: (None, False, {"a": None}),
        5: (None, False, {}),
    }
    assert resolve_revisits(df.limit(0)).count() == 0


def test_canonical_urls(spark):
    urls = ["HTTP://www.B.example/x/?a=1&utm_medium=m&b=2", "b.example:80/x?a=1&b=2", "http://b.example/X", "http://b.example", "b.example/", ""]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(canonical_url(df.u)).collect()]
    assert got == ["b.example/x?a=1&b=2", "b.example/x?a=1&b=2", "b.example/X", "b.example", "b.example", ""]
