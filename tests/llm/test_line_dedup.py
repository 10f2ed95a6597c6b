"""Shared-line removal against SQL and on small odd texts."""

from __future__ import annotations

from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from shelfscope.llm.line_dedup import SHARED_LINES_SQL, drop_shared_lines, shared_lines_of_dir


def test_matches_sql(spark, small_dir):
    assert_same_rows(shared_lines_of_dir(spark, small_dir), duck(small_dir, SHARED_LINES_SQL))


def test_matches_sql_on_odd_rows(spark, odd_dir):
    assert_same_rows(shared_lines_of_dir(spark, odd_dir), duck(odd_dir, SHARED_LINES_SQL))


def test_odd_texts(spark):
    shared = "This line is on many pages"
    rows = [
        (1, f"{shared}\nown a\n\t{shared.upper()} ", "x"),
        (2, f"own b\n{shared}", None),
        (3, f"{shared}\n{shared}\nown c", "y"),
        (4, None, "z"),
        (5, "", "z"),
        (6, "short\nshort", "z"),
        (7, "short", "z"),
        (8, "short", "z"),
        (8, "short", "z"),
        (None, f"{shared}", "no id"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    got = sorted((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in drop_shared_lines(df).collect())
    assert got == [
        (0, shared, 1, 0),
        (1, "own a", 3, 2),
        (2, "own b", 2, 1),
        (3, f"{shared}\n{shared}\nown c", 3, 0),
        (4, "", 1, 0),
        (5, "", 1, 0),
        (6, "short\nshort", 2, 0),
        (7, "short", 1, 0),
        (8, "short", 1, 0),
        (8, "short", 1, 0),
    ]
    assert drop_shared_lines(df.where(F.lit(False))).count() == 0
