"""Loading delivered CSV files and auditing the columns that files really have.

The files are made up for the test.
"""

from __future__ import annotations

from shelfscope.operators.audit import snapshot_schema_audit
from shelfscope.plans.staged import csv_load_job, schema_audit_of_dir
from shelfscope.sources.tables import read_table

COUNTRIES = "Switzerland,France,USA,China,Hong Kong,Japan,Singapore,UAE,United Kingdom"


def test_csv_load_reports_columns_and_keeps_text(spark, tmp_path):
    prev, curr, root = tmp_path / "prev.csv", tmp_path / "curr.csv", str(tmp_path / "tables")
    prev.write_text(
        f"Brand,Name,Category,SKU,URL,Collection,{COUNTRIES},South Korea\n"
        'Aé," a ""b"", c\\\nd ",,A1; B1,"",x,1.50,,,,2,,,,,3\n'
        ",,,,,,,,,,,,,,,\n",
        encoding="utf-8",
    )
    # South Korea is missing, Stock and URL are beyond the later month's layout.
    curr.write_text(f"Brand,Name,Category,SKU,URL,Collection,{COUNTRIES},Stock\nB,n,c,A1,u,x,1,2,3,4,5,6,7,8,9,10\n")
    for _ in range(2):  # a rerun replaces the tables
        rows = {(r.month_label, r.brand): r for r in csv_load_job(spark, str(prev), str(curr), root).collect()}
        assert len(rows) == 3
    first = rows["M-1", "Aé"]
    assert (first.name, first.category, first.sku, first.url) == (' a "b", c\\\nd ', None, "A1; B1", None)
    assert (first.switzerland, first.hong_kong, first.south_korea) == ("1.50", "2", "3")
    assert set(rows["M-1", None][1:]) == {None}
    later = rows["M", "B"]
    assert (later.url, later.united_kingdom, later.south_korea) == (None, "9", None)
    differences = {tuple(r) for r in read_table(spark, f"{root}/raw/column_differences").collect()}
    assert differences == {("M", "south_korea", "missing"), ("M", "url", "extra"), ("M", "stock", "extra")}
    assert read_table(spark, f"{root}/raw/snapshot_prev").count() == 2


def test_schema_audit_sees_the_columns_of_the_files(spark, tmp_path):
    spark.createDataFrame([("a", ""), ("b", None)], "brand string, france string").write.parquet(
        str(tmp_path / "snapshot_prev.parquet")
    )
    spark.createDataFrame([("a", "u")], "brand string, url string").write.parquet(str(tmp_path / "snapshot_curr.parquet"))
    found = {(r.month_label, r.column_name): (r.present, r.non_null_rows) for r in schema_audit_of_dir(spark, str(tmp_path)).collect()}
    assert len(found) == 32
    assert found["M-1", "brand"] == (True, 2) and found["M-1", "france"] == (True, 1)
    assert found["M-1", "url"] == (False, 0) and found["M", "url"] == (True, 1) and found["M", "france"] == (False, 0)


def test_schema_audit_of_an_empty_file(spark):
    empty = spark.createDataFrame([], "sku string")
    rows = snapshot_schema_audit([("M", empty)], ["sku", "url"]).collect()
    assert sorted(tuple(r) for r in rows) == [("M", "sku", True, 0), ("M", "url", False, 0)]
