"""shelfscope: audit, model and compare periodic product snapshots on Spark.

Wide snapshot files carry one text amount column per country. shelfscope loads
them with a fixed layout, audits keys and attributes, reshapes them into a
star schema (product dimension plus a long sales fact), compares periods and
reports on products, brands, collections and countries. Every operator is a
lazy DataFrame-to-DataFrame function built from Spark's own functions, so the
optimizer prunes columns, pushes filters into the Parquet scan and plans the
shuffles.
"""

__version__ = "0.1.0"
