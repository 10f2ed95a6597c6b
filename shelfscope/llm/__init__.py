"""Operators for preparing text corpora as training data.

Each module holds one operator on document tables, with its query function of
(spark, data_dir) at the end. Documents have an id column and a text column;
NULL texts count as empty texts throughout.
"""
