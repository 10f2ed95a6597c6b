"""Remove long byte strings that already occur earlier in a corpus.

A suffix order cut off at ``DEPTH`` bytes: positions whose next ``DEPTH`` bytes
are equal form one group, and such groups are exactly the repeated strings. The
groups are refined in passes that look at more and more of these bytes, as radix
passes do, and what is unique after one pass takes no part in the next. Groups
are made by hash, since only equality matters here.

Of each ``DEPTH``-byte string only one position goes into the first pass: that
of its ``DIGIT`` bytes with the smallest hash. Equal strings have it at the same
place, and strings that lie close together share it, so one row stands for a
run of strings (about one row to 31 bytes).

1. Runs are grouped by those ``DIGIT`` bytes; runs alone in their group go.
2. Runs with equal bytes throughout are repetitions of the first of them.
3. First runs that share their digit with other bytes around it are grouped by
   the digit with ``SIDE`` more bytes to its left, and to its right. Any string
   of the run has one or the other whole.
4. Strings within such longer matches are grouped by all their ``DEPTH`` bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.llm.bytes import blocks, range_hashes
from shelfscope.llm.scratch import small, stored, tidy

DEPTH = 100
DIGIT = 40
SIDE = (DEPTH - DIGIT) // 2

_RUN = ("digit", "all", "first", "last")


def _least_positions(values: np.ndarray, size: int) -> np.ndarray:
    """Position of the smallest of each ``size`` consecutive values, the first
    of equal ones."""
    n = len(values)
    at = np.arange(n)
    span = 1
    # Doubling: the best of 2**k values, then two overlapping stretches cover any size.
    while 2 * span <= size:
        a, b = at[: len(at) - span], at[span:]
        at = np.where(values[b] < values[a], b, a)
        span *= 2
    rest = size - span
    if rest:
        a, b = at[: len(at) - rest], at[rest:]
        at = np.where(values[b] < values[a], b, a)
    return at


def _lists(offsets: list[int], columns: dict[str, list[np.ndarray]]) -> pa.StructArray:
    arrays = [
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *c])))
        for c in columns.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(columns))


@F.arrow_udf(T.StructType([T.StructField(c, T.ArrayType(T.LongType())) for c in _RUN]))
def string_runs(texts: pa.Array) -> pa.Array:
    """The runs of each text: hashes of the digit and of all bytes, and where
    the first and the last ``DEPTH``-byte string of the run start."""
    found, offsets = {c: [] for c in _RUN}, [0]
    for block in blocks(texts):
        data, n = block.data, len(block.data)
        if n >= DEPTH:
            start = np.arange(n - DIGIT + 1)
            digits = range_hashes(data, start, start + DIGIT)
            least = _least_positions(digits, DEPTH - DIGIT + 1)
            end_of_text = np.repeat(block.offsets[1:], np.diff(block.offsets))
            start = np.flatnonzero(np.arange(n - DEPTH + 1) + DEPTH <= end_of_text[: n - DEPTH + 1])
            opens = np.ones(len(start), bool)
            opens[1:] = (least[start[1:]] != least[start[:-1]]) | (start[1:] != start[:-1] + 1)
            first = start[opens]
            last = start[np.append(np.flatnonzero(opens)[1:], len(start)) - 1] if len(start) else first
            text = np.searchsorted(block.offsets, first, "right") - 1
            base = block.offsets[text]
            rows = (digits[least[first]].view(np.int64), range_hashes(data, first, last + DEPTH).view(np.int64), first - base, last - base)
        else:
            text, rows = np.zeros(0, np.int64), [np.zeros(0, np.int64)] * 4
        for c, values in zip(_RUN, rows):
            found[c].append(values)
        ends = np.searchsorted(text, np.arange(len(block)), "right") + offsets[-1]
        offsets.extend(ends.tolist())
    return _lists(offsets, found)


_SIDES = ("left", "right", "at", "first", "last")


@F.arrow_udf(T.StructType([T.StructField(c, T.ArrayType(T.LongType())) for c in _SIDES]))
def surroundings(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    """For the given runs of each text, where their digit is, and hashes of it
    with ``SIDE`` more bytes on either side; NULL where the text ends before."""
    found, offsets = {c: [] for c in _SIDES}, [0]
    for block in blocks(texts):
        own = [(firsts[block.first + i].values.to_numpy(), lasts[block.first + i].values.to_numpy()) for i in range(len(block))]
        sizes = [len(first) for first, _ in own]
        offsets.extend((offsets[-1] + np.cumsum(sizes)).tolist())
        first, last = (np.concatenate(side) for side in zip(*own))
        base, end = (np.repeat(block.offsets[k : k + len(block)], sizes) for k in (0, 1))
        start = np.arange(max(0, len(block.data) - DIGIT + 1))
        digits = range_hashes(block.data, start, start + DIGIT)
        within = (base + first)[:, None] + np.arange(DEPTH - DIGIT + 1)
        at = base + first + digits[within].argmin(axis=1) if len(first) else base
        for side, lo, hi in (("left", at - SIDE, at + DIGIT), ("right", at, at + DIGIT + SIDE)):
            inside = (lo >= base) & (hi <= end)
            hashes = range_hashes(block.data, np.where(inside, lo, 0), np.where(inside, hi, 0)).view(np.int64)
            found[side].append(pa.array(hashes, mask=~inside))
        for name, values in (("at", at - base), ("first", first), ("last", last)):
            found[name].append(pa.array(values))
    lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.concat_arrays([pa.array([], pa.int64()), *found[c]])) for c in _SIDES]
    return pa.StructArray.from_arrays(lists, list(_SIDES))


@F.arrow_udf(T.StructType([T.StructField(c, T.ArrayType(T.LongType())) for c in ("all", "half", "start")]))
def single_strings(texts: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    """All ``DEPTH``-byte strings that start within the given stretches of each
    text, as hashes of all bytes and of the first half, and the start."""
    found, offsets = {"all": [], "half": [], "start": []}, [0]
    firsts, lasts = firsts.fill_null([]), lasts.fill_null([])
    for block in blocks(texts):
        starts = []
        for i in range(len(block)):
            lo = firsts[block.first + i].values.to_numpy()
            size = lasts[block.first + i].values.to_numpy() - lo + 1
            before = np.cumsum(size) - size
            starts.append(np.arange(size.sum()) + np.repeat(lo - before, size))
            offsets.append(offsets[-1] + len(starts[-1]))
        own = np.concatenate(starts)
        at = own + np.repeat(block.offsets[:-1], [len(s) for s in starts])
        found["all"].append(range_hashes(block.data, at, at + DEPTH).view(np.int64))
        found["half"].append(range_hashes(block.data, at, at + DEPTH // 2).view(np.int64))
        found["start"].append(own)
    return _lists(offsets, found)


_CUT = T.StructType(
    [
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
        T.StructField("kept_sha256", T.StringType()),
        T.StructField("kept", T.BinaryType()),
    ]
)


@F.arrow_udf(_CUT)
def cut_out(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Each text without the given byte ranges, which may overlap."""
    rows = []
    for block in blocks(texts):
        for i, (lo, hi) in enumerate(zip(block.offsets, block.offsets[1:])):
            data = block.data[lo:hi]
            start, end = starts[block.first + i].values, ends[block.first + i].values
            removed = spans = 0
            if start is not None and len(start):
                depth = np.bincount(start.to_numpy(), minlength=len(data) + 1) - np.bincount(end.to_numpy(), minlength=len(data) + 1)
                keep = np.cumsum(depth)[:-1] == 0
                removed = len(data) - int(keep.sum())
                spans = int((~keep[1:] & keep[:-1]).sum()) + int(not keep[0])
                data = data[keep]
            kept = data.tobytes()
            rows.append((len(block.data[lo:hi]), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
    columns = list(zip(*rows)) or [()] * len(_CUT)
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _CUT.names)


def _several(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs more than once."""
    often = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)
    return rows.join(small(stored(often)), key)


@tidy
def _shared_runs(docs: DataFrame) -> DataFrame:
    """First pass: the runs of all texts whose digit occurs more than once."""
    runs = docs.select("_id", string_runs("_text").alias("_r")).select("_id", F.inline(F.arrays_zip(*[f"_r.{c}" for c in _RUN])))
    return _several(stored(runs), "digit")


@tidy
def _longer_matches(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The parts of the given runs whose strings may occur more than once."""
    apart = runs.groupBy("_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_runs"))
    rows = stored(
        docs.join(apart, "_id")
        .select("_id", surroundings("_text", F.col("_runs.first"), F.col("_runs.last")).alias("_s"))
        .select("_id", F.inline(F.arrays_zip(*[f"_s.{c}" for c in _SIDES])))
    )
    marked = rows
    for side in ("left", "right"):
        often = rows.where(F.col(side).isNotNull()).groupBy(side).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        marked = marked.join(small(stored(often.select(side, F.lit(True).alias(f"{side}_often")))), side, "left")
    # Strings that start SIDE bytes or more before the digit hold all of its left side, others all of its right.
    return marked.select(
        "_id",
        F.when(F.col("left_often"), F.col("first")).otherwise(F.greatest("first", F.col("at") - SIDE + 1)).alias("first"),
        F.when(F.col("right_often"), F.col("last")).otherwise(F.least("last", F.col("at") - SIDE)).alias("last"),
    ).where("first <= last")


@tidy
def _shared_strings(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Last pass: the strings of the given runs that occur more than once."""
    apart = runs.groupBy("_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_runs"))
    strings = (
        docs.join(apart, "_id")
        .select("_id", single_strings("_text", F.col("_runs.first"), F.col("_runs.last")).alias("_s"))
        .select("_id", F.inline(F.arrays_zip("_s.all", "_s.half", "_s.start")))
    )
    return _several(stored(strings), "all")


@tidy
def repeated_ranges(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, starts, ends): byte ranges of each document that occur earlier."""
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    runs = _shared_runs(docs)
    place = F.struct(F.col("_id"), F.col("first"))
    firsts = stored(runs.groupBy("digit", "all").agg(F.min(F.struct("_id", "first", "last")).alias("earliest")))
    again = (
        runs.join(firsts, ["digit", "all"])
        .where(place > F.struct("earliest._id", "earliest.first"))
        .select("_id", F.col("first").alias("start"), (F.col("last") + DEPTH).alias("end"))
    )

    mixed = firsts.groupBy("digit").agg(F.min("all").alias("a"), F.max("all").alias("b")).where("a != b").select("digit")
    strings = _shared_strings(docs, _longer_matches(docs, firsts.join(mixed, "digit", "left_semi").select("earliest.*")))
    earliest = strings.groupBy("all", "half").agg(F.min(F.struct("_id", "start")).alias("earliest"))
    single = (
        strings.join(earliest, ["all", "half"])
        .where(F.struct("_id", "start") > F.col("earliest"))
        .select("_id", "start", (F.col("start") + DEPTH).alias("end"))
    )
    return (
        again.unionByName(single)
        .groupBy("_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("_ranges"))
        .select(F.col("_id").alias(id_col), F.col("_ranges.start").alias("starts"), F.col("_ranges.end").alias("ends"))
    )


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``cut``: sizes, digest and bytes of each text without every
    byte that lies in a ``DEPTH``-byte string with an earlier occurrence.

    Earlier is a smaller id, or the same document further to the front.
    Strings never cross documents and are judged on the texts as they are.
    NULL texts count as empty. Ids are unique; a row without one is left whole
    and makes nothing else a repetition.
    """
    ranges = repeated_ranges(docs.where(F.col(id_col).isNotNull()), id_col, text_col).toDF("_id", "_starts", "_ends")
    return (
        docs.drop("cut")
        .join(ranges, F.col(id_col) == F.col("_id"), "left")
        .withColumn("cut", cut_out(text_col, "_starts", "_ends"))
        .drop("_id", "_starts", "_ends")
    )


def repeated_spans_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document and the SHA-256 of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_spans(docs).select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept_sha256")
