"""Find how the sources of a language differ in the words that they use.

Only terms found in enough documents of a language are compared. They are found
by extending prefixes level by level: a prefix that too few documents have
cannot begin a frequent term, so all terms behind it are given up before they
are counted, or moved. Of most corpora that is the larger part of all terms.

1. Tasks turn texts into tables of distinct terms, with the documents of each.
2. For every level of ``PREFIX_BYTES`` they count the documents that have a
   prefix, of terms whose shorter prefix was kept. Terms that end within the
   level are complete and counted as they are. A last level takes the rest.
3. Between levels, the kept prefixes go to tasks as a filter of fixed size. It
   may let through a few others, never lose one; the next count settles them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.bytes import LOWER, blocks, mix, range_hashes, words
from shelfscope.llm.scratch import small, stored, tidy

MIN_DOCUMENTS = 30
PREFIX_BYTES = (3, 6, 12)
TOP_TERMS = 50
SCALE = 1_000_000_000  #: shares are whole numbers of this
PRIOR = 5  #: added to every count
TABLE_BYTES = 4 << 20  #: of text in one table of terms
FILTER_BITS = 22
CELLS = 200_000  #: terms times sources that a task compares at once
BROADCAST_TERMS = 100_000  #: more kept terms than this are joined by shuffling

#: A scan holds as many rows in memory as a row group has, and a table of terms
#: is a single row. So a group takes a few tables, however many a task has.
_SMALL_GROUPS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 8}

#: Terms are runs of ASCII letters and anything beyond ASCII.
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _one(values: np.ndarray | pa.Array) -> pa.ListArray:
    """A column of one row that holds a list."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _strings(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """Ranges of UTF-8 bytes as strings."""
    ends = np.cumsum(size)
    source = np.repeat(start - (ends - size), size) + np.arange(size.sum())
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[source].tobytes()))


_TABLE = "lang string, terms array<string>, n_docs array<int>, docs array<int>, counts array<int>, sources array<string>"
_TABLE_COLUMNS = ["lang", "terms", "n_docs", "docs", "counts", "sources"]


def _term_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each language of a block of texts: its distinct terms, how
    many documents have each, which ones and how often, and their sources."""
    for batch in batches:
        for block in blocks(batch.column("text"), TABLE_BYTES):
            w = words(block, _SEPARATORS, fold=True)
            data = LOWER[block.data]
            rows = slice(block.first, block.first + len(block))
            lang_of, langs = pd.factorize(np.array(batch.column("lang").to_pylist()[rows], object))
            sources = np.array(batch.column("source").to_pylist()[rows], object)
            for k, lang in enumerate(langs):
                docs = np.flatnonzero(lang_of == k)
                within = np.cumsum(lang_of == k) - 1
                mine = np.flatnonzero(lang_of[w.text] == k)
                which, distinct = pd.factorize(w.hash[mine])
                example = np.zeros(len(distinct), np.int64)
                example[which] = mine
                pairs, counts = np.unique(which * len(docs) + within[w.text[mine]], return_counts=True)
                terms = _strings(data, w.start[example], w.end[example] - w.start[example])
                n_docs = np.bincount(pairs // len(docs), minlength=len(distinct))
                lists = [terms, n_docs.astype(np.int32), (pairs % len(docs)).astype(np.int32), counts.astype(np.int32)]
                columns = [pa.array([lang], pa.string()), *map(_one, lists), _one(pa.array(sources[docs], pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, _TABLE_COLUMNS)


class _Terms:
    """The terms of a language's table, and keys for their prefixes."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        cells = {c: batch.column(c)[row] for c in batch.schema.names}
        self.lang = cells["lang"].as_py()
        self.terms = cells["terms"].values
        _, offsets, data = self.terms.buffers()
        offsets = np.frombuffer(offsets, np.int32)[self.terms.offset : self.terms.offset + len(self.terms) + 1].astype(np.int64) if len(self.terms) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if len(self.terms) else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.size = np.diff(self.offsets)
        self.n_docs, self.docs = (cells[c].values.to_numpy() for c in ("n_docs", "docs"))
        self.counts = cells["counts"].values.to_numpy() if "counts" in cells else None
        self.sources = cells["sources"].values
        own = np.frombuffer(self.lang.encode(), np.uint8)
        self._salt = range_hashes(own, np.array([0]), np.array([len(own)]))

    def keys(self, depth: int | None) -> np.ndarray:
        """A hash of the language and each term's first ``depth`` bytes."""
        size = self.size if depth is None else np.minimum(self.size, depth)
        return mix(range_hashes(self.data, self.offsets[:-1], self.offsets[:-1] + size) ^ self._salt)


def _passing(keys: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Which keys a filter lets through."""
    at = keys & np.uint64((1 << FILTER_BITS) - 1)
    return (kept[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _filter(keys: DataFrame) -> np.ndarray:
    """A bit for every remainder of the keys. However many there are, no more
    than 2**FILTER_BITS bits are collected."""
    at = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    found = keys.groupBy(F.shiftright(at, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    kept = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    kept[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return kept


def _prefix_counts(after: int, depth: int | None, kept: np.ndarray | None):
    """A function from tables of terms to the documents with each prefix.

    Takes the terms longer than ``after`` bytes whose prefix of that length was
    kept. Those that end within ``depth`` bytes are given with their text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                t = _Terms(batch, row)
                alive = t.size > after
                if kept is not None:
                    alive &= _passing(t.keys(after), kept)
                keys = t.keys(depth)
                whole = alive if depth is None else alive & (t.size <= depth)
                cut = np.flatnonzero(alive & ~whole)
                whole = np.flatnonzero(whole)
                # Of terms with one prefix, a document may have several.
                prefix, distinct = pd.factorize(keys[cut])
                prefix_of = np.full(len(t.size), -1)
                prefix_of[cut] = prefix
                of_pair = np.repeat(prefix_of, t.n_docs)
                several = np.unique((of_pair * len(t.sources) + t.docs)[of_pair >= 0])
                n = np.concatenate([t.n_docs[whole], np.bincount(several // len(t.sources), minlength=len(distinct))])
                terms = pa.concat_arrays([t.terms.take(pa.array(whole)), pa.nulls(len(distinct), pa.string())])
                key = np.concatenate([keys[whole], distinct.astype(np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.repeat(t.lang, len(n)), pa.array(key), terms, pa.array(n.astype(np.int64))], ["lang", "key", "term", "n"])

    return count


def _frequent(tables: DataFrame, min_documents: int) -> DataFrame:
    """(lang, key, term, n_docs): the kept terms of tables, level by level."""
    levels, kept = [], None
    for after, depth in zip((0, *PREFIX_BYTES), (*PREFIX_BYTES, None)):
        counts = tables.drop("counts").mapInArrow(_prefix_counts(after, depth, kept), "lang string, key long, term string, n long")
        level = stored(counts.groupBy("lang", "key", "term").agg(F.sum("n").alias("n_docs")).where(F.col("n_docs") >= min_documents))
        levels.append(level.where("term IS NOT NULL"))
        kept = _filter(level.where("term IS NULL"))
        if not kept.any():
            break
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found


def _source_counts(kept: np.ndarray):
    """A function from tables of terms to the occurrences of terms that pass a
    filter, by source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                t = _Terms(batch, row)
                source_of, sources = pd.factorize(np.array(t.sources.to_pylist(), object))
                term = np.repeat(np.arange(len(t.size)), t.n_docs)
                mine = _passing(t.keys(None), kept)[term]
                cell, at = np.unique((term * len(sources) + source_of[t.docs])[mine], return_inverse=True)
                total = np.bincount(at, weights=t.counts[mine], minlength=len(cell)).astype(np.int64)
                names = pa.array(sources, pa.string()).take(pa.array(cell % len(sources)))
                yield pa.RecordBatch.from_arrays([pa.repeat(t.lang, len(cell)), names, t.terms.take(pa.array(cell // len(sources))), pa.array(total)], ["lang", "source", "term", "n"])

    return count


def _plain(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])


def _tables(docs: DataFrame) -> DataFrame:
    return stored(_plain(docs).mapInArrow(_term_tables, _TABLE), **_SMALL_GROUPS)


@tidy
def frequent_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, term, n_docs): terms found in enough documents of a language.

    Terms are runs of ASCII letters and characters beyond ASCII, in lower case
    over A-Z. NULL texts and languages count as empty, and repeated rows as
    documents of their own.
    """
    return _frequent(_tables(docs), min_documents).drop("key")


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """1 + floor(SCALE * (count + PRIOR) / (total + PRIOR * n_terms)), exactly."""
    top = (count + PRIOR).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    bottom = (total + PRIOR * n_terms).cast("decimal(20,0)")
    # The remainder is exact where a quotient of decimals would be rounded.
    return (1 + ((top - top % bottom) / bottom)).cast("long")


def _exact_shares(counts: np.ndarray, bottom: np.ndarray) -> np.ndarray:
    """The same for counts with the prior added, by long division so that no
    step leaves 64 bits."""
    whole, rest = np.divmod(counts, bottom)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, bottom)
        whole = whole * 1000 + digits
    return 1 + whole


def _differences(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """For some terms of a language, the summed difference in shares between
    each two sources. Sources without a term still have the prior's share."""
    names = groups["source"].to_numpy()
    bottom = groups["total"].to_numpy() + PRIOR * groups["n_terms"].to_numpy()
    place = {name: i for i, name in enumerate(names)}
    which, distinct = pd.factorize(terms["term"].to_numpy())
    counts = np.full((len(distinct), len(names)), PRIOR, np.int64)
    np.add.at(counts, (which, [place[s] for s in terms["source"].to_pylist()]), terms["n"].to_numpy())
    shares = _exact_shares(counts, np.maximum(bottom, 1))
    lang = groups["lang"][0].as_py() if len(groups) else ""
    parts = []
    for i, name in enumerate(names):
        value = np.abs(shares - shares[:, i : i + 1]).sum(axis=0)
        others = np.arange(len(names)) != i
        parts.append(pa.table({"lang": [lang] * int(others.sum()), "source": [name] * int(others.sum()), "item": names[others], "value": value[others]}, schema=_DIFFERENCES))
    return pa.concat_tables(parts) if parts else _DIFFERENCES.empty_table()


_DIFFERENCES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


@tidy
def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs.

    Shares are those of a term among all kept terms of a source, with a prior.
    Part ``pair`` ranks the other sources of the language by the sum of
    differences over its kept terms, 0 if it has none. Part ``term`` ranks the
    ``top_terms`` terms that the source has more often than the language as a
    whole. Ties go by the item. NULL languages and sources count as empty
    ones, and documents without terms still make their source appear.
    """
    tables = _tables(docs)
    kept = stored(_frequent(tables, min_documents))
    counts = tables.mapInArrow(_source_counts(_filter(kept)), "lang string, source string, term string, n long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
    counts = stored(counts.join(small(kept.select("lang", "term"), BROADCAST_TERMS), ["lang", "term"], "left_semi"))

    # These have a row for each source of a language.
    groups = _plain(docs).select("lang", "source").distinct()
    totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(0, "total")
    n_terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    of_lang = Window.partitionBy("lang")
    totals = stored(
        totals.join(n_terms, "lang", "left")
        .fillna(0, "n_terms")
        .withColumn("lang_total", F.sum("total").over(of_lang))
        .withColumn("slices", F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)).over(of_lang) * F.col("n_terms") / CELLS)))
    )

    slices = small(totals.select("lang", "slices").distinct())
    sliced = counts.join(slices, "lang").withColumn("slice", F.pmod(F.xxhash64("term"), "slices")).drop("slices")
    every = totals.select("lang", "source", "total", "n_terms", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
    pairs = (
        sliced.groupBy("lang", "slice")
        .cogroup(every.groupBy("lang", "slice"))
        .applyInArrow(_differences, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("part", F.lit("pair"))
    )

    everywhere = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    gap = share(F.col("n"), F.col("total"), F.col("n_terms")) - share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    terms = (
        counts.join(everywhere, ["lang", "term"])
        .join(small(totals), ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), gap.alias("value"), F.lit("term").alias("part"))
        .where("value > 0")
    )
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = terms.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= top_terms)
    pairs = pairs.withColumn("rank", F.row_number().over(ranks))
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")


def source_divergence_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of a folder's documents differ."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
