"""Group documents whose sets of word shingles overlap by a given share.

A grouped prefix join. Shingles are ordered by the number of documents that
have them; two sets that overlap enough share a shingle among the first few of
each, their prefixes. So a document with enough shingles of its own meets no
other, however much of it is common text. Documents with the same prefix and
size form one group, and groups are matched by the shingles of their prefixes.
Matched groups are expanded and their members compared by their whole texts.

Only the grouping of documents by links is wanted, not every link, so documents
that are already known to belong together are never compared again:

1. Equal sets are one document from here on.
2. Along each prefix shingle, every group is compared with a single other group
   of another component, ``ROUNDS`` times. This takes as many comparisons as
   there are prefix entries, however frequent a shingle is.
3. Shingles that still join groups of different components have all such pairs
   compared, so that no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.llm.bytes import blocks, mix, shingle_sets, windows, words
from shelfscope.llm.components import components
from shelfscope.llm.scratch import small, stored, tidy

SHINGLE = 5
WEIGHT_BITS = 16
ROUNDS = 2
MANY = 1024  #: documents; a shingle is not counted further
COMMON = 1 << 30  #: stands for the count of a shingle that is not counted at all


def _shingle_weights(docs: DataFrame, text_col: str) -> np.ndarray:
    """How many shingles of the corpus fall into each of 65,536 buckets.

    A shingle that holds a large share of them makes its bucket stand out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << WEIGHT_BITS, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes, _ = windows(words(block, fold=True), SHINGLE)
                total += np.bincount((hashes >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64), minlength=len(total))
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], ["bucket", "n"])

    counts = docs.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    weights = np.zeros(1 << WEIGHT_BITS, np.int64)
    weights[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return weights


def _profile(hashes: np.ndarray) -> bytes:
    """How many of a set's shingles fall into each of a power of two of cells,
    two to four on average."""
    cells = 1 << max(0, len(hashes).bit_length() - 2)
    return np.bincount((hashes & np.uint64(cells - 1)).astype(np.int64), minlength=cells).astype(np.uint16).tobytes()


@F.arrow_udf(T.LongType())
def shared_at_most(a: pa.Array, b: pa.Array) -> pa.Array:
    """A bound on the shingles that two sets share, from their profiles."""
    bounds = []
    for x, y in zip(a, b):
        x, y = (np.frombuffer(p.as_buffer(), np.uint16) for p in (x, y))
        cells = min(len(x), len(y))
        bounds.append(int(np.minimum(x.reshape(-1, cells).sum(axis=0), y.reshape(-1, cells).sum(axis=0)).sum()))
    return pa.array(bounds, pa.int64())


class _Order:
    """Places for shingles: a negative number for those of buckets that stand
    out, by the bucket's weight, and the hash without its last bit for others."""

    def __init__(self, weights: np.ndarray):
        self.common = weights > weights.sum() // 4096 + 100
        self.rank = np.argsort(np.argsort(weights, kind="stable")).astype(np.uint64)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        bucket = (hashes >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)
        rest = hashes & np.uint64((1 << 63 - WEIGHT_BITS) - 1)
        common = np.uint64(1 << 63) | self.rank[bucket] << np.uint64(63 - WEIGHT_BITS) | rest
        return np.where(self.common[bucket], common, hashes >> np.uint64(1)).view(np.int64)


_SET = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("n_counted", T.LongType()),
        T.StructField("digest", T.StringType()),
        T.StructField("profile", T.BinaryType()),
    ]
)


def _sets(order: _Order):
    """A function from texts to the size of their sets, without common shingles
    too, their digests and profiles."""

    @F.arrow_udf(_SET)
    def sets(texts: pa.Array) -> pa.Array:
        rows = []
        for block in blocks(texts):
            hashes, first = shingle_sets(block, SHINGLE)
            counted = np.concatenate([[0], np.cumsum(order.places(hashes) >= 0)])
            for lo, hi in zip(first, first[1:]):
                own = hashes[lo:hi]
                sums = [int(mix(own + np.uint64(salt)).sum()) if len(own) else 0 for salt in (1, 2)]
                rows.append((int(hi - lo), int(counted[hi] - counted[lo]), f"{sums[0]:016x}{sums[1]:016x}", _profile(own)))
        columns = list(zip(*rows)) or [()] * len(_SET)
        types = [pa.int64(), pa.int64(), pa.string(), pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _SET.names)

    return sets


def _prefix_length(n, similarity: float, ceil=np.ceil):
    return n - ceil(similarity * n - 1e-9) + 1


def _places(order: _Order, similarity: float):
    """A function from texts to the places of their shingles; of common ones,
    only as many as the prefix can need."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def places(texts: pa.Array) -> pa.Array:
        found, offsets = [np.zeros(0, np.int64)], [0]
        for block in blocks(texts):
            hashes, first = shingle_sets(block, SHINGLE)
            every = order.places(hashes)
            for lo, hi in zip(first, first[1:]):
                own = every[lo:hi]
                counted = own[own >= 0]
                needed = int(max(0, _prefix_length(len(own), similarity) - len(counted))) if len(own) else 0
                found += [counted, np.sort(own[own < 0])[:needed]] if needed else [counted]
                offsets.append(offsets[-1] + len(counted) + needed)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found)))

    return places


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle and document, those whose shingle several
    documents have, with their number up to ``MANY``. No more rows of one
    shingle than that are held back at a time."""
    shingle = doc = np.zeros(0, np.int64)
    many = None
    for batch in _with_end(batches):
        last = batch is None
        if not last:
            shingle = np.concatenate([shingle, batch.column("shingle").to_numpy()])
            doc = np.concatenate([doc, batch.column("doc").to_numpy()])
        if not len(shingle):
            continue
        fresh = np.append(True, (shingle[1:] != shingle[:-1]) | (doc[1:] != doc[:-1]))
        shingle, doc = shingle[fresh], doc[fresh]
        starts = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        sizes = np.diff(np.append(starts, len(shingle)))
        count = np.repeat(np.minimum(sizes, MANY), sizes)
        if many is not None:
            count[shingle == many] = MANY
        count[shingle < 0] = COMMON
        done = len(shingle) if last or count[-1] >= MANY else starts[-1]
        many = shingle[-1] if count[-1] >= MANY else None
        out = np.flatnonzero(count[:done] > 1)
        yield pa.RecordBatch.from_arrays([pa.array(doc[out]), pa.array(count[out]), pa.array(shingle[out])], ["doc", "n_docs", "shingle"])
        shingle, doc = shingle[done:], doc[done:]


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _prefixes(docs: DataFrame, sets: DataFrame, order: _Order, similarity: float) -> DataFrame:
    """(doc, size, own, group, prefix) of the sets that share a shingle.

    ``own`` shingles that no other set has come first; ``prefix`` holds what
    follows them in the prefix. Sets with none of their own form one group if
    their prefixes and sizes are equal.
    """
    texts = docs.join(small(sets.select(F.col("doc").alias("_id"))), "_id", "left_semi")
    rows = texts.select(F.col("_id").alias("doc"), F.explode(_places(order, similarity)("_text")).alias("shingle"))
    # Rows of a common shingle need no counting and go anywhere.
    rows = rows.repartition(F.when(F.col("shingle") < 0, F.xxhash64("doc")).otherwise(F.col("shingle"))).sortWithinPartitions("shingle", "doc")
    shared = stored(rows.select("shingle", "doc").mapInArrow(_shared, "doc long, n_docs long, shingle long"))
    found = shared.groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("n_docs", "shingle"))).alias("found")).join(sets, "doc")
    own = F.col("n_counted") - F.size(F.filter("found", lambda x: x["n_docs"] < COMMON))
    length = _prefix_length(F.col("n_shingles"), similarity, F.ceil)
    found = found.withColumn("own", own).withColumn("prefix", F.slice("found.shingle", F.lit(1), F.greatest(F.lit(0), length - F.col("own")).cast("int")))
    group = F.when(F.col("own") > 0, F.xxhash64("doc")).otherwise(F.xxhash64("n_shingles", "prefix"))
    return stored(found.select("doc", F.col("n_shingles").alias("size"), "own", group.alias("group"), "prefix"))


@F.arrow_udf(T.StructType([T.StructField("both", T.LongType()), T.StructField("either", T.LongType())]))
def shingle_overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    """Sizes of the intersection and the union of two texts' shingle sets."""
    both, either = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(a), 256):
        keys, owners, sizes = [], [], []
        for texts in (a.slice(i, 256), b.slice(i, 256)):
            sets = [shingle_sets(block, SHINGLE) for block in blocks(texts)]
            sizes.append(np.concatenate([np.diff(first) for _, first in sets]))
            pair = np.repeat(np.arange(len(sizes[-1])), sizes[-1])
            owners.append(pair)
            keys.append(mix(np.concatenate([h for h, _ in sets]) + pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        # Each set holds a shingle once, so one that comes twice for a pair is in both.
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys)
        twice = order[1:][keys[order[1:]] == keys[order[:-1]]]
        both.append(np.bincount(owners[twice], minlength=len(sizes[0])))
        either.append(sizes[0] + sizes[1] - both[-1])
    return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (both, either)], ["both", "either"])


def _of(table: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of a table whose first column is in one of the pairs (a, b)."""
    wanted = pairs.select(F.col("a").alias("_id")).union(pairs.select("b")).distinct()
    return table.join(small(stored(wanted)), "_id", "left_semi")


def _linked(pairs: DataFrame, profiles: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) whose texts overlap enough."""
    pairs = stored(pairs.where("a != b"))
    near = _of(profiles, pairs)
    bound = shared_at_most("_profile_a", "_profile_b")
    pairs = stored(
        pairs.join(near.toDF("a", "_n_a", "_profile_a"), "a")
        .join(near.toDF("b", "_n_b", "_profile_b"), "b")
        .where((1 + similarity) * bound >= similarity * (F.col("_n_a") + F.col("_n_b")))
        .select("a", "b")
    )
    near = _of(texts, pairs)
    return stored(
        pairs.join(near.toDF("a", "_text_a"), "a")
        .join(near.toDF("b", "_text_b"), "b")
        .select("a", "b", shingle_overlap("_text_a", "_text_b").alias("_o"))
        .where(F.col("_o.both") >= similarity * F.col("_o.either"))
        .select("a", "b")
    )


def _with_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``sets`` with the component that the links found so far put each in."""
    found = components(links).withColumnRenamed("node", "doc")
    return stored(sets.join(found, "doc", "left").withColumn("component", F.coalesce("component", "doc")))


def _open_shingles(index: DataFrame, sets: DataFrame) -> DataFrame:
    """Index entries of the shingles that join several components.

    An entry stands for the documents of one group and component; ``doc`` is
    the first of them. ``main`` is the component with most entries under the
    shingle and ``n_main`` their number, of ``n_all``.
    """
    entries = index.join(sets.groupBy("group", "component").agg(F.min("doc").alias("doc")), "group")
    per_shingle = (
        entries.groupBy("shingle", "component")
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc"))
        .groupBy("shingle")
        .agg(
            F.max(F.struct("n", "component", "doc")).alias("main"), F.sum("n").alias("n_all"), F.count(F.lit(1)).alias("n_components")
        )
        .where("n_components > 1")
        .drop("n_components")
    )
    return stored(entries.join(per_shingle, "shingle"))


def _all_pairs_left(entries: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of documents in different components that may still be linked."""
    entry = F.struct("doc", "group", "component", "size", "own", "at")
    left = entries.where("component != main.component").select("shingle", entry.alias("x"))
    right = entries.select("shingle", "main", entry.alias("y"))
    # What two sets share is at most what their prefixes share, and all that follows in the shorter rest.
    # Sets of one group share the whole prefix, also what the index lacks, so nothing is ruled out for them.
    at_most = F.col("n") + F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b")) - 1
    one_pair = [f"{c}_{side}" for side in "ab" for c in ("group", "component", "size")]
    matched = (
        left.join(right, "shingle")
        .where("x.component != y.component AND (y.component = main.component OR x.doc < y.doc)")
        .where(F.least("x.size", "y.size") >= similarity * F.greatest("x.size", "y.size"))
        # Besides their own shingles, sets miss those that one of them has more of before a shingle they share, or after it.
        .where(
            (1 + similarity) * F.expr("least(x.at - x.own, y.at - y.own) + least(x.size - x.at, y.size - y.at)")
            >= similarity * F.expr("x.size + y.size")
        )
        # The main component differs by shingle, so the smaller document goes first to count a pair in one row.
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .select(*[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in ("group", "component", "size", "at")])
        .groupBy(*one_pair)
        .agg(F.count(F.lit(1)).alias("n"), F.max("at_a").alias("at_a"), F.max("at_b").alias("at_b"))
        .where((F.col("group_a") == F.col("group_b")) | ((1 + similarity) * at_most >= similarity * (F.col("size_a") + F.col("size_b"))))
    )
    members = sets.select("group", "component", "doc")
    return (
        matched.join(members.toDF("group_a", "component_a", "a"), ["group_a", "component_a"])
        .join(members.toDF("group_b", "component_b", "b"), ["group_b", "component_b"])
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


@tidy
def group_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.75
) -> DataFrame:
    """(id, n_shingles, component_id) for every document.

    Two documents are linked if the sets of their five-word shingles, in lower
    case over A-Z, have a Jaccard similarity of at least ``similarity``;
    ``component_id`` is the smallest id that links lead to. A text of fewer
    words is one shingle; NULL, empty and blank texts have none and stand
    alone. Repeated rows come out alike. Ids are whole numbers; a row without
    one joins the component of its text, if another row has that text.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    order = _Order(_shingle_weights(docs, "_text"))
    sized = stored(docs.select("_id", _sets(order)("_text").alias("_s")).select("_id", "_s.*"))
    alike = sized.where("n_shingles > 0").groupBy("digest", "n_shingles", "n_counted").agg(F.min("_id").alias("doc")).where("doc IS NOT NULL")
    alike = stored(alike)
    prefixes = _prefixes(docs, alike, order, similarity)
    sets = stored(
        alike.join(prefixes.select("doc", "group"), "doc", "left").select("digest", F.coalesce("group", F.xxhash64("doc")).alias("group"), "doc")
    )

    crowded = sets.groupBy("group").agg(F.min("doc").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    entries = prefixes.select("group", "size", "own", F.posexplode("prefix").alias("place", "shingle"))
    entries = entries.select("group", "size", "own", (F.col("own") + F.col("place")).cast("int").alias("at"), "shingle")
    shared = entries.groupBy("shingle").agg(F.min("group").alias("g1"), F.max("group").alias("g2")).where("g1 != g2")
    # A group of several sets has an entry of its own, which joins its members with each other.
    inner = prefixes.join(crowded, "group", "left_semi").select("group", "size", "own", F.lit(0).alias("at"), F.col("group").alias("shingle"))
    index = stored(entries.join(shared.select("shingle"), "shingle").select(*inner.columns).unionByName(inner).distinct())

    profiles = sized.select("_id", "n_shingles", "profile")
    links = _linked(sets.join(crowded, "group").select("a", F.col("doc").alias("b")), profiles, docs, similarity)
    # Sets outside the index have no partner to look for.
    sought = stored(sets.join(index.select("group").distinct(), "group", "left_semi"))
    for _ in range(ROUNDS):
        outside = _open_shingles(index, _with_components(sought, links)).where("component != main.component")
        # Each document meets the one that stands for the main component under most of its shingles.
        nearest = (
            outside.groupBy("doc", F.col("main.doc").alias("other"))
            .count()
            .groupBy(F.col("doc").alias("a"))
            .agg(F.max_by("other", F.struct("count", "other")).alias("b"))
        )
        links = links.unionByName(_linked(nearest, profiles, docs, similarity))
    sets_now = _with_components(sought, links)
    still = _open_shingles(index, sets_now)
    links = links.unionByName(_linked(_all_pairs_left(still, sets_now, similarity), profiles, docs, similarity))

    named = _with_components(sets, links).groupBy("digest").agg(F.min("component").alias("component"))
    return (
        sized.select("_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
        .join(named, "digest", "left")
        .select(F.col("_id").alias(id_col), "n_shingles", F.coalesce("component", "_id").alias("component_id"))
    )


def similar_documents_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of near copies of every document."""
    return group_similar(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
