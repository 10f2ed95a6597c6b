"""Fingerprints of texts that tell how much editing lies between them.

Order MinHash: every ``K``-byte piece of a text is numbered by how often it has
occurred so far, so that repetitions count, and hashed. The hashes are dealt to
``SLOTS`` slots; each slot takes the pieces with its ``DRAWS`` smallest hashes,
puts them back in text order and hashes them together. Two texts agree in a
slot only if they share those pieces in the same order, so moving text about
lowers their likeness as edits do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.llm.bytes import Block, blocks, mix, range_hashes

K = 8
SLOTS = 64
DRAWS = 2

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _pieces(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Start of each piece and its text; a text shorter than ``K`` is one piece."""
    size = np.diff(block.offsets)
    count = np.where(size < K, np.minimum(size, 1), size - K + 1)
    text = np.repeat(np.arange(len(block)), count)
    before = np.concatenate([[0], np.cumsum(count)[:-1]])
    return np.arange(len(text)) + np.repeat(block.offsets[:-1] - before, count), text


def _by_hash(hashes: np.ndarray) -> np.ndarray:
    """Positions by the leading bits of their hash, then by position."""
    low = np.uint64(max(1, len(hashes)).bit_length())
    keys = (hashes >> low << low) | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    return (keys & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)


def _occurrences(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each piece occurs earlier in its text."""
    order = _by_hash(mix(hashes + text.astype(np.uint64) * _ODD))
    opens = np.ones(len(order), bool)
    opens[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    at = np.arange(len(order))
    found = np.zeros(len(order), np.uint64)
    found[order] = at - np.maximum.accumulate(np.where(opens, at, 0))
    return found


def signatures(block: Block) -> np.ndarray:
    """One row of ``SLOTS`` 16-bit numbers for each text; 0 is an empty slot."""
    start, text = _pieces(block)
    hashes = range_hashes(block.data, start, np.minimum(start + K, block.offsets[text + 1]))
    items = mix(hashes + (_occurrences(hashes, text) + np.uint64(1)) * _ODD)
    slot = text * SLOTS + (items % np.uint64(SLOTS)).astype(np.int64)
    order = _by_hash(items)
    drawn = np.full((DRAWS, len(block) * SLOTS), len(start))
    for row in drawn:
        # The last value written to a slot stays, so the smallest hash comes last.
        row[slot[order[::-1]]] = order[::-1]
        order = order[row[slot[order]] != order]
    drawn.sort(axis=0)
    padded = np.append(hashes, np.uint64(0))
    joint = np.zeros(len(block) * SLOTS, np.uint64)
    for row in drawn:
        joint = mix(joint * np.uint64(31) + padded[row])
    joint = joint % np.uint64(0xFFFF) + np.uint64(1)
    return np.where(drawn[0] < len(start), joint, 0).astype(">u2").reshape(len(block), SLOTS)


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of each text as hexadecimal digits, four to a slot.

    Equal texts have equal fingerprints; NULL and empty texts have all zeros.
    """
    return pa.array([row.tobytes().hex() for block in blocks(texts) for row in signatures(block)], pa.string())


def _numbers(fingerprints: pa.Array) -> np.ndarray:
    joined = "".join(pc.fill_null(fingerprints, "0" * 4 * SLOTS).to_pylist())
    return np.frombuffer(bytes.fromhex(joined), ">u2").reshape(-1, SLOTS)


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of slots in which two fingerprints agree, of those that either
    fills; 1 for two empty texts."""
    a, b = _numbers(a), _numbers(b)
    filled = (a > 0) | (b > 0)
    same = ((a == b) & filled).sum(axis=1)
    total = filled.sum(axis=1)
    return pa.array(np.where(total > 0, same / np.maximum(total, 1), 1.0))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Each row with ``next_<column>`` of the row that follows by ``id_col``.

    After the last row comes the first again. Ids are cut into ranges of about
    equal size, and each range also receives the row that follows it, so no
    task sees more than its range. Ids are whole numbers; rows without one
    come before all others.
    """
    spark = docs.sparkSession
    n_ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx(id_col, [i / n_ranges for i in range(1, n_ranges)])).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    @F.arrow_udf(T.IntegerType())
    def range_of(ids: pa.Array) -> pa.Array:
        ids = pc.fill_null(ids.cast(pa.int64()), np.iinfo(np.int64).min)
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False)).astype(np.int32))

    ranged = docs.withColumn("_range", range_of(id_col)).withColumn("_guest", F.lit(False))
    # One row for each range, whatever the number of documents.
    heads = sorted((r._range, r.head) for r in ranged.groupBy("_range").agg(F.min(id_col).alias("head")).collect() if r.head is not None)
    follows = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    guests = (
        docs.join(F.broadcast(spark.createDataFrame(follows, "_head long, _range int")), F.col(id_col) == F.col("_head"))
        .drop("_head")
        .withColumn("_guest", F.lit(True))
    )
    in_order = Window.partitionBy("_range").orderBy("_guest", id_col)
    return (
        ranged.unionByName(guests)
        .withColumns({f"next_{c}": F.lead(c).over(in_order) for c in columns})
        .where("NOT _guest")
        .drop("_range", "_guest")
    )


def edit_likeness_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited text of each.

    The edited text has its second half replaced by the opening of the next
    document. ``near_edited`` and ``near_next`` tell how like a document is to
    its edited text and to the next document.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("fingerprint", fingerprint("text"))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    return (
        with_next(docs, "doc_id", ["text", "fingerprint"])
        .select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
        .withColumn("edited_fingerprint", fingerprint("edited"))
        .select(
            "doc_id",
            "n_chars",
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            "fingerprint",
            "edited_fingerprint",
            likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            likeness("fingerprint", "next_fingerprint").alias("near_next"),
        )
    )
