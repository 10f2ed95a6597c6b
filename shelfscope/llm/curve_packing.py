"""Pack documents into fixed-length token sequences beside similar ones.

Each document's token ids are projected by random vectors to a point in a few
dimensions; similar texts lie close together. Documents are sorted along a
Hilbert curve through that space and their ids laid end to end, so a sequence
holds neighbours, and only the very last one has any padding.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.llm.scratch import stored
from shelfscope.llm.token_ids import Encoder

SEQUENCE = 2048
END_ID = 1
DIMENSIONS = 3
BITS = 16  #: of each coordinate in a key


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept for a worker's later batches."""
    return Encoder(path)


@functools.lru_cache(maxsize=1)
def _vectors(n_ids: int) -> np.ndarray:
    """A random vector for each token id, the same in every task."""
    return np.random.default_rng(11).standard_normal((n_ids, DIMENSIONS)).astype(np.float32)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point, given as rows of whole coordinates, on the curve.

    Follows J. Skilling, "Programming the Hilbert curve" (2004): undo the
    rotation of each level from the top, then read the bits in Gray code.
    """
    x = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(len(x)):
            inverts = (x[i] >> level & 1).astype(bool)
            swap = np.where(inverts, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(inverts, x[0] ^ below, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            key = key << 1 | (c ^ flip) >> level & 1
    return key


def _encoded(tokenizer: str, text: F.Column) -> F.Column:
    """Token ids with the closing one as little-endian integers of 16 bits, or
    32 if the vocabulary needs them, their number, and the text's place on the
    curve."""
    kind = T.StructType(
        [T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()), T.StructField("key", T.LongType())]
    )

    @F.arrow_udf(kind)
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer)
        towards = _vectors(encoder.n_ids)
        width = "<u2" if encoder.n_ids <= 1 << 16 else "<u4"
        ids, sizes, points = [], [], []
        for own in encoder.encode(texts):
            points.append(np.bincount(own).astype(np.float32) @ towards[: own.max() + 1] if len(own) else np.zeros(DIMENSIONS))
            ids.append(np.append(own, END_ID).astype(width).tobytes())
            sizes.append(len(own) + 1)
        points = np.array(points).reshape(-1, DIMENSIONS)
        points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
        keys = hilbert_keys(np.floor((points + 1) / 2 * ((1 << BITS) - 1)), BITS)
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), pa.array(keys)], kind.names)

    return encode(text)


def _running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the number of tokens before it in place of each row's own."""
    total = 0
    for batch in batches:
        sizes = batch.column("doc_tokens").to_numpy()
        before = total + np.cumsum(sizes) - sizes
        total += int(sizes.sum())
        yield pa.RecordBatch.from_arrays([batch.column("_row"), batch.column("part"), pa.array(before), batch.column("doc_tokens")], ["_row", "part", "before", "doc_tokens"])


_PIECE = ("start", "length", "ids_crc32", "sequence_id", "offset")


@F.arrow_udf(T.StructType([T.StructField(c, T.ArrayType(T.LongType())) for c in _PIECE]))
def pieces(ids: pa.Array, sizes: pa.Array, position: pa.Array) -> pa.Array:
    """Cut ids that begin at a position of the whole stream where sequences end.

    The checksum is that of the piece's ids as little-endian 32-bit integers.
    """
    columns, offsets = {c: [] for c in _PIECE}, [0]
    for own, n, at in zip(ids, sizes.to_pylist(), position.to_pylist()):
        own = own.as_buffer()
        data = np.frombuffer(own, f"<u{own.size // n}").astype("<u4")
        cuts = [0, *range(SEQUENCE - at % SEQUENCE, n, SEQUENCE), n]
        for lo, hi in zip(cuts, cuts[1:]):
            row = (lo, hi - lo, zlib.crc32(data[lo:hi]), (at + lo) // SEQUENCE, (at + lo) % SEQUENCE)
            for c, value in zip(_PIECE, row):
                columns[c].append(value)
        offsets.append(len(columns["start"]))
    offsets = pa.array(offsets, pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(columns[c], pa.int64())) for c in _PIECE]
    return pa.StructArray.from_arrays(lists, list(_PIECE))


def laid_out(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids, doc_tokens, position): each document's token ids and where they
    begin when all documents lie end to end along the curve.

    NULL and empty texts have the closing id alone. Repeated rows are laid out
    one after the other. ``tokenizer`` is a byte-level BPE file that every
    worker can read.
    """
    encoded = stored(
        docs.select(F.col(id_col).alias("_id"), _encoded(tokenizer, F.col(text_col)).alias("_e"))
        .select("_id", "_e.*")
        .withColumn("_row", F.monotonically_increasing_id())
    )
    order = stored(
        encoded.select("_row", "doc_tokens", "key")
        .repartitionByRange("key", "_row")
        .sortWithinPartitions("key", "_row")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(_running, "_row long, part int, before long, doc_tokens long")
    )
    # One row for each partition of the sort.
    parts = order.groupBy("part").agg(F.sum("doc_tokens").alias("_n"))
    parts = parts.select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_base"))
    places = order.join(F.broadcast(parts), "part").select("_row", (F.col("before") + F.col("_base")).alias("position"))
    return encoded.join(places, "_row").select(F.col("_id").alias(id_col), "ids", "doc_tokens", "position")


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document in a sequence of ``SEQUENCE`` ids.

    ``start`` and ``length`` say which of the document's ids it holds,
    ``sequence_id`` and ``offset`` where it lies. An empty table gives none.
    """
    return laid_out(docs, tokenizer, id_col, text_col).select(
        id_col, "doc_tokens", pieces("ids", "doc_tokens", "position").alias("_p")
    ).select(id_col, "doc_tokens", F.inline(F.arrays_zip(*[f"_p.{c}" for c in _PIECE])))


def packed_documents_of_dir(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed, by the tokenizer file given or that of TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, tokenizer)
