"""Store the token ids of a corpus in compressed files, and read them back.

A static range asymmetric numeral system (J. Duda, "Asymmetric numeral systems",
2013): one table of id frequencies, counted over the whole corpus, serves all
files. The documents lie in them by id. Each row of a file is a run of whole
documents, whose ids are coded in blocks of ``BLOCK``. A block stands alone: it
has ``LANES`` interleaved states, of which each codes every ``LANES``-th id, a
checkpoint with these states and its number of words, and a checksum. So any
number of blocks are decoded at once, here by numpy, one step for all of them.

A folder holds two Parquet tables, ``frequencies`` and ``runs``.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.scratch import run_folder, stored, tidy
from shelfscope.llm.token_ids import Encoder

END_ID = 2
RUN = 1 << 20  #: ids in a run, unless its only document is longer
LANES = 16
STEPS = 1024
BLOCK = LANES * STEPS
SCALE_BITS = 20  #: frequencies add up to 2**SCALE_BITS, above any vocabulary
_LOWEST = np.uint64(1 << 31)  #: states stay between this and 2**63
_WORD = np.uint64(32)


class Frequencies:
    """A table of ids with frequencies that add up to 2**SCALE_BITS."""

    def __init__(self, ids: np.ndarray, frequency: np.ndarray):
        self.ids = ids.astype(np.uint32)
        self.frequency = frequency.astype(np.uint64)
        self.start = np.cumsum(self.frequency) - self.frequency
        self.place = np.zeros(int(self.ids.max(initial=0)) + 1, np.int64)
        self.place[self.ids] = np.arange(len(ids))

    @functools.cached_property
    def owner(self) -> np.ndarray:
        """The place in the table that each value below 2**SCALE_BITS stands for."""
        return np.repeat(np.arange(len(self.ids), dtype=np.int32), self.frequency.astype(np.int64))


def scaled(counts: list[int]) -> list[int]:
    """Frequencies in proportion to counts, none below 1."""
    total, free = sum(counts), (1 << SCALE_BITS) - len(counts)
    found = [1 + n * free // total for n in counts]
    if found:
        found[counts.index(max(counts))] += (1 << SCALE_BITS) - sum(found)
    return found


def _steps(n: int) -> tuple[int, int]:
    """How many blocks ``n`` ids take, and the steps of the last of them."""
    full, rest = divmod(n, BLOCK)
    return full + (rest > 0), -(-rest // LANES) if rest else STEPS


def encode(ids: np.ndarray, table: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The states, sizes and words of the blocks that hold some ids."""
    blocks, last = _steps(len(ids))
    symbol = np.full(blocks * BLOCK, 0, np.int64)
    symbol[: len(ids)] = table.place[ids]
    symbol = np.ascontiguousarray(symbol.reshape(blocks, STEPS, LANES).swapaxes(0, 1)).reshape(STEPS, -1)
    state = np.full(blocks * LANES, _LOWEST)
    word = np.zeros((STEPS, len(state)), np.uint32)
    full = np.zeros(word.shape, bool)
    scale, limit = np.uint64(SCALE_BITS), np.uint64(63 - SCALE_BITS)
    for t in range(STEPS - 1, -1, -1):
        width = len(state) if t < last else len(state) - LANES
        x, own = state[:width], symbol[t, :width]
        frequency = table.frequency[own]
        over = x >= frequency << limit
        word[t, :width] = x
        full[t, :width] = over
        x = np.where(over, x >> _WORD, x)
        whole = x // frequency
        state[:width] = (whole << scale) + (x - whole * frequency) + table.start[own]
    # Decoding goes forward, so each block's words are kept in that order.
    full = full.reshape(STEPS, blocks, LANES).swapaxes(0, 1)
    return state.reshape(blocks, LANES), full.sum(axis=(1, 2)), word.reshape(STEPS, blocks, LANES).swapaxes(0, 1)[full]


def decode(state: np.ndarray, sizes: np.ndarray, words: np.ndarray, n: int, table: Frequencies) -> np.ndarray:
    """The ``n`` ids of blocks."""
    blocks, last = _steps(n)
    state = state.copy()
    words = np.append(words, np.uint32(0)).astype(np.uint64)
    at = np.cumsum(sizes) - sizes
    symbol = np.zeros((STEPS, blocks, LANES), np.int32)
    scale, below = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
    for t in range(STEPS if blocks > 1 else last):
        width = blocks if t < last else blocks - 1
        x = state[:width]
        value = x & below
        own = table.owner[value]
        symbol[t, :width] = own
        x = table.frequency[own] * (x >> scale) + value - table.start[own]
        short = x < _LOWEST
        taken = np.cumsum(short, axis=1)
        refill = x << _WORD | words[np.where(short, at[:width, None] + taken - 1, 0)]
        state[:width] = np.where(short, refill, x)
        at[:width] += taken[:, -1]
    return table.ids[symbol.swapaxes(0, 1).reshape(-1)[:n]]


def _checksums(state: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return np.array([zlib.crc32(words[hi - k : hi], zlib.crc32(s)) for s, k, hi in zip(state, sizes, ends)], np.int64)


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept for a worker's later batches."""
    return Encoder(path)


def _token_rows(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(part, before, size, ids, id): the ids of each document in the order of
    documents, with the number of those before it in its part of the sort."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            rows = [np.append(own, end_id).astype("<u4") for own in _encoder(tokenizer).encode(batch.column("text"))]
            sizes = np.array([len(own) for own in rows], np.int64)
            before = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            ids = pa.array([own.tobytes() for own in rows], pa.binary())
            columns = [batch.column("part"), pa.array(before), pa.array(sizes), ids, batch.column("id")]
            yield pa.RecordBatch.from_arrays(columns, ["part", "before", "size", "ids", "id"])

    # Spark sends a sample of what it sorts by to the driver, so that is kept short.
    begins = F.substr("text", F.lit(1), F.lit(32))
    laid = docs.repartitionByRange("id", begins).sortWithinPartitions("id", "text").withColumn("part", F.spark_partition_id())
    return laid.mapInArrow(tokens, f"part int, before long, size long, ids binary, id {docs.schema['id'].dataType.simpleString()}")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in a task's rows."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column("ids"):
            own = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
            own[: len(total)] += total
            total = own
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["token", "n"])


def _frequencies(table: DataFrame) -> Frequencies:
    """The table of a folder; it has a row for each id of a vocabulary."""
    rows = table.orderBy("token").toArrow()
    return Frequencies(rows["token"].to_numpy(), rows["frequency"].to_numpy())


_RUN_COLUMNS = ["first", "n_ids", "docs", "sizes", "states", "block_words", "block_crc32", "words"]


def _coded(table: Frequencies):
    """A function from documents' ids, in order, to the runs that hold them."""

    def run(first: int, ids: list[np.ndarray], docs: list[pa.Array]) -> pa.RecordBatch:
        joined = np.concatenate(ids)
        state, sizes, words = encode(joined, table)
        lists = [pa.concat_arrays(docs), pa.array([len(own) for own in ids], pa.int64())]
        per_block = [pa.array(sizes.astype(np.int64)), pa.array(_checksums(state, sizes, words))]
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        columns = [pa.array([first]), pa.array([len(joined)]), *map(one, lists), pa.array([state.tobytes()]), *map(one, per_block), pa.array([words.tobytes()])]
        return pa.RecordBatch.from_arrays(columns, _RUN_COLUMNS)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = following = 0
        ids, docs = [], []
        for batch in batches:
            for i, (position, own) in enumerate(zip(batch.column("position").to_pylist(), batch.column("ids"))):
                own = np.frombuffer(own.as_buffer(), "<u4")
                if ids and (position != following or following - first + len(own) > RUN):
                    yield run(first, ids, docs)
                    ids, docs = [], []
                if not ids:
                    first = position
                ids.append(own)
                docs.append(batch.column("id").slice(i, 1))
                following = position + len(own)
        if ids:
            yield run(first, ids, docs)

    return runs


@tidy
def _runs(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Write the table of frequencies, and return the runs in order."""
    rows = stored(_token_rows(docs, tokenizer, end_id))
    counts = rows.select("ids").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").toArrow()
    tokens, counts = counts["token"].to_pylist(), counts["n"].to_pylist()
    spark = docs.sparkSession
    spark.createDataFrame(list(zip(tokens, scaled(counts))), "token long, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")
    table = _frequencies(spark.read.schema("token long, frequency long").parquet(f"{folder}/frequencies"))

    # One row for each partition of the sort.
    parts = rows.groupBy("part").agg(F.sum("size").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    placed = rows.join(F.broadcast(parts), "part").select((F.col("before") + F.col("base")).alias("position"), "ids", "id")
    kind = docs.schema["id"].dataType.simpleString()
    return placed.mapInArrow(
        _coded(table),
        f"first long, n_ids long, docs array<{kind}>, sizes array<long>, states binary, "
        "block_words array<long>, block_crc32 array<long>, words binary",
    )


def write_ids(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write every document's token ids, each closed by ``end_id``, to a new folder.

    Documents follow each other by id, NULL first, and those of one id by their
    text. NULL and empty texts have the closing id alone. ``tokenizer`` is a
    byte-level BPE file that every worker can read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = _runs(rows, tokenizer, end_id, folder)
    runs.repartitionByRange("first").sortWithinPartitions("first").write.parquet(f"{folder}/runs")


def _decoded(table: Frequencies):
    """A function from runs to their documents."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cell = {c: batch.column(c)[i] for c in _RUN_COLUMNS}
                state = np.frombuffer(cell["states"].as_buffer(), np.uint64).reshape(-1, LANES)
                sizes = cell["block_words"].values.to_numpy()
                words = np.frombuffer(cell["words"].as_buffer(), np.uint32)
                if (_checksums(state, sizes, words) != cell["block_crc32"].values.to_numpy()).any():
                    raise ValueError(f"damaged block in the run that begins at id {cell['first']}")
                ids = decode(state, sizes, words, cell["n_ids"].as_py(), table).astype("<u4")
                own = cell["sizes"].values.to_numpy()
                ends = np.cumsum(own)
                data = pa.array([ids[hi - n : hi].tobytes() for n, hi in zip(own, ends)], pa.binary())
                yield pa.RecordBatch.from_arrays([cell["docs"].values, pa.array(cell["first"].as_py() + ends - own), data], ["id", "start", "ids"])

    return documents


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, ids) of all documents of a folder: how many ids lie before
    the document, and its own as little-endian integers of 32 bits.

    Fails on a block whose checksum differs.
    """
    table = _frequencies(spark.read.parquet(f"{folder}/frequencies"))
    runs = spark.read.parquet(f"{folder}/runs")
    kind = runs.schema["docs"].dataType.elementType.simpleString()
    return runs.select(*_RUN_COLUMNS).mapInArrow(_decoded(table), f"id {kind}, start long, ids binary")


def coded_ids_of_dir(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place, size and checksum of every document's ids, read back from files.

    Uses the tokenizer file given or that of the folder TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = f"{run_folder(spark)}/ids-{uuid.uuid4().hex}"
    write_ids(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, folder)
    return read_ids(spark, folder).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
