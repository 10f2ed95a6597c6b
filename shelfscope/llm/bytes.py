"""Words and shingles of many texts at once, as numpy arrays.

Tasks receive texts in Arrow batches. ``blocks`` cuts a batch into runs of
whole texts with about a million bytes, and the functions here work on all
texts of such a block together, so the cost per text stays small and memory
follows the block (or the longest single text) rather than the partition.

A word's hash is a polynomial of its bytes modulo 2**64, read off running sums,
then mixed; every byte value has its own random coefficient.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_rng = np.random.default_rng(7)
_BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {}

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_FOLDED_VALUES = _BYTE_VALUES[LOWER]


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[base] = table if size <= 8 * BLOCK_BYTES else None
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Block:
    """Whole texts lying end to end: ``data[offsets[i]:offsets[i + 1]]`` is
    the UTF-8 of text ``first + i`` of the batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks; NULL is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + block_bytes, "right")) - 1)
        hi = min(hi, n)
        yield Block(lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


@dataclass
class Words:
    """Words of a block in text order: byte spans, number of their text within
    the block, hash, and for each text the index of its first word."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """Hash of each byte range, with A-Z taken as a-z if ``fold``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    values = (_FOLDED_VALUES if fold else _BYTE_VALUES)[data]
    values *= _power_table(_BASE, len(data))
    np.cumsum(values, out=sums[1:])
    return mix((sums[end] - sums[start]) * _power_table(_BASE_INVERSE, len(data) + 1)[start])


def words(block: Block, separators: np.ndarray = WHITE_SPACE, fold: bool = False) -> Words:
    """Maximal runs of bytes that are no separators, never across texts."""
    n = len(block.data)
    inside = ~separators[block.data]
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    after = np.zeros(n + 1, bool)
    after[:n] = inside
    cut = before & after  # inside a word ...
    cut[block.offsets] = False  # ... unless a text ends here
    start = np.flatnonzero(after & ~cut)
    end = np.flatnonzero(before & ~cut)
    first = np.searchsorted(start, block.offsets)
    text = np.repeat(np.arange(len(block)), np.diff(first))
    return Words(start, end, text, range_hashes(block.data, start, end, fold), first)


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each ``size`` consecutive words of one text, and its first word's
    index."""
    n = len(w.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total + w.hash[k : k + n]) * np.uint64(0xD6E8FEB86659FD93)
    at = np.flatnonzero(w.text[:n] == w.text[size - 1 :])
    return mix(total[at]), at


def by_text(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The order that sorts hashes within each text; equal hashes keep their
    order."""
    order = np.argsort(hashes, kind="stable")
    narrow = text[order].astype(np.uint16) if len(text) and text[-1] < 1 << 16 else text[order]
    return order[np.argsort(narrow, kind="stable")]


def shingle_sets(block: Block, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, lower-cased over A-Z.

    Returns the hashes, ascending within each text, and the offsets of the
    texts in them. A text with fewer than ``size`` words has its whole word
    sequence as its one shingle; a text without words has none.
    """
    w = words(block, fold=True)
    hashes, at = windows(w, size)
    text = w.text[at]
    counts = np.diff(w.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = counts[short].astype(np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        whole[more] = mix(whole[more] * np.uint64(31) ^ w.hash[w.first[short[more]] + k])
    hashes, text = np.concatenate([hashes, whole]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[keep], text[keep]
    return hashes, np.searchsorted(text, np.arange(len(block) + 1))
