"""Byte-level BPE ids of whole texts, with each word of a batch encoded once.

The vocabulary's split pattern never joins what a single space or line break
separates, so a text's ids are those of its words, each with the separator
before it, one after the other. The distinct words of a block are encoded
together and put back in place with numpy. Texts with any other white space
are encoded whole. Texts that quote an added token, such as an end marker, go
to the tokenizers library, which gives the token its own id.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfscope.llm.bytes import WHITE_SPACE, Block, blocks, words

#: How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_BYTES = 2 << 20

_PLAIN = np.zeros(256, bool)
_PLAIN[[0x20, 0x0A]] = True

#: First bytes of the white space beyond ASCII, and what may follow each.
_WIDE_SPACES = {
    0xC2: [b"\x85", b"\xa0"],
    0xE1: [b"\x9a\x80"],
    0xE2: [*(bytes([0x80, b]) for b in [*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF]), b"\x81\x9f"],
    0xE3: [b"\x80\x80"],
}


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies:
    itself where it is printable, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _irregular(block: Block) -> np.ndarray:
    """Which texts have white space other than single spaces and line breaks
    between words."""
    data, n = block.data, len(block.data)
    space = WHITE_SPACE[data]
    odd = space & ~_PLAIN[data]
    odd[:-1] |= space[:-1] & space[1:]
    inner = block.offsets[:-1] < block.offsets[1:]
    ends = np.concatenate([block.offsets[:-1][inner], block.offsets[1:][inner] - 1])
    odd[ends] |= space[ends]
    # Separators, as the pattern sees them, may also be control characters.
    odd |= (data >= 0x1C) & (data < 0x20)
    for lead, rests in _WIDE_SPACES.items():
        at = np.flatnonzero(data == lead)
        for rest in rests:
            here = at[at + len(rest) < n]
            for k, b in enumerate(rest, 1):
                here = here[data[here + k] == b]
            odd[here] = True
    found = np.zeros(len(block), bool)
    found[np.searchsorted(block.offsets, np.flatnonzero(odd), "right") - 1] = True
    return found


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer file, to the ids that the
    tokenizers library gives without adding special tokens."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        to_byte = _printable_bytes()
        ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in added}
        self._bpe = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.n_ids = max(*ranks.values(), *added.values()) + 1
        self._path, self._library = path, None
        self._added = [re.compile(re.escape(t.encode())) for t in added]
        self._bytes = np.zeros(self.n_ids, np.int64)
        self._bytes[list(ranks.values())] = list(map(len, ranks))

    def _whole(self, data: np.ndarray) -> np.ndarray:
        return np.array(self._bpe.encode_ordinary(data.tobytes().decode()), np.uint32)

    def _with_added(self, data: np.ndarray) -> np.ndarray:
        if self._library is None:
            from tokenizers import Tokenizer

            self._library = Tokenizer.from_file(self._path)
        return np.array(self._library.encode(data.tobytes().decode(), add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, as 32-bit integers."""
        for block in blocks(texts, BLOCK_BYTES):
            # Texts lie end to end: a match may run across two of them and hide one that begins in the second.
            found = [at for token in self._added for m in token.finditer(block.data) for at in (m.start(), m.end() - 1)]
            quoting = set(np.searchsorted(block.offsets, found, "right") - 1)
            for i, ids in enumerate(self._encode_block(block)):
                yield self._with_added(block.data[block.offsets[i] : block.offsets[i + 1]]) if i in quoting else ids

    def _encode_block(self, block: Block) -> Iterator[np.ndarray]:
        odd = _irregular(block)
        w = words(block)
        if not len(w.hash):
            yield from (self._whole(block.data[a:b]) for a, b in zip(block.offsets, block.offsets[1:]))
            return
        # A text's first word is taken as if it followed a line break, whose id is then left out.
        opens = np.zeros(len(w.hash), bool)
        opens[w.first[:-1][w.first[:-1] < w.first[1:]]] = True
        after_break = opens | (block.data[w.start - 1] == 0x0A)
        which, distinct = pd.factorize(w.hash ^ after_break.astype(np.uint64))
        example = np.zeros(len(distinct), np.int64)
        example[which] = np.arange(len(which))

        size = w.end[example] - w.start[example] + 1
        ends = np.cumsum(size)
        source = np.repeat(w.start[example] - (ends - size) - 1, size) + np.arange(ends[-1])
        source[ends - size] = 0
        joined = block.data[source]
        joined[ends - size] = np.where(after_break[example], 0x0A, 0x20)
        ids = self._whole(joined)
        stop = np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 1
        start = np.concatenate([[0], stop[:-1]])

        first = start[which] + opens
        count = stop[which] - first
        total = np.concatenate([[0], np.cumsum(count)])
        every = ids[np.repeat(first - total[:-1], count) + np.arange(total[-1])]
        bounds = total[w.first]
        for i in range(len(block)):
            if odd[i]:
                yield self._whole(block.data[block.offsets[i] : block.offsets[i + 1]])
            else:
                yield every[bounds[i] : bounds[i + 1]]
