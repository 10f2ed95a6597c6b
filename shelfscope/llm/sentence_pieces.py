"""Encode texts to the ids of a SentencePiece model, and back.

A Viterbi search over the positions of a text. In a byte-pair model, pieces
may follow each other only if merging their joint text would end in just these
two; then every position has a single best piece that ends there, and the path
back from the end is what merging the whole text gives. The search reads the
text through a window of a few times the longest piece. As soon as the paths
back from all positions that a later piece can start at meet in one boundary,
the ids before it are final and leave the window. No piece reaches over the
start of a word, so at the latest all paths meet there; what a word gives is
therefore kept for its next occurrence. So texts of any length need little
memory besides their ids.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"  #: stands for a space inside pieces
KEPT_WORDS = 750_000  #: words whose ids a worker keeps; then it starts anew
KEPT_PAIRS = 1_000_000  #: the same for pairs of pieces
LONG_WORD = 64  #: longer ones are not kept
BLOCK = 1_000_000  #: characters of a text that are split into words at a time


class Kept(dict):
    """Results of a function by argument, forgotten when there are too many.
    Those of texts longer than ``longest`` are not kept."""

    def __init__(self, function, limit: int, longest: int | None = None):
        super().__init__()
        self.function, self.limit, self.longest = function, limit, longest

    def __missing__(self, key):
        found = self.function(key)
        if self.longest and len(key) > self.longest:
            return found
        if len(self) >= self.limit:
            self.clear()
        self[key] = found
        return found


class PieceModel:
    """The pieces of a byte-pair SentencePiece model with byte fallback, spaces
    marked by ``SPACE`` and no other normalisation."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.texts, self.bytes, self.ranks = [], {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            plain = not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
            self.texts.append(piece if plain else "")
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif plain:
                self.ranks[piece] = (-model.get_score(i), i)
        plain = [p.replace(SPACE, " ").encode() for p in self.texts]
        for b, i in self.bytes.items():
            plain[i] = bytes([b])
        self.plain = pa.array(plain, pa.binary())
        self.halves = {p: self._last_merge(p) for p in self.ranks if len(p) > 1}
        # A piece that merging never makes cannot be part of a path.
        ids = {p: i for p, (_, i) in self.ranks.items() if len(p) == 1 or self.halves[p]}
        self.longest = max(map(len, ids), default=1)
        self.sizes = [len(p) for p in self.texts]
        self.characters = {p: i for p, i in ids.items() if len(p) == 1}
        self.endings = ahocorasick.Automaton()  # finds all longer pieces that end at a position, the longest first
        for p, i in ids.items():
            if len(p) > 1:
                self.endings.add_word(p, (i, len(p)))
        self.endings.make_automaton()
        self._follow = Kept(lambda pair: self.may_follow(*(self.texts[i] for i in divmod(pair, len(self.texts)))), KEPT_PAIRS)
        self._words = Kept(self._whole, KEPT_WORDS, LONG_WORD)
        crossing = re.compile(f"[^{SPACE}]{SPACE}")
        # No piece reaches over the start of a word, unless the model says so.
        self._unit = re.compile(".+" if any(crossing.search(p) for p in ids) else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.S)

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merging makes this one."""
        parts = list(piece)
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, (np.inf, 0))[0], i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts)

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends in these two pieces.

        Merges are taken back from the latest on. Each time, the two pieces
        that then meet must not have been merged before that point.
        """
        rank = lambda p: self.ranks[p][0] if len(p) > 1 else -1.0
        a, b, before = left, right, (np.inf, 0)
        while True:
            joint = self.ranks.get(a + b)
            # Of equal merges the one further left comes first: inside ``left``, then across, then inside ``right``.
            if joint and (joint[0], 1) < before:
                return False
            if len(a) == len(b) == 1:
                return True
            if (rank(a), 0) > (rank(b), 2) or len(b) == 1:
                before, a = (rank(a), 0), self.halves[a][1]
            else:
                before, b = (rank(b), 2), self.halves[b][0]

    def search(self, text: str) -> Iterator[bytes]:
        """Ids of a text whose spaces are marked, as 32-bit integers, given out
        as soon as they are final."""
        best, base, step = [-1], 0, 4 * self.longest
        for begin in range(0, len(text), step):
            end = min(begin + step, len(text))
            self._extend(best, base, text, begin, end)
            if end < len(text):
                meeting = self._meeting(best, base, end)
                if meeting > base:
                    yield self._path(text, best, base, meeting)
                    best, base = best[meeting - base :], meeting
        yield self._path(text, best, base, len(text))

    def _whole(self, word: str) -> bytes:
        """All ids of a word."""
        if len(word) > 4 * self.longest:
            return b"".join(self.search(word))
        best = [-1]
        self._extend(best, 0, word, 0, len(word))
        return self._path(word, best, 0, len(word))

    def _extend(self, best: list[int], base: int, text: str, begin: int, end: int) -> None:
        """Add the pieces that end at ``begin + 1`` to ``end`` to the window
        ``best``, which holds the piece that ends at each position from ``base``
        on, and -1 where none does."""
        character, follow, n = self.characters.get, self._follow, len(self.texts)
        best += [character(c, -1) for c in text[begin:end]]
        if not self.longest > 1:
            return
        settled, before = begin - 1, 1 - base
        for at, (piece, size) in self.endings.iter(text, max(0, begin - self.longest), end):
            if at > settled:
                left = best[at - size + before]
                if left < 0 or at + 1 == size or follow[left * n + piece]:
                    best[at + before] = piece
                    settled = at

    def _meeting(self, best: list[int], base: int, end: int) -> int:
        """The last boundary on the paths from all positions where a piece that
        ends after ``end`` can start."""
        alive = set(range(max(base, end - self.longest + 1), end + 1))
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            piece = best[last - base]
            alive.add(last - (self.sizes[piece] if piece >= 0 else 1))
        return alive.pop()

    def _path(self, text: str, best: list[int], base: int, end: int) -> bytes:
        """Ids of the pieces on the way back from ``end`` to ``base``."""
        ids, sizes = [], self.sizes
        while end > base:
            piece = best[end - base]
            if piece >= 0:
                ids.append(piece)
                end -= sizes[piece]
            else:
                ids += [self.bytes[b] for b in reversed(text[end - 1].encode())]
                end -= 1
        ids.reverse()
        return array("i", ids).tobytes()

    def stream(self, text: str) -> Iterator[bytes]:
        """Ids of a text as 32-bit integers, given out while it is read."""
        text = text and SPACE + text.replace(" ", SPACE)
        at, left = 0, len(text or "")
        while left > BLOCK:
            # The last word of a block may go on in the next one.
            words = self._unit.findall(text, at, at + BLOCK)[:-1] or [self._unit.match(text, at)[0]]
            yield b"".join(map(self._words.__getitem__, words))
            at += sum(map(len, words))
            left = len(text) - at
        if left:
            yield b"".join(map(self._words.__getitem__, self._unit.findall(text, at)))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; none for an empty one."""
        return np.frombuffer(b"".join(self.stream(text)), np.int32)

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids; an empty one for NULL."""
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        pieces = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), self.plain.take(lists.flatten()))
        texts = pc.binary_join(pieces, b"")
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that no text has
            texts = pa.array([t.as_py().decode(errors="replace") for t in texts], pa.string())
        return pc.utf8_slice_codeunits(texts, 1)  # without the space that every text starts with


@functools.lru_cache(maxsize=2)
def _model(path: str) -> PieceModel:
    """The model of a file, kept for a worker's later batches."""
    return PieceModel(path)


def encode_pieces(text: Column, path: str) -> Column:
    """Piece ids of each text; an empty list for NULL and empty ones.

    ``path`` names a model file that every worker can read."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        model = _model(path)
        lists = [model.encode(t.as_py() or "") for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *lists])))

    return encode(text)


def decode_pieces(ids: Column, path: str) -> Column:
    """The text of each list of piece ids; an empty one for NULL."""

    @F.arrow_udf(T.StringType())
    def decode(lists: pa.Array) -> pa.Array:
        return _model(path).decode(lists)

    return decode(ids)


def pieces_of_dir(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of all documents, and whether they decode to the same text.

    Uses the model file given or that of the folder TOKENIZER_DIR."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return docs.withColumn("ids", encode_pieces(F.col("text"), model)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_ids"),
        "ids",
        (decode_pieces(F.col("ids"), model) == F.coalesce("text", F.lit(""))).alias("same_text"),
    )
