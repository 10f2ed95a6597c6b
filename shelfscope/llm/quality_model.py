"""A text quality classifier built on learned subword vectors.

Words and byte trigrams are hashed into buckets, each with a learned vector, and
a few more buckets tell how soon a word comes again; a document is the average
of its vectors, and a softmax over two classes gives its score. Training is stochastic gradient descent in numpy on a bounded sample
of labelled documents, whose bucket counts Spark works out. The softmax of an
average is linear in the buckets, so scoring needs one number per bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.llm.bytes import Block, Words, blocks, words
from shelfscope.llm.scratch import small, stored

BITS = 15  #: of the buckets for words, and of those for trigrams
REACH = 3  #: words back in which a repetition counts
BUCKETS = (2 << BITS) + REACH + 1


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the three bytes from each position on."""
    b = data.astype(np.uint32)
    x = (b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)
    return (x >> np.uint32(32 - BITS)) + np.uint32(1 << BITS)


def _repetitions(w: Words) -> np.ndarray:
    """Bucket of each word's distance from its last occurrence, if within
    ``REACH`` words of the same text, else the last bucket."""
    found = np.full(len(w.hash), BUCKETS - 1, np.uint32)
    for k in range(REACH, 0, -1):
        same = (w.hash[k:] == w.hash[:-k]) & (w.text[k:] == w.text[:-k])
        found[k:][same] = BUCKETS - 1 - k
    return found


def _features(block: Block) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(buckets, first, last) for words, repetitions and trigrams: text i of
    the block has the buckets from first[i] up to last[i]."""
    w = words(block)
    word_buckets = (w.hash >> np.uint64(64 - BITS)).astype(np.uint32)
    grams = _trigrams(block.data) if len(block.data) > 2 else np.zeros(0, np.uint32)
    first = np.minimum(block.offsets[:-1], len(grams))
    last = np.maximum(first, block.offsets[1:] - 2)
    spans = w.first[:-1], w.first[1:]
    return [(word_buckets, *spans), (_repetitions(w), *spans), (grams, first, last)]


@F.arrow_udf(T.StructType([T.StructField("bucket", T.ArrayType(T.IntegerType())), T.StructField("share", T.ArrayType(T.FloatType()))]))
def bucket_shares(texts: pa.Array) -> pa.Array:
    """The buckets of each text and their shares of its features."""
    buckets, shares, offsets = [], [], [0]
    for block in blocks(texts):
        kinds = _features(block)
        for i in range(len(block)):
            own = np.concatenate([values[first[i] : last[i]] for values, first, last in kinds])
            b, n = np.unique(own, return_counts=True)
            buckets.append(b.astype(np.int32))
            shares.append((n / max(1, len(own))).astype(np.float32))
            offsets.append(offsets[-1] + len(b))
    offsets = pa.array(offsets, pa.int32())
    lists = [
        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x) if x else [], kind))
        for x, kind in ((buckets, pa.int32()), (shares, pa.float32()))
    ]
    return pa.StructArray.from_arrays(lists, ["bucket", "share"])


@dataclass
class QualityModel:
    """``weights`` per bucket and ``bias``: the log-odds of good quality."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Probability that a text is good; that of the bias for an empty one."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf(T.DoubleType())
        def score(texts: pa.Array) -> pa.Array:
            found = [np.zeros(0)]
            for block in blocks(texts):
                total, count = np.zeros(len(block)), np.zeros(len(block))
                for buckets, first, last in _features(block):
                    sums = np.zeros(len(buckets) + 1)
                    np.cumsum(weights[buckets], out=sums[1:])
                    total += sums[last] - sums[first]
                    count += last - first
                found.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -500, 500))))
            return pa.array(np.concatenate(found))

        return score(text)


def train(
    rows: list[tuple[np.ndarray, np.ndarray, int]], dim: int = 8, epochs: int = 12, rate: float = 2.0, seed: int = 1
) -> QualityModel:
    """Fit bucket vectors and the softmax layer to (buckets, shares, label).

    Without rows, every text scores one half.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim))
    layer, bias = np.zeros((dim, 2)), np.zeros(2)
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            buckets, shares, label = rows[i]
            hidden = shares @ vectors[buckets]
            logits = hidden @ layer + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1
            lr = rate * (1 - done / steps)
            # A bucket's share is small; without a larger step its vector would hardly move.
            vectors[buckets] -= (10 * lr) * np.outer(shares, layer @ p)
            layer -= lr * np.outer(hidden, p)
            bias -= 0.1 * lr * p
            done += 1
    toward = layer[:, 1] - layer[:, 0]
    return QualityModel((vectors @ toward).astype(np.float32), float(bias[1] - bias[0]))


def held_out(id_col: Column) -> Column:
    """A fifth of all ids, which training never sees."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 == 0


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 4000
) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents outside the held-out
    fifth, those whose hashed ids are smallest. Rows without a label of 0 or 1
    or without a document are passed over."""
    chosen = stored(
        labels.where(~held_out(F.col(id_col)) & F.col("quality").isin(0, 1))
        .groupBy(id_col)
        .agg(F.max("quality").alias("_label"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(max_rows)
    )
    sample = (
        docs.select(id_col, text_col)
        .join(small(chosen), id_col)
        .select(F.col(id_col).alias("_id"), "_label", bucket_shares(text_col).alias("_f"))
        .select("_id", "_label", "_f.*")
        .toArrow()
        .sort_by("_id")
    )
    rows = [
        (b.values.to_numpy(), s.values.to_numpy(), label)
        for b, s, label in zip(sample["bucket"], sample["share"], sample["_label"].to_pylist())
    ]
    return train(rows)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.3,
    max_rows: int = 4000,
) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted``.

    The score depends on the text alone; equal texts score alike.
    """
    model = fit_quality_model(docs, labels, id_col, text_col, max_rows)
    return (
        docs.withColumn("held_out", F.coalesce(held_out(F.col(id_col)), F.lit(False)))
        .withColumn("score", model.score(F.col(text_col)))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )


def quality_scores_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).drop("text")
