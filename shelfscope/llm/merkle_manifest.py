"""Fingerprint a whole dataset by one hash, with a proof for every row.

Rows are the leaves of Merkle trees, one for each value of a column, whose
roots are the leaves of a last tree. Anyone who has the root can check a single
row from its proof: the hashes of the nodes beside its own on the way up.

A node's place in its tree is written in digits of base ``FANOUT``. Grouping
rows by all digits but the last gives the parents, which hold their children as
a nested list; grouping those by one digit less gives the next level. ``DIGITS``
levels make a block, a row of bounded size. Blocks are the leaves of the next
level of blocks, until every tree has a single one. Proofs are then read off
the nested lists from the top down: inside a block by transforming the list,
with one lookup for each block of what lies above it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.scratch import small, stored, tidy

FANOUT = 8
DIGITS = 3
BLOCK = FANOUT**DIGITS

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def row_hash(*values: Column) -> Column:
    """SHA-256 of several values, as lowercase hex.

    Each is written as its length in UTF-8 bytes, a colon and its text, and
    NULL as a dash, so different rows never read alike.
    """
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``rank``, a row's number within its tree from 0, and ``n``, the size
    of the tree. However large a tree, many tasks sort and number it."""
    laid = stored(
        rows.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("part", F.spark_partition_id())
    )
    # One row for each partition of the sort, and one more for each tree.
    runs = laid.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "tree",
        "part",
        (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("size").over(Window.partitionBy("tree")).alias("n"),
    )
    joined = laid.join(small(stored(runs)), ["tree", "part"])
    return joined.withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _nodes_at(level: int) -> Column:
    """How many nodes a tree of ``n`` leaves has on a level."""
    return F.ceil(F.col("n") / FANOUT**level)


def _blocks(nodes: DataFrame) -> DataFrame:
    """(tree, n, block, hash, below): nodes nested into blocks."""
    digits = [F.floor(F.col("rank") / FANOUT**k) % FANOUT for k in range(DIGITS)]
    keys = ["tree", "n", "block"]
    level = nodes.select(
        "tree",
        "n",
        F.floor(F.col("rank") / BLOCK).alias("block"),
        *[d.cast("int").alias(f"d{k}") for k, d in enumerate(digits)],
        "hash",
        F.col("own").alias("below"),
    ).repartition("tree", "block")
    for k in range(DIGITS):
        rest = [f"d{j}" for j in range(k + 1, DIGITS)]
        level = level.groupBy(*keys, *rest).agg(F.sort_array(F.collect_list(F.struct(f"d{k}", "hash", "below"))).alias("below"))
        # A lone node is what remains of its tree and moves up as it is.
        joint = F.sha2(F.array_join("below.hash", ""), 256)
        level = level.withColumn("hash", F.when(_nodes_at(k) > 1, joint).otherwise(F.col("below.hash")[0]))
    return level


def _leaves(below: Column, path: Column) -> Column:
    """All nodes of a block with their paths: for each level, from the lowest
    up, the joined hashes to the left and to the right."""
    found = F.array(F.struct(path.alias("path"), F.lit(None).cast("string").alias("hash"), below.alias("below")))
    for k in range(DIGITS - 1, -1, -1):
        found = F.flatten(F.transform(found, _children(k)))
    return found


def _children(level: int) -> Callable[[Column], Column]:
    """A function from a node to its children, which lie on the given level."""

    def children(node: Column) -> Column:
        hashes = node["below"]["hash"]

        def child(own: Column, i: Column) -> Column:
            left = F.array_join(F.slice(hashes, F.lit(1), i), "")
            right = F.array_join(F.slice(hashes, i + 2, F.lit(FANOUT)), "")
            step = F.array(F.struct(left.alias("left"), right.alias("right")))
            path = F.when(_nodes_at(level) > 1, F.concat(step, node["path"])).otherwise(node["path"])
            return F.struct(path.alias("path"), own["hash"].alias("hash"), own["below"].alias("below"))

        return F.transform(node["below"], child)

    return children


_NO_STEPS = "cast(array() as array<struct<left: string, right: string>>)"


def _proved(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(tree, roots, path, hash, own) of every node.

    ``finish`` gets (tree, block, hash) with the single node that is left of
    each tree, and adds ``path``, what lies above it, and ``roots``.
    """
    blocks = stored(_blocks(nodes))
    if blocks.where(F.col("n") > BLOCK).isEmpty():
        above = finish(blocks.select("tree", "block", "hash"))
    else:
        heads = blocks.select("tree", _nodes_at(DIGITS).alias("n"), F.col("block").alias("rank"), "hash", F.struct("block").alias("own"))
        above = _proved(heads, finish).select("tree", "own.block", "path", "roots")
    return blocks.drop("hash").join(above, ["tree", "block"]).select(
        "tree", "roots", F.inline(_leaves(F.col("below"), F.col("path"))).alias("path", "hash", "own")
    )


def _root(tops: DataFrame) -> DataFrame:
    return tops.select("tree", "block", F.expr(_NO_STEPS).alias("path"), F.struct(F.col("hash").alias("root")).alias("roots"))


def _root_of_roots(tops: DataFrame) -> DataFrame:
    """Make the trees' roots the leaves of one more tree."""
    leaves = tops.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "hash", F.struct("tree", "block").alias("own"))
    joined = _proved(_numbered(leaves, ["of"]).drop("of"), _root)
    return joined.select("own.tree", "own.block", "path", F.struct(F.col("hash").alias("subroot"), "roots.root").alias("roots"))


def merkle_proofs(leaves: DataFrame, tree_col: str, order_col: str, hash_col: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, the root of the row's tree, ``root``, that
    of all trees, and ``path``, the proof of the row.

    ``leaves`` are rows with a hash, in a tree for each value of ``tree_col``.
    They lie in it by ``order_col``, then by their hash; trees lie by their
    value as text. NULL comes first in both and is a value like others, and
    repeated rows are leaves of their own. Every ``FANOUT`` nodes make one of
    the next level. An empty table gives no rows, and so no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(order_col).alias("place"), F.col(hash_col).alias("hash"), F.struct("*").alias("own"))
    found = _proved(_numbered(rows, ["place", "hash"]).drop("place"), _root_of_roots)
    return found.select("own.*", "roots.subroot", "roots.root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_hash(path: Column) -> Column:
    """SHA-256 of all hashes of a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


@tidy
def audit_manifest(docs: DataFrame) -> DataFrame:
    """Root and proof of every document, and whether the check finds tampering.

    The trees are those of languages. To test the proofs, a third of the
    documents, picked by a checksum of the id, are checked with their text in
    lower case over A-Z. One without such letters stays as it is and passes,
    as do NULL texts and rows without an id.
    """
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = row_hash(*others, F.translate("text", _UPPER, _UPPER.lower()))
    picked = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", "lang", row_hash(*others, F.col("text")).alias("leaf"), F.when(picked, changed).alias("changed"))
    proved = merkle_proofs(leaves, "lang", "doc_id")
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        path_hash(F.col("path")).alias("proof_sha256"),
        folded(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def manifest_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of a folder's documents."""
    return audit_manifest(spark.read.parquet(f"{data_dir}/documents.parquet"))
