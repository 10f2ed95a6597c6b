"""Product codes that belong together: spelling variants, codes bundled in one
multi-SKU cell, and the product identities that combine both.

Connected components are found by label propagation on a bipartite graph of
codes and groups (a group is a cell text, or a canonical spelling). Each round
gives every group the smallest label of its codes and every code the smallest
label of its groups, as two joins and two aggregations; the loop stops when no
label changes, after at most the graph's diameter rounds. Each round's labels
are checkpointed to the shared checkpoint folder, which keeps the plan short
and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import normal_text, sku_tokens
from shelfscope.operators.skew import hot_keys, join_split_hot
from shelfscope.sources.tables import shared_root

PLACEHOLDER_PATTERN = r"^0+$"


def canonical_code(c: F.Column) -> F.Column:
    """White space removed at both ends, then upper case."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def cell_tokens(cells: DataFrame, column: str = "sku") -> DataFrame:
    """(cell, token) pairs: every distinct cell text with its distinct tokens."""
    distinct_cells = cells.select(F.col(column).alias("cell")).where(F.col("cell").isNotNull()).distinct()
    return distinct_cells.select(
        "cell", F.explode(F.array_distinct(sku_tokens(F.col("cell")))).alias("sku")
    ).distinct()


def connected_components(memberships: DataFrame) -> DataFrame:
    """Component of every code in a (group, sku) membership table.

    Returns (sku, component) with component the smallest code of the
    component in binary order. Rounds run until no label changes: labels only
    decrease and always name a code of the same component, so the loop ends,
    and when it ends every component carries its smallest code.
    """
    shared_root(memberships.sparkSession)
    edges = memberships.select("group", "sku").distinct()
    # Groups with a single code link nothing; they only contribute vertices.
    linking = edges.join(
        edges.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1),
        "group",
        "left_semi",
    ).checkpoint()
    labels = linking.select("sku").distinct().withColumn("label", F.col("sku")).checkpoint()
    while True:
        group_label = linking.join(labels, "sku").groupBy("group").agg(F.min("label").alias("glabel"))
        new_labels = (
            linking.join(group_label, "group")
            .groupBy("sku")
            .agg(F.min("glabel").alias("new_label"))
            .join(labels, "sku")
            .select("sku", F.least("label", "new_label").alias("label"), (F.col("new_label") < F.col("label")).alias("_moved"))
            .checkpoint()
        )
        moved = new_labels.where("_moved").limit(1).count()
        labels = new_labels.select("sku", "label")
        if moved == 0:
            break
    every = edges.select("sku").distinct()
    return every.join(labels, "sku", "left").select(
        "sku", F.coalesce(F.col("label"), F.col("sku")).alias("component")
    )


def with_component_size(components: DataFrame, hot_share: float = 0.001) -> DataFrame:
    """Add the number of codes per component. A component holding a large
    share of all codes joins its size through a bounded broadcast."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    hot = hot_keys(sizes, "component", "component_size", hot_share)
    return join_split_hot(components, sizes, "component", hot)


def sku_link_components(cells: DataFrame) -> DataFrame:
    """Codes linked through shared multi-SKU cells, as connected components."""
    pairs = cell_tokens(cells).select(F.col("cell").alias("group"), "sku")
    comps = connected_components(pairs)
    return with_component_size(comps).select("sku", "component", F.col("component_size").cast("bigint"))


def sku_variant_groups(tokens: DataFrame) -> DataFrame:
    """Canonical codes written in two or more raw ways; ``tokens`` has one row
    per token occurrence in column ``sku``."""
    per_variant = (
        tokens.where(F.trim(F.col("sku")) != "")
        .groupBy(canonical_code(F.col("sku")).alias("canonical"), "sku")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_variant.groupBy("canonical")
        .agg(
            F.sort_array(F.collect_list("sku")).alias("variants"),
            F.count(F.lit(1)).cast("int").alias("n_variants"),
            F.sum("_rows").cast("bigint").alias("rows"),
        )
        .where(F.col("n_variants") >= 2)
    )


def product_identity(rows: DataFrame) -> DataFrame:
    """Which records denote one physical product across months and divisions.

    ``rows`` has ``sku`` cells, ``brand``, ``name``, ``category`` and
    ``period``. Two records are the same product if their codes are spellings
    of one another (case, surrounding white space), or if brand, category and
    name are equal once case, spacing and Unicode form are ignored; the
    relation is closed transitively. A cell with several codes is a bundle: its
    codes stay products of their own and its name says nothing about them.
    Placeholder codes (only zeros) say nothing either, so such records go by
    brand, category and name alone.

    Returns one row for each different record with its ``product_id``, and for
    the product its number of codes and names and first and last month.
    """
    attributes = ["brand", "name", "category"]
    tokens = F.array_distinct(sku_tokens(F.col("sku")))
    records = (
        rows.where(F.trim("sku") != "")
        .select(F.explode(tokens).alias("sku"), (F.size(tokens) > 1).alias("bundled"), *attributes, "period")
        .where(F.trim("sku") != "")
        .groupBy("sku", "bundled", *attributes)
        .agg(F.min("period").alias("first"), F.max("period").alias("last"))
    )
    label = F.concat_ws("|", *[F.coalesce(normal_text(F.col(c)), F.lit("")) for c in attributes])
    placeholder = F.col("code").rlike(PLACEHOLDER_PATTERN)
    records = (
        records.withColumn("code", canonical_code(F.col("sku")))
        .withColumn("label", label)
        .withColumn("item", F.when(placeholder, F.concat_ws("|", "code", "label")).otherwise(F.col("code")))
        .checkpoint()
    )
    by_name = records.where("name IS NOT NULL AND NOT bundled").select(F.concat(F.lit("name:"), "label").alias("group"), "item")
    alone = records.select(F.concat(F.lit("item:"), "item").alias("group"), "item")
    found = connected_components(by_name.unionByName(alone).withColumnRenamed("item", "sku"))
    records = records.join(found.toDF("item", "product_id"), "item").checkpoint()
    products = records.groupBy("product_id").agg(
        F.count_distinct("code").alias("codes"),
        F.count_distinct(F.when(F.col("name").isNotNull(), F.col("label"))).alias("names"),
        F.min("first").alias("first_period"),
        F.max("last").alias("last_period"),
    )
    return records.select("sku", *attributes, "product_id").distinct().join(products, "product_id").select(
        "sku", *attributes, "product_id", "codes", "names", "first_period", "last_period"
    )
