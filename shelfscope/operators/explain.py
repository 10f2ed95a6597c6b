"""Explain how reported figures came about and why they changed.

All of these first reduce the feed to one row per file, per SKU and month, or
per SKU, country and month, with aggregations that combine before the shuffle.
Windows then hold the few months of one SKU or the few files of one month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.periods import month_index, period_of_index
from shelfscope.functions.rows import rows_of
from shelfscope.operators import feed
from shelfscope.schema import COUNTRIES, COUNTRY_COLUMNS, FEED_FIRST_PERIOD, FEED_LAST_PERIOD, WIDE_AMOUNT


def _by_country(amounts: dict[str, Column]) -> Column:
    """Array of (country, amount) from one column for each country."""
    return rows_of(*[{"country": F.lit(label), "amount": amounts[c]} for c, label in COUNTRIES])


def sales_as_known(raw: DataFrame) -> DataFrame:
    """Each month's sales as known at the end of every month in which one of its
    files landed, with the revision since the one before.

    A file is current from the month it landed until that of its successor, so
    amounts are summed once per file and then placed in time.
    """
    amounts = (
        feed.token_rows(feed.curated_rows(feed.distinct_lines(raw)))
        .groupBy("file_id")
        .agg(*[F.sum(c).cast(WIDE_AMOUNT).alias(c) for c in COUNTRY_COLUMNS])
    )
    files = raw.select(*feed.FILE_COLUMNS).dropDuplicates(["file_id"]).withColumn("landed", F.date_format("landed_at", "yyyy-MM"))
    following = F.lead("landed").over(Window.partitionBy("division", "period").orderBy("landed_at", "file_name"))
    known = files.select("period", F.col("landed").alias("known_month")).distinct()
    current = (
        files.withColumn("until", following)
        .join(known, "period")
        .where("known_month >= landed AND (until IS NULL OR known_month < until)")
        .select("period", "known_month", "division", "file_id")
    )
    totals = (
        current.join(amounts, "file_id", "left")
        .groupBy("period", "known_month")
        .agg(F.count(F.lit(1)).alias("divisions"), *[F.sum(c).cast(WIDE_AMOUNT).alias(c) for c in COUNTRY_COLUMNS])
        .select("period", "known_month", "divisions", F.inline(_by_country({c: F.col(c) for c in COUNTRY_COLUMNS})))
        .withColumnRenamed("amount", "sales")
    )
    in_time = Window.partitionBy("period", "country").orderBy("known_month")
    zero = F.lit(0).cast(WIDE_AMOUNT)
    change = F.coalesce("sales", zero) - F.coalesce(F.lag("sales").over(in_time), zero)
    revision = F.when(F.lag("known_month").over(in_time).isNotNull(), change.cast(WIDE_AMOUNT))
    return totals.select("period", "known_month", "country", "divisions", "sales", revision.alias("revision"))


def sales_change_drivers(comparison: DataFrame, product: DataFrame, rates: DataFrame) -> DataFrame:
    """Each month's change in US-dollar sales per country and brand, split into
    new, disappeared and continuing products and exchange rates."""
    prev, curr = F.col("sales_prev"), F.col("sales_curr")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("double")
    sums = (
        comparison.where(prev.isNotNull() | curr.isNotNull())
        .join(product.select("sku", "brand"), "sku")
        .groupBy("period", "country", "brand")
        .agg(
            total(F.when(curr.isNotNull(), prev)).alias("p"),
            total(F.when(prev.isNotNull(), curr)).alias("c"),
            total(F.when(prev.isNull(), curr)).alias("n"),
            total(F.when(curr.isNull(), prev)).alias("d"),
        )
    )
    # At most one rate for each month and country.
    now = rates.select("period", "country", F.col("units_per_usd").alias("r1"))
    before = rates.select(period_of_index(month_index(F.col("period")) + 1).alias("period"), "country", F.col("units_per_usd").alias("r0"))
    rated = sums.join(F.broadcast(now), ["period", "country"], "left").join(F.broadcast(before), ["period", "country"], "left")
    figures = {
        "prev_usd": "(p + d) / r0",
        "curr_usd": "(c + n) / r1",
        "new_usd": "n / r1",
        "disappeared_usd": "-d / r0",
        "continuing_usd": "(c - p) / r0",
        "fx_usd": "c / r1 - c / r0",
    }
    return rated.select("period", "country", "brand", *[F.expr(value).alias(name) for name, value in figures.items()])


def category_restatement(tokens: DataFrame) -> DataFrame:
    """Each month's sales by the category then in force and by the latest one.

    A SKU's category in a month is its last known one up to then, the greatest
    if a month has several.
    """
    monthly = tokens.groupBy("sku", "period").agg(
        F.max("category").alias("category"), *[F.sum(c).cast(WIDE_AMOUNT).alias(c) for c in COUNTRY_COLUMNS]
    )
    months = Window.partitionBy("sku").orderBy("period")
    until_now = months.rowsBetween(Window.unboundedPreceding, 0)
    always = months.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    amounts = monthly.select(
        "period",
        F.last("category", ignorenulls=True).over(until_now).alias("old"),
        F.last("category", ignorenulls=True).over(always).alias("new"),
        _by_country({c: F.col(c) for c in COUNTRY_COLUMNS}).alias("cells"),
    ).select("period", "old", "new", F.inline("cells"))
    sides = amounts.where("amount IS NOT NULL").select(
        "period",
        "country",
        "amount",
        (~F.col("old").eqNullSafe(F.col("new"))).alias("moved"),
        F.inline(rows_of({"category": F.col("old"), "then": F.lit(True)}, {"category": F.col("new"), "then": F.lit(False)})),
    )
    then, moved = F.col("then"), F.col("moved")
    figures = {"sales_then": then, "sales_now": ~then, "moved_in": ~then & moved, "moved_out": then & moved}
    zero = F.lit(0).cast(WIDE_AMOUNT)
    return sides.groupBy("period", "country", "category").agg(
        *[F.coalesce(F.sum(F.when(test, F.col("amount"))).cast(WIDE_AMOUNT), zero).alias(name) for name, test in figures.items()]
    )


def assortment_changes(
    tokens: DataFrame,
    unread: DataFrame,
    files: DataFrame,
    notices: DataFrame,
    first: str = FEED_FIRST_PERIOD,
    last: str = FEED_LAST_PERIOD,
) -> DataFrame:
    """Every SKU that appears or disappears in a month, with the likely cause.

    ``tokens`` are the SKUs of curated rows, ``unread`` those of lines left out
    for a malformed amount, ``files`` has a row for each delivered file and
    ``notices`` one for each replaced code.
    """
    at = month_index(F.col("period"))
    of_division = Window.partitionBy("division").orderBy("i")
    sent = files.select("division", "period", at.alias("i")).distinct()
    sent = sent.select(
        "division",
        "period",
        (F.coalesce(F.lag("i").over(of_division), F.lit(0)) != F.col("i") - 1).alias("none_before"),
        (F.coalesce(F.lead("i").over(of_division), F.lit(0)) != F.col("i") + 1).alias("none_after"),
    )
    present = (
        tokens.select("sku", "division", "period")
        .distinct()
        .join(sent, ["division", "period"])
        .groupBy("sku", at.alias("i"))
        .agg(F.bool_or("none_before").alias("none_before"), F.bool_or("none_after").alias("none_after"))
    )
    months = Window.partitionBy("sku").orderBy("i")
    around = present.withColumns({"previous": F.lag("i").over(months), "following": F.lead("i").over(months)})
    i, previous, following = F.col("i"), F.col("previous"), F.col("following")
    first_i, last_i = month_index(F.lit(first)), month_index(F.lit(last))
    new = F.when(
        (i > first_i) & (previous.isNull() | (previous < i - 1)),
        F.struct(i.alias("at"), F.lit("new").alias("change"), (i - previous - 1).alias("months_absent"), F.col("none_before").alias("no_file")),
    )
    dropped = F.when(
        (i < last_i) & (following.isNull() | (following > i + 1)),
        F.struct((i + 1).alias("at"), F.lit("dropped").alias("change"), (following - i - 1).alias("months_absent"), F.col("none_after").alias("no_file")),
    )
    changes = around.select("sku", F.inline(F.filter(F.array(new, dropped), lambda c: c.isNotNull())))

    recoded = rows_of({"sku": F.col("new_sku"), "change": F.lit("new")}, {"sku": F.col("old_sku"), "change": F.lit("dropped")})
    recoded = notices.select(month_index(F.col("effective_period")).alias("at"), F.inline(recoded)).withColumn("cause", F.lit("recoded"))
    # A line not read in a month may explain that the SKU is gone then, or new in the next.
    gaps = rows_of({"at": at + 1, "change": F.lit("new")}, {"at": at, "change": F.lit("dropped")})
    unreadable = unread.select("sku", "period").distinct().select("sku", F.inline(gaps)).withColumn("cause", F.lit("unreadable"))
    evidence = recoded.unionByName(unreadable).groupBy("sku", "at", "change").agg(F.min("cause").alias("evidence"))
    return changes.join(evidence, ["sku", "at", "change"], "left").select(
        period_of_index(F.col("at")).alias("period"),
        "sku",
        "change",
        "months_absent",
        F.coalesce(
            "evidence",
            F.when(F.col("no_file"), "no_file"),
            F.when(F.col("months_absent").isNotNull(), "temporary"),
            F.lit("lasting"),
        ).alias("cause"),
    )
