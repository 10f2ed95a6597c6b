"""Month-by-month analyses of the feed.

Most reports first reduce token rows, which have a column for each country, to
one row per SKU and month; that aggregation combines map-side, so a code
holding a large share of the rows reaches the shuffle as one partial row per
task. Lookups of the product dimension and comparisons with earlier months,
which are windows over the few months of a SKU, work on these rows. Only then
does each become ten, one for each country, so none of the ten is shuffled
before it is summed up or ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.amounts import amount_of_cents
from shelfscope.functions.change import half_away_round_pct
from shelfscope.functions.periods import month_index, period_of_index, periods_between
from shelfscope.functions.rows import rows_of
from shelfscope.functions.text import normal_text
from shelfscope.operators.compare import anomaly_flag
from shelfscope.operators.report import HIERARCHY
from shelfscope.schema import AMOUNT, COUNTRIES, COUNTRY_COLUMNS, FEED_FIRST_PERIOD, FEED_LAST_PERIOD, WIDE_AMOUNT


def sku_months(tokens: DataFrame, out=AMOUNT) -> DataFrame:
    """One row per SKU and month: each country's sum of non-NULL amounts.

    Amounts are added up as whole cents in 64 bits, which take a quarter of the
    room that sums of decimals do while they are shuffled.
    """
    sums = {c: F.sum((F.col(c) * 100).cast("long")) for c in COUNTRY_COLUMNS}
    return tokens.groupBy("sku", "period").agg(*[amount_of_cents(cents, out).alias(c) for c, cents in sums.items()])


def by_country(months: DataFrame) -> DataFrame:
    """Rows of ``sku_months`` with a row for each country and its ``sales``."""
    keys = [c for c in months.columns if c not in COUNTRY_COLUMNS]
    labelled = months.select(*keys, *[F.col(c).alias(label) for c, label in COUNTRIES])
    return labelled.unpivot(keys, [label for _, label in COUNTRIES], "country", "sales")


def monthly_sales(rows: DataFrame, out=AMOUNT) -> DataFrame:
    """Per SKU, country and period: sum of non-NULL amounts, NULL if none.

    Takes token rows, or the long fact.
    """
    if "country" not in rows.columns:
        return by_country(sku_months(rows, out))
    return rows.groupBy("sku", "country", "period").agg(F.sum("sales_amount").cast(out).alias("sales"))


def _pct(numer: Column, denom: Column, out) -> Column:
    return half_away_round_pct(numer, denom, out)


def every_month_pair(tokens: DataFrame) -> DataFrame:
    """(period, sku, prev, curr): each month of a SKU and the month before, as
    structs with an amount for each country.

    A month without rows still follows the one before it, which is how a SKU
    disappears; ``curr`` is NULL then. The first month follows one without rows.
    """
    months = sku_months(tokens).select("sku", month_index(F.col("period")).alias("i"), F.struct(*COUNTRY_COLUMNS).alias("own"))
    of_sku = Window.partitionBy("sku").orderBy("i")
    around = months.select(
        "sku", "i", "own",
        F.lag("i").over(of_sku).alias("i_before"),
        F.lag("own").over(of_sku).alias("before"),
        F.lead("i").over(of_sku).alias("i_after"),
    )
    i, own = F.col("i"), F.col("own")
    none = F.lit(None).cast(months.schema["own"].dataType)
    this = F.struct(i.alias("at"), F.when(F.col("i_before") == i - 1, F.col("before")).alias("prev"), own.alias("curr"))
    gone = F.when(F.coalesce(F.col("i_after") != i + 1, F.lit(True)), F.struct((i + 1).alias("at"), own.alias("prev"), none.alias("curr")))
    pairs = around.select("sku", F.inline(F.filter(F.array(this, gone), lambda p: p.isNotNull())))
    return pairs.select(period_of_index(F.col("at")).alias("period"), "sku", "prev", "curr")


def between_months(pairs: DataFrame, first: str = FEED_FIRST_PERIOD, last: str = FEED_LAST_PERIOD) -> DataFrame:
    """The pairs whose two months are both within the span."""
    return pairs.where((F.col("period") > first) & (F.col("period") <= last))


def month_pairs(tokens: DataFrame, first: str = FEED_FIRST_PERIOD, last: str = FEED_LAST_PERIOD) -> DataFrame:
    """``every_month_pair`` within a span of months."""
    return between_months(every_month_pair(tokens), first, last)


def compare_pairs(pairs: DataFrame, threshold: int = 20) -> DataFrame:
    """Rows of ``month_pairs`` per country, with change and anomaly flag. Further
    columns are kept."""
    keys = [c for c in pairs.columns if c not in ("prev", "curr")]
    amounts = rows_of(*[{"country": F.lit(label), "sales_prev": F.col("prev")[c], "sales_curr": F.col("curr")[c]} for c, label in COUNTRIES])
    prev, curr = F.col("sales_prev"), F.col("sales_curr")
    return (
        pairs.select(*keys, F.inline(amounts))
        .select("*", (curr - prev).cast(AMOUNT).alias("abs_change"), _pct(curr - prev, prev, AMOUNT).alias("pct_change_pct"))
        .withColumn("anomaly_flag", anomaly_flag(prev, curr, F.col("pct_change_pct"), threshold))
    )


def monthly_comparison(
    tokens: DataFrame,
    first: str = FEED_FIRST_PERIOD,
    last: str = FEED_LAST_PERIOD,
    threshold: int = 20,
) -> DataFrame:
    """Each month against the month before per SKU and country."""
    return compare_pairs(month_pairs(tokens, first, last), threshold)


def monthly_anomaly_counts(comparison: DataFrame) -> DataFrame:
    return comparison.groupBy("period", "anomaly_flag").agg(F.count(F.lit(1)).alias("n_pairs"))


def monthly_new_disappeared(comparison: DataFrame, product: DataFrame) -> DataFrame:
    """Flagged new and disappeared pairs with their product attributes; the
    comparison has one row per pair and month, so the join is balanced."""
    return (
        comparison.where(F.col("anomaly_flag").isin("new", "disappeared"))
        .select("period", "sku", "country", "anomaly_flag")
        .join(product.select("sku", "brand", "name", "category", "collection"), "sku", "inner")
        .select("period", "sku", "country", "anomaly_flag", "brand", "name", "category", "collection")
    )


def rolling_3m(tokens: DataFrame) -> DataFrame:
    """Sales of a month and the two calendar months before it, per SKU and
    country. Missing months count as months without sales."""
    months = sku_months(tokens).withColumn("i", month_index(F.col("period")))
    recent = Window.partitionBy("sku").orderBy("i").rangeBetween(-2, 0)
    sums = {c: F.sum(c).over(recent).cast(WIDE_AMOUNT) for c in COUNTRY_COLUMNS}
    counts = {c: F.count(c).over(recent).cast("int") for c in COUNTRY_COLUMNS}
    summed = months.select("*", *[v.alias(f"{c}_3m") for c, v in sums.items()], *[v.alias(f"{c}_n") for c, v in counts.items()])
    cells = rows_of(
        *[
            {"country": F.lit(label), "sales": F.col(c), "sales_3m": F.col(f"{c}_3m"), "months_with_sales": F.col(f"{c}_n")}
            for c, label in COUNTRIES
        ]
    )
    return summed.select("sku", "period", F.inline(cells)).select("sku", "country", "period", "sales", "sales_3m", "months_with_sales")


def sales_outliers(rows: DataFrame, window_months: int = 6, min_points: int = 4, z_limit: float = 3.0) -> DataFrame:
    """Months whose sales lie more than ``z_limit`` sample standard deviations
    from the pair's previous ``window_months`` calendar months."""
    monthly = monthly_sales(rows).withColumn("i", month_index(F.col("period")))
    w = Window.partitionBy("sku", "country").orderBy("i").rangeBetween(-window_months, -1)
    x = F.col("sales").cast("double")
    scored = monthly.where(F.col("sales").isNotNull()).select(
        "sku",
        "country",
        "period",
        "sales",
        F.count(x).over(w).alias("_n"),
        F.avg(x).over(w).alias("baseline_mean"),
        F.stddev_samp(x).over(w).alias("baseline_std"),
    )
    z = F.when(F.col("baseline_std") != 0, (F.col("sales").cast("double") - F.col("baseline_mean")) / F.col("baseline_std"))
    return (
        scored.where(F.col("_n") >= min_points)
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > z_limit)
        .select("sku", "country", "period", "sales", "baseline_mean", "baseline_std", "z")
    )


def _with_attributes(tokens: DataFrame, product: DataFrame, *attrs: str) -> DataFrame:
    """Monthly sales with attributes of the SKU, looked up once for all countries."""
    return by_country(sku_months(tokens, WIDE_AMOUNT).join(product.select("sku", *attrs), "sku", "inner"))


def yoy_brand_growth(tokens: DataFrame, product: DataFrame, year_prev: int = 2025, year_curr: int = 2026) -> DataFrame:
    """Each calendar month of ``year_curr`` against the same month of
    ``year_prev``, per brand and country, in local currency."""
    monthly = _with_attributes(tokens, product, "brand")
    year = F.col("period").substr(1, 4).cast("int")
    sales = F.col("sales")
    agg = (
        monthly.where(year.isin(year_prev, year_curr))
        .groupBy("brand", "country", F.col("period").substr(6, 2).alias("month"))
        .agg(
            F.sum(F.when(year == year_prev, sales)).cast(WIDE_AMOUNT).alias("sales_2025"),
            F.sum(F.when(year == year_curr, sales)).cast(WIDE_AMOUNT).alias("sales_2026"),
        )
    )
    a, b = F.col("sales_2025"), F.col("sales_2026")
    return agg.select(
        "brand",
        "country",
        "month",
        "sales_2025",
        "sales_2026",
        (b - a).cast(WIDE_AMOUNT).alias("abs_change"),
        _pct(b - a, a, WIDE_AMOUNT).alias("pct_change_pct"),
    )


def sku_presence(tokens: DataFrame) -> DataFrame:
    """Per (sku, period) with token rows: whether any amount was set.

    A token row carries exactly the amounts of its ten fact rows, so presence
    is read from token rows, a tenth of the fact.
    """
    any_amount = F.coalesce(*[F.col(c) for c in COUNTRY_COLUMNS]).isNotNull()
    return tokens.groupBy("sku", "period").agg(F.bool_or(any_amount).alias("has_sales"))


def sku_lifecycle(presence: DataFrame, last: str = FEED_LAST_PERIOD) -> DataFrame:
    """First and last month of each SKU, months present, gaps, whether it is
    present in the last month and months with sales."""
    life = presence.groupBy("sku").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("months_present"),
        F.count_if("has_sales").alias("with_sales_months"),
    )
    span = month_index(F.col("last_period")) - month_index(F.col("first_period")) + 1
    return life.select(
        "sku",
        "first_period",
        "last_period",
        F.col("months_present").cast("int").alias("months_present"),
        (span - F.col("months_present")).cast("int").alias("gaps"),
        (F.col("last_period") == last).alias("active_at_end"),
        F.col("with_sales_months").cast("int").alias("with_sales_months"),
    )


def monthly_assortment_churn(presence: DataFrame, first: str = FEED_FIRST_PERIOD, last: str = FEED_LAST_PERIOD) -> DataFrame:
    """Per month of the span after the first: SKUs added, dropped, kept and
    active against the month before. Months with no change still get a row."""
    idx = month_index(F.col("period"))
    sides = presence.select(
        "sku",
        F.explode(
            F.array(
                F.struct(idx.alias("i"), F.lit(True).alias("now")),
                F.struct((idx + 1).alias("i"), F.lit(False).alias("now")),
            )
        ).alias("s"),
    )
    per_sku = sides.groupBy("sku", F.col("s.i").alias("i")).agg(
        F.bool_or(F.col("s.now")).alias("now"),
        F.bool_or(~F.col("s.now")).alias("before"),
    )
    counts = per_sku.groupBy("i").agg(
        F.count_if(F.col("now") & ~F.col("before")).alias("new_skus"),
        F.count_if(~F.col("now") & F.col("before")).alias("dropped_skus"),
        F.count_if(F.col("now") & F.col("before")).alias("kept_skus"),
        F.count_if(F.col("now")).alias("active_skus"),
    ).select(period_of_index(F.col("i")).alias("period"), "new_skus", "dropped_skus", "kept_skus", "active_skus")
    spark = presence.sparkSession
    months = spark.range(1).select(F.explode(periods_between(first, last)).alias("period")).where(
        F.col("period") > first
    )
    return months.join(counts, "period", "left").select(
        "period",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("new_skus", "dropped_skus", "kept_skus", "active_skus")],
    )


def launch_cohorts(rows: DataFrame) -> DataFrame:
    """Sales by launch month (first period of a SKU), months since launch and
    country. Monthly sums come first; the launch month is a window minimum
    over a SKU's monthly rows, at most one per country and month."""
    monthly = monthly_sales(rows, out=WIDE_AMOUNT)
    cohort = F.min("period").over(Window.partitionBy("sku"))
    with_cohort = monthly.withColumn("cohort", cohort)
    age = month_index(F.col("period")) - month_index(F.col("cohort"))
    return with_cohort.groupBy("cohort", age.cast("int").alias("age"), "country").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("sales").cast(WIDE_AMOUNT).alias("sales"),
    )


def seasonality_index(
    tokens: DataFrame, product: DataFrame, first: str = FEED_FIRST_PERIOD, last: str = FEED_LAST_PERIOD
) -> DataFrame:
    """Per category and country: each calendar month's average sales against
    the average month of the span, months without sales counting as 0."""
    monthly = _with_attributes(tokens, product, "category")
    n_periods = int(
        (int(last[:4]) * 12 + int(last[5:7])) - (int(first[:4]) * 12 + int(first[5:7])) + 1
    )
    month_no = F.col("period").substr(6, 2).cast("int")
    years_per_month = n_periods / 12.0
    sums = monthly.groupBy("category", "country").agg(
        F.coalesce(F.sum("sales").cast("double"), F.lit(0.0)).alias("_total"),
        *[F.coalesce(F.sum(F.when(month_no == m, F.col("sales"))).cast("double"), F.lit(0.0)).alias(f"_m{m}") for m in range(1, 13)],
    )
    overall = F.col("_total") / n_periods
    stacked = sums.select(
        "category",
        "country",
        overall.alias("overall_avg"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("month"), (F.col(f"_m{m}") / years_per_month).alias("month_avg")) for m in range(1, 13)])
        ).alias("s"),
    )
    return stacked.select(
        "category",
        "country",
        F.col("s.month").alias("month"),
        F.col("s.month_avg").alias("month_avg"),
        "overall_avg",
        F.when(F.col("overall_avg") != 0, F.col("s.month_avg") / F.col("overall_avg")).alias("index"),
    )


def name_drift_timeline(tokens: DataFrame) -> DataFrame:
    """Months in which a SKU's name changed, cosmetic edits told from renames.

    Names reduce to one per (sku, period) before the window, and the Unicode
    comparison runs only on the changed rows.
    """
    names = tokens.where(F.col("name").isNotNull()).groupBy("sku", "period").agg(F.max("name").alias("new_name"))
    w = Window.partitionBy("sku").orderBy("period")
    changed = names.withColumn("old_name", F.lag("new_name").over(w)).where(
        F.col("old_name").isNotNull() & (F.col("old_name") != F.col("new_name"))
    )
    kind = F.when(normal_text(F.col("old_name")) == normal_text(F.col("new_name")), "cosmetic").otherwise("renamed")
    return changed.select("sku", "period", "old_name", "new_name", kind.alias("kind"))


def brand_concentration(tokens: DataFrame, product: DataFrame) -> DataFrame:
    """Herfindahl index of brands per country and month, and the top brand.
    Brands with no positive sales are left out."""
    brands = (
        _with_attributes(tokens, product, "brand")
        .groupBy("country", "period", "brand")
        .agg(F.sum("sales").alias("sales"))
        .where(F.col("sales") > 0)
    )
    group = Window.partitionBy("country", "period")
    ranked = brands.select(
        "country",
        "period",
        "brand",
        (F.col("sales").cast("double") / F.sum(F.col("sales").cast("double")).over(group)).alias("share"),
        F.row_number().over(group.orderBy(F.desc("sales"), F.asc("brand"))).alias("_rank"),
    )
    return ranked.groupBy("country", "period").agg(
        F.count(F.lit(1)).alias("brands"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"),
        F.max(F.when(F.col("_rank") == 1, F.col("brand"))).alias("top_brand"),
        F.max(F.when(F.col("_rank") == 1, F.col("share"))).alias("top_share"),
    )


def pareto_abc(rows: DataFrame, a_limit: float = 0.8, b_limit: float = 0.95) -> DataFrame:
    """ABC class of each SKU per country and month by cumulative sales share.

    After the monthly reduction a (country, period) group holds one row per
    SKU sold there, bounded by the catalog rather than by the row volume.
    """
    monthly = monthly_sales(rows, out=WIDE_AMOUNT).where(F.col("sales") > 0)
    group = Window.partitionBy("country", "period")
    order = group.orderBy(F.desc("sales"), F.asc("sku"))
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("sales").over(group)
    cum = F.sum("sales").over(running)
    ranked = monthly.select(
        "country",
        "period",
        "sku",
        "sales",
        F.row_number().over(order).cast("int").alias("rank"),
        (cum.cast("double") / total.cast("double")).alias("cum_share"),
        # Whole hundredths keep the comparison exact where a share equals a limit.
        ((cum - F.col("sales")) * 100).alias("_before"),
        total.alias("_total"),
    )
    within = lambda limit: F.col("_before") < F.col("_total") * round(100 * limit)
    abc = F.when(within(a_limit), "A").when(within(b_limit), "B").otherwise("C")
    return ranked.select("country", "period", "sku", "sales", "rank", "cum_share", abc.alias("abc"))


def division_country_share(fact: DataFrame) -> DataFrame:
    """Each division's share of a country's monthly sales, local currency."""
    per = fact.groupBy("period", "country", "division").agg(F.sum("sales_amount").cast(WIDE_AMOUNT).alias("sales"))
    total = F.sum("sales").over(Window.partitionBy("period", "country")).cast(WIDE_AMOUNT)
    return per.withColumn("country_sales", total).withColumn(
        "share_pct", _pct(F.col("sales"), F.col("country_sales"), WIDE_AMOUNT)
    )


def category_mix(tokens: DataFrame, product: DataFrame) -> DataFrame:
    """Category shares of each month's sales per country."""
    per = (
        _with_attributes(tokens, product, "category")
        .groupBy("period", "country", "category")
        .agg(F.sum("sales").cast(WIDE_AMOUNT).alias("sales"))
    )
    total = F.sum("sales").over(Window.partitionBy("period", "country")).cast(WIDE_AMOUNT)
    return per.withColumn("total", total).withColumn("share_pct", _pct(F.col("sales"), F.col("total"), WIDE_AMOUNT))


def returns_report(feed_fact: DataFrame, staged_fact: DataFrame) -> DataFrame:
    """Negative amounts per month and country in the feed and the staged pair."""
    feed = feed_fact.select(F.lit("feed").alias("source"), "period", "country", "sku", "sales_amount")
    staged = staged_fact.select(
        F.lit("staged").alias("source"), F.col("month").alias("period"), "country", "sku", "sales_amount"
    )
    return (
        feed.unionByName(staged)
        .where(F.col("sales_amount") < 0)
        .groupBy("source", "period", "country")
        .agg(
            F.count(F.lit(1)).alias("negative_rows"),
            F.sum("sales_amount").cast(WIDE_AMOUNT).alias("negative_total"),
            F.count_distinct("sku").alias("skus"),
        )
    )


def top_products(rows: DataFrame, product: DataFrame, n: int = 10) -> DataFrame:
    """Best-selling SKUs per month and country; names are looked up for the
    kept rows only. Takes token rows, or monthly sales."""
    sales = rows if "sales" in rows.columns else monthly_sales(rows, out=WIDE_AMOUNT)
    sales = sales.where(F.col("sales").isNotNull())
    w = Window.partitionBy("period", "country").orderBy(F.desc("sales"), F.asc("sku"))
    top = sales.withColumn("sales_rank", F.row_number().over(w)).where(F.col("sales_rank") <= n)
    return top.join(product.select("sku", "name"), "sku", "left").select(
        "period", "country", F.col("sales_rank").cast("int").alias("sales_rank"), "sku", "name", "sales"
    )


def hierarchy_rollup(tokens: DataFrame, product: DataFrame) -> DataFrame:
    """Monthly subtotals per country down category, brand, collection, SKU.

    A SKU and month is one row already, so the finest level is these rows as
    they are. Only sums per collection go into the levels above.
    """
    *above, sku = HIERARCHY
    months = sku_months(tokens, WIDE_AMOUNT).join(product.select(sku, *above), sku, "inner")
    finest = by_country(months).withColumn("level", F.lit(len(HIERARCHY)))
    collections = months.groupBy("period", *above).agg(*[F.sum(c).cast(WIDE_AMOUNT).alias(c) for c in COUNTRY_COLUMNS])
    base = ["period", "country"]
    sets = [base + above[:k] for k in range(len(above) + 1)]
    level = sum((1 - F.grouping(c) for c in above), F.lit(0))
    subtotals = (
        by_country(collections)
        .groupingSets(sets, *base, *above)
        .agg(F.sum("sales").cast(WIDE_AMOUNT).alias("sales"), level.cast("int").alias("level"))
        .withColumn(sku, F.lit(None).cast("string"))
    )
    columns = [*base, *HIERARCHY, "level", "sales"]
    return subtotals.select(*columns).unionByName(finest.select(*columns))


def sales_anomaly_model(rows: DataFrame, min_months: int = 6, limit: float = 3.5) -> DataFrame:
    """Score each month of a SKU and country against the pair's own normal.

    The model of a pair is the median of its monthly sales (the expected
    month) and the median absolute deviation from it, scaled by 1.4826 so
    that it estimates a standard deviation for normal data. Both are robust:
    a few extreme months do not move them, unlike a mean and a fixed
    percentage. ``score`` is the robust z-score of the month; pairs with
    fewer than ``min_months`` months with sales get no model, so their months
    have a NULL score and are no anomalies. A month is an
    anomaly when its score exceeds ``limit`` in size; a constant pair (zero
    deviation) flags every month that differs from its median.

    Monthly sums come first, so each pair contributes at most one row per
    month. The monthly table is shuffled once by pair; the count, both
    medians and the scores are windows over that one partitioning.
    """
    pair = Window.partitionBy("sku", "country")
    monthly = monthly_sales(rows).where(F.col("sales").isNotNull()).withColumn("x", F.col("sales").cast("double"))
    centered = (
        monthly.withColumn("months", F.count(F.lit(1)).over(pair))
        .withColumn("expected", F.when(F.col("months") >= min_months, F.median("x").over(pair)))
    )
    scored = centered.withColumn(
        "scale", F.median(F.abs(F.col("x") - F.col("expected"))).over(pair) * 1.4826
    )
    diff = F.col("x") - F.col("expected")
    score = F.when(F.col("scale") > 0, diff / F.col("scale"))
    anomaly = F.when(F.col("scale") > 0, F.abs(diff / F.col("scale")) > limit).otherwise(diff != 0)
    return scored.select(
        "sku", "country", "period", "sales", "expected", "scale",
        score.alias("score"), F.coalesce(anomaly, F.lit(False)).alias("is_anomaly"),
    )
