"""Jobs that close months and refresh the dashboard, and queries that explain
their figures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.change import pct_change
from shelfscope.functions.periods import month_index, period_of_index, periods_between, shift_period_text
from shelfscope.functions.rows import rows_of
from shelfscope.operators import audit, defects, explain, feed, fx, monthly
from shelfscope.operators.staged import latest_non_null
from shelfscope.plans.feed import FeedModel, feed_ingest_job
from shelfscope.schema import AMOUNT, ATTRS, FEED_FIRST_PERIOD, FEED_LAST_PERIOD, WIDE_AMOUNT
from shelfscope.sources.readers import read_feed, read_fx, read_sku_changes
from shelfscope.sources.tables import read_table, source_root, table_exists, write_table

FLAG_COUNTS = {
    "n_declines": "strong decline",
    "n_increases": "strong increase",
    "n_new": "new",
    "n_disappeared": "disappeared",
    "n_stable": "Stable",
}


def in_pairs(rows: DataFrame) -> DataFrame:
    """Every row twice: in the close of its own month, with ``month_order`` 1,
    and in that of the next, with 0."""
    i = month_index(F.col("period"))
    closes = rows_of({"_i": i, "month_order": F.lit(1)}, {"_i": i + 1, "month_order": F.lit(0)})
    return rows.select("*", F.inline(closes)).withColumn("period", period_of_index(F.col("_i"))).drop("_i")


def close_checks(curated: DataFrame, tokens: DataFrame) -> DataFrame:
    """(period, check, value): audit and reconciliation counts of each month.
    ``drifting_skus`` compares it with the month before."""
    lists = {
        "duplicate_keys": audit.duplicate_keys(curated, period="period"),
        "fd_violations": audit.fd_violations(curated, keys=("period", "sku")),
        "drifting_skus": audit.fd_violations(in_pairs(curated), keys=("period", "sku")),
        "multi_sku_rows": curated.where(F.col("sku").contains(";")),
    }
    keys = audit.key_audit(curated, period="period")
    sums = feed.model_reconciliation(curated, tokens, feed.feed_fact(tokens))
    sums = sums.withColumn("value_difference", F.col("total_tokens_wide") - F.col("total_long"))
    checks = []
    for table in (keys, sums):
        figures = [c for c in table.columns if c != "period"]
        checks.append(table.select("period", *[F.col(c).cast(WIDE_AMOUNT).alias(c) for c in figures]).unpivot("period", figures, "check", "value"))
    checks += [
        rows.groupBy("period").agg(F.count(F.lit(1)).cast(WIDE_AMOUNT).alias("value")).withColumn("check", F.lit(name))
        for name, rows in lists.items()
    ]
    found = checks[0]
    for more in checks[1:]:
        found = found.unionByName(more)
    return found


def _replace_months(rows: DataFrame, path: str, months: list[str], empty: list[str], gathered: bool = False) -> DataFrame:
    """Store the rows of some months in place of those stored before, and return
    them. Months in ``empty`` have none left."""
    for month in empty:
        folder = os.path.join(path, f"period={month}")
        if table_exists(rows.sparkSession, folder):
            rows.drop("period").limit(0).write.mode("overwrite").parquet(folder)
    return write_table(rows, path, ["period"], dynamic=True, gathered=gathered).where(F.col("period").isin(months))


def close_months(curated: DataFrame, months: list[str], root: str) -> DataFrame:
    """Model and compare each month with the one before; one summary row each.

    All months are closed in one pass: a row belongs to two of them, and every
    aggregation has the month among its keys. Product dimensions, comparisons
    and findings are stored by month and replaced month by month.
    """
    spark = curated.sparkSession
    needed = sorted({m for month in months for m in (shift_period_text(month, -1), month)})
    curated = curated.where(F.col("period").isin(needed))
    tokens = feed.token_rows(curated)
    # At most one entry for each month.
    filled = {r.period for r in tokens.select("period").distinct().toLocalIterator()}
    empty = [m for m in months if not {m, shift_period_text(m, -1)} & filled]
    of_months = F.col("period").isin(months)

    product = in_pairs(tokens).where(of_months).groupBy("period", "sku").agg(*[latest_non_null(a, "month_order").alias(a) for a in ATTRS])
    product = _replace_months(product, os.path.join(root, "dim_product"), months, empty)
    pairs = monthly.month_pairs(tokens, needed[0], needed[-1]).where(of_months).hint("rebalance", "period")
    comparison = _replace_months(monthly.compare_pairs(pairs), os.path.join(root, "sales_comparison"), months, empty, gathered=True)
    _replace_months(close_checks(curated, tokens).where(of_months), os.path.join(root, "findings"), months, empty)

    flag = F.col("anomaly_flag")
    tables = [
        in_pairs(curated.select("period", F.size(F.coalesce(feed.sku_tokens(F.col("sku")), F.array())).alias("tokens")))
        .groupBy("period")
        .agg(
            F.count_if(F.col("month_order") == 0).alias("rows_m_1"),
            F.count_if(F.col("month_order") == 1).alias("rows_m"),
            (10 * F.sum("tokens")).alias("fact_rows"),
        ),
        product.groupBy("period").agg(F.count(F.lit(1)).alias("products")),
        comparison.groupBy("period").agg(
            F.count(F.lit(1)).alias("pairs"), *[F.count_if(flag == value).alias(name) for name, value in FLAG_COUNTS.items()]
        ),
    ]
    summary = spark.createDataFrame([(m,) for m in months], "period string")
    for table in tables:
        summary = summary.join(table, "period", "left")
    columns = ["rows_m_1", "rows_m", "products", "fact_rows", "pairs", *FLAG_COUNTS]
    return summary.select("period", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns])


def refresh_dashboard(spark: SparkSession, raw: DataFrame, published: DataFrame, root: str, best: int = 10) -> DataFrame:
    """Store every table behind the sales dashboard; return headline figures per
    month and country.

    Each table is replaced only once its new rows are complete, so a run that
    fails leaves all of them readable, and the next one replaces them again.
    """
    save = lambda name, df, keys=None, gathered=False: write_table(df, os.path.join(root, name), keys, gathered=gathered)
    curated = feed_ingest_job(spark, raw, root)
    quarantine = read_table(spark, os.path.join(root, "quarantine"), FeedModel(raw).quarantined)
    # Curated rows are stored by month already, and so is all that is made from them row by row.
    tokens = save("tokens", feed.token_rows(curated), ["period"], gathered=True)
    rates = save("rates", fx.latest_rates(published))
    fact = save("fact_sales", fx.sales_usd(feed.feed_fact(tokens), rates), ["period"], gathered=True)
    product = save("dim_product", feed.feed_dim_product(tokens))
    save("dim_country", fact.select("country").distinct())
    save("dim_month", fact.select("period").distinct())
    # A SKU's months are added up, compared and described once. They are stored by
    # month, so no table made from them has to be shuffled.
    described = monthly.every_month_pair(tokens).join(product.drop("first_period", "last_period"), "sku")
    months = save("sku_months", described, ["period"])
    compared = monthly.compare_pairs(monthly.between_months(months))
    comparison = save("comparison", compared.drop(*ATTRS), ["period"], gathered=True)
    sold = monthly.by_country(months.where("curr IS NOT NULL").select("sku", "period", "brand", "collection", "curr.*"))
    sold = sold.withColumn("sales", F.col("sales").cast(WIDE_AMOUNT))
    sums = save("monthly_sales", sold.drop("brand", "collection"), ["period"], gathered=True)

    save("best_sellers", monthly.top_products(sums, product, best))
    for name, keys in {"brand_performance": ["brand"], "collection_performance": ["brand", "collection"]}.items():
        save(name, sold.groupBy("period", "country", *keys).agg(F.sum("sales").cast(WIDE_AMOUNT).alias("sales")))
    flagged = compared.where(F.col("anomaly_flag") != "Stable").select("sku", *[c for c in comparison.columns if c != "sku"], *ATTRS)
    save("flagged_products", flagged, ["period"], gathered=True)
    defective = defects.correction_list(feed.current_lines(raw))
    save("data_quality", defective.groupBy("division", "period", "issue").agg(F.count(F.lit(1)).alias("lines")))

    keys = ["period", "country"]
    flags = {name: value for name, value in FLAG_COUNTS.items() if name != "n_stable"}
    counts = comparison.groupBy(*keys).agg(*[F.count_if(F.col("anomaly_flag") == value).alias(name) for name, value in flags.items()])
    cells = quarantine.select("period", F.explode("bad_cells.country").alias("country")).groupBy(*keys).agg(F.count(F.lit(1)).alias("malformed_cells"))
    sales = sums.groupBy(*keys).agg(F.sum("sales").cast(WIDE_AMOUNT).alias("sales"), F.count("sales").alias("selling_skus"))
    earlier = sales.select(period_of_index(month_index(F.col("period")) + 1).alias("period"), "country", F.col("sales").alias("earlier"))
    headline = sales.join(earlier, keys, "left").join(F.broadcast(rates), keys, "left").join(counts, keys, "left").join(cells, keys, "left")
    return save(
        "headline",
        headline.select(
            *keys,
            "sales",
            (F.col("sales").cast("double") / F.col("units_per_usd")).alias("sales_usd"),
            pct_change(F.col("sales"), F.col("earlier"), AMOUNT).alias("pct_change"),
            "selling_skus",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_new", "n_disappeared", "n_declines", "n_increases", "malformed_cells")],
        ),
    )


def _root(spark: SparkSession, data_dir: str, job: str) -> str:
    return os.path.join(source_root(spark, "closing", data_dir), job)


def _stored_tokens(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The split rows of the curated feed, stored for queries that use them twice."""
    tokens = FeedModel.from_dir(spark, data_dir).tokens
    return write_table(tokens, os.path.join(_root(spark, data_dir, job), "tokens"), ["period"])


# Query functions of (spark, data_dir).

def monthly_close_of_dir(
    spark: SparkSession, data_dir: str, first: str = FEED_FIRST_PERIOD, last: str = FEED_LAST_PERIOD
) -> DataFrame:
    """Close every month after the first."""
    root = _root(spark, data_dir, "monthly_close")
    months = [r.p for r in spark.range(1).select(F.explode(periods_between(first, last)).alias("p")).collect()][1:]
    return close_months(feed_ingest_job(spark, read_feed(spark, data_dir), root), months, root)


def dashboard_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard's tables."""
    return refresh_dashboard(spark, read_feed(spark, data_dir), read_fx(spark, data_dir), _root(spark, data_dir, "dashboard"))


def correction_list_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defective lines of current files, stored for each division."""
    found = defects.correction_list(feed.current_lines(read_feed(spark, data_dir)))
    return write_table(found, os.path.join(_root(spark, data_dir, "corrections"), "lines"), ["division"])


def sales_bridge_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered amounts to reported sales."""
    raw = read_feed(spark, data_dir)
    return defects.sales_bridge(raw.join(feed.current_files(raw), "file_id", "left_semi"))


def sales_as_known_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """How reported sales were revised."""
    return explain.sales_as_known(read_feed(spark, data_dir))


def change_drivers_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed US-dollar sales."""
    tokens = _stored_tokens(spark, data_dir, "drivers")
    comparison = monthly.monthly_comparison(tokens)
    return explain.sales_change_drivers(comparison, feed.feed_dim_product(tokens, ["brand"]), fx.latest_rates(read_fx(spark, data_dir)))


def category_restatement_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by former and latest category."""
    return explain.category_restatement(FeedModel.from_dir(spark, data_dir).tokens)


def assortment_causes_of_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why products appear and disappear."""
    root = _root(spark, data_dir, "assortment")
    raw = read_feed(spark, data_dir)
    tokens = feed.token_rows(feed_ingest_job(spark, raw, root))
    quarantine = read_table(spark, os.path.join(root, "quarantine"), FeedModel(raw).quarantined)
    unread = feed.token_rows(quarantine.select("sku", "period"))
    return explain.assortment_changes(tokens, unread, raw.select("division", "period"), read_sku_changes(spark, data_dir))
