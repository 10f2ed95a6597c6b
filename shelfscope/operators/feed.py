"""Delivered monthly files: repeated loads, versions, quarantine, curated rows,
the long fact and the product dimensions over all months.

A division sends one file per month and sometimes resends it; some files were
loaded twice. The file catalog (one row per file_id) is tiny next to the rows,
so every version decision is made on it and applied to the rows with a
broadcast semi join.
Only the files that were loaded twice are deduplicated, on (file_id, line_no),
which hashes evenly even when one file or one product code holds a large share
of the rows; lines of other files are not shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.amounts import is_malformed, parse_amount_lenient
from shelfscope.functions.periods import (
    days_after_month_end,
    periods_between,
    shift_period,
    shift_period_text,
)
from shelfscope.functions.text import sku_tokens
from shelfscope.operators.staged import latest_non_null
from shelfscope.schema import (
    AMOUNT,
    ATTRS,
    COUNTRIES,
    COUNTRY_COLUMNS,
    FEED_FIRST_PERIOD,
    FEED_LAST_PERIOD,
    TEXT_COLUMNS,
    WIDE_AMOUNT,
)

LINE_KEY = ["file_id", "line_no"]
FILE_COLUMNS = ["file_id", "file_name", "division", "period", "landed_at"]
CURATED_COLUMNS = ["file_id", "line_no", "period", "division"] + TEXT_COLUMNS + COUNTRY_COLUMNS
FACT_COLUMNS = ["period", "division", "sku", "country", "sales_amount", "file_id", "line_no"]
HISTORY_ATTRS = ["brand", "name", "category", "collection"]


def file_version(file_name: Column) -> Column:
    """The integer after the last '_v' of a delivered file's name."""
    return F.regexp_extract(file_name, r".*_v([0-9]+)", 1).cast("int")


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (file_id, line_no); copies of a line are identical.

    As they are, period and code can be part of the key, which lets filters on
    them reach the scan.
    """
    return feed.dropDuplicates([*LINE_KEY, "period", "sku"])


def file_catalog(feed: DataFrame) -> DataFrame:
    """One row per delivered file with its raw row count and distinct lines.

    Lines are marked as bits, 64 to a number, so far fewer rows than lines are
    shuffled, and a large file is counted in parallel rather than in one task.
    """
    line = F.col("line_no")
    marks = feed.groupBy(*FILE_COLUMNS, F.shiftright(line, 6).alias("_word")).agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_or(F.expr("shiftleft(1L, line_no & 63)")).alias("bits"),
    )
    return marks.groupBy(*FILE_COLUMNS).agg(
        F.sum("n").alias("raw_rows"),
        F.coalesce(F.sum(F.bit_count("bits").cast("long")), F.lit(0)).alias("lines"),
    )


def rank_versions(files: DataFrame) -> DataFrame:
    """Number each (division, period)'s files from the newest: landed_at, then
    file_name, both descending. Rank 1 is the current file."""
    w = Window.partitionBy("division", "period").orderBy(F.desc("landed_at"), F.desc("file_name"))
    return files.withColumn("version_rank", F.row_number().over(w)).withColumn(
        "files_in_pair", F.count(F.lit(1)).over(Window.partitionBy("division", "period"))
    )


def current_files(feed: DataFrame) -> DataFrame:
    """file_id of the current file of every (division, period), and whether it
    was loaded more than once."""
    current = rank_versions(file_catalog(feed)).where(F.col("version_rank") == 1)
    return current.select("file_id", (F.col("raw_rows") > F.col("lines")).alias("reloaded"))


def lines_of(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct lines of ``files``, which has file_id and whether the file was
    loaded more than once. Only such files are deduplicated.

    There is one row for each delivered file, so the list is broadcast and the
    lines stay where they were read.
    """
    once = feed.join(F.broadcast(files.where("NOT reloaded").select("file_id")), "file_id", "left_semi")
    again = feed.join(F.broadcast(files.where("reloaded").select("file_id")), "file_id", "left_semi")
    return once.unionByName(distinct_lines(again))


def current_lines(feed: DataFrame) -> DataFrame:
    """Distinct lines of current files. Superseded versions are left out first."""
    return lines_of(feed, current_files(feed))


def malformed_any(columns: list[str] = COUNTRY_COLUMNS) -> Column:
    return reduce(lambda a, b: a | b, [is_malformed(F.col(c)) for c in columns])


def bad_cells(columns: list[tuple[str, str]] = COUNTRIES) -> Column:
    """Array of (country, raw_value) for the malformed cells of a row."""
    cells = F.array(
        *[
            F.when(is_malformed(F.col(c)), F.struct(F.lit(label).alias("country"), F.col(c).alias("raw_value")))
            for c, label in columns
        ]
    )
    return F.filter(cells, lambda x: x.isNotNull())


def curated_rows(lines: DataFrame) -> DataFrame:
    """Rows with no malformed amount; text unchanged, blank amounts NULL."""
    return lines.where(~malformed_any()).select(
        "file_id",
        "line_no",
        "period",
        "division",
        *TEXT_COLUMNS,
        *[parse_amount_lenient(F.col(c)).alias(c) for c in COUNTRY_COLUMNS],
    )


def quarantined_rows(lines: DataFrame) -> DataFrame:
    """Rows with at least one malformed amount, with the bad cells listed."""
    return lines.where(malformed_any()).select(
        "file_id", "line_no", "file_name", "division", "period", "landed_at",
        *TEXT_COLUMNS, *COUNTRY_COLUMNS, bad_cells().alias("bad_cells"),
    )


def quarantine_cells(feed: DataFrame) -> DataFrame:
    """Every malformed amount cell of every delivered file, current or not."""
    cells = distinct_lines(feed).select(
        "file_id", "line_no", "file_name", "division", "period",
        F.explode(bad_cells()).alias("cell"),
    )
    return cells.select(
        "file_id", "line_no", F.col("cell.country").alias("country"),
        "file_name", "division", "period", F.col("cell.raw_value").alias("raw_value"),
    )


def load_audit(feed: DataFrame) -> DataFrame:
    """One row per delivered file: version, size, copies, malformed cells,
    whether it is current and how late it landed."""
    catalog = file_catalog(feed)
    malformed = (
        distinct_lines(feed)
        .select(
            "file_id",
            reduce(lambda a, b: a + b, [is_malformed(F.col(c)).cast("bigint") for c in COUNTRY_COLUMNS]).alias("m"),
        )
        .groupBy("file_id")
        .agg(F.sum("m").alias("malformed_cells"))
    )
    ranked = rank_versions(catalog)
    return ranked.join(malformed, "file_id", "left").select(
        "file_id", "file_name", "division", "period", "landed_at",
        file_version(F.col("file_name")).alias("version"),
        F.col("lines").cast("bigint").alias("lines"),
        (F.col("raw_rows") / F.col("lines")).cast("bigint").alias("load_copies"),
        F.coalesce(F.col("malformed_cells"), F.lit(0)).cast("bigint").alias("malformed_cells"),
        (F.col("version_rank") == 1).alias("is_current"),
        days_after_month_end(F.col("period"), F.col("landed_at")).alias("days_late"),
    )


def token_rows(curated: DataFrame) -> DataFrame:
    """One row per trimmed, non-empty SKU token of a curated row; the token
    replaces the cell and every other column is copied whole."""
    rest = [c for c in curated.columns if c != "sku"]
    return curated.select(*rest, F.explode(sku_tokens(F.col("sku"))).alias("sku"))


def feed_fact(tokens: DataFrame) -> DataFrame:
    """Ten rows per token row, one per country label, NULL amounts kept."""
    labelled = tokens.select(
        "period", "division", "sku", "file_id", "line_no",
        *[F.col(c).alias(label) for c, label in COUNTRIES],
    )
    return labelled.unpivot(
        ["period", "division", "sku", "file_id", "line_no"],
        [label for _, label in COUNTRIES],
        "country",
        "sales_amount",
    ).select(*FACT_COLUMNS)


def feed_dim_product(tokens: DataFrame, attrs: list[str] = ATTRS) -> DataFrame:
    """One row per token: each attribute its latest non-NULL value (greatest
    string within that period), plus the first and last period seen."""
    return tokens.groupBy("sku").agg(
        *[latest_non_null(a, "period").alias(a) for a in attrs],
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )


def dim_product_history(tokens: DataFrame, attrs: list[str] = HISTORY_ATTRS) -> DataFrame:
    """Slowly changing product dimension: one row per SKU and span of months
    over which its attributes stayed the same.

    Rows collapse to one state per (SKU, period) first, so the windows that
    carry values forward and find changes hold at most one row per month of a
    SKU, however many rows the SKU has.
    """
    per_period = tokens.groupBy("sku", "period").agg(*[F.max(a).alias(a) for a in attrs])
    carry = Window.partitionBy("sku").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    state = per_period.select(
        "sku", "period", *[F.last(a, ignorenulls=True).over(carry).alias(a) for a in attrs]
    )
    w = Window.partitionBy("sku").orderBy("period")
    same = reduce(lambda x, y: x & y, [F.col(a).eqNullSafe(F.col(f"_prev_{a}")) for a in attrs])
    marked = state.select(
        "*",
        F.lag("period").over(w).isNull().alias("_first"),
        *[F.lag(a).over(w).alias(f"_prev_{a}") for a in attrs],
    )
    starts = marked.where(F.col("_first") | ~same).select("sku", "period", *attrs)
    nxt = F.lead("period").over(Window.partitionBy("sku").orderBy("period"))
    return starts.withColumn("_next", nxt).select(
        "sku",
        F.col("period").alias("valid_from"),
        F.when(F.col("_next").isNotNull(), shift_period(F.col("_next"), -1)).alias("valid_to"),
        *attrs,
        F.col("_next").isNull().alias("is_current"),
    )


def version_changes(feed: DataFrame) -> DataFrame:
    """Per resent (division, period): SKU and country totals that differ
    between the current file and the one it replaced."""
    files = rank_versions(feed.select(*FILE_COLUMNS).dropDuplicates(["file_id"]))
    pair = files.where((F.col("files_in_pair") >= 2) & (F.col("version_rank") <= 2)).select(
        "file_id", F.when(F.col("version_rank") == 1, "curr").otherwise("prev").alias("role")
    )
    lines = distinct_lines(feed.join(pair.select("file_id"), "file_id", "left_semi"))
    tokens = token_rows(curated_rows(lines)).join(pair, "file_id", "inner")
    long = tokens.select(
        "division", "period", "sku", "role",
        F.explode(
            F.array(*[F.struct(F.lit(label).alias("country"), F.col(c).alias("amount")) for c, label in COUNTRIES])
        ).alias("cell"),
    )
    role = F.col("role")
    amount = F.col("cell.amount")
    totals = long.groupBy("division", "period", "sku", F.col("cell.country").alias("country")).agg(
        F.sum(F.when(role == "prev", amount)).cast(AMOUNT).alias("prev_amount"),
        F.sum(F.when(role == "curr", amount)).cast(AMOUNT).alias("curr_amount"),
    )
    return totals.where(~F.col("prev_amount").eqNullSafe(F.col("curr_amount")))


def file_coverage(
    feed: DataFrame,
    first: str = FEED_FIRST_PERIOD,
    last: str = FEED_LAST_PERIOD,
    late_days: int = 15,
) -> DataFrame:
    """One row per division and month of the span: received or not, versions,
    first and current landing and lateness of the first version."""
    grid = (
        feed.select("division")
        .distinct()
        .select("division", F.explode(periods_between(first, last)).alias("period"))
    )
    got = feed.groupBy("division", "period").agg(
        F.count_distinct("file_id").alias("versions"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("current_landed_at"),
    )
    days = days_after_month_end(F.col("period"), F.col("first_landed_at"))
    return grid.join(got, ["division", "period"], "left").select(
        "division",
        "period",
        F.col("versions").isNotNull().alias("received"),
        F.coalesce(F.col("versions"), F.lit(0)).cast("bigint").alias("versions"),
        "first_landed_at",
        "current_landed_at",
        days.alias("days_late"),
        F.coalesce(days > late_days, F.lit(False)).alias("late"),
    )


def column_fill(lines: DataFrame, columns: list[str] = TEXT_COLUMNS + COUNTRY_COLUMNS) -> DataFrame:
    """How full each snapshot column is per period, malformed rows included.

    One aggregation per period with three counts per column, stacked into one
    row per column afterwards, so only the small counts move.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [
            F.count(F.col(c)).alias(f"{c}__nn"),
            F.count_if(F.trim(F.col(c)) == "").alias(f"{c}__blank"),
        ]
    counts = lines.groupBy("period").agg(*aggs)
    stacked = counts.select(
        "period",
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__nn").alias("non_null_rows"),
                        F.col(f"{c}__blank").alias("blank_rows"),
                    )
                    for c in columns
                ]
            )
        ).alias("s"),
    )
    return stacked.select(
        "period",
        "s.column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("s.non_null_rows").cast("bigint").alias("non_null_rows"),
        F.col("s.blank_rows").cast("bigint").alias("blank_rows"),
        (F.lit(100.0) * (F.col("s.non_null_rows") - F.col("s.blank_rows")) / F.col("rows")).alias("fill_pct"),
    )


def multi_sku_counts(curated: DataFrame, sep: str = ";") -> DataFrame:
    """Per (period, division) with multi-SKU cells: such rows, their tokens
    and all curated rows of the pair."""
    multi = F.col("sku").contains(sep)
    return (
        curated.groupBy("period", "division")
        .agg(
            F.count_if(multi).alias("multi_sku_rows"),
            F.sum(F.when(multi, F.size(sku_tokens(F.col("sku"))))).cast("bigint").alias("tokens"),
            F.count(F.lit(1)).alias("rows_total"),
        )
        .where(F.col("multi_sku_rows") > 0)
    )


def grain_violations(tokens: DataFrame) -> DataFrame:
    """Fact keys (period, division, sku, country) with more than one row.

    Every token row gives exactly one fact row per country, so the counts are
    taken on token rows (a tenth of the fact) and repeated per country.
    """
    per_key = (
        tokens.groupBy("period", "division", "sku")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("file_id", "line_no").alias("lines"),
        )
        .where(F.col("n_rows") > 1)
    )
    return per_key.select(
        "period", "division", "sku",
        F.explode(F.array(*[F.lit(label) for _, label in COUNTRIES])).alias("country"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("lines").cast("bigint").alias("lines"),
    )


def row_total(columns: list[str] = COUNTRY_COLUMNS) -> Column:
    """Sum of a row's non-NULL amounts, NULL when all are NULL."""
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c).cast(WIDE_AMOUNT), F.lit(0)) for c in columns])
    any_set = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])
    return F.when(any_set, total.cast(WIDE_AMOUNT))


def model_reconciliation(curated: DataFrame, tokens: DataFrame, fact: DataFrame, sep: str = ";") -> DataFrame:
    """Per period: curated rows, token rows, fact rows, leftover separators and
    value totals on both sides of the unpivot. Reports, never fails."""
    zero = F.lit(0).cast(WIDE_AMOUNT)
    a = curated.groupBy("period").agg(F.count(F.lit(1)).alias("curated_rows"))
    b = tokens.groupBy("period").agg(
        F.count(F.lit(1)).alias("token_rows"),
        F.coalesce(F.sum(row_total()), zero).cast(WIDE_AMOUNT).alias("total_tokens_wide"),
    )
    c = fact.groupBy("period").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("sku").contains(sep)).alias("residual"),
        F.coalesce(F.sum(F.col("sales_amount").cast(WIDE_AMOUNT)), zero).cast(WIDE_AMOUNT).alias("total_long"),
    )
    return (
        a.join(b, "period", "left")
        .join(c, "period", "left")
        .select(
            "period",
            F.col("curated_rows").cast("bigint").alias("curated_rows"),
            F.coalesce(F.col("token_rows"), F.lit(0)).cast("bigint").alias("token_rows"),
            F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
            F.coalesce(F.col("residual"), F.lit(0)).cast("bigint").alias("residual"),
            F.coalesce(F.col("total_tokens_wide"), zero).alias("total_tokens_wide"),
            F.coalesce(F.col("total_long"), zero).alias("total_long"),
        )
    )


def missing_attributes(tokens: DataFrame, product: DataFrame, attrs: list[str] = ATTRS) -> DataFrame:
    """Per period and attribute: NULL and blank token rows and NULLs that the
    product dimension fills.

    Token rows are counted per (period, sku) before the join, so a code that
    holds a large share of the rows joins as a single row per month.
    """
    aggs = []
    for a in attrs:
        aggs += [
            F.count_if(F.col(a).isNull()).alias(f"{a}__null"),
            F.count_if(F.col(a).isNotNull() & (F.trim(F.col(a)) == "")).alias(f"{a}__blank"),
        ]
    per_sku = tokens.groupBy("period", "sku").agg(*aggs)
    dim = product.select("sku", *[F.col(a).isNotNull().alias(f"{a}__set") for a in attrs])
    joined = per_sku.join(dim, "sku", "inner")
    sums = []
    for a in attrs:
        sums += [
            F.sum(f"{a}__null").alias(f"{a}__null"),
            F.sum(f"{a}__blank").alias(f"{a}__blank"),
            F.sum(F.when(F.col(f"{a}__set"), F.col(f"{a}__null")).otherwise(0)).alias(f"{a}__filled"),
        ]
    per_period = joined.groupBy("period").agg(*sums)
    stacked = per_period.select(
        "period",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("attribute"),
                        F.col(f"{a}__null").cast("bigint").alias("null_rows"),
                        F.col(f"{a}__blank").cast("bigint").alias("blank_rows"),
                        F.col(f"{a}__filled").cast("bigint").alias("filled_rows"),
                    )
                    for a in attrs
                ]
            )
        ).alias("s"),
    )
    return stacked.select("period", "s.*")


def sku_history(curated: DataFrame, sku: str) -> DataFrame:
    """Curated rows whose split SKU cell holds the token, with a row total."""
    token = sku.strip(" ")
    # The plain text search reaches the scan; the exact one follows on what is left.
    found = curated.where(F.col("sku").contains(token)).where(F.array_contains(sku_tokens(F.col("sku")), token))
    return found.select(
        "period", "division", "file_id", "line_no", "brand", "name", "category", "collection", "url",
        row_total().alias("total"),
    )


def period_snapshot(curated: DataFrame, period: str) -> tuple[DataFrame, DataFrame]:
    """The curated rows of the month before ``period`` and of ``period``, in
    the staged layout (text columns, then the ten parsed amounts)."""
    cols = TEXT_COLUMNS + COUNTRY_COLUMNS
    prev = curated.where(F.col("period") == shift_period_text(period, -1)).select(
        F.lit("M-1").alias("month_label"), *cols
    )
    curr = curated.where(F.col("period") == period).select(F.lit("M").alias("month_label"), *cols)
    return prev, curr
