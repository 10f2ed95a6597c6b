"""Reference SQL (DuckDB dialect) for the delivered-feed queries.

Each constant states, as plain SQL over the tables snapshot_feed, fx_rates,
snapshot_prev and snapshot_curr, what the query of the same name returns.
The tests run them in DuckDB and compare with the Spark results; no job uses
them. The SQL favours the literal definition over speed: self joins for the
month before, windows over whole groups.
"""

from shelfscope.plans.staged_sql import STAGED_BASE_SQL, _ratio_pct

_C = [
    "switzerland", "france", "usa", "china", "hong_kong",
    "japan", "singapore", "uae", "united_kingdom", "south_korea",
]
_L = [
    "Switzerland", "France", "USA", "China", "Hong Kong",
    "Japan", "Singapore", "UAE", "United Kingdom", "South Korea",
]
_TEXT = ["brand", "name", "category", "sku", "url", "collection"]
_NUMERAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _bad(c: str) -> str:
    return f"(NOT ({c} IS NULL OR {c} = '') AND NOT regexp_full_match(trim({c}, ' '), '{_NUMERAL}'))"


def _parse(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN NULL ELSE TRY_CAST(trim({c}, ' ') AS DECIMAL(18,2)) END AS {c}"


def _idx(p: str) -> str:
    return f"(CAST(substr({p}, 1, 4) AS INTEGER) * 12 + CAST(substr({p}, 6, 2) AS INTEGER) - 1)"


def _period(i: str) -> str:
    return f"printf('%04d-%02d', ({i}) // 12, ({i}) % 12 + 1)"


_ANY_BAD = " OR ".join(_bad(c) for c in _C)
_CURATED_COLS = "file_id, line_no, period, division, " + ", ".join(_TEXT) + ", " + ", ".join(_C)
_FACT_UNION = " UNION ALL ".join(
    f"SELECT period, division, sku, '{label}' AS country, {c} AS sales_amount, file_id, line_no FROM tokens"
    for c, label in zip(_C, _L)
)
_ATTRS = ["brand", "name", "category", "collection", "url"]
_LATEST = ", ".join(
    f"max({a}) FILTER (WHERE period = _lp_{a}) AS {a}" for a in _ATTRS
)
_LP = ", ".join(f"max(period) FILTER (WHERE {a} IS NOT NULL) OVER (PARTITION BY sku) AS _lp_{a}" for a in _ATTRS)

FEED_BASE_SQL = f"""
WITH files AS (
    SELECT DISTINCT file_id, file_name, division, period, landed_at FROM snapshot_feed
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY division, period ORDER BY landed_at DESC, file_name DESC) AS version_rank,
           count(*) OVER (PARTITION BY division, period) AS files_in_pair
    FROM files
),
lines_all AS (SELECT DISTINCT * FROM snapshot_feed),
lines AS (SELECT l.* FROM lines_all l JOIN ranked r USING (file_id) WHERE r.version_rank = 1),
curated AS (
    SELECT file_id, line_no, period, division, {", ".join(_TEXT)}, {", ".join(_parse(c) for c in _C)}
    FROM lines WHERE NOT ({_ANY_BAD})
),
quarantined AS (SELECT * FROM lines WHERE {_ANY_BAD}),
tokens AS (
    SELECT file_id, line_no, period, division, brand, name, category, url, collection, {", ".join(_C)},
           trim(tok, ' ') AS sku
    FROM (SELECT *, unnest(string_split(sku, ';')) AS tok FROM curated WHERE sku IS NOT NULL)
    WHERE trim(tok, ' ') <> ''
),
fact AS ({_FACT_UNION}),
dim AS (
    SELECT sku, {_LATEST}, min(period) AS first_period, max(period) AS last_period
    FROM (SELECT *, {_LP} FROM tokens) GROUP BY sku
),
monthly AS (
    SELECT sku, country, period, {_idx("period")} AS i, CAST(sum(sales_amount) AS DECIMAL(18,2)) AS sales
    FROM fact GROUP BY sku, country, period
),
cmp_keys AS (
    SELECT sku, country, i FROM monthly UNION SELECT sku, country, i + 1 FROM monthly
),
comparison_raw AS (
    SELECT {_period("k.i")} AS period, k.sku, k.country, p.sales AS sales_prev, c.sales AS sales_curr
    FROM cmp_keys k
    LEFT JOIN monthly c ON c.sku = k.sku AND c.country = k.country AND c.i = k.i
    LEFT JOIN monthly p ON p.sku = k.sku AND p.country = k.country AND p.i = k.i - 1
    WHERE k.i BETWEEN {_idx("'2025-01'")} + 1 AND {_idx("'2026-12'")}
),
comparison AS (
    SELECT *, CASE
        WHEN sales_prev IS NULL AND sales_curr IS NOT NULL THEN 'new'
        WHEN sales_curr IS NULL AND sales_prev IS NOT NULL THEN 'disappeared'
        WHEN pct_change_pct <= -20 THEN 'strong decline'
        WHEN pct_change_pct >= 20 THEN 'strong increase'
        ELSE 'Stable' END AS anomaly_flag
    FROM (
        SELECT period, sku, country, sales_prev, sales_curr,
               CAST(sales_curr - sales_prev AS DECIMAL(18,2)) AS abs_change,
               CAST({_ratio_pct("sales_curr - sales_prev", "sales_prev")} AS DECIMAL(18,2)) AS pct_change_pct
        FROM comparison_raw
    )
),
star AS (
    SELECT f.period, f.division, f.sku, f.country, f.sales_amount, d.brand, d.name, d.category, d.collection
    FROM fact f JOIN dim d USING (sku)
),
rates AS (
    SELECT period, country, arg_max(currency, published_at) AS currency,
           arg_max(units_per_usd, published_at) AS units_per_usd, max(published_at) AS published_at,
           CAST(count(*) - 1 AS INTEGER) AS revisions
    FROM (SELECT DISTINCT * FROM fx_rates) GROUP BY period, country
),
usd AS (
    SELECT f.*, r.currency, CAST(f.sales_amount AS DOUBLE) / r.units_per_usd AS amount_usd
    FROM fact f LEFT JOIN rates r USING (period, country)
)
"""

FEED_INGEST_JOB_SQL = FEED_BASE_SQL + f"SELECT {_CURATED_COLS} FROM curated"

_BAD_CELLS = " UNION ALL ".join(
    f"SELECT file_id, line_no, '{label}' AS country, file_name, division, period, {c} AS raw_value "
    f"FROM lines_all WHERE {_bad(c)}"
    for c, label in zip(_C, _L)
)
FEED_QUARANTINE_SQL = FEED_BASE_SQL + _BAD_CELLS

FEED_LOAD_AUDIT_SQL = FEED_BASE_SQL + f"""
SELECT r.file_id, r.file_name, r.division, r.period, r.landed_at,
       CAST(regexp_extract(r.file_name, '.*_v([0-9]+)', 1) AS INTEGER) AS version,
       s.lines, CAST(s.raw_rows // s.lines AS BIGINT) AS load_copies,
       CAST(coalesce(m.malformed_cells, 0) AS BIGINT) AS malformed_cells,
       r.version_rank = 1 AS is_current,
       CAST(date_diff('day', CAST(r.period || '-01' AS DATE) + INTERVAL 1 MONTH, CAST(r.landed_at AS DATE)) AS INTEGER) AS days_late
FROM ranked r
JOIN (SELECT file_id, count(*) AS raw_rows, count(DISTINCT line_no) AS lines FROM snapshot_feed GROUP BY file_id) s USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS malformed_cells FROM ({_BAD_CELLS}) GROUP BY file_id) m USING (file_id)"""

_VC_UNION = " UNION ALL ".join(
    f"SELECT division, period, sku, role, '{label}' AS country, {c} AS amount FROM vtok" for c, label in zip(_C, _L)
)
FEED_VERSION_CHANGES_SQL = FEED_BASE_SQL + f""",
pair AS (
    SELECT file_id, CASE WHEN version_rank = 1 THEN 'curr' ELSE 'prev' END AS role
    FROM ranked WHERE files_in_pair >= 2 AND version_rank <= 2
),
vlines AS (
    SELECT l.*, p.role FROM lines_all l JOIN pair p USING (file_id) WHERE NOT ({_ANY_BAD})
),
vtok AS (
    SELECT division, period, role, trim(tok, ' ') AS sku, {", ".join(_parse(c) for c in _C)}
    FROM (SELECT *, unnest(string_split(sku, ';')) AS tok FROM vlines WHERE sku IS NOT NULL)
    WHERE trim(tok, ' ') <> ''
),
totals AS (
    SELECT division, period, sku, country,
           CAST(sum(amount) FILTER (WHERE role = 'prev') AS DECIMAL(18,2)) AS prev_amount,
           CAST(sum(amount) FILTER (WHERE role = 'curr') AS DECIMAL(18,2)) AS curr_amount
    FROM ({_VC_UNION}) GROUP BY division, period, sku, country
)
SELECT * FROM totals WHERE prev_amount IS DISTINCT FROM curr_amount"""

FEED_FACT_SALES_SQL = FEED_BASE_SQL + "SELECT * FROM fact"
FEED_DIM_PRODUCT_SQL = FEED_BASE_SQL + "SELECT * FROM dim"

_H = ["brand", "name", "category", "collection"]
DIM_PRODUCT_HISTORY_SQL = FEED_BASE_SQL + f""",
per_period AS (
    SELECT sku, period, {", ".join(f"max({a}) AS {a}" for a in _H)} FROM tokens GROUP BY sku, period
),
state AS (
    SELECT sku, period,
           {", ".join(f"last_value({a} IGNORE NULLS) OVER (PARTITION BY sku ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {a}" for a in _H)}
    FROM per_period
),
marked AS (
    SELECT *, lag(period) OVER w AS _prev_period,
           {", ".join(f"lag({a}) OVER w AS _p_{a}" for a in _H)}
    FROM state WINDOW w AS (PARTITION BY sku ORDER BY period)
),
starts AS (
    SELECT sku, period, {", ".join(_H)} FROM marked
    WHERE _prev_period IS NULL OR NOT ({" AND ".join(f"{a} IS NOT DISTINCT FROM _p_{a}" for a in _H)})
)
SELECT sku, period AS valid_from,
       CASE WHEN nxt IS NULL THEN NULL ELSE {_period(_idx("nxt") + " - 1")} END AS valid_to,
       {", ".join(_H)}, nxt IS NULL AS is_current
FROM (SELECT *, lead(period) OVER (PARTITION BY sku ORDER BY period) AS nxt FROM starts)"""

DIVISION_FILE_COVERAGE_SQL = """
WITH divisions AS (SELECT DISTINCT division FROM snapshot_feed),
months AS (SELECT strftime(d, '%Y-%m') AS period FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d)),
got AS (
    SELECT division, period, count(DISTINCT file_id) AS versions, min(landed_at) AS first_landed_at,
           max(landed_at) AS current_landed_at
    FROM snapshot_feed GROUP BY division, period
)
SELECT d.division, m.period, g.versions IS NOT NULL AS received, CAST(coalesce(g.versions, 0) AS BIGINT) AS versions,
       g.first_landed_at, g.current_landed_at,
       CAST(date_diff('day', CAST(m.period || '-01' AS DATE) + INTERVAL 1 MONTH, CAST(g.first_landed_at AS DATE)) AS INTEGER) AS days_late,
       coalesce(date_diff('day', CAST(m.period || '-01' AS DATE) + INTERVAL 1 MONTH, CAST(g.first_landed_at AS DATE)) > 15, false) AS late
FROM divisions d CROSS JOIN months m LEFT JOIN got g ON g.division = d.division AND g.period = m.period"""

FEED_COLUMN_FILL_SQL = FEED_BASE_SQL + " UNION ALL ".join(
    f"SELECT period, '{c}' AS column_name, count(*) AS rows, count({c}) AS non_null_rows, "
    f"count(*) FILTER (WHERE trim({c}, ' ') = '') AS blank_rows, "
    f"100.0 * (count({c}) - count(*) FILTER (WHERE trim({c}, ' ') = '')) / count(*) AS fill_pct "
    f"FROM lines GROUP BY period"
    for c in _TEXT + _C
)

FEED_KEY_AUDIT_SQL = FEED_BASE_SQL + """
SELECT period, count(*) AS rows_total, count(*) FILTER (WHERE sku IS NULL OR trim(sku, ' ') = '') AS sku_null,
       count(DISTINCT sku) AS distinct_skus
FROM curated GROUP BY period"""

FEED_DUPLICATE_KEYS_SQL = FEED_BASE_SQL + """
SELECT period, sku, count(*) AS number FROM curated GROUP BY period, sku HAVING count(*) > 1"""

FEED_FD_VIOLATIONS_SQL = FEED_BASE_SQL + f"""
SELECT * FROM (
    SELECT period, sku, {", ".join(f"count(DISTINCT {a}) AS n_{a}" for a in _ATTRS)}
    FROM curated WHERE sku IS NOT NULL AND trim(sku, ' ') <> '' GROUP BY period, sku
) WHERE {" OR ".join(f"n_{a} > 1" for a in _ATTRS)}"""

FEED_MULTI_SKU_COUNTS_SQL = FEED_BASE_SQL + """
SELECT period, division, count(*) FILTER (WHERE sku LIKE '%;%') AS multi_sku_rows,
       CAST(sum(CASE WHEN sku LIKE '%;%' THEN
           len(list_filter(list_transform(string_split(sku, ';'), lambda x: trim(x, ' ')), lambda x: x <> '')) END) AS BIGINT) AS tokens,
       count(*) AS rows_total
FROM curated GROUP BY period, division HAVING count(*) FILTER (WHERE sku LIKE '%;%') > 0"""

FEED_GRAIN_VIOLATIONS_SQL = FEED_BASE_SQL + """
SELECT period, division, sku, country, count(*) AS n_rows, count(DISTINCT (file_id, line_no)) AS lines
FROM fact GROUP BY period, division, sku, country HAVING count(*) > 1"""

_ROW_SUM = " + ".join(f"coalesce({c}, 0)" for c in _C)
_ANY_SET = " OR ".join(f"{c} IS NOT NULL" for c in _C)

FEED_MODEL_RECONCILIATION_SQL = FEED_BASE_SQL + f"""
SELECT c.period, c.curated_rows, coalesce(t.token_rows, 0) AS token_rows, coalesce(f.fact_rows, 0) AS fact_rows,
       coalesce(f.residual, 0) AS residual,
       CAST(coalesce(t.total_tokens_wide, 0) AS DECIMAL(38,2)) AS total_tokens_wide,
       CAST(coalesce(f.total_long, 0) AS DECIMAL(38,2)) AS total_long
FROM (SELECT period, count(*) AS curated_rows FROM curated GROUP BY period) c
LEFT JOIN (SELECT period, count(*) AS token_rows, sum({_ROW_SUM}) AS total_tokens_wide FROM tokens GROUP BY period) t USING (period)
LEFT JOIN (SELECT period, count(*) AS fact_rows, count(*) FILTER (WHERE sku LIKE '%;%') AS residual,
                  sum(sales_amount) AS total_long FROM fact GROUP BY period) f USING (period)"""

FEED_MISSING_ATTRIBUTES_SQL = FEED_BASE_SQL + " UNION ALL ".join(
    f"SELECT t.period, '{a}' AS attribute, count(*) FILTER (WHERE t.{a} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE t.{a} IS NOT NULL AND trim(t.{a}, ' ') = '') AS blank_rows, "
    f"count(*) FILTER (WHERE t.{a} IS NULL AND d.{a} IS NOT NULL) AS filled_rows "
    f"FROM tokens t JOIN dim d USING (sku) GROUP BY t.period"
    for a in _ATTRS
)

FEED_SKU_HISTORY_SQL = FEED_BASE_SQL + f"""
SELECT period, division, file_id, line_no, brand, name, category, collection, url,
       CASE WHEN {_ANY_SET} THEN CAST({_ROW_SUM} AS DECIMAL(38,2)) END AS total
FROM curated
WHERE list_contains(list_transform(string_split(sku, ';'), lambda x: trim(x, ' ')), '000000')"""

PERIOD_SNAPSHOT_EXPORT_SQL = FEED_BASE_SQL + f"""
SELECT CASE WHEN period = '2026-01' THEN 'M' ELSE 'M-1' END AS month_label, {", ".join(_TEXT)}, {", ".join(_C)}
FROM curated WHERE period IN ('2025-12', '2026-01')"""

FEED_STAR_VIEW_SQL = FEED_BASE_SQL + "SELECT * FROM star"

FEED_TOP_PRODUCTS_SQL = FEED_BASE_SQL + """,
sales AS (
    SELECT period, country, sku, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales
    FROM fact GROUP BY period, country, sku HAVING sum(sales_amount) IS NOT NULL
),
ranked_sales AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY period, country ORDER BY sales DESC, sku) AS INTEGER) AS sales_rank
    FROM sales
)
SELECT r.period, r.country, r.sales_rank, r.sku, d.name, r.sales
FROM ranked_sales r JOIN dim d USING (sku) WHERE r.sales_rank <= 10"""

FEED_HIERARCHY_ROLLUP_SQL = FEED_BASE_SQL + """
SELECT period, country, category, brand, collection, sku,
       CAST(4 - grouping(category) - grouping(brand) - grouping(collection) - grouping(sku) AS INTEGER) AS level,
       CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales
FROM star
GROUP BY GROUPING SETS ((period, country), (period, country, category), (period, country, category, brand),
                        (period, country, category, brand, collection), (period, country, category, brand, collection, sku))"""

DIVISION_COUNTRY_SHARE_SQL = FEED_BASE_SQL + f"""
SELECT period, country, division, sales, country_sales,
       CAST({_ratio_pct("sales", "country_sales")} AS DECIMAL(38,2)) AS share_pct
FROM (
    SELECT *, CAST(sum(sales) OVER (PARTITION BY period, country) AS DECIMAL(38,2)) AS country_sales
    FROM (SELECT period, country, division, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales
          FROM fact GROUP BY period, country, division)
)"""

CATEGORY_MIX_SQL = FEED_BASE_SQL + f"""
SELECT period, country, category, sales, total,
       CAST({_ratio_pct("sales", "total")} AS DECIMAL(38,2)) AS share_pct
FROM (
    SELECT *, CAST(sum(sales) OVER (PARTITION BY period, country) AS DECIMAL(38,2)) AS total
    FROM (SELECT period, country, category, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales
          FROM star GROUP BY period, country, category)
)"""

MONTHLY_PERIOD_COMPARISON_SQL = FEED_BASE_SQL + "SELECT * FROM comparison"

MONTHLY_ANOMALY_COUNTS_SQL = FEED_BASE_SQL + """
SELECT period, anomaly_flag, count(*) AS n_pairs FROM comparison GROUP BY period, anomaly_flag"""

MONTHLY_NEW_DISAPPEARED_PRODUCTS_SQL = FEED_BASE_SQL + """
SELECT c.period, c.sku, c.country, c.anomaly_flag, d.brand, d.name, d.category, d.collection
FROM comparison c JOIN dim d USING (sku) WHERE c.anomaly_flag IN ('new', 'disappeared')"""

ROLLING_3M_SALES_SQL = FEED_BASE_SQL + """
SELECT m.sku, m.country, m.period, m.sales,
       CAST(sum(w.sales) AS DECIMAL(38,2)) AS sales_3m,
       CAST(count(w.sales) AS INTEGER) AS months_with_sales
FROM monthly m JOIN monthly w ON w.sku = m.sku AND w.country = m.country AND w.i BETWEEN m.i - 2 AND m.i
GROUP BY m.sku, m.country, m.period, m.sales"""

YOY_BRAND_GROWTH_SQL = FEED_BASE_SQL + f"""
SELECT brand, country, month, sales_2025, sales_2026,
       CAST(sales_2026 - sales_2025 AS DECIMAL(38,2)) AS abs_change,
       CAST({_ratio_pct("sales_2026 - sales_2025", "sales_2025")} AS DECIMAL(38,2)) AS pct_change_pct
FROM (
    SELECT d.brand, f.country, substr(f.period, 6, 2) AS month,
           CAST(sum(f.sales_amount) FILTER (WHERE substr(f.period, 1, 4) = '2025') AS DECIMAL(38,2)) AS sales_2025,
           CAST(sum(f.sales_amount) FILTER (WHERE substr(f.period, 1, 4) = '2026') AS DECIMAL(38,2)) AS sales_2026
    FROM fact f JOIN dim d USING (sku)
    WHERE substr(f.period, 1, 4) IN ('2025', '2026')
    GROUP BY d.brand, f.country, substr(f.period, 6, 2)
)"""

_PRESENCE = """,
presence AS (SELECT sku, period, bool_or(sales_amount IS NOT NULL) AS has_sales FROM fact GROUP BY sku, period)"""

SKU_LIFECYCLE_SQL = FEED_BASE_SQL + _PRESENCE + f"""
SELECT sku, min(period) AS first_period, max(period) AS last_period, CAST(count(*) AS INTEGER) AS months_present,
       CAST({_idx("max(period)")} - {_idx("min(period)")} + 1 - count(*) AS INTEGER) AS gaps,
       bool_or(period = '2026-12') AS active_at_end,
       CAST(count(*) FILTER (WHERE has_sales) AS INTEGER) AS with_sales_months
FROM presence GROUP BY sku"""

MONTHLY_ASSORTMENT_CHURN_SQL = FEED_BASE_SQL + _PRESENCE + """,
months AS (SELECT strftime(d, '%Y-%m') AS period, strftime(d - INTERVAL 1 MONTH, '%Y-%m') AS before
           FROM range(DATE '2025-02-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d))
SELECT m.period,
       (SELECT count(*) FROM presence a WHERE a.period = m.period
            AND NOT EXISTS (SELECT 1 FROM presence b WHERE b.sku = a.sku AND b.period = m.before)) AS new_skus,
       (SELECT count(*) FROM presence b WHERE b.period = m.before
            AND NOT EXISTS (SELECT 1 FROM presence a WHERE a.sku = b.sku AND a.period = m.period)) AS dropped_skus,
       (SELECT count(*) FROM presence a JOIN presence b ON a.sku = b.sku
            WHERE a.period = m.period AND b.period = m.before) AS kept_skus,
       (SELECT count(*) FROM presence a WHERE a.period = m.period) AS active_skus
FROM months m"""

LAUNCH_COHORTS_SQL = FEED_BASE_SQL + f"""
SELECT d.first_period AS cohort, CAST({_idx("f.period")} - {_idx("d.first_period")} AS INTEGER) AS age, f.country,
       count(DISTINCT f.sku) AS skus, CAST(sum(f.sales_amount) AS DECIMAL(38,2)) AS sales
FROM fact f JOIN dim d USING (sku) GROUP BY 1, 2, 3"""

SEASONALITY_INDEX_SQL = FEED_BASE_SQL + """,
pairs AS (SELECT DISTINCT d.category, f.country FROM fact f JOIN dim d USING (sku)),
months AS (SELECT strftime(d, '%Y-%m') AS period FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d)),
sales AS (
    SELECT d.category, f.country, f.period, sum(f.sales_amount) AS s
    FROM fact f JOIN dim d USING (sku) GROUP BY 1, 2, 3
),
grid AS (
    SELECT p.category, p.country, m.period, CAST(coalesce(s.s, 0) AS DOUBLE) AS sales
    FROM pairs p CROSS JOIN months m
    LEFT JOIN sales s ON s.category IS NOT DISTINCT FROM p.category AND s.country = p.country AND s.period = m.period
)
SELECT category, country, CAST(substr(period, 6, 2) AS INTEGER) AS month, avg(sales) AS month_avg,
       any_value(overall_avg) AS overall_avg,
       CASE WHEN any_value(overall_avg) <> 0 THEN avg(sales) / any_value(overall_avg) END AS index
FROM (SELECT *, avg(sales) OVER (PARTITION BY category, country) AS overall_avg FROM grid)
GROUP BY category, country, CAST(substr(period, 6, 2) AS INTEGER)"""

SALES_OUTLIERS_SQL = FEED_BASE_SQL + """,
scored AS (
    SELECT m.sku, m.country, m.period, m.sales, count(b.sales) AS n,
           avg(CAST(b.sales AS DOUBLE)) AS baseline_mean, stddev_samp(CAST(b.sales AS DOUBLE)) AS baseline_std
    FROM monthly m LEFT JOIN monthly b ON b.sku = m.sku AND b.country = m.country AND b.i BETWEEN m.i - 6 AND m.i - 1
    WHERE m.sales IS NOT NULL
    GROUP BY m.sku, m.country, m.period, m.sales
)
SELECT sku, country, period, sales, baseline_mean, baseline_std, z FROM (
    SELECT *, CASE WHEN baseline_std <> 0 THEN (CAST(sales AS DOUBLE) - baseline_mean) / baseline_std END AS z
    FROM scored WHERE n >= 4
) WHERE abs(z) > 3"""

BRAND_CONCENTRATION_SQL = FEED_BASE_SQL + """,
b AS (
    SELECT f.country, f.period, d.brand, sum(f.sales_amount) AS sales
    FROM fact f JOIN dim d USING (sku) GROUP BY 1, 2, 3 HAVING sum(f.sales_amount) > 0
),
s AS (
    SELECT *, CAST(sales AS DOUBLE) / sum(CAST(sales AS DOUBLE)) OVER (PARTITION BY country, period) AS share,
           row_number() OVER (PARTITION BY country, period ORDER BY sales DESC, brand ASC NULLS FIRST) AS rk
    FROM b
)
SELECT country, period, count(*) AS brands, sum(share * share) AS hhi,
       max(brand) FILTER (WHERE rk = 1) AS top_brand, max(share) FILTER (WHERE rk = 1) AS top_share
FROM s GROUP BY country, period"""

PARETO_ABC_SQL = FEED_BASE_SQL + """,
m AS (
    SELECT country, period, sku, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales
    FROM fact GROUP BY 1, 2, 3 HAVING sum(sales_amount) > 0
),
r AS (
    SELECT *, CAST(row_number() OVER w AS INTEGER) AS rank,
           CAST(sum(sales) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cum,
           CAST(sum(sales) OVER (PARTITION BY country, period) AS DOUBLE) AS total
    FROM m WINDOW w AS (PARTITION BY country, period ORDER BY sales DESC, sku)
)
SELECT country, period, sku, sales, rank, cum / total AS cum_share,
       CASE WHEN (cum - CAST(sales AS DOUBLE)) / total < 0.8 THEN 'A'
            WHEN (cum - CAST(sales AS DOUBLE)) / total < 0.95 THEN 'B' ELSE 'C' END AS abc
FROM r"""

RETURNS_REPORT_SQL = FEED_BASE_SQL + """,
staged_fact AS (""" + STAGED_BASE_SQL.replace("WITH wide AS", "SELECT * FROM (WITH wide AS", 1) + """
    SELECT sku, month AS period, country, sales_amount FROM fact)
),
both_sources AS (
    SELECT 'feed' AS source, period, country, sku, sales_amount FROM fact
    UNION ALL SELECT 'staged', period, country, sku, sales_amount FROM staged_fact
)
SELECT source, period, country, count(*) AS negative_rows, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS negative_total,
       count(DISTINCT sku) AS skus
FROM both_sources WHERE sales_amount < 0 GROUP BY source, period, country"""

FX_LATEST_RATES_SQL = FEED_BASE_SQL + "SELECT * FROM rates"
SALES_USD_SQL = FEED_BASE_SQL + "SELECT * FROM usd"

COUNTRY_SHARE_USD_SQL = FEED_BASE_SQL + """
SELECT period, country, sales_local, sales_usd,
       CASE WHEN sum(CAST(sales_local AS DOUBLE)) OVER p <> 0
            THEN 100.0 * CAST(sales_local AS DOUBLE) / sum(CAST(sales_local AS DOUBLE)) OVER p END AS share_local_pct,
       CASE WHEN sum(sales_usd) OVER p <> 0 THEN 100.0 * sales_usd / sum(sales_usd) OVER p END AS share_usd_pct,
       coalesce(CASE WHEN sum(CAST(sales_local AS DOUBLE)) OVER p <> 0
            THEN 100.0 * CAST(sales_local AS DOUBLE) / sum(CAST(sales_local AS DOUBLE)) OVER p END >= 90, false) AS dominant_local
FROM (SELECT period, country, CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(38,2)) AS sales_local,
             coalesce(sum(amount_usd), 0.0) AS sales_usd
      FROM usd GROUP BY period, country)
WINDOW p AS (PARTITION BY period)"""

BRAND_PERFORMANCE_USD_SQL = FEED_BASE_SQL + f""",
b AS (
    SELECT d.brand, u.period, {_idx("u.period")} AS i, sum(u.amount_usd) AS sales_usd
    FROM usd u JOIN dim d USING (sku) GROUP BY d.brand, u.period
)
SELECT c.brand, c.period, c.sales_usd, p.sales_usd AS prev_sales_usd, c.sales_usd - p.sales_usd AS abs_change,
       CASE WHEN p.sales_usd <> 0 THEN 100.0 * (c.sales_usd - p.sales_usd) / p.sales_usd END AS pct_change
FROM b c LEFT JOIN b p ON p.brand IS NOT DISTINCT FROM c.brand AND p.i = c.i - 1"""

SKU_VARIANT_GROUPS_SQL = FEED_BASE_SQL + """,
staged AS (""" + STAGED_BASE_SQL.replace("WITH wide AS", "SELECT * FROM (WITH wide AS", 1) + """
    SELECT sku FROM norm WHERE trim(sku, ' ') <> '')
),
codes AS (SELECT sku FROM staged UNION ALL SELECT sku FROM tokens),
per_variant AS (
    SELECT upper(regexp_replace(sku, '^\\s+|\\s+$', '', 'g')) AS canonical, sku, count(*) AS n FROM codes GROUP BY 1, 2
)
SELECT canonical, list_sort(list(sku)) AS variants, CAST(count(*) AS INTEGER) AS n_variants, CAST(sum(n) AS BIGINT) AS rows
FROM per_variant GROUP BY canonical HAVING count(*) >= 2"""

STREAM_ANOMALY_ALERTS_SQL = FEED_BASE_SQL + "SELECT * FROM comparison WHERE anomaly_flag <> 'Stable'"

STREAM_DEDUP_LINES_SQL = "SELECT DISTINCT * FROM snapshot_feed"

STREAM_LATE_FILES_SQL = """
SELECT file_id, division, period, file_name,
       CAST(regexp_extract(file_name, '.*_v([0-9]+)', 1) AS INTEGER) AS version, landed_at,
       count(DISTINCT line_no) AS lines,
       CAST(date_diff('day', CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH, CAST(landed_at AS DATE)) AS INTEGER) AS days_after,
       date_diff('day', CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH, CAST(landed_at AS DATE)) > 10 AS late
FROM snapshot_feed GROUP BY file_id, division, period, file_name, landed_at"""

STREAM_DIVISION_TOTALS_SQL = FEED_BASE_SQL + """
SELECT f.division, f.period, f.country, CAST(sum(f.sales_amount) AS DECIMAL(38,2)) AS total, count(*) AS rows,
       any_value(r.file_id) AS source_file_id
FROM fact f JOIN ranked r ON r.division = f.division AND r.period = f.period AND r.version_rank = 1
GROUP BY f.division, f.period, f.country"""
