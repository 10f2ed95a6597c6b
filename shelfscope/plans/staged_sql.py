"""Reference SQL (DuckDB dialect) for the staged-pair queries.

Each constant states, as plain SQL over the tables snapshot_prev and
snapshot_curr, what the query of the same name returns. The tests run them
in DuckDB and compare with the Spark results; they are never used to compute
anything in a job.

Percent changes are computed in integers to stay exact: with d the base in
cents and n the change in cents times 10,000, the percent in hundredths,
rounded half away from zero, is sign(n) * sign(d) * ((2|n| + |d|) // (2|d|)).
"""

_AMOUNT = "CASE WHEN {c} IS NULL OR {c} = '' THEN NULL ELSE CAST(trim({c}) AS DECIMAL(18,2)) END AS {c}"
_COUNTRY_COLUMNS = [
    "switzerland", "france", "usa", "china", "hong_kong",
    "japan", "singapore", "uae", "united_kingdom", "south_korea",
]
_LABELS = [
    "Switzerland", "France", "USA", "China", "Hong Kong",
    "Japan", "Singapore", "UAE", "United Kingdom", "South Korea",
]
_AMOUNTS = ", ".join(_AMOUNT.format(c=c) for c in _COUNTRY_COLUMNS)
_COLS = "month_order, month_label, brand, name, category, sku, url, collection, " + ", ".join(_COUNTRY_COLUMNS)


def _ratio_pct(numer: str, denom: str) -> str:
    """100 * numer / denom, exact, rounded half away from zero to hundredths."""
    n = f"(CAST(({numer}) * 100 AS HUGEINT) * 10000)"
    d = f"CAST({denom} * 100 AS HUGEINT)"
    return (
        f"CASE WHEN ({numer}) IS NULL OR {denom} IS NULL OR {denom} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) / 100 END"
    )


def _pct(curr: str, prev: str) -> str:
    return _ratio_pct(f"{curr} - {prev}", prev)


_UNPIVOT = " UNION ALL ".join(
    f"SELECT sku, month_label AS month, '{label}' AS country, {c} AS sales_amount, _row FROM valid"
    for c, label in zip(_COUNTRY_COLUMNS, _LABELS)
)

# Shared steps: stack, split, unpivot, product dimension, comparison, star.
STAGED_BASE_SQL = f"""
WITH wide AS (
    SELECT 0 AS month_order, 'M-1' AS month_label, brand, name, category, sku, url, collection, {_AMOUNTS}
    FROM snapshot_prev
    UNION ALL
    SELECT 1, 'M', brand, name, category, sku, CAST(NULL AS VARCHAR), collection, {_AMOUNTS}
    FROM snapshot_curr
),
norm AS (
    SELECT month_order, month_label, brand, name, category, trim(tok, ' ') AS sku, url, collection,
           {", ".join(_COUNTRY_COLUMNS)}
    FROM (SELECT *, unnest(string_split(sku, ';')) AS tok FROM wide WHERE sku IS NOT NULL AND sku <> '')
),
valid AS (
    SELECT *, row_number() OVER () AS _row FROM norm WHERE sku IS NOT NULL AND trim(sku, ' ') <> ''
),
fact AS (
    SELECT sku, month, country, sales_amount FROM ({_UNPIVOT})
),
dim AS (
    SELECT sku,
        {", ".join(f"coalesce(max({a}) FILTER (WHERE month_order = 1), max({a}) FILTER (WHERE month_order = 0)) AS {a}" for a in ["brand", "name", "category", "collection", "url"])}
    FROM valid GROUP BY sku
),
paired AS (
    SELECT sku, country,
           CAST(sum(sales_amount) FILTER (WHERE month = 'M-1') AS DECIMAL(18,2)) AS sales_m_1,
           CAST(sum(sales_amount) FILTER (WHERE month = 'M') AS DECIMAL(18,2)) AS sales_m
    FROM fact GROUP BY sku, country
),
comparison AS (
    SELECT sku, country, sales_m_1, sales_m,
           CAST(sales_m - sales_m_1 AS DECIMAL(18,2)) AS abs_change,
           CAST({_pct("sales_m", "sales_m_1")} AS DECIMAL(18,2)) AS pct_change_pct
    FROM paired
),
flagged AS (
    SELECT *, CASE
        WHEN sales_m_1 IS NULL AND sales_m IS NOT NULL THEN 'new'
        WHEN sales_m IS NULL AND sales_m_1 IS NOT NULL THEN 'disappeared'
        WHEN pct_change_pct <= -20 THEN 'strong decline'
        WHEN pct_change_pct >= 20 THEN 'strong increase'
        ELSE 'Stable' END AS anomaly_flag
    FROM comparison
),
star AS (
    SELECT f.sku, f.month, f.country, f.sales_amount, d.brand, d.name, d.category, d.collection, d.url
    FROM fact f JOIN dim d USING (sku)
)
"""

SALES_WIDE_STACK_SQL = STAGED_BASE_SQL + f"SELECT {_COLS} FROM wide"
SALES_WIDE_NORM_SQL = STAGED_BASE_SQL + f"SELECT {_COLS} FROM norm"
FACT_SALES_SQL = STAGED_BASE_SQL + "SELECT * FROM fact"
DIM_PRODUCT_SQL = STAGED_BASE_SQL + "SELECT * FROM dim"
SALES_COMPARISON_SQL = STAGED_BASE_SQL + "SELECT * FROM flagged"

KEY_AUDIT_SQL = STAGED_BASE_SQL + """
SELECT month_label, count(*) AS rows_total,
       count(*) FILTER (WHERE sku IS NULL OR trim(sku, ' ') = '') AS sku_null,
       count(DISTINCT sku) AS distinct_skus
FROM wide GROUP BY month_label"""

DUPLICATE_KEYS_SQL = STAGED_BASE_SQL + """
SELECT month_label, sku, count(*) AS number FROM wide GROUP BY month_label, sku HAVING count(*) > 1"""

MULTI_SKU_ROWS_SQL = STAGED_BASE_SQL + "SELECT month_label, sku FROM wide WHERE sku LIKE '%;%'"

MULTI_SKU_COUNTS_SQL = STAGED_BASE_SQL + """
SELECT month_label, count(*) AS multiple_sku_rows FROM wide WHERE sku LIKE '%;%' GROUP BY month_label"""

_NS = ", ".join(f"count(DISTINCT {a}) AS n_{a}" for a in ["brand", "name", "category", "collection", "url"])
_ANY = " OR ".join(f"n_{a} > 1" for a in ["brand", "name", "category", "collection", "url"])

FD_VIOLATIONS_SQL = STAGED_BASE_SQL + f"""
SELECT * FROM (
    SELECT month_label, sku, {_NS} FROM wide
    WHERE sku IS NOT NULL AND trim(sku, ' ') <> '' GROUP BY month_label, sku
) WHERE {_ANY}"""

_DRIFT = f"""
drift AS (
    SELECT * FROM (
        SELECT sku, {_NS} FROM wide WHERE sku IS NOT NULL AND trim(sku, ' ') <> '' GROUP BY sku
    ) WHERE {_ANY}
)"""

ATTRIBUTE_DRIFT_SQL = STAGED_BASE_SQL + "," + _DRIFT + " SELECT * FROM drift"

DRIFT_SUMMARY_SQL = STAGED_BASE_SQL + "," + _DRIFT + """
SELECT count(*) AS drifting_skus,
""" + ",\n".join(
    f"CAST(sum(CASE WHEN n_{a} > 1 THEN 1 ELSE 0 END) AS BIGINT) AS sku_{a}_drift"
    for a in ["brand", "name", "category", "collection", "url"]
) + " FROM drift"

GRAIN_VIOLATIONS_SQL = STAGED_BASE_SQL + """
SELECT sku, month, country, count(*) AS n_rows FROM fact GROUP BY ALL HAVING count(*) > 1"""

_FORMAT = """CASE WHEN v IS NULL THEN 'null' WHEN v = '' THEN 'empty'
    WHEN v LIKE ' %' OR v LIKE '% ' THEN 'padded'
    WHEN v LIKE '%E%' OR v LIKE '%e%' THEN 'exponent'
    WHEN regexp_full_match(v, '-?[0-9]+\\.[0-9]+') THEN 'plain'
    WHEN regexp_full_match(v, '-?[0-9]+') THEN 'integer'
    ELSE 'other' END"""
_CELLS = " UNION ALL ".join(
    f"SELECT '{m}' AS month_label, '{label}' AS country, {c} AS v FROM {t}"
    for m, t in [("M-1", "snapshot_prev"), ("M", "snapshot_curr")]
    for c, label in zip(_COUNTRY_COLUMNS, _LABELS)
)
AMOUNT_FORMAT_AUDIT_SQL = f"""
SELECT month_label, country, {_FORMAT} AS format, count(*) AS n_cells
FROM ({_CELLS}) GROUP BY ALL"""

ANOMALY_COUNTS_SQL = STAGED_BASE_SQL + """
SELECT count(*) FILTER (WHERE anomaly_flag = 'strong decline') AS n_declines,
       count(*) FILTER (WHERE anomaly_flag = 'strong increase') AS n_increases,
       count(*) FILTER (WHERE anomaly_flag = 'new') AS n_new,
       count(*) FILTER (WHERE anomaly_flag = 'disappeared') AS n_disappeared
FROM flagged"""

MONTHLY_CLOSE_RUN_SQL = STAGED_BASE_SQL + """
SELECT anomaly_flag, count(*) AS n_pairs FROM flagged GROUP BY anomaly_flag"""

NEW_DISAPPEARED_PRODUCTS_SQL = STAGED_BASE_SQL + """
SELECT f.sku, f.country, f.anomaly_flag, d.brand, d.name, d.category, d.collection, d.url
FROM flagged f JOIN dim d USING (sku) WHERE f.anomaly_flag IN ('new', 'disappeared')"""

STAR_VIEW_SQL = STAGED_BASE_SQL + "SELECT * FROM star"

TOP_PRODUCTS_SQL = STAGED_BASE_SQL + """
SELECT month, country, CAST(sales_rank AS INTEGER) AS sales_rank, sku, name, sales FROM (
    SELECT *, row_number() OVER (PARTITION BY month, country ORDER BY sales DESC, sku) AS sales_rank
    FROM (SELECT month, country, sku, max(name) AS name, CAST(sum(sales_amount) AS DECIMAL(18,2)) AS sales
          FROM star GROUP BY month, country, sku) WHERE sales IS NOT NULL
) WHERE sales_rank <= 10"""


def _performance(keys: str) -> str:
    return STAGED_BASE_SQL + f"""
SELECT {keys}, sales_m_1, sales_m, CAST(sales_m - sales_m_1 AS DECIMAL(18,2)) AS abs_change,
       CAST({_pct("sales_m", "sales_m_1")} AS DECIMAL(18,2)) AS pct_change_pct
FROM (SELECT {keys},
        CAST(sum(sales_amount) FILTER (WHERE month = 'M-1') AS DECIMAL(18,2)) AS sales_m_1,
        CAST(sum(sales_amount) FILTER (WHERE month = 'M') AS DECIMAL(18,2)) AS sales_m
      FROM star GROUP BY {keys})"""


BRAND_PERFORMANCE_SQL = _performance("country, brand")
COLLECTION_PERFORMANCE_SQL = _performance("country, brand, collection")

HIERARCHY_ROLLUP_SQL = STAGED_BASE_SQL + """
SELECT month, country, category, brand, collection, sku,
       CAST(4 - grouping(category) - grouping(brand) - grouping(collection) - grouping(sku) AS INTEGER) AS level,
       CAST(sum(sales_amount) AS DECIMAL(18,2)) AS sales
FROM star
GROUP BY GROUPING SETS ((month, country), (month, country, category), (month, country, category, brand),
    (month, country, category, brand, collection), (month, country, category, brand, collection, sku))"""

COUNTRY_SHARE_SQL = STAGED_BASE_SQL + f"""
SELECT country, sales, share_pct, coalesce(share_pct > 90, false) AS dominant FROM (
    SELECT country, sales, CAST({_ratio_pct("sales", "total")} AS DECIMAL(18,2)) AS share_pct
    FROM (SELECT country, CAST(sum(sales_amount) AS DECIMAL(18,2)) AS sales FROM fact GROUP BY country),
         (SELECT CAST(sum(sales_amount) AS DECIMAL(38,2)) AS total FROM fact)
)"""

ASSORTMENT_CHURN_SQL = STAGED_BASE_SQL + """
SELECT *, new_skus + disappeared_skus AS changed_skus FROM (
    SELECT count(*) FILTER (WHERE in_m AND NOT in_p) AS new_skus,
           count(*) FILTER (WHERE in_p AND NOT in_m) AS disappeared_skus
    FROM (SELECT sku, bool_or(month = 'M-1') AS in_p, bool_or(month = 'M') AS in_m FROM fact GROUP BY sku)
)"""

MISSING_ATTRIBUTES_SQL = STAGED_BASE_SQL + " SELECT month_label, attribute, null_rows, blank_rows, filled_rows FROM (" + " UNION ALL ".join(
    f"""SELECT v.month_label, '{a}' AS attribute,
        count(*) FILTER (WHERE v.{a} IS NULL) AS null_rows,
        count(*) FILTER (WHERE v.{a} IS NOT NULL AND trim(v.{a}, ' ') = '') AS blank_rows,
        count(*) FILTER (WHERE v.{a} IS NULL AND d.{a} IS NOT NULL) AS filled_rows
    FROM valid v JOIN dim d USING (sku) GROUP BY v.month_label"""
    for a in ["brand", "name", "category", "collection", "url"]
) + ")"

MODEL_RECONCILIATION_SQL = STAGED_BASE_SQL + """
SELECT (SELECT count(*) FROM wide) AS rows_before,
       (SELECT count(*) FROM norm) AS rows_after,
       (SELECT count(*) FROM norm WHERE sku LIKE '%;%') AS residual_rows,
       (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY sku, month, country HAVING count(*) > 1)) AS grain_violation_keys,
       (SELECT count(*) FROM norm) AS wide_rows,
       (SELECT count(*) FROM fact) AS long_rows,
       (SELECT CAST(""" + " + ".join(f"coalesce(sum({c}), 0)" for c in _COUNTRY_COLUMNS) + """ AS DECIMAL(38,2)) FROM norm) AS total_sales_wide,
       (SELECT CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(38,2)) FROM fact) AS total_sales_long"""

_PREV_COLS = ["brand", "name", "category", "sku", "url", "collection"] + _COUNTRY_COLUMNS
SNAPSHOT_SCHEMA_AUDIT_SQL = " UNION ALL ".join(
    [f"SELECT 'M-1' AS month_label, '{c}' AS column_name, true AS present, count({c}) AS non_null_rows FROM snapshot_prev" for c in _PREV_COLS]
    + [
        "SELECT 'M', 'url', false, CAST(0 AS BIGINT)"
        if c == "url"
        else f"SELECT 'M', '{c}', true, count({c}) FROM snapshot_curr"
        for c in _PREV_COLS
    ]
)

SKU_HISTORY_SQL = STAGED_BASE_SQL + """
SELECT month_label, brand, name, category, collection, url FROM wide WHERE sku = '000000'"""

SKU_LOOKUP_SQL = STAGED_BASE_SQL + f"""
SELECT {_COLS} FROM norm WHERE sku IN ('000000', 'B000000115', '000000105-WG')"""

SNAPSHOT_AUDIT_SQL = STAGED_BASE_SQL + "," + _DRIFT + """,
months AS (SELECT * FROM (VALUES ('M-1'), ('M')) t(month_label)),
fd AS (""" + FD_VIOLATIONS_SQL.split(STAGED_BASE_SQL)[1] + """)
SELECT 'rows_total' AS "check", m.month_label, (SELECT count(*) FROM wide w WHERE w.month_label = m.month_label) AS value FROM months m
UNION ALL SELECT 'blank_sku_rows', m.month_label, (SELECT count(*) FROM wide w WHERE w.month_label = m.month_label AND (sku IS NULL OR trim(sku, ' ') = '')) FROM months m
UNION ALL SELECT 'distinct_skus', m.month_label, (SELECT count(DISTINCT sku) FROM wide w WHERE w.month_label = m.month_label) FROM months m
UNION ALL SELECT 'duplicate_key_groups', m.month_label, (SELECT count(*) FROM (SELECT 1 FROM wide w WHERE w.month_label = m.month_label GROUP BY sku HAVING count(*) > 1)) FROM months m
UNION ALL SELECT 'multi_sku_rows', m.month_label, (SELECT count(*) FROM wide w WHERE w.month_label = m.month_label AND sku LIKE '%;%') FROM months m
UNION ALL SELECT 'fd_violation_skus', m.month_label, (SELECT count(*) FROM fd WHERE fd.month_label = m.month_label) FROM months m
UNION ALL SELECT 'drift_skus', 'all', (SELECT count(*) FROM drift)"""
