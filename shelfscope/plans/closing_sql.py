"""Reference SQL (DuckDB dialect) for the queries that close months and explain
their figures. The tests run it and compare; no job uses it."""

from shelfscope.plans.feed_sql import _ANY_BAD, _C, _L, FEED_BASE_SQL, _bad, _idx, _parse, _period

_TABLE_ORDER = ["brand", "name", "category", "url", "collection"]
_TEXT = ["brand", "name", "category", "sku", "url", "collection"]


def _list(tests: dict[str, str]) -> str:
    return "list_filter([" + ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in tests.items()) + "], lambda x: x IS NOT NULL)"


_ISSUES = {
    "missing_sku": _list({"sku": "missing"}),
    "multi_sku": _list({"sku": "contains(sku, ';')"}),
    "repeated_sku": _list({"sku": "NOT missing AND count(*) OVER w > 1"}),
    "missing_attribute": _list({c: f"{c} IS NULL OR trim({c}, ' ') = ''" for c in ("brand", "name", "category", "collection")}),
    "attribute_conflict": _list({c: f"NOT missing AND min({c}) OVER w <> max({c}) OVER w" for c in _TABLE_ORDER}),
    "malformed_amount": _list({c: _bad(c) for c in _C}),
}
CORRECTION_LIST_SQL = FEED_BASE_SQL + f""",
checked AS (
    SELECT file_id, line_no, file_name, division, period, sku, {", ".join(f"{v} AS {k}" for k, v in _ISSUES.items())}
    FROM (SELECT *, sku IS NULL OR trim(sku, ' ') = '' AS missing FROM lines)
    WINDOW w AS (PARTITION BY file_id, sku)
)
SELECT * FROM ({" UNION ALL ".join(f"SELECT file_id, line_no, '{k}' AS issue, {k} AS affected, file_name, division, period, sku FROM checked" for k in _ISSUES)})
WHERE len(affected) > 0"""

_BRIDGE_CELLS = " UNION ALL ".join(f"SELECT period, '{label}' AS country, bad, k, z, again, amount_{c} AS a FROM counted" for c, label in zip(_C, _L))
SALES_BRIDGE_SQL = FEED_BASE_SQL + f""",
counted AS (
    SELECT period, {_ANY_BAD} AS bad, {", ".join(_parse(c).replace(f" AS {c}", f" AS amount_{c}") for c in _C)},
           len(list_filter(tok, lambda x: x <> '')) AS k, len(list_filter(tok, lambda x: x = '000000')) AS z,
           row_number() OVER (PARTITION BY file_id, {", ".join(_TEXT + _C)} ORDER BY line_no) > 1 AS again
    FROM (SELECT *, coalesce(list_transform(string_split(sku, ';'), lambda x: trim(x, ' ')), []) AS tok FROM lines)
)
SELECT period, country, {", ".join(f"CAST(coalesce(sum({value}), 0) AS DECIMAL(38,2)) AS {name}" for name, value in {
    "delivered": "a",
    "quarantined": "CASE WHEN bad THEN a END",
    "no_sku": "CASE WHEN NOT bad AND k = 0 THEN a END",
    "split_surplus": "CASE WHEN NOT bad AND k > 0 THEN a * (k - 1) END",
    "reported": "CASE WHEN NOT bad THEN a * k END",
    "repeated": "CASE WHEN NOT bad AND again THEN a * k END",
    "placeholder": "CASE WHEN NOT bad THEN a * z END",
}.items())}
FROM ({_BRIDGE_CELLS}) GROUP BY period, country"""

SALES_AS_KNOWN_SQL = f"""
WITH files AS (
    SELECT DISTINCT file_id, file_name, division, period, landed_at, strftime(landed_at, '%Y-%m') AS landed FROM snapshot_feed
),
known AS (SELECT DISTINCT period, landed AS known_month FROM files),
current_then AS (
    SELECT k.period, k.known_month, f.division, f.file_id FROM known k JOIN files f ON f.period = k.period AND f.landed <= k.known_month
    QUALIFY row_number() OVER (PARTITION BY k.period, k.known_month, f.division ORDER BY f.landed_at DESC, f.file_name DESC) = 1
),
good AS (SELECT file_id, sku, {", ".join(_parse(c) for c in _C)} FROM (SELECT DISTINCT * FROM snapshot_feed) WHERE NOT ({_ANY_BAD})),
tokens AS (SELECT * FROM (SELECT *, unnest(string_split(sku, ';')) AS tok FROM good WHERE sku IS NOT NULL) WHERE trim(tok, ' ') <> ''),
cells AS ({" UNION ALL ".join(f"SELECT file_id, '{label}' AS country, sum({c}) AS sales FROM tokens GROUP BY file_id" for c, label in zip(_C, _L))}),
countries AS (SELECT unnest({_L}) AS country),
totals AS (
    SELECT period, known_month, country, count(*) AS divisions, CAST(sum(sales) AS DECIMAL(38,2)) AS sales
    FROM (FROM current_then, countries) LEFT JOIN cells USING (file_id, country) GROUP BY ALL
)
SELECT *, CASE WHEN lag(known_month) OVER w IS NOT NULL
               THEN CAST(coalesce(sales, 0) - coalesce(lag(sales) OVER w, 0) AS DECIMAL(38,2)) END AS revision
FROM totals WINDOW w AS (PARTITION BY period, country ORDER BY known_month)"""

CHANGE_DRIVERS_SQL = FEED_BASE_SQL + f""",
sums AS (
    SELECT c.period, c.country, d.brand,
           CAST(coalesce(sum(sales_prev) FILTER (WHERE sales_curr IS NOT NULL), 0) AS DOUBLE) AS p,
           CAST(coalesce(sum(sales_curr) FILTER (WHERE sales_prev IS NOT NULL), 0) AS DOUBLE) AS c,
           CAST(coalesce(sum(sales_curr) FILTER (WHERE sales_prev IS NULL), 0) AS DOUBLE) AS n,
           CAST(coalesce(sum(sales_prev) FILTER (WHERE sales_curr IS NULL), 0) AS DOUBLE) AS d
    FROM comparison c JOIN dim d USING (sku)
    WHERE sales_prev IS NOT NULL OR sales_curr IS NOT NULL GROUP BY ALL
)
SELECT s.period, s.country, s.brand, (p + d) / r0.units_per_usd AS prev_usd, (c + n) / r1.units_per_usd AS curr_usd,
       n / r1.units_per_usd AS new_usd, -d / r0.units_per_usd AS disappeared_usd, (c - p) / r0.units_per_usd AS continuing_usd,
       c / r1.units_per_usd - c / r0.units_per_usd AS fx_usd
FROM sums s
LEFT JOIN rates r1 ON r1.period = s.period AND r1.country = s.country
LEFT JOIN rates r0 ON r0.period = {_period(_idx("s.period") + " - 1")} AND r0.country = s.country"""

CATEGORY_RESTATEMENT_SQL = FEED_BASE_SQL + """,
per_period AS (SELECT sku, period, max(category) AS category FROM tokens GROUP BY sku, period),
amounts AS (
    SELECT f.period, f.country, f.sales_amount AS a, d.category AS new,
           (SELECT arg_max(p.category, p.period) FILTER (WHERE p.category IS NOT NULL) FROM per_period p
            WHERE p.sku = f.sku AND p.period <= f.period) AS old
    FROM (SELECT period, country, sku, sum(sales_amount) AS sales_amount FROM fact WHERE sales_amount IS NOT NULL GROUP BY ALL) f
    JOIN dim d USING (sku)
)
SELECT period, country, category, CAST(sum(t) AS DECIMAL(38,2)) AS sales_then, CAST(sum(n) AS DECIMAL(38,2)) AS sales_now,
       CAST(sum(i) AS DECIMAL(38,2)) AS moved_in, CAST(sum(o) AS DECIMAL(38,2)) AS moved_out
FROM (
    SELECT period, country, old AS category, a AS t, 0 AS n, 0 AS i, CASE WHEN old IS DISTINCT FROM new THEN a ELSE 0 END AS o FROM amounts
    UNION ALL
    SELECT period, country, new, 0, a, CASE WHEN old IS DISTINCT FROM new THEN a ELSE 0 END, 0 FROM amounts
) GROUP BY period, country, category"""

ASSORTMENT_CAUSES_SQL = FEED_BASE_SQL + f""",
sent AS (SELECT DISTINCT division, {_idx("period")} AS i FROM snapshot_feed),
seen AS (SELECT DISTINCT sku, division, {_idx("period")} AS i FROM tokens),
present AS (SELECT DISTINCT sku, i FROM seen),
months AS (SELECT unnest(range({_idx("'2025-02'")}, {_idx("'2026-12'")} + 1)) AS i),
changes AS (
    SELECT p.sku, m.i, 'new' AS change, m.i - 1 AS gap, m.i AS other FROM present p JOIN months m ON m.i = p.i
    WHERE NOT EXISTS (FROM present q WHERE q.sku = p.sku AND q.i = m.i - 1)
    UNION ALL
    SELECT p.sku, m.i, 'dropped', m.i, m.i - 1 FROM present p JOIN months m ON m.i = p.i + 1
    WHERE NOT EXISTS (FROM present q WHERE q.sku = p.sku AND q.i = m.i)
),
spans AS (
    SELECT *, (SELECT max(i) FROM present q WHERE q.sku = c.sku AND q.i < gap) AS before,
           (SELECT min(i) FROM present q WHERE q.sku = c.sku AND q.i > gap) AS after
    FROM changes c
),
unread AS (
    SELECT DISTINCT trim(tok, ' ') AS sku, {_idx("period")} AS i
    FROM (SELECT period, unnest(string_split(sku, ';')) AS tok FROM quarantined WHERE sku IS NOT NULL)
)
SELECT {_period("s.i")} AS period, sku, change, CAST(after - before - 1 AS INTEGER) AS months_absent,
       CASE WHEN EXISTS (FROM sku_changes n WHERE n.effective_period = {_period("s.i")}
                         AND s.sku = CASE WHEN change = 'new' THEN n.new_sku ELSE n.old_sku END) THEN 'recoded'
            WHEN EXISTS (FROM unread u WHERE u.sku = s.sku AND u.i = gap) THEN 'unreadable'
            WHEN EXISTS (FROM seen x WHERE x.sku = s.sku AND x.i = other
                         AND NOT EXISTS (FROM sent WHERE sent.division = x.division AND sent.i = gap)) THEN 'no_file'
            WHEN after - before IS NOT NULL THEN 'temporary' ELSE 'lasting' END AS cause
FROM spans s"""

_COUNTS = ", ".join(
    f"count(*) FILTER (WHERE anomaly_flag = '{flag}') AS {name}"
    for name, flag in [("n_declines", "strong decline"), ("n_increases", "strong increase"), ("n_new", "new"), ("n_disappeared", "disappeared"), ("n_stable", "Stable")]
)
MONTHLY_CLOSE_SQL = FEED_BASE_SQL + f""",
closes AS (SELECT i, {_period("i")} AS period, {_period("i - 1")} AS before FROM (SELECT unnest(range({_idx("'2025-02'")}, {_idx("'2026-12'")} + 1)) AS i))
SELECT m.period,
       (SELECT count(*) FROM curated c WHERE c.period = m.before) AS rows_m_1,
       (SELECT count(*) FROM curated c WHERE c.period = m.period) AS rows_m,
       (SELECT count(DISTINCT sku) FROM tokens t WHERE t.period IN (m.before, m.period)) AS products,
       (SELECT count(*) FROM fact f WHERE f.period IN (m.before, m.period)) AS fact_rows,
       coalesce(pairs, 0), coalesce(n_declines, 0), coalesce(n_increases, 0), coalesce(n_new, 0), coalesce(n_disappeared, 0), coalesce(n_stable, 0)
FROM closes m LEFT JOIN (SELECT period, count(*) AS pairs, {_COUNTS} FROM comparison GROUP BY period) USING (period)"""

DASHBOARD_SQL = FEED_BASE_SQL + f""",
headline AS (
    SELECT period, country, {_idx("period")} AS i, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS sales, sum(amount_usd) AS sales_usd,
           count(DISTINCT sku) FILTER (WHERE sales_amount IS NOT NULL) AS selling_skus
    FROM usd GROUP BY period, country
),
flags AS (SELECT period, country, {_COUNTS} FROM comparison GROUP BY period, country),
cells AS (SELECT period, country, count(*) AS n FROM ({" UNION ALL ".join(f"SELECT period, '{label}' AS country FROM quarantined WHERE {_bad(c)}" for c, label in zip(_C, _L))}) GROUP BY ALL)
SELECT h.period, h.country, h.sales, h.sales_usd,
       CAST(round(CAST(100 * (h.sales - p.sales) AS DOUBLE) / nullif(CAST(p.sales AS DOUBLE), 0), 2) AS DECIMAL(18,2)) AS pct_change,
       h.selling_skus, coalesce(f.n_new, 0), coalesce(f.n_disappeared, 0), coalesce(f.n_declines, 0), coalesce(f.n_increases, 0), coalesce(c.n, 0)
FROM headline h LEFT JOIN headline p ON p.country = h.country AND p.i = h.i - 1
LEFT JOIN flags f ON f.period = h.period AND f.country = h.country
LEFT JOIN cells c ON c.period = h.period AND c.country = h.country"""
