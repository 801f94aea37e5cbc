"""DuckDB statements of what the filing operators return."""

_FACTS = r"""
WITH g AS (
    SELECT doc_id, cik, json_extract(CAST(payload AS JSON), '$.facts."us-gaap"') AS g
    FROM filing_documents
),
t AS (SELECT doc_id, cik, g, unnest(json_keys(g)) AS tag FROM g WHERE g IS NOT NULL),
u AS (SELECT doc_id, cik, tag, json_extract(g, '$."' || tag || '".units') AS u FROM t),
un AS (SELECT doc_id, cik, tag, u, unnest(json_keys(u)) AS unit FROM u WHERE u IS NOT NULL),
arr AS (
    SELECT doc_id, cik, tag, unit,
           json_transform(json_extract(u, '$."' || unit || '"'), '["JSON"]') AS l
    FROM un
),
el AS (
    SELECT doc_id, cik, tag, unit, unnest(l) AS x, unnest(range(len(l))) AS pos
    FROM arr
),
facts AS (
    SELECT doc_id, cik, tag, unit, CAST(pos AS INT) AS pos,
        CASE WHEN regexp_full_match(x->>'start', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(x->>'start' AS DATE) END AS start,
        CASE WHEN regexp_full_match(x->>'end', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(x->>'end' AS DATE) END AS "end",
        CAST(x->>'val' AS DOUBLE) AS val,
        x->>'accn' AS accn,
        CAST(x->>'fy' AS INT) AS fy,
        x->>'fp' AS fp,
        x->>'form' AS form,
        CASE WHEN regexp_full_match(x->>'filed', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(x->>'filed' AS DATE) END AS filed
    FROM el
),
annual AS (
    SELECT f.doc_id, f.cik, m.metric, f.tag, f.pos, f.start, f."end", f.form, f.fp, f.filed, f.val
    FROM facts f JOIN metric_tags m ON f.tag = m.tag
    WHERE f.unit = 'USD' AND f.form IN ('10-K', '10-K/A') AND f.fp = 'FY' AND f."end" IS NOT NULL
      AND (NOT m.is_duration
           OR (f.start IS NOT NULL AND date_diff('day', f.start, f."end") BETWEEN 300 AND 430))
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id, metric, tag, "end"
                                     ORDER BY filed DESC NULLS LAST, pos DESC) AS rn
        FROM annual
    ) WHERE rn = 1
),
ranked AS (
    SELECT l.*, m.priority,
           min(m.priority) OVER (PARTITION BY l.doc_id, l.metric) AS best
    FROM latest l JOIN metric_tags m ON l.metric = m.metric AND l.tag = m.tag
),
chosen AS (
    SELECT doc_id, cik, metric, tag, "end" AS period_end, val AS value, filed
    FROM ranked WHERE priority = best
),
statements AS (
    SELECT c.doc_id, d.entity_name AS company, c.period_end,
        max(CASE WHEN metric = 'revenue' THEN value END) AS revenue,
        max(CASE WHEN metric = 'cogs' THEN value END) AS cogs,
        max(CASE WHEN metric = 'accounts_receivable' THEN value END) AS accounts_receivable,
        max(CASE WHEN metric = 'inventory' THEN value END) AS inventory,
        max(CASE WHEN metric = 'accounts_payable' THEN value END) AS accounts_payable,
        max(CASE WHEN metric = 'operating_cash_flow' THEN value END) AS operating_cash_flow,
        max(CASE WHEN metric = 'capex' THEN value END) AS capex
    FROM chosen c JOIN filing_documents d ON c.doc_id = d.doc_id
    WHERE year(c.period_end) >= 2018
    GROUP BY c.doc_id, d.entity_name, c.period_end
),
complete AS (
    SELECT * FROM statements
    WHERE revenue IS NOT NULL AND cogs IS NOT NULL AND accounts_receivable IS NOT NULL
      AND inventory IS NOT NULL AND accounts_payable IS NOT NULL
      AND operating_cash_flow IS NOT NULL AND capex IS NOT NULL
),
winners AS (
    SELECT doc_id FROM (
        SELECT doc_id, row_number() OVER (PARTITION BY cik ORDER BY fetched_at DESC, doc_id DESC) AS rn
        FROM filing_documents
    ) WHERE rn = 1
)
"""

FILING_JSON_SCAN_SQL = _FACTS + "SELECT * FROM facts"

ANNUAL_FACTS_SQL = _FACTS + "SELECT * FROM annual"

LATEST_FILING_SQL = _FACTS + "SELECT * FROM latest"

TAG_PRIORITY_SQL = _FACTS + "SELECT * FROM chosen"

FACTS_TO_STATEMENTS_SQL = _FACTS + "SELECT * FROM complete"

FILINGS_STATEMENTS_LOAD_SQL = _FACTS + """
SELECT d.cik, c.company, c.period_end, c.revenue, c.cogs, c.accounts_receivable, c.inventory,
       c.accounts_payable, c.operating_cash_flow, c.capex
FROM complete c JOIN filing_documents d ON c.doc_id = d.doc_id
WHERE c.doc_id IN (SELECT doc_id FROM winners)
"""
