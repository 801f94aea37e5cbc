"""DuckDB statements of what the temporal split and invoice features return."""

from .receivables import NUMERIC_FEATURES

_SPLIT = """
WITH dates AS (SELECT DISTINCT invoice_date AS d FROM receivable_invoices),
nd AS (SELECT count(*) AS n FROM dates),
cut AS (
    SELECT d AS cutoff FROM (SELECT d, row_number() OVER (ORDER BY d) - 1 AS i FROM dates), nd
    WHERE i = greatest(1, floor(n * 0.8))
),
split AS (
    SELECT r.*, CASE WHEN r.invoice_date < c.cutoff THEN 'train' ELSE 'test' END AS split,
           c.cutoff AS cutoff_date
    FROM receivable_invoices r, cut c
)
"""

TEMPORAL_SPLIT_SQL = _SPLIT + "SELECT invoice_id, invoice_date, split, cutoff_date FROM split"

_STATS = ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS s_{c}"
    for c in NUMERIC_FEATURES
)
_NUMERIC_ROWS = "\nUNION ALL\n".join(
    f"SELECT invoice_id, split, '{c}' AS feature, ({c} - m_{c}) / s_{c} AS value FROM split, stats"
    for c in NUMERIC_FEATURES
)

INVOICE_FEATURES_SQL = (
    _SPLIT
    + f""", stats AS (SELECT {_STATS} FROM split WHERE split = 'train'),
levels AS (SELECT DISTINCT segment AS level FROM split WHERE split = 'train' AND segment IS NOT NULL)
{_NUMERIC_ROWS}
UNION ALL
SELECT invoice_id, split, 'segment=' || level AS feature,
       CASE WHEN segment = level THEN 1.0 ELSE 0.0 END AS value
FROM split, levels
"""
)


INVOICE_HISTORY_SQL = """
WITH inv AS (SELECT DISTINCT * FROM receivable_invoices)
SELECT i.invoice_id, i.customer_id, i.invoice_date, count(e.invoice_id) AS prior_invoices,
       count(e.invoice_id) FILTER (WHERE e.due_date + 30 < i.invoice_date) AS known_outcomes,
       avg(e.late_30) FILTER (WHERE e.due_date + 30 < i.invoice_date) AS known_late_rate,
       coalesce(sum(e.amount) FILTER (WHERE e.due_date + 30 >= i.invoice_date), 0) AS pending_amount,
       i.amount / nullif(avg(e.amount), 0) AS relative_amount,
       coalesce(i.invoice_date - min(e.invoice_date), 0) AS customer_days
FROM inv i LEFT JOIN inv e ON e.customer_id = i.customer_id AND e.invoice_date < i.invoice_date
GROUP BY i.invoice_id, i.customer_id, i.invoice_date, i.amount
"""
