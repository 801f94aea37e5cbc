"""DuckDB statements of what the working-capital operators return."""

_METRICS = r"""
WITH s AS (SELECT * FROM annual_statements),
bal AS (
    SELECT *,
        (accounts_receivable + coalesce(lag(accounts_receivable) OVER w, accounts_receivable)) / 2.0
            AS avg_accounts_receivable,
        (inventory + coalesce(lag(inventory) OVER w, inventory)) / 2.0 AS avg_inventory,
        (accounts_payable + coalesce(lag(accounts_payable) OVER w, accounts_payable)) / 2.0
            AS avg_accounts_payable
    FROM s
    WINDOW w AS (PARTITION BY company ORDER BY period_end)
),
cyc0 AS (
    SELECT *,
        avg_accounts_receivable / nullif(revenue, 0) * 365.0 AS dso,
        avg_inventory / nullif(cogs, 0) * 365.0 AS dio,
        avg_accounts_payable / nullif(cogs, 0) * 365.0 AS dpo
    FROM bal
),
cyc AS (
    SELECT *, dso + dio - dpo AS ccc, operating_cash_flow - capex AS free_cash_flow,
        last_value(revenue IGNORE NULLS) OVER (PARTITION BY company ORDER BY period_end
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rev_filled
    FROM cyc0
),
chg0 AS (
    SELECT *,
        (rev_filled / nullif(lag(rev_filled) OVER w, 0) - 1.0) * 100.0 AS revenue_growth_pct,
        ccc - lag(ccc) OVER w AS ccc_change_days
    FROM cyc
    WINDOW w AS (PARTITION BY company ORDER BY period_end)
),
metrics AS (
    SELECT company, period_end, revenue, cogs, accounts_receivable, inventory, accounts_payable,
           operating_cash_flow, capex, avg_accounts_receivable, avg_inventory, avg_accounts_payable,
           dso, dio, dpo, ccc, free_cash_flow, revenue_growth_pct, ccc_change_days,
           ccc_change_days / 365.0 * revenue AS cash_effect
    FROM chg0
),
latest AS (
    SELECT company, period_end, ccc, ccc_change_days, revenue_growth_pct, cash_effect
    FROM (
        SELECT *, row_number() OVER (PARTITION BY company ORDER BY period_end DESC) AS rn
        FROM metrics
        WHERE revenue_growth_pct IS NOT NULL AND ccc_change_days IS NOT NULL
    ) WHERE rn = 1
)
"""

AVERAGE_BALANCES_SQL = _METRICS + """
SELECT company, period_end, revenue, cogs, accounts_receivable, inventory, accounts_payable,
       operating_cash_flow, capex, avg_accounts_receivable, avg_inventory, avg_accounts_payable
FROM metrics
"""

CASH_CYCLE_RATIOS_SQL = _METRICS + "SELECT company, period_end, dso, dio, dpo, ccc, free_cash_flow FROM metrics"

PERIOD_CHANGES_SQL = _METRICS + """
SELECT company, period_end, revenue_growth_pct, ccc_change_days, cash_effect FROM metrics
"""

COMPANY_METRICS_SQL = _METRICS + "SELECT * FROM metrics"

LATEST_COMPARABLE_SQL = _METRICS + "SELECT * FROM latest"

WORKING_CAPITAL_SUMMARY_SQL = _METRICS + """
SELECT
    (SELECT count(*) FROM annual_statements) AS sample_rows,
    (SELECT count(DISTINCT company) FROM annual_statements) AS companies,
    (SELECT count(*) FROM metrics WHERE revenue_growth_pct IS NOT NULL
                                    AND ccc_change_days IS NOT NULL) AS comparable_observations,
    CAST(year(w.period_end) AS INT) AS latest_year,
    w.company AS largest_deterioration_company,
    sign(w.ccc_change_days) * floor(abs(w.ccc_change_days) * 100 + 0.5) / 100 AS largest_ccc_change_days,
    sign(w.cash_effect) * floor(abs(w.cash_effect) * 100 + 0.5) / 100 AS approximate_cash_effect_usd,
    (SELECT sign(m) * floor(abs(m) * 100 + 0.5) / 100
       FROM (SELECT quantile_cont(ccc, 0.5) AS m FROM latest)) AS median_latest_ccc_days
FROM (SELECT * FROM latest ORDER BY ccc_change_days DESC, company LIMIT 1) w
"""

PEER_MEDIAN_CYCLE_SQL = _METRICS + """
, peers AS (
    SELECT CAST(year(period_end) AS INT) AS fiscal_year, count(*) AS peer_companies,
           quantile_cont(ccc, 0.5) AS peer_median_ccc
    FROM metrics WHERE ccc IS NOT NULL GROUP BY 1
)
SELECT m.company, m.period_end, p.fiscal_year, m.ccc, p.peer_companies, p.peer_median_ccc,
       m.ccc - p.peer_median_ccc AS gap_days
FROM metrics m JOIN peers p ON CAST(year(m.period_end) AS INT) = p.fiscal_year
WHERE m.ccc IS NOT NULL
"""

DETERIORATION_STREAKS_SQL = _METRICS + """
, flagged AS (
    SELECT company, period_end, cash_effect,
           coalesce(ccc_change_days > 0, false) AS worse,
           sum(CASE WHEN coalesce(ccc_change_days > 0, false) THEN 0 ELSE 1 END)
               OVER (PARTITION BY company ORDER BY period_end
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM metrics
),
runs AS (
    SELECT company, run, count(*) AS len, sum(cash_effect) AS cash
    FROM flagged WHERE worse GROUP BY company, run
),
last_row AS (
    SELECT company, period_end AS latest_period_end, worse, run
    FROM (SELECT *, row_number() OVER (PARTITION BY company ORDER BY period_end DESC) AS rn
          FROM flagged) WHERE rn = 1
)
SELECT l.company, l.latest_period_end,
       CAST(coalesce((SELECT max(len) FROM runs r WHERE r.company = l.company), 0) AS INT)
           AS longest_streak,
       CAST(CASE WHEN l.worse THEN (SELECT len FROM runs r WHERE r.company = l.company
                                     AND r.run = l.run) ELSE 0 END AS INT) AS current_streak,
       CASE WHEN l.worse THEN (SELECT cash FROM runs r WHERE r.company = l.company
                                AND r.run = l.run) ELSE 0.0 END AS released_cash
FROM last_row l
"""

ALIGN_STATEMENTS_SQL = """
WITH labels(metric, statement, label, priority) AS (
    VALUES
    ('revenue', 'income', 'TotalRevenue', 1), ('revenue', 'income', 'OperatingRevenue', 2),
    ('cogs', 'income', 'CostOfRevenue', 1), ('cogs', 'income', 'ReconciledCostOfRevenue', 2),
    ('accounts_receivable', 'balance', 'AccountsReceivable', 1),
    ('accounts_receivable', 'balance', 'Receivables', 2),
    ('accounts_receivable', 'balance', 'GrossAccountsReceivable', 3),
    ('inventory', 'balance', 'Inventory', 1), ('inventory', 'balance', 'FinishedGoods', 2),
    ('accounts_payable', 'balance', 'AccountsPayable', 1),
    ('accounts_payable', 'balance', 'Payables', 2),
    ('accounts_payable', 'balance', 'PayablesAndAccruedExpenses', 3),
    ('operating_cash_flow', 'cashflow', 'OperatingCashFlow', 1),
    ('operating_cash_flow', 'cashflow', 'TotalCashFromOperatingActivities', 2),
    ('capex', 'cashflow', 'CapitalExpenditure', 1), ('capex', 'cashflow', 'CapitalExpenditures', 2)
),
items AS (
    SELECT l.company, l.period_end, p.metric, arg_min(l.value, p.priority) AS value
    FROM statement_lines l JOIN labels p ON l.statement = p.statement AND l.label = p.label
    WHERE l.value IS NOT NULL AND NOT isnan(l.value)
    GROUP BY ALL
),
complete AS (
    SELECT company, period_end FROM statement_lines
    WHERE statement IN ('income', 'balance', 'cashflow')
    GROUP BY ALL HAVING count(DISTINCT statement) = 3
),
wide AS (
    SELECT company, period_end,
        max(CASE WHEN metric = 'revenue' THEN value END) AS revenue,
        max(CASE WHEN metric = 'cogs' THEN value END) AS cogs,
        max(CASE WHEN metric = 'accounts_receivable' THEN value END) AS accounts_receivable,
        max(CASE WHEN metric = 'inventory' THEN value END) AS inventory,
        max(CASE WHEN metric = 'accounts_payable' THEN value END) AS accounts_payable,
        max(CASE WHEN metric = 'operating_cash_flow' THEN value END) AS operating_cash_flow,
        abs(max(CASE WHEN metric = 'capex' THEN value END)) AS capex
    FROM items GROUP BY ALL
)
SELECT w.* FROM wide w JOIN complete c USING (company, period_end)
WHERE revenue IS NOT NULL AND cogs IS NOT NULL AND accounts_receivable IS NOT NULL
  AND inventory IS NOT NULL AND accounts_payable IS NOT NULL
  AND operating_cash_flow IS NOT NULL AND capex IS NOT NULL
"""


RELEASABLE_CASH_SQL = _METRICS + """
, usable AS (
    SELECT m.company, m.period_end, m.dso, m.dio, s.revenue, s.cogs,
           row_number() OVER (PARTITION BY m.company ORDER BY m.period_end DESC) AS age
    FROM metrics m JOIN annual_statements s ON m.company = s.company AND m.period_end = s.period_end
    WHERE s.revenue > 0 AND s.cogs > 0 AND m.dso IS NOT NULL AND m.dio IS NOT NULL
), own AS (
    SELECT company, median(dso) AS dso, median(dio) AS dio FROM usable WHERE age <= 3 GROUP BY company
), peer AS (
    SELECT year(period_end) AS y, median(dso) AS dso, median(dio) AS dio FROM usable GROUP BY y
), targets AS (
    SELECT u.*, 'own_median' AS scenario, o.dso AS target_dso, o.dio AS target_dio
    FROM usable u JOIN own o ON u.company = o.company WHERE age = 1
    UNION ALL
    SELECT u.*, 'peer_median', p.dso, p.dio FROM usable u JOIN peer p ON year(u.period_end) = p.y WHERE age = 1
    UNION ALL
    SELECT u.*, 'five_days', greatest(dso - 5, 0), greatest(dio - 5, 0) FROM usable u WHERE age = 1
), cash AS (
    SELECT company, period_end, scenario, target_dso, target_dio,
           greatest(dso - target_dso, 0) / 365 * revenue AS receivables_cash,
           greatest(dio - target_dio, 0) / 365 * cogs AS inventory_cash
    FROM targets
)
SELECT *, receivables_cash + inventory_cash AS releasable_cash FROM cash
"""
