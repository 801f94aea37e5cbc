"""DuckDB statements of what the spend-audit operators return."""

_CLEAN = r"""
WITH typed AS (
    SELECT payment_id, agency, payee_name, check_amount, fiscal_year,
           CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(issue_date AS DATE) END AS issue_date,
           industry, spending_category, contract_id, department, expense_category, budget_code,
           sub_vendor, associated_prime_vendor, document_id
    FROM city_payments
),
clean AS (
    SELECT * FROM typed
    WHERE agency IS NOT NULL AND payee_name IS NOT NULL AND check_amount IS NOT NULL
      AND NOT isnan(check_amount) AND issue_date IS NOT NULL
),
flags AS (
    SELECT *,
        CAST(count(*) OVER (PARTITION BY agency, payee_name, check_amount, issue_date) > 1 AS INT)
            AS duplicate_like,
        CAST(coalesce(contains(lower(spending_category), 'contract')
                      AND (contract_id IS NULL
                           OR regexp_replace(contract_id, '^\s+|\s+$', '', 'g') IN ('', 'N/A', 'None', '<NA>')),
                      false) AS INT) AS missing_contract,
        CAST(coalesce(check_amount >= 10000 AND check_amount % 10000 <= 0.01, false) AS INT) AS round_amount,
        coalesce(expense_category, 'Unknown') AS cat,
        ln(1 + greatest(check_amount, 0)) AS x
    FROM clean
),
cat_med AS (SELECT cat, quantile_cont(x, 0.5) AS med FROM flags GROUP BY cat),
cat_mad AS (
    SELECT f.cat, quantile_cont(abs(f.x - m.med), 0.5) AS mad
    FROM flags f JOIN cat_med m USING (cat) GROUP BY f.cat
),
g_med AS (SELECT quantile_cont(x, 0.5) AS gmed FROM flags),
g_mad AS (SELECT quantile_cont(abs(x - gmed), 0.5) AS gmad FROM flags, g_med),
robust AS (
    SELECT f.payment_id,
        0.6745 * (f.x - CASE WHEN d.mad = 0 THEN g_med.gmed ELSE m.med END)
            / CASE WHEN d.mad = 0 THEN (CASE WHEN g_mad.gmad = 0 THEN 1.0 ELSE g_mad.gmad END)
                   ELSE d.mad END AS robust_z
    FROM flags f JOIN cat_med m USING (cat) JOIN cat_mad d USING (cat), g_med, g_mad
),
scored AS (
    SELECT f.*, r.robust_z, CAST(coalesce(r.robust_z > 3.5, false) AS INT) AS category_outlier
    FROM flags f JOIN robust r USING (payment_id)
),
features AS (
    SELECT payment_id,
        coalesce(ln(1 + greatest(check_amount, 0)), 0.0) AS amount_log,
        ln(1 + count(*) OVER (PARTITION BY payee_name)) AS payee_log_frequency,
        ln(1 + count(*) OVER (PARTITION BY agency)) AS agency_log_frequency,
        CAST(duplicate_like AS DOUBLE) AS duplicate_like,
        CAST(missing_contract AS DOUBLE) AS missing_contract,
        CAST(round_amount AS DOUBLE) AS round_amount,
        CAST(category_outlier AS DOUBLE) AS category_outlier
    FROM scored
),
amount_pct AS (
    SELECT payment_id,
        (rank() OVER (ORDER BY v) - 1 + (count(*) OVER (PARTITION BY v) + 1) / 2.0)
            / count(*) OVER () AS amount_pct
    FROM (SELECT payment_id, greatest(check_amount, 0) AS v FROM clean)
)
"""

PAYMENTS_CLEAN_SQL = _CLEAN + "SELECT * FROM clean"

DUPLICATE_PAYMENTS_SQL = _CLEAN + "SELECT payment_id, duplicate_like FROM flags"

MISSING_CONTRACT_SQL = _CLEAN + "SELECT payment_id, missing_contract FROM flags"

ROUND_AMOUNT_SQL = _CLEAN + "SELECT payment_id, round_amount FROM flags"

CATEGORY_OUTLIER_SQL = _CLEAN + "SELECT payment_id, robust_z, category_outlier FROM scored"

ANOMALY_FEATURES_SQL = _CLEAN + "SELECT * FROM features"

AVERAGE_RANK_PERCENTILE_SQL = _CLEAN + "SELECT * FROM amount_pct"

VENDOR_CONCENTRATION_SQL = _CLEAN + """
, pp AS (
    SELECT agency, fiscal_year, payee_name, sum(check_amount) AS amt
    FROM clean WHERE check_amount > 0 GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY agency, fiscal_year ORDER BY amt DESC, payee_name) AS rn,
           sum(amt) OVER (PARTITION BY agency, fiscal_year) AS tot
    FROM pp
)
SELECT agency, fiscal_year, count(*) AS payees, any_value(tot) AS total_amount,
       max(CASE WHEN rn = 1 THEN payee_name END) AS top_payee,
       max(CASE WHEN rn = 1 THEN amt END) / any_value(tot) AS top_share,
       sum(amt * amt) / (any_value(tot) * any_value(tot)) AS hhi
FROM ranked GROUP BY agency, fiscal_year
"""

BENFORD_FIRST_DIGIT_SQL = _CLEAN + """
, big AS (
    SELECT agency, CAST(substr(printf('%.0f', floor(check_amount)), 1, 1) AS INT) AS digit
    FROM clean WHERE check_amount >= 10
),
tot AS (SELECT agency, count(*) AS n FROM big GROUP BY agency HAVING count(*) >= 500),
cnt AS (SELECT agency, digit, count(*) AS c FROM big GROUP BY ALL),
grid AS (
    SELECT t.agency, CAST(d.digit AS INT) AS digit, t.n, coalesce(c.c, 0) AS payments
    FROM tot t CROSS JOIN range(1, 10) d(digit)
    LEFT JOIN cnt c ON c.agency = t.agency AND c.digit = d.digit
)
SELECT agency, digit, payments, payments / n AS observed_share, log10(1 + 1.0 / digit) AS expected_share,
       avg(abs(payments / n - log10(1 + 1.0 / digit))) OVER (PARTITION BY agency) AS agency_mad
FROM grid
"""

YEAR_END_SPIKE_SQL = _CLEAN + """
, agg AS (
    SELECT agency, fiscal_year,
           sum(CASE WHEN month(issue_date) = 6 THEN check_amount ELSE 0.0 END) AS june_amount,
           (sum(check_amount) - sum(CASE WHEN month(issue_date) = 6 THEN check_amount ELSE 0.0 END)) / 11.0
               AS mean_other_month
    FROM clean WHERE check_amount > 0 AND fiscal_year IS NOT NULL
    GROUP BY agency, fiscal_year
    HAVING count(DISTINCT date_trunc('month', issue_date)) >= 6
)
SELECT agency, fiscal_year, june_amount, mean_other_month,
       june_amount / nullif(mean_other_month, 0) AS ratio,
       CAST(coalesce(june_amount / nullif(mean_other_month, 0) > 2, false) AS INT) AS spike
FROM agg
"""

ROLLING_PAYEE_FREQUENCY_SQL = _CLEAN + """
SELECT p.payment_id,
       count(q.payment_id) FILTER (WHERE date_diff('day', q.issue_date, p.issue_date) BETWEEN 1 AND 7) AS prior_7,
       count(q.payment_id) FILTER (WHERE date_diff('day', q.issue_date, p.issue_date) BETWEEN 1 AND 30) AS prior_30,
       count(q.payment_id) FILTER (WHERE date_diff('day', q.issue_date, p.issue_date) BETWEEN 1 AND 90) AS prior_90
FROM clean p
LEFT JOIN clean q ON q.payee_name = p.payee_name
    AND date_diff('day', q.issue_date, p.issue_date) BETWEEN 1 AND 90
GROUP BY p.payment_id
"""

SPLIT_PURCHASES_SQL = _CLEAN + """
, small AS (SELECT * FROM clean WHERE check_amount > 0 AND check_amount < 5000),
win AS (
    SELECT p.payment_id, p.agency, p.payee_name, p.issue_date,
           count(*) AS window_payments, sum(q.check_amount::DECIMAL(38, 6))::DOUBLE AS window_amount
    FROM small p JOIN small q ON q.agency = p.agency AND q.payee_name = p.payee_name
        AND date_diff('day', q.issue_date, p.issue_date) BETWEEN 0 AND 6
    GROUP BY p.payment_id, p.agency, p.payee_name, p.issue_date
)
SELECT * FROM win WHERE window_payments >= 2 AND window_amount >= 5000
"""

PAYMENT_GROUP_PERCENTILE_SQL = _CLEAN + """
, g AS (
    SELECT payment_id, agency, coalesce(expense_category, 'Unknown') AS cat, fiscal_year,
           ln(1 + greatest(check_amount, 0)) AS amount_log
    FROM clean
)
SELECT payment_id, amount_log,
       count(*) OVER (PARTITION BY agency, cat, fiscal_year) AS group_rows,
       (rank() OVER (PARTITION BY agency, cat, fiscal_year ORDER BY amount_log) - 1
        + (count(*) OVER (PARTITION BY agency, cat, fiscal_year, amount_log) + 1) / 2.0)
           / count(*) OVER (PARTITION BY agency, cat, fiscal_year) AS group_pct
FROM g
"""

NEAR_DUPLICATE_PAYEES_SQL = _CLEAN + r"""
, names AS (
    SELECT trim(regexp_replace(upper(payee_name), '\s+', ' ', 'g')) AS name,
           count(*) AS payments, count(DISTINCT payee_name) AS spellings
    FROM clean GROUP BY 1
),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.name, b.name) AS distance,
           a.payments AS payments_a, b.payments AS payments_b
    FROM names a JOIN names b ON a.name < b.name
    WHERE length(a.name) >= 8 AND length(b.name) >= 8 AND abs(length(a.name) - length(b.name)) <= 2
)
SELECT name_a, name_b, CAST(distance AS INT) AS distance, payments_a, payments_b
FROM pairs WHERE distance BETWEEN 1 AND 2
UNION ALL
SELECT name, name, 0, payments, payments FROM names WHERE spellings > 1
"""
