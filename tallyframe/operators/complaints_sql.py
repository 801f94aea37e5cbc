"""DuckDB statements of what the complaint-risk operators return.

Each constant is a complete query over the raw ``bank_complaints`` table and
states one operator's result independently of Spark; the tests compare them.
"""

# Cleaned and deduplicated complaints, first row per id in stored order.
_CLEAN = r"""
WITH raw AS (
    SELECT *, row_number() OVER () AS table_row FROM bank_complaints
),
cleaned AS (
    SELECT
        regexp_replace(complaint_id, '\.0$', '') AS complaint_id,
        CASE
            WHEN regexp_full_match(date_received, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(date_received, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
                THEN CAST(try_strptime(substr(date_received, 1, 6) || '20' || substr(date_received, 7, 2),
                                       '%m/%d/%Y') AS DATE)
        END AS date_received,
        product, issue, company, state,
        CASE lower(regexp_replace(timely_response, '^\s+|\s+$', '', 'g'))
            WHEN 'yes' THEN 1 WHEN 'no' THEN 0 ELSE 1 END AS timely_response,
        CASE lower(regexp_replace(consumer_disputed, '^\s+|\s+$', '', 'g'))
            WHEN 'yes' THEN 1 WHEN 'no' THEN 0 ELSE 0 END AS consumer_disputed,
        table_row
    FROM raw
),
kept AS (
    SELECT * FROM cleaned
    WHERE date_received IS NOT NULL AND complaint_id IS NOT NULL
      AND company IS NOT NULL AND length(company) > 0
),
complaints AS (
    SELECT complaint_id, date_received, product, issue, company, state,
           timely_response, consumer_disputed
    FROM (
        SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY table_row) AS first_rank
        FROM kept
    ) WHERE first_rank = 1
),
monthly AS (
    SELECT company, CAST(date_trunc('month', date_received) AS DATE) AS complaint_month,
           count(*) AS monthly_complaints,
           avg(1 - timely_response) AS monthly_untimely_rate
    FROM complaints
    GROUP BY ALL
),
trend AS (
    SELECT *,
           lag(monthly_complaints) OVER (PARTITION BY company ORDER BY complaint_month)
               AS prior_month_complaints,
           avg(monthly_complaints) OVER (PARTITION BY company ORDER BY complaint_month
                                         ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
               AS complaints_3m_average
    FROM monthly
),
product_ranking AS (
    SELECT company, product, count(*) AS product_complaints,
           CAST(row_number() OVER (PARTITION BY company
                                   ORDER BY count(*) DESC, product ASC NULLS LAST) AS INT) AS product_rank
    FROM complaints
    GROUP BY company, product
),
rollup AS (
    SELECT c.company,
           (SELECT p.product FROM product_ranking p
             WHERE p.company = c.company AND p.product_rank = 1) AS primary_product,
           count(*) AS complaint_count,
           avg(1 - timely_response) AS untimely_rate,
           avg(CAST(consumer_disputed AS DOUBLE)) AS dispute_rate,
           count(DISTINCT state) AS states,
           (SELECT max(monthly_complaints) FROM trend t WHERE t.company = c.company)
               AS peak_monthly_complaints,
           (SELECT max(CASE WHEN prior_month_complaints > 0
                            THEN (monthly_complaints - prior_month_complaints)
                                 / CAST(prior_month_complaints AS DOUBLE) END)
              FROM trend t WHERE t.company = c.company) AS maximum_monthly_growth
    FROM complaints c
    GROUP BY c.company
),
scored AS (
    SELECT company, complaint_count, untimely_rate,
           percent_rank() OVER (ORDER BY complaint_count) AS volume_percentile,
           percent_rank() OVER (ORDER BY untimely_rate) AS untimely_percentile,
           100 * (0.55 * percent_rank() OVER (ORDER BY complaint_count)
                + 0.45 * percent_rank() OVER (ORDER BY untimely_rate)) AS risk_score
    FROM rollup
),
queue AS (
    SELECT
        CAST(row_number() OVER (ORDER BY s.risk_score DESC, r.complaint_count DESC, r.company) AS INT)
            AS risk_rank,
        r.company, r.primary_product, r.complaint_count,
        sign(100 * r.untimely_rate) * floor(abs(100 * r.untimely_rate) * 100 + 0.5) / 100
            AS untimely_rate_pct,
        sign(100 * r.dispute_rate) * floor(abs(100 * r.dispute_rate) * 100 + 0.5) / 100
            AS dispute_rate_pct,
        r.states, r.peak_monthly_complaints,
        sign(100 * coalesce(r.maximum_monthly_growth, 0.0))
            * floor(abs(100 * coalesce(r.maximum_monthly_growth, 0.0)) * 100 + 0.5) / 100
            AS maximum_monthly_growth_pct,
        sign(s.risk_score) * floor(abs(s.risk_score) * 100 + 0.5) / 100 AS risk_score
    FROM rollup r JOIN scored s USING (company)
)
"""

COMPLAINTS_CONFORM_SQL = """
SELECT complaint_id, date_received, product, issue, company, state,
       timely_response, consumer_disputed
FROM bank_complaints
"""

COMPLAINTS_CLEAN_SQL = _CLEAN + """
SELECT complaint_id, date_received, product, issue, company, state,
       timely_response, consumer_disputed
FROM kept
"""

COMPLAINTS_DEDUPE_SQL = _CLEAN + "SELECT * FROM complaints"

MONTHLY_COMPLAINTS_SQL = _CLEAN + "SELECT * FROM monthly"

MONTHLY_TREND_SQL = _CLEAN + "SELECT * FROM trend"

PRODUCT_RANKING_SQL = _CLEAN + "SELECT * FROM product_ranking"

COMPANY_ROLLUP_SQL = _CLEAN + "SELECT * FROM rollup"

PERCENTILE_RISK_SCORE_SQL = _CLEAN + "SELECT * FROM scored"

RISK_QUEUE_SQL = _CLEAN + "SELECT * FROM queue ORDER BY risk_rank"

COMPLAINT_SUMMARY_SQL = _CLEAN + """
SELECT
    (SELECT count(*) FROM complaints) AS complaints,
    (SELECT count(DISTINCT company) FROM complaints) AS companies,
    (SELECT count(DISTINCT product) FROM complaints) AS products,
    q.company AS top_risk_company,
    q.risk_score AS top_risk_score,
    q.complaint_count AS top_company_complaints,
    q.untimely_rate_pct AS top_company_untimely_rate_pct
FROM (SELECT 1) AS one
LEFT JOIN queue q ON q.risk_rank = 1
"""

COMPLAINT_GROUPING_TOTALS_SQL = _CLEAN + """
SELECT CASE grouping(product, state) WHEN 0 THEN 'detail' WHEN 1 THEN 'product' ELSE 'total' END AS level,
       product, state, count(*) AS complaints,
       CAST(sum(CASE WHEN timely_response = 0 THEN 1 ELSE 0 END) AS BIGINT) AS untimely
FROM complaints GROUP BY ROLLUP (product, state)
"""

MIX_ADJUSTED_UNTIMELY_SQL = _CLEAN + """
, rated AS (
    SELECT company, timely_response = 0 AS late, avg(CASE WHEN timely_response = 0 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY product) AS rate
    FROM complaints
)
SELECT company, count(*) AS complaints, count(*) FILTER (late) AS untimely, sum(rate) AS expected_untimely,
       count(*) FILTER (late) / nullif(sum(rate), 0) AS ratio
FROM rated GROUP BY company
"""

_WINDOWED = _CLEAN + """
, latest AS (SELECT max(complaint_month) AS m FROM monthly),
aged AS (
    SELECT monthly.*, latest.m AS as_of_month,
           (year(latest.m) * 12 + month(latest.m)) - (year(complaint_month) * 12 + month(complaint_month)) AS age
    FROM monthly, latest
)
"""

COMPLAINT_ACCELERATION_SQL = _WINDOWED + """
SELECT company, as_of_month,
       sum(CASE WHEN age < 3 THEN monthly_complaints ELSE 0 END) / 3.0 AS avg_3m,
       sum(monthly_complaints) / 12.0 AS avg_12m,
       (sum(CASE WHEN age < 3 THEN monthly_complaints ELSE 0 END) / 3.0) / (sum(monthly_complaints) / 12.0)
           AS acceleration,
       CAST(count(*) AS INT) AS active_months_12
FROM aged WHERE age < 12 GROUP BY company, as_of_month
"""

COMPLAINT_RISK_FOUR_PART_SQL = _WINDOWED + """
, untimely AS (
    SELECT company, CAST(date_trunc('month', date_received) AS DATE) AS complaint_month,
           sum(1 - timely_response) AS u
    FROM complaints GROUP BY ALL
),
parts AS (
    SELECT a.company,
           CAST(sum(CASE WHEN age < 3 THEN monthly_complaints ELSE 0 END) AS BIGINT) AS recent,
           (sum(CASE WHEN age < 3 THEN monthly_complaints ELSE 0 END) / 3.0) / (sum(monthly_complaints) / 12.0)
               AS acceleration,
           CASE WHEN sum(CASE WHEN age < 3 THEN monthly_complaints ELSE 0 END) = 0 THEN 0.0
                ELSE sum(CASE WHEN age < 3 THEN u ELSE 0 END)
                     / sum(CASE WHEN age < 3 THEN monthly_complaints ELSE 0 END) END AS untimely,
           CAST(count(*) FILTER (WHERE age < 3) = 3 AS INT) AS persistence
    FROM aged a JOIN untimely t USING (company, complaint_month)
    WHERE age < 12 GROUP BY a.company
),
four_scored AS (
    SELECT *, 25.0 * (percent_rank() OVER (ORDER BY recent) + percent_rank() OVER (ORDER BY acceleration)
                    + percent_rank() OVER (ORDER BY untimely) + percent_rank() OVER (ORDER BY persistence)) AS score
    FROM parts
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, company) AS INT) AS rank, company, recent, acceleration,
       untimely, persistence, score
FROM four_scored
"""

ROUTING_DELAY_SQL = r"""
WITH raw AS (SELECT *, row_number() OVER () AS table_row FROM bank_complaints),
typed AS (
    SELECT regexp_replace(complaint_id, '\.0$', '') AS complaint_id, company, table_row,
        CASE WHEN regexp_full_match(date_received, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(date_received, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(date_received, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
                 THEN CAST(try_strptime(substr(date_received, 1, 6) || '20' || substr(date_received, 7, 2),
                                        '%m/%d/%Y') AS DATE) END AS received,
        CASE WHEN regexp_full_match(date_sent_to_company, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(date_sent_to_company, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(date_sent_to_company, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
                 THEN CAST(try_strptime(substr(date_sent_to_company, 1, 6) || '20'
                                        || substr(date_sent_to_company, 7, 2), '%m/%d/%Y') AS DATE) END AS sent
    FROM raw
),
kept AS (
    SELECT * FROM typed
    WHERE received IS NOT NULL AND complaint_id IS NOT NULL AND company IS NOT NULL AND length(company) > 0
),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY complaint_id ORDER BY table_row) AS rn FROM kept)
    WHERE rn = 1
),
delays AS (SELECT company, CAST(date_diff('day', received, sent) AS DOUBLE) AS d FROM firsts WHERE sent IS NOT NULL)
SELECT company, count(*) AS complaints, quantile_cont(d, 0.5) AS median_delay, quantile_cont(d, 0.9) AS p90_delay
FROM delays WHERE d >= 0 GROUP BY company
"""


def _date_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}') "
        f"THEN CAST(try_strptime(substr({c}, 1, 6) || '20' || substr({c}, 7, 2), '%m/%d/%Y') AS DATE) END"
    )


_EXPORT_COLUMNS = [
    "complaint_id", "date_received", "product", "sub_product", "issue", "sub_issue",
    "consumer_complaint_narrative", "company", "state", "zip_code", "tags",
    "consumer_consent_provided", "submitted_via", "date_sent_to_company",
    "company_response_to_consumer", "timely_response", "consumer_disputed",
]

COMPLAINT_QUALITY_REPORT_SQL = (
    "WITH r AS (SELECT count(*) AS n FROM bank_complaints)\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'null' AS check_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL OR regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '') AS violations, "
        f"(SELECT n FROM r) AS rows FROM bank_complaints"
        for c in _EXPORT_COLUMNS
    )
    + "\nUNION ALL\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'unparsable date', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL "
        f"AND ({_date_sql(c)}) IS NULL), "
        f"(SELECT n FROM r) FROM bank_complaints"
        for c in ["date_received", "date_sent_to_company"]
    )
    + f"""
UNION ALL
SELECT 'sent before received', '*', count(*) FILTER (WHERE ({_date_sql('date_sent_to_company')})
        < ({_date_sql('date_received')})), (SELECT n FROM r) FROM bank_complaints
UNION ALL
SELECT 'repeated id', 'complaint_id',
       count(regexp_replace(complaint_id, '\\.0$', '')) - count(DISTINCT regexp_replace(complaint_id, '\\.0$', '')),
       (SELECT n FROM r) FROM bank_complaints
UNION ALL
SELECT 'exact repeat', '*', (SELECT n FROM r) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_complaints)),
       (SELECT n FROM r)
"""
)


COMPLAINT_GROWTH_DRIVERS_SQL = _CLEAN + """
, aged AS (
    SELECT product, issue,
           date_diff('month', date_trunc('month', date_received),
                     (SELECT max(date_trunc('month', date_received)) FROM complaints)) AS age
    FROM complaints
), counted AS (
    SELECT product, issue, count(*) FILTER (WHERE age < 12) AS recent,
           count(*) FILTER (WHERE age >= 12) AS earlier, count(*) FILTER (WHERE age < 3) AS latest
    FROM aged WHERE age < 24 GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY recent - earlier DESC, recent DESC, product ASC NULLS LAST, issue ASC NULLS LAST) AS driver_rank,
       product, issue, recent, earlier, recent - earlier AS change,
       100.0 * (recent / nullif(sum(recent) OVER (), 0) - earlier / nullif(sum(earlier) OVER (), 0)) AS mix_shift_points,
       (latest / 3.0) / nullif(recent / 12.0, 0) AS acceleration
FROM counted
"""
