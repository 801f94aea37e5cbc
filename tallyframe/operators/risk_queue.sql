-- Company review queue over deduplicated complaints in a table named `complaints`. Spark SQL.
--
-- The complaints are read once, into counts by company, product, state and month. Every company
-- figure is a sum over those counts. Shares of companies with a smaller value come from joining
-- one running count for each distinct value, so ties share their percentile.
WITH cells AS (
    SELECT company, product, state, trunc(date_received, 'MM') AS month,
           count(*) AS n, sum(1 - timely_response) AS late, count(timely_response) AS answered,
           sum(consumer_disputed) AS disputed, count(consumer_disputed) AS judged
    FROM complaints
    WHERE company IS NOT NULL
    GROUP BY ALL
),
companies AS (
    SELECT company, sum(n) AS volume, sum(late) / sum(answered) AS late_share,
           sum(disputed) / sum(judged) AS disputed_share, count(DISTINCT state) AS states
    FROM cells
    GROUP BY company
),
main_products AS (
    -- The most frequent product; of equally frequent ones the first by name, null last.
    SELECT company, min_by(product, struct(-n, product IS NULL, product)) AS product
    FROM (SELECT company, product, sum(n) AS n FROM cells GROUP BY company, product)
    GROUP BY company
),
growth AS (
    SELECT company, max(n) AS peak, max((n - earlier) / earlier) AS steepest
    FROM (
        SELECT company, n, lag(n) OVER (PARTITION BY company ORDER BY month) AS earlier
        FROM (SELECT company, month, sum(n) AS n FROM cells GROUP BY company, month)
    )
    GROUP BY company
),
volume_places AS (
    SELECT volume, sum(count(*)) OVER (ORDER BY volume) - count(*) AS smaller FROM companies GROUP BY volume
),
late_places AS (
    SELECT late_share, sum(count(*)) OVER (ORDER BY late_share) - count(*) AS smaller FROM companies GROUP BY late_share
),
scores AS (
    SELECT c.*, 100 * (0.55D * (v.smaller / others) + 0.45D * (l.smaller / others)) AS score
    FROM companies c
    JOIN volume_places v ON c.volume = v.volume
    JOIN late_places l ON c.late_share <=> l.late_share
    CROSS JOIN (SELECT greatest(count(*) - 1, 1) AS others FROM companies)
)
SELECT
    row_number() OVER (ORDER BY score DESC, volume DESC, s.company) AS risk_rank,
    s.company,
    p.product AS primary_product,
    volume AS complaint_count,
    floor(100 * late_share * 100 + 0.5D) / 100D AS untimely_rate_pct,
    floor(100 * disputed_share * 100 + 0.5D) / 100D AS dispute_rate_pct,
    states,
    peak AS peak_monthly_complaints,
    sign(coalesce(steepest, 0D)) * floor(abs(100 * coalesce(steepest, 0D)) * 100 + 0.5D) / 100D AS maximum_monthly_growth_pct,
    floor(score * 100 + 0.5D) / 100D AS risk_score
FROM scores s
JOIN main_products p ON s.company = p.company
JOIN growth g ON s.company = g.company
ORDER BY risk_rank
