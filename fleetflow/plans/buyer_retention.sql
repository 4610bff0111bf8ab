-- Buyers per month of their first order and month since.
WITH {{current_orders}},
months AS (
    SELECT DISTINCT buyer_id, date_trunc('month', created_at) AS month FROM current_orders
    WHERE buyer_id IS NOT NULL AND created_at IS NOT NULL
),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY buyer_id) AS cohort FROM months),
sizes AS (SELECT cohort, count(DISTINCT buyer_id) AS n_all FROM cohorts GROUP BY cohort),
grid AS (
    SELECT cohort, n_all, unnest(range(date_diff('month', cohort, (SELECT max(month) FROM months)) + 1)) AS month_no
    FROM sizes
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, CAST(g.month_no AS INTEGER) AS month_no,
       count(c.buyer_id) AS n_buyers, count(c.buyer_id) / any_value(g.n_all) AS share
FROM grid g LEFT JOIN cohorts c ON c.cohort = g.cohort AND date_diff('month', c.cohort, c.month) = g.month_no
GROUP BY g.cohort, g.month_no
