WITH {{current_orders}},
daily AS (
    SELECT province, CAST(created_at AS DATE) AS day, count(*) AS n_orders,
           CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total
    FROM current_orders
    WHERE created_at >= TIMESTAMP '2026-06-01 00:00:00' AND created_at < TIMESTAMP '2026-06-15 00:00:00'
    GROUP BY ALL
),
with_prev AS (
    SELECT d.*, p.amount_total AS prev_amount
    FROM daily d LEFT JOIN daily p ON p.province IS NOT DISTINCT FROM d.province AND p.day = d.day - 1
),
scaled AS (
    SELECT *, CAST((amount_total - prev_amount) * 1000000 AS HUGEINT) AS num, CAST(prev_amount * 100 AS HUGEINT) AS den
    FROM with_prev
)
SELECT province, day, n_orders, amount_total, prev_amount,
       CASE WHEN den IS NOT NULL AND den <> 0 THEN
            CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) / 100 AS DECIMAL(38,2))
       END AS change_pct
FROM scaled
