WITH {{current_orders}}
SELECT CAST(created_at AS DATE) AS day, status, count(*) AS n_orders,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total
FROM current_orders
WHERE shop_id = 10001 AND created_at >= TIMESTAMP '2026-06-01 00:00:00' AND created_at < TIMESTAMP '2026-06-15 00:00:00'
GROUP BY ALL
