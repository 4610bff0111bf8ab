WITH {{current_orders}},
per_shop AS (
    SELECT shop_id, count(*) AS n_orders, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total,
           min(amount) AS amount_min, max(amount) AS amount_max,
           count(*) FILTER (WHERE upper(trim(status)) = 'CANCELLED') AS n_cancelled
    FROM current_orders GROUP BY shop_id HAVING count(*) >= 100
)
SELECT shop_id, n_orders, amount_total,
       CAST(sign(amount_total) * ((2 * abs(CAST(amount_total * 100 AS HUGEINT)) + n_orders) // (2 * n_orders)) / 100
            AS DECIMAL(38,2)) AS amount_avg,
       amount_min, amount_max, n_cancelled
FROM per_shop
