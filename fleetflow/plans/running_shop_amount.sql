WITH {{current_orders}},
daily AS (
    SELECT shop_id, CAST(created_at AS DATE) AS day, CAST(sum(amount) AS DECIMAL(38,2)) AS day_amount
    FROM current_orders
    WHERE created_at >= TIMESTAMP '2026-06-01 00:00:00' AND created_at < TIMESTAMP '2026-06-15 00:00:00'
    GROUP BY ALL
)
SELECT shop_id, day, day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY shop_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_amount,
       (SELECT CAST(sum(d2.day_amount) AS DECIMAL(38,2)) FROM daily d2
         WHERE d2.shop_id IS NOT DISTINCT FROM daily.shop_id AND d2.day BETWEEN daily.day - 6 AND daily.day) AS sum_7d
FROM daily
