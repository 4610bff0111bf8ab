WITH {{current_orders}},
before AS (SELECT DISTINCT buyer_id FROM current_orders WHERE buyer_id IS NOT NULL AND created_at < TIMESTAMP '2026-06-01 00:00:00'),
during AS (SELECT DISTINCT buyer_id FROM current_orders WHERE buyer_id IS NOT NULL
           AND created_at >= TIMESTAMP '2026-06-01 00:00:00' AND created_at < TIMESTAMP '2026-06-15 00:00:00')
SELECT buyer_id, CASE WHEN buyer_id IN (SELECT buyer_id FROM before) THEN 'returning' ELSE 'new' END AS kind
FROM during
