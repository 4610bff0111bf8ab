WITH {{current_orders}}
SELECT order_id, status, amount, created_at FROM current_orders
WHERE NOT coalesce(status = 'CANCELLED' AND created_at < TIMESTAMP '2026-01-01 00:00:00', false)
