WITH {{current_orders}}
SELECT order_id, shard_table, status, created_at FROM base
WHERE order_id NOT IN (SELECT order_id FROM changes WHERE order_id IS NOT NULL)
