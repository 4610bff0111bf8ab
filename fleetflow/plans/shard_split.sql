WITH {{current_orders}}
SELECT order_id, 'shop_' || lpad(CAST((order_id % 64) // 8 AS VARCHAR), 2, '0') AS target_db,
       'orders_' || lpad(CAST(order_id % 64 AS VARCHAR), 4, '0') AS target_table,
       ('orders_' || lpad(CAST(order_id % 64 AS VARCHAR), 4, '0')) IS DISTINCT FROM shard_table AS moved
FROM current_orders
