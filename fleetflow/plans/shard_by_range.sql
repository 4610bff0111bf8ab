-- 64 ranges of the current orders by shop and order id, as even as possible.
WITH {{current_orders}},
placed AS (
    SELECT shop_id, order_id, CAST((row_number() OVER by_shop - 1) * 64 // count(*) OVER () AS INTEGER) AS shard_no,
           row_number() OVER by_shop AS position
    FROM current_orders WINDOW by_shop AS (ORDER BY shop_id NULLS FIRST, order_id)
)
SELECT shard_no, max(shop_id) FILTER (WHERE is_first) AS first_shop_id,
       max(order_id) FILTER (WHERE is_first) AS first_order_id,
       max(shop_id) FILTER (WHERE is_last) AS last_shop_id,
       max(order_id) FILTER (WHERE is_last) AS last_order_id,
       count(*) AS n_rows, count(DISTINCT coalesce(shop_id, -1)) AS n_shops
FROM (SELECT *, position = min(position) OVER (PARTITION BY shard_no) AS is_first,
             position = max(position) OVER (PARTITION BY shard_no) AS is_last FROM placed)
GROUP BY shard_no
