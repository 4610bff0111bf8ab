WITH {{current_orders}}
SELECT shop_id, count(DISTINCT buyer_id) AS n_buyers, count(*) FILTER (WHERE buyer_id IS NULL) AS n_guest_orders,
       count(*) AS n_orders
FROM current_orders GROUP BY shop_id
