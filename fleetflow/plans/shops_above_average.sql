WITH {{current_orders}},
per_shop AS (SELECT shop_id, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total FROM current_orders GROUP BY shop_id)
SELECT shop_id, amount_total,
       CAST(amount_total AS DOUBLE) / CAST((SELECT sum(amount_total) FROM per_shop) AS DOUBLE) AS share
FROM per_shop
WHERE amount_total * (SELECT count(*) FROM per_shop) > (SELECT sum(amount_total) FROM per_shop)
