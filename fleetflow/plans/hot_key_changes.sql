WITH {{decoded_changes}},
per_shop AS (
    SELECT shop_id, count(*) AS n_changes, count(DISTINCT order_id) AS n_orders FROM changes GROUP BY shop_id
)
SELECT CAST(row_number() OVER (ORDER BY n_changes DESC, shop_id ASC NULLS LAST) AS INTEGER) AS rank,
       shop_id, n_changes, n_orders, CAST(n_changes AS DOUBLE) / (SELECT count(*) FROM changes) AS share
FROM per_shop ORDER BY n_changes DESC, shop_id ASC NULLS LAST LIMIT 10
