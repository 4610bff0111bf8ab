WITH {{current_orders}},
first_insert AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY commit_ts NULLS FIRST, site NULLS FIRST,
                                     binlog NULLS FIRST, pos NULLS FIRST, row_index NULLS FIRST) AS rn
        FROM changes WHERE op = 'I' AND order_id IS NOT NULL) WHERE rn = 1
)
SELECT order_id, shop_id, buyer_id, status, amount, currency, province, created_at, updated_at, remark,
       CAST(NULL AS VARCHAR) AS coupon_code
FROM base
UNION ALL
SELECT order_id, shop_id, buyer_id, status, amount, currency, province, created_at, updated_at, remark, coupon_code
FROM first_insert WHERE order_id NOT IN (SELECT order_id FROM base)
