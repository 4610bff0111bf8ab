WITH {{current_orders}}
SELECT order_id, shop_id, buyer_id,
       CASE WHEN upper(trim(status)) = 'CREATED' AND created_at < TIMESTAMP '2026-06-08 00:00:00'
            THEN 'CANCELLED' ELSE status END AS status,
       amount, currency, province, created_at, updated_at,
       CASE WHEN upper(trim(status)) = 'CREATED' AND created_at < TIMESTAMP '2026-06-08 00:00:00'
            THEN 'auto-cancel, was ' || status ELSE remark END AS remark,
       coupon_code
FROM current_orders
