WITH {{current_orders}}
SELECT order_id, shop_id, buyer_id, status, CAST(amount * 100 AS BIGINT) AS amount_cents, currency,
       province AS region_code, created_at, updated_at, coupon_code, CAST(NULL AS VARCHAR) AS channel,
       amount IS NULL AS cast_failed
FROM current_orders
