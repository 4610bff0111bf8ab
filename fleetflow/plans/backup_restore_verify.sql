WITH {{current_orders}}
SELECT order_id, shop_id, buyer_id, status, amount, currency, province, created_at, updated_at, remark, coupon_code
FROM current_orders
