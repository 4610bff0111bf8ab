WITH {{orders_increment}}
SELECT order_id, change_type, shop_id, buyer_id, status, amount, currency, province, created_at,
       updated_at, remark, coupon_code
FROM increment
