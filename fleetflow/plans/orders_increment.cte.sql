-- Orders inserted, updated or deleted between the table as of the week split and now.
{{orders_as_of}},
increment AS (
    SELECT coalesce(n.order_id, o.order_id) AS order_id,
           CASE WHEN o.order_id IS NULL THEN 'I' WHEN n.order_id IS NULL THEN 'D' ELSE 'U' END AS change_type,
           n.shard_db, n.shard_table, n.shop_id, n.buyer_id, n.status, n.amount, n.currency, n.province,
           n.created_at, n.updated_at, n.remark, n.coupon_code
    FROM orders_as_of o FULL OUTER JOIN current_orders n ON o.order_id = n.order_id
    WHERE o.order_id IS NULL OR n.order_id IS NULL
       OR (o.shard_db, o.shard_table, o.shop_id, o.buyer_id, o.status, o.amount, o.currency, o.province,
           o.created_at, o.updated_at, o.remark, o.coupon_code)
          IS DISTINCT FROM
          (n.shard_db, n.shard_table, n.shop_id, n.buyer_id, n.status, n.amount, n.currency, n.province,
           n.created_at, n.updated_at, n.remark, n.coupon_code)
)
