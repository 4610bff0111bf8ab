WITH {{current_orders}},
j AS (
    SELECT coalesce(s.order_id, t.order_id) AS order_id, s.order_id IS NOT NULL AS in_s, t.order_id IS NOT NULL AS in_t,
           list_filter([
             CASE WHEN s.shop_id IS DISTINCT FROM t.shop_id THEN 'shop_id' END,
             CASE WHEN s.buyer_id IS DISTINCT FROM t.buyer_id THEN 'buyer_id' END,
             CASE WHEN s.status IS DISTINCT FROM t.status THEN 'status' END,
             CASE WHEN s.amount IS DISTINCT FROM t.amount THEN 'amount' END,
             CASE WHEN s.currency IS DISTINCT FROM t.currency THEN 'currency' END,
             CASE WHEN s.province IS DISTINCT FROM t.province THEN 'province' END,
             CASE WHEN s.created_at IS DISTINCT FROM t.created_at THEN 'created_at' END,
             CASE WHEN s.updated_at IS DISTINCT FROM t.updated_at THEN 'updated_at' END,
             CASE WHEN s.remark IS DISTINCT FROM t.remark THEN 'remark' END], lambda x: x IS NOT NULL) AS cols
    FROM base s FULL OUTER JOIN current_orders t ON s.order_id = t.order_id
)
SELECT order_id,
       CASE WHEN in_s AND NOT in_t THEN 'missing' WHEN in_t AND NOT in_s THEN 'extra' ELSE 'changed' END AS diff_type,
       CASE WHEN in_s AND in_t THEN cols ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j WHERE NOT (in_s AND in_t) OR len(cols) > 0
