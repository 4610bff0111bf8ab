-- The orders table as it stood at 2026-06-08 00:00:00, from the same events as the
-- current table but with changes committed up to then only.
{{current_orders}},
last_event_as_of AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY src DESC, commit_ts DESC NULLS LAST, site DESC NULLS LAST,
                     binlog DESC NULLS LAST, pos DESC NULLS LAST, row_index DESC NULLS LAST) AS event_rank
        FROM events WHERE src = 0 OR commit_ts <= TIMESTAMP '2026-06-08 00:00:00') WHERE event_rank = 1
),
orders_as_of AS (
    SELECT order_id, shard_db, shard_table, shop_id, buyer_id, status, amount, currency,
           province, created_at, updated_at, remark, coupon_code
    FROM last_event_as_of WHERE op <> 'D'
)
