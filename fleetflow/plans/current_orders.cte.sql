-- The initial copy reduced to one row per order, and the current table after all changes.
{{decoded_changes}},
base AS (
    SELECT * EXCLUDE (copy_rank) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY updated_at DESC, shard_table ASC) AS copy_rank
        FROM order_snapshot) WHERE copy_rank = 1
),
events AS (
    SELECT order_id, shard_db, shard_table, shop_id, buyer_id, status, amount, currency,
           province, created_at, updated_at, remark, CAST(NULL AS VARCHAR) AS coupon_code,
           0 AS src, copied_at AS event_ts, CAST(NULL AS TIMESTAMP) AS commit_ts,
           CAST(NULL AS VARCHAR) AS site, CAST(NULL AS VARCHAR) AS binlog,
           CAST(NULL AS BIGINT) AS pos, CAST(NULL AS INTEGER) AS row_index, 'B' AS op
    FROM base
    UNION ALL
    SELECT order_id, db_name, table_name, shop_id, buyer_id, status, amount, currency,
           province, created_at, updated_at, remark, coupon_code,
           1, commit_ts, commit_ts, site, binlog, pos, row_index, op
    FROM changes WHERE order_id IS NOT NULL
),
last_event AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY src DESC, commit_ts DESC NULLS LAST, site DESC NULLS LAST,
                     binlog DESC NULLS LAST, pos DESC NULLS LAST, row_index DESC NULLS LAST) AS event_rank
        FROM events) WHERE event_rank = 1
),
current_orders AS (
    SELECT order_id, shard_db, shard_table, shop_id, buyer_id, status, amount, currency,
           province, created_at, updated_at, remark, coupon_code
    FROM last_event WHERE op <> 'D'
)
