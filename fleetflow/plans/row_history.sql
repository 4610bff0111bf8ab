WITH {{current_orders}},
ordered AS (
    SELECT *, lead(event_ts) OVER w AS valid_to
    FROM events
    WINDOW w AS (PARTITION BY order_id ORDER BY src, commit_ts NULLS FIRST, site NULLS FIRST,
                 binlog NULLS FIRST, pos NULLS FIRST, row_index NULLS FIRST)
)
SELECT order_id,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY src, commit_ts NULLS FIRST, site NULLS FIRST,
                               binlog NULLS FIRST, pos NULLS FIRST, row_index NULLS FIRST) AS INTEGER) AS version_no,
       event_ts AS valid_from, valid_to, valid_to IS NULL AS is_current,
       shop_id, buyer_id, status, amount, currency, province, created_at, updated_at, remark
FROM ordered WHERE op <> 'D'
