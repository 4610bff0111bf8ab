-- Changes that don't fit the state in which the order was just before.
WITH {{current_orders}},
chain AS (
    SELECT m.server_id, m.binlog, m.pos, m.row_index, TRY_CAST(m.img->>'order_id' AS BIGINT) AS order_id,
           CASE m.type WHEN 'INSERT' THEN 'I' WHEN 'UPDATE' THEN 'U' ELSE 'D' END AS op,
           epoch_ms(m.es) AS commit_ts, m.site, m.img, m.j->'old'->m.row_index AS old_values,
           1 AS src, CAST(NULL AS TIMESTAMP) AS copied_at
    FROM msg_rows m WHERE TRY_CAST(m.img->>'order_id' AS BIGINT) IS NOT NULL
    UNION ALL
    SELECT NULL, NULL, NULL, NULL, order_id, 'B', NULL, NULL,
           json_object('order_id', CAST(order_id AS VARCHAR), 'shop_id', CAST(shop_id AS VARCHAR),
                       'buyer_id', CAST(buyer_id AS VARCHAR), 'status', status, 'amount', CAST(amount AS VARCHAR),
                       'currency', currency, 'province', province,
                       'created_at', strftime(created_at, '%Y-%m-%d %H:%M:%S'),
                       'updated_at', strftime(updated_at, '%Y-%m-%d %H:%M:%S'), 'remark', remark),
           NULL, 0, copied_at
    FROM base
),
linked AS (
    SELECT *, lag(op) OVER w AS prev_op, lag(img) OVER w AS prev_img, lag(commit_ts) OVER w AS prev_commit_ts,
           lag(copied_at) OVER w AS prev_copied_at
    FROM chain
    WINDOW w AS (PARTITION BY order_id ORDER BY src, commit_ts NULLS FIRST, site NULLS FIRST,
                 binlog NULLS FIRST, pos NULLS FIRST, row_index NULLS FIRST)
),
judged AS (
    SELECT *, coalesce(prev_op <> 'D', false) AS live,
           CASE WHEN op = 'U' AND coalesce(prev_op <> 'D', false) AND json_type(old_values) = 'OBJECT' THEN list_sort(list_filter(
               json_keys(old_values), lambda k: json_extract_string(old_values, '$."' || k || '"')
                   IS DISTINCT FROM json_extract_string(prev_img, '$."' || k || '"'))) ELSE [] END AS wrong
    FROM linked
    WHERE op <> 'B' AND NOT coalesce(prev_op = 'B' AND commit_ts <= prev_copied_at, false)
)
SELECT server_id, binlog, pos, row_index, order_id,
       CASE WHEN op = 'I' THEN 'already_live' WHEN NOT live THEN 'not_live' ELSE 'old_value_differs' END AS kind,
       wrong AS columns, prev_commit_ts, commit_ts
FROM judged WHERE (op = 'I') = live AND op <> 'U' OR op = 'U' AND (NOT live OR len(wrong) > 0)
