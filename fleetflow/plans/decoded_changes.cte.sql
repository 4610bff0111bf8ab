-- Change rows decoded from the change queue: one per row image of each distinct change.
msg AS (
    SELECT partition_no, msg_offset, received_at, payload,
           CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
                THEN payload::JSON END AS j
    FROM change_messages
),
msg_fields AS (
    SELECT partition_no, msg_offset, received_at, j,
           j->>'type' AS type,
           TRY_CAST(j->>'isDdl' AS BOOLEAN) AS is_ddl,
           TRY_CAST(j->>'serverId' AS BIGINT) AS server_id,
           j->>'site' AS site, j->>'binlog' AS binlog,
           TRY_CAST(j->>'pos' AS BIGINT) AS pos,
           TRY_CAST(j->>'es' AS BIGINT) AS es,
           j->>'database' AS db_name, j->>'table' AS table_name,
           CASE WHEN json_type(j->'data') = 'ARRAY' THEN j->'data' END AS data
    FROM msg
),
valid_msg AS (
    SELECT * FROM msg_fields
    WHERE j IS NOT NULL AND NOT coalesce(is_ddl, false)
      AND type IN ('INSERT', 'UPDATE', 'DELETE')
      AND data IS NOT NULL AND json_array_length(data) > 0
      AND len(list_filter(json_type(data, '$[*]'), lambda t: t <> 'OBJECT')) = 0
),
distinct_msg AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY server_id, binlog, pos
                                     ORDER BY received_at, partition_no, msg_offset) AS copy_no
        FROM valid_msg) WHERE copy_no = 1
),
msg_rows AS (
    SELECT d.*, CAST(i AS INTEGER) AS row_index, d.data->(CAST(i AS INTEGER)) AS img
    FROM distinct_msg d, range(CAST(json_array_length(d.data) AS BIGINT)) r(i)
),
changes AS (
    SELECT server_id, site, binlog, pos, row_index,
           CASE type WHEN 'INSERT' THEN 'I' WHEN 'UPDATE' THEN 'U' ELSE 'D' END AS op,
           epoch_ms(es) AS commit_ts, db_name, table_name,
           TRY_CAST(img->>'order_id' AS BIGINT) AS order_id,
           TRY_CAST(img->>'shop_id' AS BIGINT) AS shop_id,
           TRY_CAST(img->>'buyer_id' AS BIGINT) AS buyer_id,
           img->>'status' AS status,
           TRY_CAST(img->>'amount' AS DECIMAL(18,2)) AS amount,
           img->>'currency' AS currency, img->>'province' AS province,
           TRY_CAST(img->>'created_at' AS TIMESTAMP) AS created_at,
           TRY_CAST(img->>'updated_at' AS TIMESTAMP) AS updated_at,
           img->>'remark' AS remark, img->>'coupon_code' AS coupon_code
    FROM msg_rows
)
