-- Values of the columns that the source added, for every live order.
WITH {{current_orders}},
alter_sql AS (
    SELECT lower(j->>'sql') AS sql_text FROM msg_fields WHERE is_ddl AND upper(type) = 'ALTER'
),
field_names AS (
    SELECT unnest(json_keys(img)) AS field FROM msg_rows
    UNION
    SELECT unnest(regexp_extract_all(sql_text, '\badd\s+column\s+(`[^`]+`|\w+)', 1)) FROM alter_sql
),
added AS (
    SELECT DISTINCT lower(replace(field, '`', '')) AS column_name FROM field_names
    WHERE column_name NOT IN ('order_id', 'shard_db', 'shard_table', 'shop_id', 'buyer_id', 'status',
                              'amount', 'currency', 'province', 'created_at', 'updated_at', 'remark',
                              'copied_at')
),
last_image AS (
    SELECT * FROM (
        SELECT TRY_CAST(img->>'order_id' AS BIGINT) AS order_id, img,
               row_number() OVER (PARTITION BY TRY_CAST(img->>'order_id' AS BIGINT)
                   ORDER BY es DESC NULLS LAST, site DESC NULLS LAST, binlog DESC NULLS LAST,
                            pos DESC NULLS LAST, row_index DESC NULLS LAST) AS image_rank
        FROM msg_rows) WHERE image_rank = 1
),
image_values AS (
    SELECT order_id, lower(replace(field, '`', '')) AS column_name,
           json_extract_string(img, '$."' || field || '"') AS value
    FROM (SELECT order_id, img, unnest(json_keys(img)) AS field FROM last_image)
)
SELECT o.order_id, a.column_name, v.value
FROM current_orders o CROSS JOIN added a
LEFT JOIN image_values v ON v.order_id = o.order_id AND v.column_name = a.column_name
