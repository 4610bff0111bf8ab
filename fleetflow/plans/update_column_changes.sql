WITH {{decoded_changes}},
upd AS (
    SELECT d.*, CAST(i AS INTEGER) AS row_index, d.data->(CAST(i AS INTEGER)) AS img,
           CASE WHEN json_type(d.j->'old') = 'ARRAY' THEN d.j->'old'->(CAST(i AS INTEGER)) END AS old_img
    FROM distinct_msg d, range(CAST(json_array_length(d.data) AS BIGINT)) r(i)
    WHERE d.type = 'UPDATE'
),
cols AS (
    SELECT *, unnest(json_keys(old_img)) AS column_name FROM upd WHERE json_type(old_img) = 'OBJECT'
)
SELECT server_id, binlog, pos, row_index, column_name,
       TRY_CAST(img->>'order_id' AS BIGINT) AS order_id, epoch_ms(es) AS commit_ts,
       old_img->>column_name AS old_value, img->>column_name AS new_value
FROM cols
