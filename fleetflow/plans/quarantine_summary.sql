WITH {{decoded_changes}},
rejected AS (
    SELECT partition_no, received_at,
           CASE WHEN j IS NULL OR (type IS NULL AND is_ddl IS NULL AND data IS NULL AND server_id IS NULL)
                     THEN 'not a JSON envelope'
                WHEN type IS NULL OR type NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unknown type'
                WHEN data IS NULL OR json_array_length(data) = 0 THEN 'no row images'
                ELSE 'row image not an object' END AS reason
    FROM msg_fields
    WHERE NOT (j IS NOT NULL AND coalesce(is_ddl, false) AND type IS NOT NULL)
      AND NOT (j IS NOT NULL AND type IN ('INSERT', 'UPDATE', 'DELETE') AND data IS NOT NULL
               AND json_array_length(data) > 0
               AND len(list_filter(json_type(data, '$[*]'), lambda t: t <> 'OBJECT')) = 0)
)
SELECT reason, partition_no, count(*) AS n_messages, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM rejected GROUP BY ALL
