WITH {{decoded_changes}},
ddl AS (SELECT * FROM msg_fields WHERE j IS NOT NULL AND coalesce(is_ddl, false)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY server_id, binlog, pos
                                 ORDER BY received_at, partition_no, msg_offset) AS rn,
              count(*) OVER (PARTITION BY server_id, binlog, pos) AS n_copies
    FROM ddl
)
SELECT server_id, binlog, pos, db_name, table_name, epoch_ms(es) AS commit_ts, j->>'sql' AS ddl_sql, n_copies
FROM ranked WHERE rn = 1
