WITH {{slow_records}},
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY instance_id
               ORDER BY query_time_s DESC NULLS LAST, ts NULLS LAST, file_name, start_line) AS INTEGER) AS rank
    FROM slow_statements
)
SELECT instance_id, rank, file_name, start_line, ts, query_time_s, sql_text
FROM ranked WHERE rank <= 3
