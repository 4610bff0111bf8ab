-- Slow-log statements: one row per record, keyed by its first line.
slow_lines AS (
    SELECT DISTINCT ON (instance_id, file_name, line_no) instance_id, file_name, line_no, line
    FROM slowlog_lines
),
slow_marked AS (
    SELECT *, max(CASE WHEN starts_with(line, '# Time: ') THEN line_no END) OVER (
                  PARTITION BY instance_id, file_name ORDER BY line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_line
    FROM slow_lines
),
slow_rec AS (
    SELECT instance_id, file_name, start_line, list(line ORDER BY line_no) AS lines
    FROM slow_marked WHERE start_line IS NOT NULL
    GROUP BY instance_id, file_name, start_line
),
slow_p2 AS (
    SELECT *, CASE WHEN coalesce(starts_with(lines[2], '# User@Host:')
                                 OR starts_with(lines[2], '# Query_time:'), false)
                   THEN 3 ELSE 2 END AS p2
    FROM slow_rec
),
slow_p3 AS (
    SELECT *, CASE WHEN p2 = 3 AND coalesce(starts_with(lines[3], '# User@Host:')
                                            OR starts_with(lines[3], '# Query_time:'), false)
                   THEN 4 ELSE p2 END AS p3
    FROM slow_p2
),
slow_p4 AS (
    SELECT *, coalesce(regexp_matches(lines[p3], '^use\s+[^;\s]+\s*;\s*$'), false) AS has_use
    FROM slow_p3
),
slow_p5 AS (
    SELECT *, CASE WHEN has_use THEN p3 + 1 ELSE p3 END AS p4 FROM slow_p4
),
slow_p6 AS (
    SELECT *, CASE WHEN coalesce(starts_with(lines[p4], 'SET timestamp='), false)
                   THEN p4 + 1 ELSE p4 END AS p5,
              list_filter(lines[2:p3 - 1], lambda h: starts_with(h, '# User@Host:'))[1] AS user_line,
              list_filter(lines[2:p3 - 1], lambda h: starts_with(h, '# Query_time:'))[1] AS qt_line
    FROM slow_p5
),
slow_records AS (
    SELECT instance_id, file_name, start_line,
           TRY_CAST(regexp_replace(regexp_extract(lines[1], '^# Time:\s*(\S+)', 1), 'Z$', '') AS TIMESTAMP) AS ts,
           TRY_CAST(nullif(regexp_extract(user_line, 'Id:\s*(\d+)', 1), '') AS BIGINT) AS conn_id,
           TRY_CAST(nullif(regexp_extract(qt_line, 'Query_time:\s*([0-9.]+)', 1), '') AS DOUBLE) AS query_time_s,
           TRY_CAST(nullif(regexp_extract(qt_line, 'Lock_time:\s*([0-9.]+)', 1), '') AS DOUBLE) AS lock_time_s,
           TRY_CAST(nullif(regexp_extract(qt_line, 'Rows_sent:\s*(\d+)', 1), '') AS BIGINT) AS rows_sent,
           TRY_CAST(nullif(regexp_extract(qt_line, 'Rows_examined:\s*(\d+)', 1), '') AS BIGINT) AS rows_examined,
           CASE WHEN has_use THEN regexp_extract(lines[p3], '^use\s+([^;\s]+)', 1) END AS db_name,
           regexp_replace(array_to_string(lines[p5:], chr(10)), '\s+$', '') AS sql_text
    FROM slow_p6
),
slow_statements AS (
    SELECT *, ends_with(sql_text, ';') AS complete FROM slow_records
)
