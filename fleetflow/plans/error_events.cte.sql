-- Error-log events: one row per event line, continuation lines folded into the message.
err_lines AS (
    SELECT DISTINCT ON (instance_id, file_name, line_no) instance_id, file_name, line_no, line
    FROM errorlog_lines
),
err_marked AS (
    SELECT *, max(CASE WHEN regexp_matches(line, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?Z?) (\d+) \[([^\]]*)\] \[([^\]]*)\] \[([^\]]*)\] ?(.*)$')
                       THEN line_no END) OVER (
                  PARTITION BY instance_id, file_name ORDER BY line_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start_line
    FROM err_lines
),
err_rec AS (
    SELECT instance_id, file_name, start_line, list(line ORDER BY line_no) AS lines
    FROM err_marked WHERE start_line IS NOT NULL
    GROUP BY instance_id, file_name, start_line
),
error_events AS (
    SELECT instance_id, file_name, start_line AS line_no,
           TRY_CAST(regexp_replace(regexp_extract(lines[1], '^(\S+) ', 1), 'Z$', '') AS TIMESTAMP) AS ts,
           TRY_CAST(regexp_extract(lines[1], '^\S+ (\d+) ', 1) AS BIGINT) AS thread_id,
           upper(regexp_extract(lines[1], '^\S+ \d+ \[([^\]]*)\]', 1)) AS severity,
           regexp_extract(lines[1], '^\S+ \d+ \[[^\]]*\] \[([^\]]*)\]', 1) AS code,
           regexp_extract(lines[1], '^\S+ \d+ \[[^\]]*\] \[[^\]]*\] \[([^\]]*)\]', 1) AS subsystem,
           CASE WHEN len(lines) > 1
                THEN regexp_extract(lines[1], '^\S+ \d+ \[[^\]]*\] \[[^\]]*\] \[[^\]]*\] ?(.*)$', 1) || chr(10) || array_to_string(lines[2:], chr(10))
                ELSE regexp_extract(lines[1], '^\S+ \d+ \[[^\]]*\] \[[^\]]*\] \[[^\]]*\] ?(.*)$', 1) END AS message
    FROM err_rec
)
