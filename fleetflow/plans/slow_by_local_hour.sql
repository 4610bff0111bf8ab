WITH {{slow_records}},
local AS (SELECT *, ts + INTERVAL 8 HOUR AS local_ts FROM slow_statements WHERE ts IS NOT NULL)
SELECT CAST(isodow(local_ts) AS INTEGER) AS weekday, CAST(hour(local_ts) AS INTEGER) AS local_hour,
       count(*) AS n_statements, sum(query_time_s) AS total_time_s,
       strftime(min(local_ts), '%Y-%m-%d %H:%M:%S') AS first_local
FROM local GROUP BY ALL
