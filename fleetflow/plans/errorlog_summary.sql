WITH {{error_events}}
SELECT instance_id, code, severity, count(*) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(count(DISTINCT CAST(ts AS DATE)) AS INTEGER) AS n_days
FROM error_events WHERE severity IN ('ERROR', 'WARNING')
GROUP BY instance_id, code, severity
