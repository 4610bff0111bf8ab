WITH {{slow_records}},
{{error_events}},
{{distinct_samples}},
{{transaction_lags}},
cpu AS (
    SELECT instance_id, CAST(sampled_at AS DATE) AS day, cpu_pct,
           row_number() OVER (PARTITION BY instance_id, CAST(sampled_at AS DATE) ORDER BY cpu_pct NULLS LAST) AS rn,
           count(cpu_pct) OVER (PARTITION BY instance_id, CAST(sampled_at AS DATE)) AS n
    FROM dsamples
),
cpu_day AS (
    SELECT instance_id, day, min(cpu_pct) FILTER (WHERE rn >= greatest(ceil(0.95 * n), 1)) AS p95_cpu
    FROM cpu GROUP BY ALL
),
slow_day AS (
    SELECT instance_id, CAST(ts AS DATE) AS day, count(*) AS n_slow, sum(query_time_s) AS slow_time_s
    FROM slow_statements WHERE ts IS NOT NULL GROUP BY ALL
),
err_day AS (
    SELECT instance_id, CAST(ts AS DATE) AS day, count(*) FILTER (WHERE severity = 'ERROR') AS n_errors
    FROM error_events WHERE ts IS NOT NULL GROUP BY ALL
),
lag_day AS (
    SELECT replica_instance_id AS instance_id, CAST(commit_ts AS DATE) AS day, max(lag_ms) AS max_lag_ms
    FROM lags GROUP BY ALL
),
keys AS (
    SELECT instance_id, day FROM cpu_day UNION SELECT instance_id, day FROM slow_day
    UNION SELECT instance_id, day FROM err_day UNION SELECT instance_id, day FROM lag_day
    UNION SELECT replica_instance_id, CAST(apply_ts AS DATE) FROM replica_applies
)
SELECT k.instance_id, k.day, c.p95_cpu, coalesce(s.n_slow, 0) AS n_slow,
       coalesce(s.slow_time_s, 0.0) AS slow_time_s, coalesce(e.n_errors, 0) AS n_errors, l.max_lag_ms
FROM keys k
LEFT JOIN cpu_day c USING (instance_id, day) LEFT JOIN slow_day s USING (instance_id, day)
LEFT JOIN err_day e USING (instance_id, day) LEFT JOIN lag_day l USING (instance_id, day)
