WITH {{distinct_samples}},
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY sampled_at DESC) AS rn
                   FROM dsamples) WHERE rn = 1
),
inst AS (
    SELECT i.instance_id, l.* EXCLUDE (instance_id, rn)
    FROM db_instances i LEFT JOIN latest l USING (instance_id)
    WHERE i.decommissioned_at IS NULL
),
checks AS (
    SELECT instance_id, 'cpu_high' AS rule_id, 'critical' AS severity, CAST(cpu_pct AS DOUBLE) AS observed, sampled_at, cpu_pct > 80 AS hit FROM inst
    UNION ALL SELECT instance_id, 'io_high', 'warning', io_util_pct, sampled_at, io_util_pct > 70 FROM inst
    UNION ALL SELECT instance_id, 'mem_high', 'critical', mem_used_pct, sampled_at, mem_used_pct > 90 FROM inst
    UNION ALL SELECT instance_id, 'threads_high', 'warning', CAST(threads_running AS DOUBLE), sampled_at, threads_running > 30 FROM inst
    UNION ALL SELECT instance_id, 'no_recent_sample', 'critical', CAST(NULL AS DOUBLE), sampled_at,
                     sampled_at IS NULL OR sampled_at < TIMESTAMP '2026-06-14 23:30:00' FROM inst
)
SELECT instance_id, rule_id, severity, observed, sampled_at FROM checks WHERE hit
