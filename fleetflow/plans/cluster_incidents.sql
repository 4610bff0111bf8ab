-- Signals of a cluster that are at most ten minutes apart, as incidents.
WITH RECURSIVE edges AS (
    SELECT DISTINCT ON (instance_id, snapshot_at, waiting_trx_id, blocking_trx_id) * FROM lock_waits
),
paths(instance_id, snapshot_at, start_trx, last_trx, members, tables) AS (
    SELECT instance_id, snapshot_at, waiting_trx_id, blocking_trx_id,
           [waiting_trx_id, blocking_trx_id], [locked_table]
    FROM edges WHERE blocking_trx_id > waiting_trx_id OR blocking_trx_id = waiting_trx_id
    UNION ALL
    SELECT p.instance_id, p.snapshot_at, p.start_trx, e.blocking_trx_id,
           list_append(p.members, e.blocking_trx_id), list_append(p.tables, e.locked_table)
    FROM paths p JOIN edges e ON e.instance_id = p.instance_id AND e.snapshot_at = p.snapshot_at
                              AND e.waiting_trx_id = p.last_trx
    WHERE p.last_trx <> p.start_trx
      AND (e.blocking_trx_id = p.start_trx
           OR (e.blocking_trx_id > p.start_trx AND NOT list_contains(p.members, e.blocking_trx_id)))
),
{{transaction_lags}},
{{error_events}},
{{distinct_samples}},
signals AS (
    SELECT 0 AS kind, instance_id, ts FROM error_events WHERE severity = 'ERROR'
    UNION ALL SELECT 1, instance_id, sampled_at FROM dsamples WHERE cpu_pct > 80
    UNION ALL SELECT 2, replica_instance_id, commit_ts FROM lags WHERE lag_ms > 60000
    UNION ALL SELECT DISTINCT 3, instance_id, snapshot_at FROM paths WHERE last_trx = start_trx
),
placed AS (
    SELECT s.*, lower(trim(i.cluster_name)) AS cluster
    FROM signals s LEFT JOIN db_instances i USING (instance_id) WHERE s.ts IS NOT NULL
),
marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY cluster ORDER BY ts, kind) + INTERVAL 10 MINUTE,
                       true) AS starts
    FROM placed
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY cluster ORDER BY ts, kind
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS incident
    FROM marked
)
SELECT cluster, min(ts) AS start_ts, max(ts) AS end_ts,
       ['error', 'cpu', 'lag', 'deadlock'][arg_min(kind, (ts, kind)) + 1] AS first_signal,
       count(*) FILTER (WHERE kind = 0) AS n_errors, count(*) FILTER (WHERE kind = 1) AS n_cpu,
       count(*) FILTER (WHERE kind = 2) AS n_lag, count(*) FILTER (WHERE kind = 3) AS n_deadlocks,
       count(DISTINCT instance_id) AS n_instances
FROM numbered GROUP BY cluster, incident
