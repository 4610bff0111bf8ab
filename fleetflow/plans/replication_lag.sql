WITH {{transaction_lags}},
ranked AS (
    SELECT *, CAST(commit_ts AS DATE) AS day,
           row_number() OVER (PARTITION BY replica_instance_id, source_instance_id, CAST(commit_ts AS DATE) ORDER BY lag_ms) AS rn,
           count(*) OVER (PARTITION BY replica_instance_id, source_instance_id, CAST(commit_ts AS DATE)) AS n
    FROM lags
)
SELECT replica_instance_id, source_instance_id, day, count(*) AS n_txn,
       min(lag_ms) FILTER (WHERE rn >= greatest(ceil(0.5 * n), 1)) AS p50_ms,
       min(lag_ms) FILTER (WHERE rn >= greatest(ceil(0.95 * n), 1)) AS p95_ms,
       max(lag_ms) AS max_ms
FROM ranked GROUP BY ALL
