WITH edges AS (
    SELECT DISTINCT ON (instance_id, snapshot_at, waiting_trx_id, blocking_trx_id) * FROM lock_waits
)
SELECT instance_id, locked_table, locked_index, count(*) AS n_waits,
       count(DISTINCT snapshot_at) AS n_snapshots, sum(wait_ms) AS total_wait_ms,
       max(wait_ms) AS max_wait_ms, count(DISTINCT waiting_trx_id) AS n_waiters
FROM edges GROUP BY ALL
