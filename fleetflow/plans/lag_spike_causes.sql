-- Replication lag spikes with the source's writes and the replica's load meanwhile.
WITH {{transaction_lags}},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY replica_instance_id, source_instance_id ORDER BY txn_no)
            - row_number() OVER (PARTITION BY replica_instance_id, source_instance_id, lag_ms > 60000
                                 ORDER BY txn_no) AS run
    FROM lags
),
spikes AS (
    SELECT replica_instance_id, source_instance_id, min(txn_no) AS first_txn, max(txn_no) AS last_txn,
           count(*) AS n_txn, max(lag_ms) AS peak_lag_ms, min(commit_ts) AS started_at,
           max(apply_ts) AS caught_up_at
    FROM numbered WHERE lag_ms > 60000
    GROUP BY replica_instance_id, source_instance_id, run
)
SELECT s.*,
       (SELECT CAST(sum(rows_changed) AS BIGINT) FROM txn_commits c
        WHERE c.source_instance_id = s.source_instance_id
          AND c.commit_ts BETWEEN s.started_at AND s.caught_up_at) AS source_rows,
       (SELECT CAST(sum(event_bytes) AS BIGINT) FROM txn_commits c
        WHERE c.source_instance_id = s.source_instance_id
          AND c.commit_ts BETWEEN s.started_at AND s.caught_up_at) AS source_bytes,
       (SELECT arg_min(txn_no, (-event_bytes, txn_no)) FROM txn_commits c
        WHERE c.source_instance_id = s.source_instance_id
          AND c.commit_ts BETWEEN s.started_at AND s.caught_up_at) AS largest_txn,
       (SELECT max(cpu_pct) FROM metric_samples m WHERE m.instance_id = s.replica_instance_id
          AND m.sampled_at BETWEEN s.started_at AND s.caught_up_at) AS max_cpu,
       (SELECT max(io_util_pct) FROM metric_samples m WHERE m.instance_id = s.replica_instance_id
          AND m.sampled_at BETWEEN s.started_at AND s.caught_up_at) AS max_io
FROM spikes s
