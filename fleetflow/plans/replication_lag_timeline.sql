WITH {{transaction_lags}},
stepped AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, commit_ts) AS bucket_start FROM lags),
buckets AS (
    SELECT DISTINCT replica_instance_id, source_instance_id, bucket_start FROM stepped
)
SELECT b.replica_instance_id, b.source_instance_id, b.bucket_start,
       (SELECT count(*) FROM stepped s WHERE s.replica_instance_id = b.replica_instance_id
          AND s.source_instance_id = b.source_instance_id AND s.bucket_start = b.bucket_start) AS n_txn,
       (SELECT max(lag_ms) FROM stepped s WHERE s.replica_instance_id = b.replica_instance_id
          AND s.source_instance_id = b.source_instance_id AND s.bucket_start = b.bucket_start) AS max_ms,
       (SELECT avg(lag_ms) FROM stepped s WHERE s.replica_instance_id = b.replica_instance_id
          AND s.source_instance_id = b.source_instance_id
          AND s.commit_ts >= b.bucket_start - INTERVAL 50 MINUTE
          AND s.commit_ts < b.bucket_start + INTERVAL 10 MINUTE) AS avg_1h_ms,
       (SELECT max(lag_ms) FROM stepped s WHERE s.replica_instance_id = b.replica_instance_id
          AND s.source_instance_id = b.source_instance_id AND s.bucket_start = b.bucket_start) > 60000 AS is_spike
FROM buckets b
