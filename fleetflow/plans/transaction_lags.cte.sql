-- Applied transactions with their commit time and lag in whole milliseconds.
first_apply AS (
    SELECT replica_instance_id, source_instance_id, txn_no, min(apply_ts) AS apply_ts
    FROM replica_applies GROUP BY ALL
),
lags AS (
    SELECT a.replica_instance_id, a.source_instance_id, a.txn_no, a.apply_ts, c.commit_ts,
           CAST(floor((epoch_us(a.apply_ts) - epoch_us(c.commit_ts)) / 1000.0) AS BIGINT) AS lag_ms
    FROM first_apply a JOIN txn_commits c
      ON c.source_instance_id = a.source_instance_id AND c.txn_no = a.txn_no
)
