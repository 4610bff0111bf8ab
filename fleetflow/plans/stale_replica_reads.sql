-- How far replicas were behind when they answered slow reads.
WITH {{slow_fingerprints}},
{{replica_sets}},
reads AS (
    SELECT s.instance_id, s.file_name, s.start_line, s.fp_hash, s.fingerprint, s.ts, r.source_instance_id
    FROM slow_fp s JOIN replicas r ON r.replica_instance_id = s.instance_id
    WHERE s.fingerprint LIKE 'select%' AND s.ts IS NOT NULL
),
placed AS (
    SELECT r.*, coalesce((
               SELECT max(a.txn_no) FROM replica_applies a
               JOIN txn_commits c ON c.source_instance_id = a.source_instance_id AND c.txn_no = a.txn_no
               WHERE a.replica_instance_id = r.instance_id AND a.source_instance_id = r.source_instance_id
                 AND a.apply_ts <= r.ts), 0) AS position
    FROM reads r
),
behind AS (
    SELECT p.*, (SELECT arg_min(c.commit_ts, c.txn_no) FROM txn_commits c
                 WHERE c.source_instance_id = p.source_instance_id AND c.txn_no > p.position) AS lacking
    FROM placed p
),
per_read AS (
    SELECT instance_id, file_name, start_line, fp_hash, fingerprint,
           max(CASE WHEN lacking <= ts THEN CAST(floor((epoch_us(ts) - epoch_us(lacking)) / 1000.0) AS BIGINT)
                    ELSE 0 END) AS behind_ms
    FROM behind GROUP BY ALL
)
SELECT fp_hash, fingerprint, count(*) AS n_reads, count(*) FILTER (WHERE behind_ms > 0) AS n_stale,
       quantile_disc(behind_ms, 0.95) AS p95_behind_ms, max(behind_ms) AS max_behind_ms
FROM per_read GROUP BY fp_hash, fingerprint
