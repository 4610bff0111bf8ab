-- Whether replicas in service still need transactions that their primary has purged.
WITH {{replica_sets}},
oldest AS (
    SELECT instance_id AS source_instance_id, min(first_txn_no) AS oldest_txn_no
    FROM binlog_files f
    WHERE listed_at = (SELECT max(listed_at) FROM binlog_files g WHERE g.instance_id = f.instance_id)
    GROUP BY ALL
),
needed AS (
    SELECT r.replica_instance_id, c.source_instance_id, c.txn_no
    FROM txn_commits c JOIN replicas r USING (source_instance_id)
    WHERE r.decommissioned_at IS NULL AND NOT EXISTS (
        SELECT 1 FROM replica_applies a WHERE a.replica_instance_id = r.replica_instance_id
          AND a.source_instance_id = c.source_instance_id AND a.txn_no = c.txn_no)
),
counted AS (
    SELECT s.source_instance_id, o.oldest_txn_no, min(n.txn_no) AS first_needed_txn,
           count(DISTINCT n.replica_instance_id) FILTER (WHERE n.txn_no < o.oldest_txn_no) AS n_cut_off,
           count(DISTINCT n.txn_no) FILTER (WHERE n.txn_no < o.oldest_txn_no) AS n_gone
    FROM (SELECT DISTINCT source_instance_id FROM txn_commits) s
    LEFT JOIN oldest o USING (source_instance_id) LEFT JOIN needed n USING (source_instance_id)
    GROUP BY ALL
)
SELECT source_instance_id, oldest_txn_no, first_needed_txn,
       CASE WHEN oldest_txn_no IS NOT NULL THEN n_cut_off END AS n_replicas_cut_off,
       CASE WHEN oldest_txn_no IS NOT NULL THEN n_gone END AS n_txn_gone,
       CASE WHEN oldest_txn_no IS NULL THEN 'unknown' WHEN n_gone > 0 THEN 'broken' ELSE 'ok' END AS status
FROM counted
